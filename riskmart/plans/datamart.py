"""The datamart build: bronze, silver and gold for a range of months.

Each layer table is one lazy plan over the whole range, written once and
partitioned by snapshot month, so the number of Spark jobs does not grow
with the number of months.  A build writes beside the tables that readers see
and switches all of them in one step at its end.  A restarted build takes over
the steps that its progress log marks as finished; a one-month rerun writes that
month of every table and nothing else.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskmart.functions.dates import month_starts, to_date
from riskmart.operators.cleaning import cast_schema
from riskmart.operators.profiling import rows_by_month
from riskmart.operators.snapshots import snapshot_filter
from riskmart.plans import gold, silver
from riskmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    DEFAULT_END,
    DEFAULT_RUN_DATE,
    DEFAULT_START,
    FEATURE_STORE,
    FINANCIALS,
    GOLD_SCHEMAS,
    LABEL_STORE,
    LOANS,
    SILVER_ATTRIBUTES,
    SILVER_CLICKSTREAM,
    SILVER_FINANCIALS,
    SILVER_LOANS,
    SILVER_SCHEMAS,
    SNAPSHOT,
    SOURCE_TABLES,
)
from riskmart.sources.store import Progress, files_signature, table_path, version_path, write_months
from riskmart.sources.versions import Months, TableVersions, read_runs, write_run

SILVER_SOURCES = {
    SILVER_LOANS: (LOANS, silver.silver_loans),
    SILVER_FINANCIALS: (FINANCIALS, silver.silver_financials),
    SILVER_ATTRIBUTES: (ATTRIBUTES, silver.silver_attributes),
    SILVER_CLICKSTREAM: (CLICKSTREAM, silver.silver_clickstream),
}

FEATURE_TABLES = (SILVER_FINANCIALS, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM)
IDENTITY_NUMBER = "SSN"  # silver keeps only a flag of it
SWITCHED = "switch"  # marks a build whose tables readers already follow

STEPS = (
    *[f"bronze/{name}" for name in SOURCE_TABLES],
    *[f"silver/{name}" for name in SILVER_SOURCES],
    f"gold/{LABEL_STORE}",
    f"gold/{FEATURE_STORE}",
    f"publish/{LABEL_STORE}",
    f"publish/{FEATURE_STORE}",
)


class Datamart:
    """Tables of one datamart root, for one run's parameters."""

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, DataFrame],
        root: str,
        start: str = DEFAULT_START,
        end: str = DEFAULT_END,
        run_date: str = DEFAULT_RUN_DATE,
        silver_from_sources: bool = False,
    ):
        self.spark = spark
        self.silver_from_sources = silver_from_sources
        self.sources = sources
        self.root = root.rstrip("/")
        self.start, self.end, self.run_date = str(start), str(end), str(run_date)
        self.months = month_starts(start, end)
        self.others = [name for name in sources if name not in SOURCE_TABLES]  # kept in bronze only
        self.steps = (*(f"bronze/{name}" for name in self.others), *STEPS)
        self.versions = TableVersions(spark, self.root)
        self.current = self.versions.version().tables
        self.written: dict[str, Months] = {}  # by this run, not yet seen by others

    # Locations -----------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        """Folder of a table; published stores are named by run date and period."""
        if layer == "publish":
            return version_path(self.root, name, self.run_date, self.start, self.end)
        return table_path(self.root, layer, name)

    def key(self, layer: str, name: str) -> str:
        """Name of a table among the versioned ones."""
        return self.path(layer, name).removeprefix(f"{self.root}/")

    def schema(self, layer: str, name: str) -> StructType:
        """Declared columns, then delivered ones that no schema names."""
        if layer == "bronze":
            return self.sources[name].schema
        if layer == "silver":
            return StructType(SILVER_SCHEMAS[name].fields + self._unnamed(name))
        feature_tables = FEATURE_TABLES if name == FEATURE_STORE else ()
        return StructType(GOLD_SCHEMAS[name].fields + [f for table in feature_tables for f in self._unnamed(table)])

    def _unnamed(self, silver_name: str) -> list[StructField]:
        known = {*SILVER_SCHEMAS[silver_name].fieldNames(), IDENTITY_NUMBER}
        return [f for f in self.sources[SILVER_SOURCES[silver_name][0]].schema.fields if f.name not in known]

    def read(self, layer: str, name: str, months: Iterable[dt.date] | None = None) -> DataFrame:
        """A table as readers see it, with what this run has written so far."""
        key = self.key(layer, name)
        stored = self.current.get(key, {}) | self.written.get(key, {})
        if months is not None:
            stored = {month: stored.get(month) for month in months}
        return read_runs(self.spark, self.path(layer, name), stored, self.schema(layer, name))

    # Steps ----------------------------------------------------------------
    def _bronze(self, name: str, months: list[dt.date]) -> DataFrame:
        rows = snapshot_filter(self.sources[name], self.start, self.end)
        return rows.where(F.col(SNAPSHOT).isin(months))

    def _silver(self, name: str, months: list[dt.date]) -> DataFrame:
        source, clean = SILVER_SOURCES[name]
        rows = self._bronze(source, months) if self.silver_from_sources else self.read("bronze", source, months)
        return cast_schema(clean(rows), {f.name: f.dataType for f in SILVER_SCHEMAS[name].fields})

    def _gold(self, name: str, months: list[dt.date]) -> DataFrame:
        if name == LABEL_STORE:
            return gold.label_store(self.read("silver", SILVER_LOANS, months))
        return gold.feature_store(*[self.read("silver", table, months) for table in FEATURE_TABLES])

    def run_step(self, step: str, months: list[dt.date]) -> None:
        """Write ``months`` of one table; readers see them after the switch."""
        layer, name = step.split("/")
        builders: dict[str, Callable[[str, list[dt.date]], DataFrame]] = {
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
            "publish": lambda name, months: self.read("gold", name, months),
        }
        from_months = layer == "publish" or (layer == "silver" and not self.silver_from_sources)
        rows = builders[layer](name, months)
        self._take(step, write_run(rows, self.path(layer, name), months, from_months, as_read=layer == "bronze"))

    def _take(self, step: str, months: Months) -> None:
        self.written.setdefault(self.key(*step.split("/")), {}).update(months)

    def refresh(self, months: Iterable[str | dt.date] | None = None, steps: Iterable[str] | None = None,
                progress: Progress | None = None) -> None:
        """Write ``months`` (default: the whole run) in the given steps (default:
        all, in layer order), taking over the steps that ``progress`` marks finished."""
        months = self.months if months is None else [to_date(m) for m in months]
        wanted = [s for s in self.steps if steps is None or s in set(steps)]
        done = progress.finished() if progress is not None else {}
        for step in wanted:
            if step in done:
                self._take(step, done[step])
                continue
            self.run_step(step, months)
            if progress is not None:
                progress.mark(step, self.written[self.key(*step.split("/"))])

    def switch(self) -> None:
        """Show readers everything this run has written, all tables in one step."""
        if self.written:
            self.current = self.versions.switch(self.written).tables
            self.written = {}

    def refresh_changed(self) -> DataFrame:
        """Bring the tables up to date with the sources, writing only months whose
        source rows changed; the audit, with what was ``rebuilt``."""
        changed = self._changed_months()
        features = {month for name in FEATURE_TABLES for month in changed[SILVER_SOURCES[name][0]]}
        plan = {f"bronze/{name}": months for name, months in changed.items()}
        plan |= {f"silver/{name}": changed[source] for name, (source, _) in SILVER_SOURCES.items()}
        for layer in ("gold", "publish"):
            plan |= {f"{layer}/{LABEL_STORE}": changed[LOANS], f"{layer}/{FEATURE_STORE}": sorted(features)}
        for step, months in plan.items():
            if months:
                self.run_step(step, months)
        self.switch()
        rebuilt = [(*step.split("/"), month) for step, months in plan.items() for month in months]
        rebuilt = self.spark.createDataFrame(rebuilt, f"layer string, table_name string, {SNAPSHOT} date")
        marked = self.audit().join(rebuilt.withColumn("rebuilt", F.lit(True)), rebuilt.columns, "left")
        return marked.withColumn("rebuilt", F.coalesce("rebuilt", F.lit(False)))

    def _changed_months(self) -> dict[str, list[dt.date]]:
        """For each source, the months whose delivered rows are not the stored ones, in whatever order."""
        months: dict[str, list[dt.date]] = {name: [] for name in self.sources}
        for row in self.differences().select("source", SNAPSHOT).collect():
            months[row.source].append(row[SNAPSHOT])
        return {name: sorted(found) for name, found in months.items()}

    def differences(self) -> DataFrame:
        """Months of the sources whose delivered rows are not the stored ones.  Marks of
        stored rows are taken off those of delivered rows, so equal rows leave nothing."""
        marks = []
        for name in self.sources:
            delivered, stored = row_marks(self._bronze(name, self.months)), row_marks(self.read("bronze", name))
            stored = stored.select(SNAPSHOT, F.negative("rows").alias("rows"), F.negative("total").alias("total"))
            marks += [rows.withColumn("source", F.lit(name)) for rows in (delivered, stored)]
        left = reduce(DataFrame.unionByName, marks).groupBy("source", SNAPSHOT).agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        return left.where("rows != 0 or total != 0")

    # Audit -------------------------------------------------------------------
    def audit(self, layers: Iterable[str] = ("bronze", "silver", "gold")) -> DataFrame:
        """Rows stored per layer, table and month of the run; 0 when none.  The rows
        of all tables are counted together, so there is one shuffle however many tables."""
        every = (
            [("bronze", name) for name in (*SOURCE_TABLES, *self.others)]
            + [("silver", name) for name in SILVER_SOURCES]
            + [("gold", LABEL_STORE), ("gold", FEATURE_STORE)]
        )
        tables = [(layer, name) for layer, name in every if layer in set(layers)]
        labels = [(F.lit(layer).alias("layer"), F.lit(name).alias("table_name")) for layer, name in tables]
        stored = [self.read(*table).select(*label, SNAPSHOT) for table, label in zip(tables, labels)]
        groups = F.array(*[F.struct(*label) for label in labels])
        return rows_by_month(reduce(DataFrame.unionByName, stored), self.spark, self.start, self.end, groups=groups)

    def run_key(self, delivery: str | None = None) -> str:
        """Names the build's progress log.  A new delivery starts a new one; without
        a name for it, deliveries are told apart by their files."""
        text = f"{self.start}|{self.end}|{self.run_date}|{delivery or files_signature(self.spark, self.sources)}"
        return hashlib.sha1(text.encode()).hexdigest()[:16]


def row_marks(rows: DataFrame) -> DataFrame:
    """For each row its month and marks to be summed: the sums over a month change with
    any row, repeats counted and order ignored."""
    columns = [F.col(c) for c in rows.columns]
    total = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    return rows.select(SNAPSHOT, F.lit(1).alias("rows"), total.alias("total"))


def build_datamart(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    run_date: str = DEFAULT_RUN_DATE,
    delivery: str | None = None,
) -> DataFrame:
    """Build (or resume building) every layer for the range; return the audit.

    Readers see the tables as they were until the whole build is written.
    Progress is recorded per step under the root, so calling this again with
    the same parameters after a stop finishes the build without redoing or
    doubling finished work.  Once the source files change, every step runs again.
    Name the ``delivery`` where sources differ otherwise than by their files, or
    have too many files to look through.
    """
    mart = Datamart(spark, sources, root, start, end, run_date)
    progress = Progress(spark, root, mart.run_key(delivery))
    if SWITCHED not in progress.finished():
        mart.refresh(progress=progress)
        mart.switch()
        progress.mark(SWITCHED)
    return mart.audit()


def rerun_month(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    root: str,
    month: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Rebuild one month through every layer from the current sources.

    Only that month is written, in the layer tables and in the published
    versions, and all of them switch in one step; a month that now yields no
    rows keeps none.  Running it twice changes nothing.
    """
    mart = Datamart(spark, sources, root, start, end, run_date)
    mart.refresh(months=[month])
    mart.switch()
    return mart.audit()


def merge_month(new_rows: DataFrame, store_path: str, month: str | dt.date) -> None:
    """Upsert one month of a stored gold table: that month is replaced by
    ``new_rows``'s rows of the month, other months untouched."""
    month = to_date(month)
    write_months(new_rows.where(F.col(SNAPSHOT) == F.lit(month)), store_path, [month])
