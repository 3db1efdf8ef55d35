"""Layer tables stored as Parquet, partitioned by snapshot month.

A stored table lives at ``<root>/<layer>/<name>/snapshot_date=<month>/``.
Writes replace exactly the months they are asked to write: months that come
out with rows are swapped in by Spark's dynamic partition overwrite, and
requested months that come out empty are replaced by an empty partition so
no stale rows survive.  Other months are never touched.  Spark's commit
protocol keeps partial output invisible (it is staged under hidden folders
until the job commits).
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.functions.dates import to_date
from riskmart.schemas import SNAPSHOT

PACKAGE_FOLDER = "riskmart"
PART_SETTING = "spark.sql.files.maxPartitionBytes"
#: Bytes of a stored table that one task writes by month.  Its rows take many times that in memory.
PART_BYTES = 32 << 20
WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
#: Months that one task writes side by side.  It sorts the rows of any further ones.
OPEN_MONTHS = 36


def work_root(spark: SparkSession) -> str:
    """The shared folder this library writes its tables under.

    It is the cluster's ``spark.checkpoint.dir``, read from the session, so
    every executor sees the same storage.  A local session without one gets
    a fresh temporary folder, registered as its checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="riskmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's output tables."""
    return f"{work_root(spark)}/{PACKAGE_FOLDER}/{job}/{uuid.uuid4().hex}"


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _month_key(month: dt.date) -> str:
    return month.isoformat()


@contextmanager
def _setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_parts(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables are read in parts of ``PART_BYTES`` while this block runs."""
    return _setting(spark, PART_SETTING, PART_BYTES)


def open_months(spark: SparkSession) -> AbstractContextManager[None]:
    """Each task writes its months side by side while this block runs, so it need
    not sort its rows by month first."""
    return _setting(spark, WRITERS_SETTING, OPEN_MONTHS)


def write_months(
    df: DataFrame,
    path: str,
    months: Iterable[str | dt.date],
    partition_col: str = SNAPSHOT,
    further: Iterable[str] = (),
    from_months: bool = False,
    as_read: bool = False,
) -> dict[dt.date, int]:
    """Store ``df`` at ``path`` by month, replacing exactly ``months``.

    With ``further`` partition columns, only the partitions that ``df`` has rows
    of are replaced.

    ``df`` must only hold rows of those months.  Returns the rows written per
    month, gathered during the write itself by an observation, so no second
    pass over the data runs.  Rows are brought together by month first, which
    keeps the number of files low; Spark splits a large month over several tasks.
    Rows read ``from_months`` that are stored already stay in the tasks that read
    them, since each of those has few months.  So do rows of large tables taken
    ``as_read``: nothing is shuffled, and each task writes one file for each month
    that it has rows of.
    """
    months = [to_date(m) for m in months]
    observation = Observation(f"write_{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(partition_col) == F.lit(m)).alias(_month_key(m)) for m in months
    ]
    rows = df if from_months or as_read else df.hint("rebalance", F.col(partition_col))
    writer = rows.observe(observation, *metrics).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    spark = df.sparkSession
    with open_months(spark), small_parts(spark) if from_months else nullcontext():
        writer.partitionBy(partition_col, *further).parquet(path)
    values = observation.get
    counts = {m: int(values[_month_key(m)]) for m in months}
    for month, rows in counts.items():
        if rows == 0 and not further:
            replace_month(df.limit(0), path, month, partition_col)
    return counts


def replace_month(df: DataFrame, path: str, month: str | dt.date, partition_col: str = SNAPSHOT) -> None:
    """Replace one stored month with ``df``'s rows of that month (possibly none)."""
    month = to_date(month)
    rows = df.where(F.col(partition_col) == F.lit(month)).drop(partition_col)
    rows.write.mode("overwrite").parquet(f"{path}/{partition_col}={_month_key(month)}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    months: Iterable[str | dt.date] | None = None,
    partition_col: str = SNAPSHOT,
) -> DataFrame:
    """A stored table with its declared schema, optionally only some months.

    The month filter is on the partition column, so Spark lists and reads
    only those partitions.
    """
    df = spark.read.schema(schema).parquet(path)
    if months is not None:
        df = df.where(F.col(partition_col).isin([to_date(m) for m in months]))
    return df.select(schema.fieldNames())


def version_path(root: str, name: str, run_date: str, start: str, end: str) -> str:
    """Location of one published version of a gold store."""
    return f"{root.rstrip('/')}/publish/{name}/run_date={run_date}/period={start}_{end}"


def publish_version(df: DataFrame, path: str, partition_col: str = SNAPSHOT) -> None:
    """Write a whole version; publishing the same version again replaces it."""
    df.write.mode("overwrite").partitionBy(partition_col).parquet(path)


class Progress:
    """Steps of a build that have finished, recorded next to its tables.

    Each finished step writes a marker with the runs that hold its months, so a
    restarted build takes those over and does the rest.  What an unfinished step
    has written belongs to no run that anybody reads.
    """

    def __init__(self, spark: SparkSession, root: str, run_key: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_progress/{run_key}"

    def finished(self) -> dict[str, dict[dt.date, str | None]]:
        """Finished steps, with the run that wrote each of their months."""
        try:
            rows = self.spark.read.schema("step string, month date, run string").json(f"{self.path}/*").collect()
        except AnalysisException:
            return {}
        steps: dict[str, dict[dt.date, str | None]] = {row.step: {} for row in rows}
        for row in rows:
            if row.month:
                steps[row.step][row.month] = row.run
        return steps

    def mark(self, step: str, months: dict[dt.date, str | None] | None = None) -> None:
        rows = [(step, None, None), *((step, month, run) for month, run in (months or {}).items())]
        marker = self.spark.createDataFrame(rows, "step string, month date, run string").coalesce(1)
        marker.write.mode("overwrite").json(f"{self.path}/{step.replace('/', '_')}")


def files_signature(spark: SparkSession, sources: dict[str, DataFrame]) -> str:
    """Changes whenever a file behind ``sources`` is added, removed or rewritten.

    Only names, sizes and times are read.  Tables without files behind them
    cannot be recognised again, so they give a new signature on every call.
    """
    files = sorted({unquote(file) for df in sources.values() for file in df.inputFiles()})
    if not files or not all(df.inputFiles() for df in sources.values()):
        return uuid.uuid4().hex
    listed = spark.read.format("binaryFile").load(files)
    mark = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return "|".join(map(str, listed.agg(F.count("*"), mark).first()))
