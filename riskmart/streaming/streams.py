"""Incremental jobs over files landing in a folder.

Sources are file streams over a landing folder, one file glob per table.
There is no lateness cutoff: a row of any month is used whenever it arrives,
so the final stored result equals the batch job over the same rows.

Every query checkpoints its progress next to its output, so a restarted
query neither loses nor repeats rows: append jobs use the file sink, whose
commit log makes each micro-batch visible exactly once; stateful jobs keep
their state in the state store and store each micro-batch's changed keys (see
``riskmart.streaming.changes``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskmart.operators.joins import KEYS
from riskmart.operators.snapshots import snapshot_filter
from riskmart.plans import gold, silver
from riskmart.schemas import (
    CLICKSTREAM,
    CUSTOMER,
    DEFAULT_END,
    DEFAULT_START,
    FEATURE_STORE_SCHEMA,
    FINANCIALS,
    ATTRIBUTES,
    LABEL_SCHEMA,
    LOANS,
    SILVER_ATTRIBUTE_SCHEMA,
    SILVER_CLICKSTREAM_SCHEMA,
    SILVER_FINANCIAL_SCHEMA,
    SILVER_LOAN_SCHEMA,
    SNAPSHOT,
)
from riskmart.streaming.changes import Changes


#: Bytes of landed files per micro-batch.  Each batch has a fixed cost, so many small files share one.
BATCH_BYTES = 256 << 20


def landed_files(folder: str, table: str) -> str:
    """Where one table lands: files, or folders of files, named after it."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def read_landing(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table's landed files as a stream, as many per micro-batch as ``batch_bytes`` hold."""
    files = landed_files(folder, table)
    schema = spark.read.parquet(files).schema  # read from Parquet footers
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(files)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_to_table(stream: DataFrame, path: str, partition_col: str | None = SNAPSHOT) -> None:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    _run(writer, f"{path}/_checkpoint")


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def _silver_stream(spark, folder, table, clean: Callable[[DataFrame], DataFrame], start, end) -> DataFrame:
    return clean(snapshot_filter(read_landing(spark, folder, table), start, end))


def loan_stream_silver(spark: SparkSession, folder: str, out: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Typed loan rows with delinquency, appended as rows land."""
    path = f"{out}/silver_loans"
    append_to_table(_silver_stream(spark, folder, LOANS, silver.silver_loans, start, end), path)
    return _read_table(spark, path, SILVER_LOAN_SCHEMA)


def clickstream_stream_silver(spark: SparkSession, folder: str, out: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Typed clickstream rows, appended as rows land."""
    path = f"{out}/silver_clickstream"
    append_to_table(_silver_stream(spark, folder, CLICKSTREAM, silver.silver_clickstream, start, end), path)
    return _read_table(spark, path, SILVER_CLICKSTREAM_SCHEMA)


def label_store_stream(spark: SparkSession, folder: str, out: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """A label row as soon as a loan's mob-7 row lands; corrections arriving
    later give their own rows."""
    path = f"{out}/label_store"
    loans = _silver_stream(spark, folder, LOANS, silver.silver_loans, start, end)
    append_to_table(gold.label_store(loans), path)
    return _read_table(spark, path, LABEL_SCHEMA)


def month_count_changes(spark: SparkSession, out: str) -> Changes:
    """Where the running counts per snapshot date are kept; a count only grows."""
    return Changes(spark, f"{out}/loan_month_counts", f"{SNAPSHOT} date, rows bigint", [SNAPSHOT], F.max("rows"))


def loan_stream_month_counts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Running count of landed loan rows per snapshot date value (any day,
    NULL as its own group).  State is one counter per distinct date."""
    changes = month_count_changes(spark, out)
    counts = read_landing(spark, folder, LOANS).groupBy(SNAPSHOT).agg(F.count(F.lit(1)).alias("rows"))
    _run(counts.writeStream.outputMode("update").foreachBatch(changes.add), changes.checkpoint)
    return changes.read()


def first_delinquency_changes(spark: SparkSession, out: str) -> Changes:
    """Where each loan's first delinquent month is kept; it only moves back."""
    schema = f"loan_id string, first struct<mob: int, {SNAPSHOT}: date, {CUSTOMER}: string>"
    return Changes(spark, f"{out}/first_delinquency", schema, ["loan_id"], F.min("first"))


def first_delinquency_rows(first: DataFrame) -> DataFrame:
    return first.select("loan_id", f"first.{CUSTOMER}", F.col("first.mob").alias("first_mob"), f"first.{SNAPSHOT}")


def first_delinquency_stream(
    spark: SparkSession, folder: str, out: str, dpd: int = 60, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per loan, the first mob at which it reached ``dpd`` days past due.

    The state per loan is the least (mob, snapshot_date) seen at or past the
    threshold, so a late row at an earlier mob moves the answer back.
    """
    changes = first_delinquency_changes(spark, out)
    loans = _silver_stream(spark, folder, LOANS, silver.silver_loans, start, end)
    first = loans.where(F.col("dpd") >= dpd).groupBy("loan_id").agg(F.min(F.struct("mob", SNAPSHOT, CUSTOMER)).alias("first"))
    _run(first.writeStream.outputMode("update").foreachBatch(changes.add), changes.checkpoint)
    return first_delinquency_rows(changes.read())


def read_table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by the file sink, as a stream of its committed files.  One
    micro-batch takes all that are new."""
    return spark.readStream.schema(schema).parquet(path).select(schema.fieldNames())


def _keys_stream(spark: SparkSession, tables: dict[str, StructType]) -> DataFrame:
    """Customer and month of every row that the given silver tables receive."""
    streams = [read_table_stream(spark, path, schema).select(*KEYS) for path, schema in tables.items()]
    return reduce(DataFrame.unionByName, streams)


def feature_store_stream(spark: SparkSession, folder: str, out: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Feature rows built as clickstream, financial and attribute rows land.

    Two stages, as in the layered batch build.  Each source is first cleaned
    into its own silver table as its rows land.  The second stage follows only
    which customers and months those tables received.  It builds their feature
    rows anew from stored silver and appends them, so no join state is kept
    however long the stream runs.  All new files make one batch, since every
    batch looks through silver once.  Silver only grows, so of a customer and month
    appended more than once, the last batch holds all rows.
    """
    silver_tables = {}
    for table, name, clean, schema in (
        (FINANCIALS, "silver_financials", silver.silver_financials, SILVER_FINANCIAL_SCHEMA),
        (ATTRIBUTES, "silver_attributes", silver.silver_attributes, SILVER_ATTRIBUTE_SCHEMA),
        (CLICKSTREAM, "silver_clickstream", silver.silver_clickstream, SILVER_CLICKSTREAM_SCHEMA),
    ):
        append_to_table(_silver_stream(spark, folder, table, clean, start, end), f"{out}/{name}")
        silver_tables[f"{out}/{name}"] = schema
    path = f"{out}/feature_store"

    def append_features(batch: DataFrame, batch_id: int) -> None:
        keys = batch.where(f"{CUSTOMER} is not null").distinct()
        changed = [_read_table(spark, place, schema).join(keys, KEYS, "left_semi") for place, schema in silver_tables.items()]
        gold.feature_store(*changed).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    _run(_keys_stream(spark, silver_tables).writeStream.foreachBatch(append_features), f"{path}/_checkpoint")
    rows = _read_table(spark, path, StructType([*FEATURE_STORE_SCHEMA.fields, StructField("batch_id", LongType())]))
    last = rows.groupBy(*KEYS).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*KEYS, "batch_id"]).select(FEATURE_STORE_SCHEMA.fieldNames())
