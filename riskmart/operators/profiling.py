"""Profiles, counts and histograms.

Whole-table profiles are computed in a single aggregation pass: one
aggregate expression per column, so a table is scanned once and the shuffle
carries one partial row per task.  The one-row result is then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.text import na_to_null
from riskmart.operators.snapshots import month_spine
from riskmart.schemas import SNAPSHOT


def present(df: DataFrame, name: str, na_tokens: bool) -> Column:
    """The column with missing values as NULL (NA tokens too, for text tables)."""
    c = F.col(name)
    if na_tokens and dict(df.dtypes)[name] == "string":
        return na_to_null(c)
    return c


def _unpivot_one_row(row_df: DataFrame, names: list[str], value: str, ids: list[str]) -> DataFrame:
    return row_df.unpivot(ids, names, "column_name", value)


def non_null_counts(df: DataFrame, table_name: str, na_tokens: bool) -> DataFrame:
    """Present values per column, in one pass."""
    counts = df.agg(*[F.count(present(df, c, na_tokens)).alias(c) for c in df.columns])
    return _unpivot_one_row(
        counts.withColumn("table_name", F.lit(table_name)), df.columns, "non_null", ["table_name"]
    ).select("table_name", "column_name", "non_null")


def approx_distinct(value: Column, precision: int = 14) -> Column:
    """HyperLogLog estimate of a column's distinct present values, 0.8 % off on average.

    Each sketch is one small binary value.  ``approx_count_distinct`` at this
    precision keeps over a thousand numbers a column in the plan itself, which
    takes more than 1 GB of heap for a table of twenty columns.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision)), F.lit(0)).cast("double")


def approx_distinct_counts(df: DataFrame, table_name: str, na_tokens: bool) -> DataFrame:
    """Estimated distinct present values per column, in one pass."""
    est = df.agg(*[approx_distinct(present(df, c, na_tokens)).alias(c) for c in df.columns])
    return _unpivot_one_row(
        est.withColumn("table_name", F.lit(table_name)), df.columns, "distinct_values", ["table_name"]
    ).select("table_name", "column_name", "distinct_values")


def long_values(df: DataFrame, table_name: str, columns: list[str], na_tokens: bool) -> DataFrame:
    """(table_name, column_name, value) for every cell of ``columns``, as text."""
    cells = df.select(
        F.lit(table_name).alias("table_name"),
        *[present(df, c, na_tokens).cast("string").alias(c) for c in columns],
    )
    return cells.unpivot(["table_name"], columns, "column_name", "value")


def distinct_values(df: DataFrame, table_name: str, columns: list[str], na_tokens: bool = True) -> DataFrame:
    """Distinct delivered values of each column; all missing values are one NULL.

    Deduplicated with partial aggregation, so each task ships only its own
    distinct values to the shuffle.
    """
    return long_values(df, table_name, columns, na_tokens).distinct()


def rows_by_month(
    df: DataFrame, spark: SparkSession, start, end, name: str = "rows", column: str = SNAPSHOT, groups: Column | None = None
) -> DataFrame:
    """Rows per month start of the run, 0 for months without rows.

    The month spine is bounded by the run's date range (a few dozen rows),
    so it is broadcast to the aggregated counts.  ``groups``, an array of structs,
    names values of further columns of ``df``; each of them has every month.
    """
    spine = month_spine(spark, start, end, column)
    if groups is not None:
        spine = spine.select(F.inline(groups), column)
    counts = df.groupBy(spine.columns).agg(F.count(F.lit(1)).alias(name))
    return (
        F.broadcast(spine)
        .join(counts, spine.columns, "left")
        .select(*spine.columns, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))
    )


def histogram(values: DataFrame, column: str, lo: float, hi: float, bins: int, spark: SparkSession) -> DataFrame:
    """Equal-width bin counts of ``values[column]`` over ``[lo, hi]``.

    Bin i covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds ``hi``;
    values outside are ignored; empty bins count 0.  Counting is a partial
    aggregation over at most ``bins`` keys.
    """
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    x = F.col(column)

    def edge(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(width)

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    b = F.col("_guess")
    # The division can land one bin off an edge by rounding; compare with the
    # edges themselves so every value falls in the bin its edges describe.
    exact = (
        F.when(x < edge(b), b - 1)
        .when((x >= edge(b + 1)) & (b < bins - 1), b + 1)
        .otherwise(b)
    )
    counts = (
        values.where(x.between(lo, hi))
        .select(x, guess.alias("_guess"))
        .select(exact.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("bin_hi"),
    )
    return (
        F.broadcast(edges)
        .join(counts, "bin", "left")
        .select("bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def value_range(values: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Least and greatest value of a column: one aggregate row to the driver."""
    row = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def flag_rate_by_group(df: DataFrame, keys: list[str], flag: Column) -> DataFrame:
    """Rows and mean of a 0/1 flag per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(flag).cast("double").alias("bad_rate")
    )


def duplicate_keys(df: DataFrame, table_name: str, key_cols: list[str], id_col: str) -> DataFrame:
    """Keys on more than one row, with how many distinct versions they hold.

    Only the keys and 128 bits of hash of each row are shuffled, not the rows.
    Two aggregations: first by key and hash (map-side combine collapses exact
    repeats before the shuffle), then by key over the versions.  A key with
    very many rows is pre-aggregated per task, never gathered in one place.
    """
    # The hash skips nulls, so which columns are null is hashed as well.
    content = [F.concat(*(F.col(c).isNull().cast("string") for c in df.columns)), *df.columns]
    rows = df.select(*key_cols, F.xxhash64(*content).alias("_x"), F.xxhash64(F.lit("row"), *content).alias("_y"))
    versions = rows.groupBy(*key_cols, "_x", "_y").agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*key_cols).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_key.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col(id_col).alias("key_id"),
        SNAPSHOT,
        "rows",
        "versions",
    )
