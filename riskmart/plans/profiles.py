"""Profiles of the delivered tables: counts, domains, histograms, duplicate
keys, join losses and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions.text import loan_items, na_to_null, plain_number
from riskmart.operators import profiling
from riskmart.operators.joins import customer_month_counts
from riskmart.operators.snapshots import date_reject_reason, month_spine, snapshot_filter
from riskmart.schemas import (
    ATTRIBUTES,
    CUSTOMER,
    FINANCIAL_DECIMAL_COLUMNS,
    FINANCIALS,
    RECORD_KEYS,
    SNAPSHOT,
    TEXT_TABLES,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def row_count_audit(spark: SparkSession, sources: dict[str, DataFrame], start: str, end: str) -> DataFrame:
    """Raw rows per table and month start of the run; 0 for empty months."""
    return _union(
        [
            profiling.rows_by_month(
                snapshot_filter(df, start, end).select(SNAPSHOT), spark, start, end
            ).select(F.lit(name).alias("table_name"), SNAPSHOT, "rows")
            for name, df in sources.items()
        ]
    )


def date_rejects(rows: DataFrame, start: str, end: str) -> DataFrame:
    """Every whole raw row that falls into no snapshot month, with its reason."""
    return rows.withColumn("reason", date_reject_reason(F.col(SNAPSHOT), start, end)).where("reason is not null")


def reject_counts(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows per table and reason."""
    return _union(
        [
            df.groupBy(F.lit(name).alias("table_name"), "reason").agg(F.count(F.lit(1)).alias("rows"))
            for name, df in rejects.items()
        ]
    )


def non_null_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """Present values per column of every table, NA tokens missing in text tables."""
    return _union(
        [profiling.non_null_counts(df, name, name in TEXT_TABLES) for name, df in sources.items()]
    )


def distinct_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Distinct delivered values of every column of the two text tables."""
    return _union(
        [profiling.distinct_values(sources[name], name, sources[name].columns) for name in TEXT_TABLES]
    )


def distinct_domains(fin: DataFrame, attr: DataFrame) -> DataFrame:
    """Delivered domains of occupation and payment behaviour."""
    return profiling.distinct_values(attr, ATTRIBUTES, ["Occupation"]).unionByName(
        profiling.distinct_values(fin, FINANCIALS, ["Payment_Behaviour"])
    )


def token_vocabulary(fin: DataFrame) -> DataFrame:
    """Distinct loan types named in the lists, with their occurrences."""
    items = fin.select(F.explode(loan_items(F.col("Type_of_Loan"))).alias("loan_type"))
    return items.groupBy("loan_type").agg(F.count(F.lit(1)).alias("occurrences"))


FIXED_HISTOGRAMS = (
    ("Num_Bank_Accounts", 0.0, 50.0, 50),
    ("Num_Credit_Card", 0.0, 50.0, 50),
    ("Num_of_Loan", 0.0, 20.0, 10),
)


def histogram_fixed(spark: SparkSession, fin: DataFrame, specs=FIXED_HISTOGRAMS) -> DataFrame:
    """Equal-width histograms of raw count columns over fixed ranges."""
    parts = []
    for column, lo, hi, bins in specs:
        values = fin.select(plain_number(F.col(column)).alias("x"))
        parts.append(
            profiling.histogram(values, "x", lo, hi, bins, spark).select(
                F.lit(column).alias("column_name"), "bin", "bin_lo", "bin_hi", "count"
            )
        )
    return _union(parts)


def histogram_auto(spark: SparkSession, fin: DataFrame, column: str = "Monthly_Inhand_Salary", bins: int = 10) -> DataFrame:
    """Ten equal-width bins spanning the column's least to greatest value.

    The range is one aggregate row brought to the driver; a constant column
    gets the range value +/- 0.5, and a column without values gets [0, 1].
    """
    values = fin.select(plain_number(F.col(column)).alias("x"))
    lo, hi = profiling.value_range(values, "x")
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return profiling.histogram(values, "x", lo, hi, bins, spark)


def duplicate_key_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Keys delivered on more than one row, and how many versions they hold."""
    return _union(
        [
            profiling.duplicate_keys(df, name, list(RECORD_KEYS[name]), RECORD_KEYS[name][0])
            for name, df in sources.items()
        ]
    )


def join_loss_audit(spark: SparkSession, fin: DataFrame, attr: DataFrame, click: DataFrame, start: str, end: str) -> DataFrame:
    """Customers per month in each silver source, in all three, and the rows
    the feature join yields.

    No join of the sources is run: rows per customer-month are counted on
    each side, stacked and combined per key, and a key's feature rows are the
    product of its three counts.
    """
    stacked = (
        customer_month_counts(fin, "n").withColumn("_side", F.lit(0))
        .unionByName(customer_month_counts(attr, "n").withColumn("_side", F.lit(1)))
        .unionByName(customer_month_counts(click, "n").withColumn("_side", F.lit(2)))
    )
    per_key = stacked.groupBy(CUSTOMER, SNAPSHOT).agg(
        *[F.sum(F.when(F.col("_side") == i, F.col("n"))).alias(f"n{i}") for i in range(3)]
    )
    in_all = F.col("n0").isNotNull() & F.col("n1").isNotNull() & F.col("n2").isNotNull()
    per_month = per_key.groupBy(SNAPSHOT).agg(
        F.count("n0").alias("financial_customers"),
        F.count("n1").alias("attribute_customers"),
        F.count("n2").alias("clickstream_customers"),
        F.count_if(in_all).alias("joined_customers"),
        F.sum(F.when(in_all, F.col("n0") * F.col("n1") * F.col("n2"))).alias("feature_rows"),
    )
    spine = month_spine(spark, start, end, SNAPSHOT)
    names = ["financial_customers", "attribute_customers", "clickstream_customers", "joined_customers", "feature_rows"]
    return F.broadcast(spine).join(per_month, SNAPSHOT, "left").select(
        SNAPSHOT, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def approx_distinct_customers(sources: dict[str, DataFrame]) -> DataFrame:
    """HyperLogLog estimate of distinct customers per table and date value."""
    return _union(
        [
            df.groupBy(SNAPSHOT).agg(profiling.approx_distinct(F.col(CUSTOMER)).alias("customers"))
            .select(F.lit(name).alias("table_name"), SNAPSHOT, "customers")
            for name, df in sources.items()
        ]
    )


def approx_distinct_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct present values of every column of every table."""
    return _union(
        [profiling.approx_distinct_counts(df, name, name in TEXT_TABLES) for name, df in sources.items()]
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_column_quantiles(silver_fin: DataFrame, columns=FINANCIAL_DECIMAL_COLUMNS, probabilities=QUANTILES,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the cleaned decimal columns, one pass.

    Each column's sketch is a mergeable aggregate with relative rank error
    1/``accuracy``, far inside 1% of the row count.
    """
    probs = list(probabilities)
    row = silver_fin.agg(
        *[F.percentile_approx(F.col(c), probs, accuracy).alias(c) for c in columns]
    )
    long = row.unpivot([], list(columns), "column_name", "values")
    return long.select(
        "column_name",
        F.posexplode("values").alias("_i", "value"),
    ).select(
        "column_name",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("probability"),
        F.col("value").cast("double").alias("value"),
    )


TOP_VALUE_COLUMNS = (
    (ATTRIBUTES, "Occupation"),
    (FINANCIALS, "Credit_Mix"),
    (FINANCIALS, "Payment_Behaviour"),
    (FINANCIALS, "Payment_of_Min_Amount"),
)


def approx_top_values(sources: dict[str, DataFrame], columns=TOP_VALUE_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` most frequent present values of each categorical column.

    Counts are exact (a partial aggregation per value); the top-k is a
    row_number filter that Spark applies per task before the shuffle, so
    each task ships at most ``k`` candidates per column.
    """
    parts = [
        sources[table].select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), na_to_null(F.col(column)).alias("value")
        )
        for table, column in columns
    ]
    counts = _union(parts).where(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    rank = F.row_number().over(Window.partitionBy("table_name", "column_name").orderBy(F.desc("count"), "value"))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= k).drop("_rank")
