"""Exact ranks of the values of many columns at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VALUE = ["column_name", "number", "text"]


def column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per cell of ``columns``, with the other columns beside it.  The value
    is in ``number`` or, for text columns, in ``text``; both are null for a null."""
    kinds = {f.name: f.dataType for f in df.schema}
    cells = []
    for name in columns:
        is_text = isinstance(kinds[name], StringType)
        number = F.lit(None).cast("double") if is_text else F.col(name).cast("double")
        text = F.col(name) if is_text else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(name).alias("column_name"), number.alias("number"), text.alias("text")))
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(*cells)))


def with_ranks(values: DataFrame, weight: str, folder: str) -> DataFrame:
    """``values`` (a row per column and distinct value) with ``before``, the weight
    of the column's smaller values, and ``total``, the weight of all its values.

    Values are dealt by range, so a column with very many of them is ranked by
    many tasks.  Each adds up its own part; only the parts' sums, a row per
    column and part, are then added up one after another.  Text sorts by
    character code.  The dealt values are stored in ``folder``.
    """
    dealt = values.repartitionByRange(*VALUE).withColumn("part", F.spark_partition_id())
    dealt.write.parquet(folder)
    dealt = values.sparkSession.read.schema(dealt.schema).parquet(folder)
    earlier = Window.unboundedPreceding, -1
    parts = dealt.groupBy("column_name", "part").agg(F.sum(weight).alias("own"))
    column = Window.partitionBy("column_name")
    parts = parts.select(
        "column_name", "part", F.sum("own").over(column).alias("total"),
        F.coalesce(F.sum("own").over(column.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("parts_before"),
    )
    inside = Window.partitionBy("column_name", "part").orderBy("number", "text").rowsBetween(*earlier)
    ranked = dealt.withColumn("before", F.coalesce(F.sum(weight).over(inside), F.lit(0))).join(parts, ["column_name", "part"])
    return ranked.withColumn("before", F.col("before") + F.col("parts_before")).drop("part", "parts_before")
