"""Reports on the feature store's columns: how well each tells bad loans from
good ones, whether it drifts, and which columns repeat each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskmart.operators.ranking import VALUE, column_values, with_ranks
from riskmart.schemas import SNAPSHOT

BINS = 10


def _is_null() -> Column:
    return F.col("number").isNull() & F.col("text").isNull()


def _bin(bins: int) -> Column:
    """Bin of a ranked value, from 1: one more than the cut points below it.  Cut
    point k is the value at rank ceiling(k * total / bins), so it lies below a value
    if at least k * total / bins values do.  Nulls are in bin 0, and so is every
    value of a column whose values have no weight."""
    cuts_below = F.expr(f"least(before * {bins} div nullif(total, 0), {bins - 1})")
    return F.when(~_is_null(), F.coalesce(cuts_below + 1, F.lit(0))).otherwise(0).cast("int")


def numeric_columns(features: DataFrame) -> list[str]:
    return [f.name for f in features.schema if isinstance(f.dataType, NumericType)]


def information_value(labelled: DataFrame, columns: list[str], folder: str, bins: int = BINS) -> DataFrame:
    """Weight of evidence of every bin of every column against the 0/1 ``label``,
    and the column's information value.

    Bins hold equal numbers of rows as far as equal values, which share a bin,
    allow it; nulls form bin 0.  Both measures are null if a label is absent.
    """
    cells = column_values(labelled.select("label", *columns), columns)
    values = cells.groupBy(*VALUE).agg(F.count("*").alias("rows"), F.sum("label").cast("bigint").alias("bads"))
    values = values.withColumn("present", F.when(_is_null(), 0).otherwise(F.col("rows")))
    binned = with_ranks(values, "present", folder).groupBy("column_name", _bin(bins).alias("bin"))
    binned = binned.agg(F.sum("rows").alias("rows"), F.sum("bads").alias("bads"))
    column = Window.partitionBy("column_name")
    bads, goods = F.sum("bads").over(column), F.sum(F.col("rows") - F.col("bads")).over(column)
    shares = binned.withColumns({
        "b": F.when((bads > 0) & (goods > 0), (F.col("bads") + 0.5) / bads),
        "g": F.when((bads > 0) & (goods > 0), (F.col("rows") - F.col("bads") + 0.5) / goods),
    }).withColumn("woe", F.ln(F.col("g") / F.col("b")))
    iv = F.sum((F.col("g") - F.col("b")) * F.col("woe")).over(column)
    return shares.select("column_name", "bin", "rows", "bads", "woe", iv.alias("iv"))


def stability_by_month(features: DataFrame, folder: str, bins: int = BINS) -> DataFrame:
    """Population stability index of every numeric column and month against the
    first month.

    Bins are cut where they divide the first month's values evenly; nulls form a
    bin of their own.  The index is null for a column without values in that month.
    """
    columns, base = numeric_columns(features), features.agg(F.min(SNAPSHOT)).first()[0]
    cells = column_values(features.select(SNAPSHOT, *columns), columns)
    counts = cells.groupBy(*VALUE, SNAPSHOT).agg(F.count("*").alias("rows"))
    in_base = F.when((F.col(SNAPSHOT) == F.lit(base)) & ~_is_null(), F.col("rows")).otherwise(0)
    values = counts.groupBy(*VALUE).agg(F.sum(in_base).alias("base"), F.collect_list(F.struct(SNAPSHOT, "rows")).alias("months"))
    binned = with_ranks(values, "base", folder).select("column_name", "total", _bin(bins).alias("bin"), F.inline("months"))
    held = [F.sum(F.when(F.col("bin") == b, F.col("rows")).otherwise(0)).alias(f"bin{b}") for b in range(bins + 1)]
    months = binned.groupBy("column_name", SNAPSHOT).agg(F.sum("rows").alias("rows"), F.max("total").alias("total"), *held)
    first = Window.partitionBy("column_name").orderBy(SNAPSHOT)
    parts = []
    for b in range(bins + 1):
        own, old = F.col(f"bin{b}"), F.first(f"bin{b}").over(first)
        share, base_share = (own + 0.5) / F.col("rows"), (old + 0.5) / F.first("rows").over(first)
        parts.append(F.when((own > 0) | (old > 0), (share - base_share) * F.ln(share / base_share)).otherwise(0.0))
    psi = F.when(F.col("total") > 0, sum(parts[1:], parts[0]))
    return months.select("column_name", SNAPSHOT, "rows", psi.alias("psi"))


SUMS, LEAST, MOST = ["n", "x", "y", "xx", "yy", "xy"], ["least_x", "least_y"], ["most_x", "most_y"]


def _pair_sums(columns: list[str], middles: dict[int, list[float]]):
    """Adds up, for every pair of columns, the rows of a task that have both."""
    a, b = np.array(list(combinations(range(len(columns)), 2))).T

    def of(rows: pd.DataFrame, middle: list[float]) -> np.ndarray:
        values = rows[columns].to_numpy(float)
        present = ~np.isnan(values)
        shifted = np.where(present, values - np.nan_to_num(np.array(middle, float)), 0.0)
        here = present.astype(float)
        n, total, squares, products = here.T @ here, shifted.T @ here, (shifted**2).T @ here, shifted.T @ shifted
        least, most = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
        for other in range(len(columns)):  # of each column, in rows that have the other one
            own = values[present[:, other]]
            if len(own):
                least[:, other], most[:, other] = np.fmin.reduce(own, initial=np.inf), np.fmax.reduce(own, initial=-np.inf)
        return np.stack([n[a, b], total[a, b], total[b, a], squares[a, b], squares[b, a], products[a, b], least[a, b], least[b, a], most[a, b], most[b, a]])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, rows in batch.groupby("year"):
                new, old = of(rows, middles[year]), found.get(year)
                found[year] = new if old is None else np.concatenate([old[:6] + new[:6], np.minimum(old[6:8], new[6:8]), np.maximum(old[8:], new[8:])])
        names = np.array(columns)
        for year, table in found.items():
            yield pd.DataFrame({"year": year, "column_a": names[a], "column_b": names[b]} | dict(zip(SUMS + LEAST + MOST, table)))

    return sums


def correlation_by_year(features: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns per calendar year, over
    the rows that have both (``rows``); NaN counts as missing.

    One pass adds up every pair's sums inside the tasks, around each column's
    middle value, so that outliers in one column don't cost the others their
    digits.  It is null with fewer than two rows or a column of one value.
    """
    columns = sorted(numeric_columns(features))
    rows = features.select(F.year(SNAPSHOT).alias("year"), *[F.col(c).cast("double").alias(c) for c in columns])
    middles = rows.groupBy("year").agg(*[F.percentile_approx(c, 0.5).alias(c) for c in columns]).collect()
    kinds = "year int, column_a string, column_b string, " + ", ".join(f"{c} double" for c in SUMS + LEAST + MOST)
    parts = rows.mapInPandas(_pair_sums(columns, {r.year: list(r)[1:] for r in middles}), kinds)
    totals = parts.groupBy("year", "column_a", "column_b").agg(
        *[F.sum(c).alias(c) for c in SUMS], *[F.min(c).alias(c) for c in LEAST], *[F.max(c).alias(c) for c in MOST]
    )
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    varies = (n >= 2) & (F.col("least_x") < F.col("most_x")) & (F.col("least_y") < F.col("most_y"))
    spread = F.sqrt(xx - x * x / n) * F.sqrt(yy - y * y / n)
    correlation = F.greatest(F.least((xy - x * y / n) / spread, F.lit(1.0)), F.lit(-1.0))
    return totals.select("year", "column_a", "column_b", n.cast("bigint").alias("rows"), F.when(varies, correlation).alias("correlation"))
