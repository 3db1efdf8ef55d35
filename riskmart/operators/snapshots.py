"""Monthly snapshot selection and the run calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.dates import date_lit, is_month_start_in, month_starts
from riskmart.schemas import SNAPSHOT


def month_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "month_start") -> DataFrame:
    """One row per first-of-month date from the first of ``start``'s month to
    ``end`` inclusive; no rows when ``end`` is before that month."""
    first = F.trunc(date_lit(start), "MM")
    last = date_lit(end)
    months = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(months).alias(name))


def snapshot_filter(df: DataFrame, start: str | dt.date, end: str | dt.date, column: str = SNAPSHOT) -> DataFrame:
    """Rows dated exactly on one of the run's month starts, unchanged.

    Equality, not truncation: a row dated the 15th, outside the range or
    with a NULL date belongs to no snapshot.
    """
    return df.where(is_month_start_in(F.col(column), start, end))


def date_reject_reason(c: Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Why a row falls into no snapshot month, or NULL when it falls into one."""
    months = month_starts(start, end)
    first = F.lit(months[0]) if months else date_lit(start)
    last = F.lit(months[-1]) if months else date_lit(start) - F.expr("INTERVAL 1 DAY")
    return (
        F.when(c.isNull(), F.lit("null_date"))
        .when(F.dayofmonth(c) != 1, F.lit("not_month_start"))
        .when((c < first) | (c > last), F.lit("outside_range"))
    )


def latest_date(columns: list[str]) -> Column:
    """Latest of several date columns, skipping NULLs."""
    return F.greatest(*[F.col(c) for c in columns])
