"""Forecast of late loans from how loans moved between states before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import date_lit, months_between_starts
from riskmart.schemas import LABEL_DPD, LOAN_TERM


def monthly_states(silver_loans: DataFrame) -> DataFrame:
    """One row per loan and month with the most missed instalments, however
    often the month was delivered."""
    return silver_loans.groupBy("loan_id", "snapshot_date").agg(
        F.max("installments_missed").alias("state"), F.max("mob").alias("mob")
    )


def move_shares(states: DataFrame) -> DataFrame:
    """For each number of missed instalments, the share of loans that had
    ``to_state`` one calendar month later.  A missing month breaks a pair."""
    by_month = Window.partitionBy("loan_id").orderBy("snapshot_date")
    pairs = states.select(
        "state",
        F.lead("state").over(by_month).alias("to_state"),
        (F.lead("snapshot_date").over(by_month) == F.add_months("snapshot_date", 1)).alias("follows"),
    )
    moves = pairs.where("follows").groupBy("state", "to_state").agg(F.count(F.lit(1)).alias("loans"))
    # One row per pair of states by now, so the window is small.
    return moves.select("state", "to_state", (F.col("loans") / F.sum("loans").over(Window.partitionBy("state"))).alias("share"))


def forecast_backtest(
    spark: SparkSession,
    silver_loans: DataFrame,
    as_of: str | dt.date,
    store: Callable[[DataFrame, str], DataFrame],
    dpd: int = LABEL_DPD,
    term: int = LOAN_TERM,
) -> DataFrame:
    """Expected and actual loans ``dpd`` days past due in each month after ``as_of``.

    The forecast knows no row after ``as_of``.  It starts from the loans seen in
    that month, counted by months on book and missed instalments, and moves the
    counts on month by month by the shares of ``move_shares``; a state never left
    before stays.  Loans drop out at the end of their term.  ``store`` writes a
    table under a name and reads it back: each month's counts build on the last.
    """
    now, c = date_lit(as_of), F.col
    states = store(monthly_states(silver_loans.where(c("snapshot_date") <= now)), "states")
    shares = store(move_shares(states), "shares")
    open_loans = states.where((c("snapshot_date") == now) & (c("mob") < term))

    counts = store(open_loans.groupBy("mob", "state").agg(F.count(F.lit(1)).cast("double").alias("loans")), "month_0")
    forecast = []
    for ahead in range(1, term + 1):
        running = counts.where(c("mob") + ahead <= term).join(shares, "state", "left")
        moved = running.groupBy("mob", F.coalesce("to_state", "state").alias("state")).agg(
            F.sum(c("loans") * F.coalesce("share", F.lit(1.0))).alias("loans")
        )
        counts = store(moved, f"month_{ahead}")
        forecast.append(counts.withColumn("snapshot_date", F.add_months(now, ahead)))
    late = (c("state") > 0) & (F.datediff("snapshot_date", F.add_months("snapshot_date", -c("state"))) >= dpd)
    expected = reduce(DataFrame.unionByName, forecast).groupBy("snapshot_date").agg(
        F.sum(F.when(late, c("loans")).otherwise(0.0)).alias("expected_bads")
    )

    months_left = F.sequence(F.lit(1), F.least(F.lit(term) - c("mob"), F.lit(term)))
    running = open_loans.groupBy("mob").agg(F.count(F.lit(1)).alias("loans")).select("loans", F.explode(months_left).alias("ahead"))
    running = running.groupBy(F.add_months(now, c("ahead")).alias("snapshot_date")).agg(F.sum("loans").alias("loans"))

    later = silver_loans.where(c("snapshot_date") > now).groupBy("loan_id", "snapshot_date").agg(F.max("dpd").alias("dpd"))
    seen = later.join(open_loans.select("loan_id", "mob"), "loan_id")
    seen = seen.where(c("mob") + months_between_starts(c("snapshot_date"), now) <= term)
    actual = seen.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("observed_loans"), F.count_if(c("dpd") >= dpd).alias("actual_bads"))

    months = spark.range(1, term + 1).select(F.add_months(now, c("id").cast("int")).alias("snapshot_date"))
    for part in (running, expected, actual):
        months = months.join(part, "snapshot_date", "left")
    return months.select("snapshot_date", "loans", "expected_bads", "observed_loans", "actual_bads").fillna(0)
