"""Delinquency and vintage reports over silver loans and the label store.

Aggregations keyed by customer or month meet hot keys (one customer holds a
large share of loan rows; a month holds a twenty-fourth of the book).  They
are written as two-level aggregations: first by a fine key such as the
loan, then by the coarse key.  The second level has a map-side partial
aggregate, so a hot key is combined in every task before the shuffle and
never gathered row by row in one place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions.dates import months_between_starts
from riskmart.operators.delinquency import cohort_filter, dpd_flag, maturity_split
from riskmart.operators.profiling import flag_rate_by_group
from riskmart.schemas import COHORT_CUTOFF, LABEL_DPD, LOAN_TERM


#: Days-past-due buckets from best to worst.
DPD_BUCKETS = ("current", "1-29", "30-59", "60-89", "90+")


def _curve_rows(silver_loans: DataFrame, cutoff: str | dt.date, term: int) -> DataFrame:
    """Loans of the completed cohorts, at each mob before maturity."""
    return maturity_split(cohort_filter(silver_loans, cutoff), term)[1]


def bad_rate_curve(
    silver_loans: DataFrame, dpd: int = LABEL_DPD, cutoff: str = COHORT_CUTOFF, term: int = LOAN_TERM
) -> DataFrame:
    """Share of rows at or past ``dpd`` days due at each mob, ordered by mob.

    The denominator is every row present at the mob, NULL dpd included.
    """
    rows = _curve_rows(silver_loans, cutoff, term)
    return flag_rate_by_group(rows, ["mob"], dpd_flag(dpd)).select("mob", "rows", "bad_rate").orderBy("mob")


def bad_rate_curve_thresholds(
    silver_loans: DataFrame,
    thresholds: Iterable[int] = (30, 60, 90),
    cutoff: str = COHORT_CUTOFF,
    term: int = LOAN_TERM,
) -> DataFrame:
    """The bad-rate curve for several thresholds, from one scan and one
    aggregation: each threshold's flag is its own aggregate column, and the
    result is unpivoted to one row per threshold and mob."""
    thresholds = list(thresholds)
    rows = _curve_rows(silver_loans, cutoff, term)
    wide = rows.groupBy("mob").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(dpd_flag(t)).cast("double").alias(f"t{t}") for t in thresholds],
    )
    stacked = wide.select(
        "mob",
        "rows",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("bad_rate")) for t in thresholds])
        ).alias("_t"),
    )
    return stacked.select(F.col("_t.threshold").alias("threshold"), "mob", "rows", F.col("_t.bad_rate").alias("bad_rate"))


def vintage_bad_rate(silver_loans: DataFrame, dpd: int = LABEL_DPD) -> DataFrame:
    """Bad rate per loan start month and mob: the curves of each vintage."""
    rows = silver_loans.where(F.col("loan_start_date").isNotNull())
    return flag_rate_by_group(rows, ["loan_start_date", "mob"], dpd_flag(dpd)).select(
        "loan_start_date", "mob", "rows", "bad_rate"
    )


def label_rate_by_month(labels: DataFrame) -> DataFrame:
    """Labelled loans and share of bad labels per observation month."""
    return labels.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").cast("bigint").alias("positives"),
    ).select("snapshot_date", "rows", "positives", (F.col("positives") / F.col("rows")).alias("bad_rate"))


def delinquency_transitions(silver_loans: DataFrame) -> DataFrame:
    """How loans move between numbers of missed instalments from one mob to
    the next.

    Each loan's distinct (mob, missed) states are joined to the states one
    mob later on (loan_id, mob) together, so a loan only pairs adjacent
    months; no all-pairs product within a loan is formed.
    """
    states = silver_loans.select("loan_id", "mob", "installments_missed").distinct()
    current = states.select("loan_id", "mob", F.col("installments_missed").alias("from_missed"))
    following = states.select(
        "loan_id", (F.col("mob") - 1).alias("mob"), F.col("installments_missed").alias("to_missed")
    )
    pairs = current.join(following, ["loan_id", "mob"], "inner")
    return pairs.groupBy("from_missed", "to_missed").agg(F.count(F.lit(1)).alias("transitions"))


def dpd_bucket(dpd: str = "dpd") -> Column:
    """Days-past-due bucket of a loan row: current, 1-29, 30-59, 60-89, 90+,
    or unknown when days past due is undefined."""
    d = F.col(dpd)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d >= 90, F.lit("90+"))
        .when(d >= 60, F.lit("60-89"))
        .when(d >= 30, F.lit("30-59"))
        .when(d >= 1, F.lit("1-29"))
        .otherwise(F.lit("current"))
    )


def roll_rate_by_month(silver_loans: DataFrame) -> DataFrame:
    """Per snapshot month, how loans move between days-past-due buckets by
    the next month's snapshot: the roll-forward, cure and stay rates.

    A loan has one state a month, its worst where corrected rows differ, and
    is joined to its state one month later on (loan_id, month) together.
    ``movement`` says whether loans roll forward to a worse bucket, cure to a
    better one or stay.  ``share`` is the part of the month's loans in
    ``from_bucket`` that land in ``to_bucket``; its denominator is a window
    over the aggregated counts, a handful of rows per month.
    """
    worst = silver_loans.groupBy("loan_id", "snapshot_date").agg(F.max("dpd").alias("dpd"))
    states = worst.select("loan_id", "snapshot_date", dpd_bucket().alias("bucket"))
    current = states.select("loan_id", "snapshot_date", F.col("bucket").alias("from_bucket"))
    following = states.select(
        "loan_id", F.add_months("snapshot_date", -1).alias("snapshot_date"), F.col("bucket").alias("to_bucket")
    )
    pairs = current.join(following, ["loan_id", "snapshot_date"], "inner")
    counts = pairs.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    out_of = F.sum("loans").over(Window.partitionBy("snapshot_date", "from_bucket"))
    before, after = (F.array_position(F.lit(list(DPD_BUCKETS)), F.col(c)) for c in ("from_bucket", "to_bucket"))
    movement = (
        F.when((before == 0) | (after == 0), F.lit("unknown"))
        .when(after > before, F.lit("forward"))
        .when(after < before, F.lit("cure"))
        .otherwise(F.lit("stay"))
    )
    return counts.select(
        "snapshot_date", "from_bucket", "to_bucket", movement.alias("movement"), "loans",
        (F.col("loans") / out_of).alias("share"),
    )


def final_outcomes(
    silver_loans: DataFrame, dpd: int = LABEL_DPD, cutoff: str = COHORT_CUTOFF, term: int = LOAN_TERM
) -> DataFrame:
    """Whether each matured loan was ``dpd`` days past due at its last instalment."""
    final, _ = maturity_split(cohort_filter(silver_loans, cutoff), term)
    return final.groupBy("loan_id").agg(F.max(dpd_flag(dpd)).alias("final_bad"))


def label_outcome_backtest(
    silver_loans: DataFrame,
    outcomes: DataFrame,
    dpd: int = LABEL_DPD,
    cutoff: str = COHORT_CUTOFF,
    term: int = LOAN_TERM,
) -> DataFrame:
    """How well being late at each mob foretells the final outcome: precision
    and recall over the loans in ``outcomes``, to choose a label definition."""
    seen = _curve_rows(silver_loans, cutoff, term).groupBy("loan_id", "mob").agg(F.max(dpd_flag(dpd)).alias("late"))
    per_mob = seen.join(outcomes, "loan_id").groupBy("mob").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("final_bad").alias("final_bads"),
        F.sum("late").alias("flagged"),
        F.sum(F.col("late") * F.col("final_bad")).alias("flagged_bads"),
    )
    return per_mob.select(
        "*",
        F.try_divide("flagged_bads", "flagged").alias("precision"),
        F.try_divide("flagged_bads", "final_bads").alias("recall"),
    )


def customer_repayment_history(silver_loans: DataFrame) -> DataFrame:
    """Per customer and month, how all loans had been repaid in earlier months.

    Loans count from the month they are first seen, so a customer's history is
    a running total over one row a month, however many loans there are.
    """
    new_loans = (
        silver_loans.groupBy("Customer_ID", "loan_id").agg(F.min("snapshot_date").alias("snapshot_date"))
        .groupBy("Customer_ID", "snapshot_date").agg(F.count(F.lit(1)).alias("new_loans"))
    )
    months = silver_loans.groupBy("Customer_ID", "snapshot_date").agg(F.max("dpd").alias("dpd"))
    earlier = Window.partitionBy("Customer_ID").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(aggregate: Column, kind: str) -> Column:
        return F.coalesce(aggregate.over(earlier), F.lit(0)).cast(kind)

    return months.join(new_loans, ["Customer_ID", "snapshot_date"], "left").select(
        "Customer_ID",
        "snapshot_date",
        so_far(F.sum("new_loans"), "bigint").alias("earlier_loans"),
        so_far(F.count(F.lit(1)), "bigint").alias("earlier_months"),
        so_far(F.count_if(F.col("dpd") > 0), "bigint").alias("overdue_months"),
        so_far(F.max("dpd"), "int").alias("worst_dpd"),
    )


def late_label_effect(published: DataFrame, late: DataFrame) -> DataFrame:
    """How labels that arrived after their month was published change its bad rate."""
    rows = published.select("snapshot_date", "label", F.lit(False).alias("late")).unionByName(
        late.select("snapshot_date", "label", F.lit(True).alias("late"))
    )
    on_time = F.when(~F.col("late"), F.col("label"))
    rates = rows.groupBy("snapshot_date").agg(
        F.count(on_time).alias("published_rows"),
        F.avg(on_time).alias("published_rate"),
        F.count_if("late").alias("late_rows"),
        F.count_if(F.col("late") & (F.col("label") == 1)).alias("late_bads"),
        F.avg("label").alias("final_rate"),
    )
    return rates.withColumn("rate_change", F.col("final_rate") - F.col("published_rate"))


def delinquency_summary_by_month(silver_loans: DataFrame) -> DataFrame:
    """Loans, overdue loans, loans 60+ days past due and arrears per month."""
    per_loan = silver_loans.groupBy("snapshot_date", "loan_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("dpd") > 0).cast("int")).alias("_overdue"),
        F.max((F.col("dpd") >= LABEL_DPD).cast("int")).alias("_severe"),
        F.sum(F.col("overdue_amt").cast("double")).alias("_arrears"),
    )
    return per_loan.groupBy("snapshot_date").agg(
        F.sum("_rows").cast("bigint").alias("loan_rows"),
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("_overdue"), F.lit(0)).cast("bigint").alias("overdue_loans"),
        F.coalesce(F.sum("_severe"), F.lit(0)).cast("bigint").alias("severe_loans"),
        F.sum("_arrears").cast("double").alias("overdue_total"),
    )


def customer_exposure(silver_loans: DataFrame) -> DataFrame:
    """Per customer: loans, rows, amount lent, worst dpd and latest month."""
    per_loan = silver_loans.groupBy("Customer_ID", "loan_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("loan_amt").cast("double")).alias("_amount"),
        F.max("dpd").alias("_dpd"),
        F.max("snapshot_date").alias("_last"),
    )
    return per_loan.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("_rows").cast("bigint").alias("loan_rows"),
        F.sum("_amount").cast("double").alias("exposure"),
        F.max("_dpd").cast("int").alias("max_dpd"),
        F.max("_last").alias("last_snapshot"),
    )


def mob_consistency_check(loans: DataFrame) -> DataFrame:
    """Rows whose instalment number differs from the months since the start."""
    expected = months_between_starts(F.col("snapshot_date"), F.col("loan_start_date")).cast("int")
    checked = loans.select(
        "loan_id", "snapshot_date", F.col("installment_num").cast("int").alias("installment_num"),
        expected.alias("expected_installment"),
    )
    return checked.where(
        F.col("expected_installment").isNotNull()
        & F.col("installment_num").isNotNull()
        & (F.col("installment_num") != F.col("expected_installment"))
    )


def loan_ledger_check(loans: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Loans and months whose balance or arrears don't follow from the month before.

    A row fits if it follows from any row of its loan one month earlier.  Those
    rows are gathered per loan and month before the join, so repeated deliveries
    don't multiply.  A comparison that needs a missing value doesn't count, and a
    month without one before it is never reported.
    """
    c = F.col
    states = loans.groupBy("loan_id", F.add_months("snapshot_date", 1).alias("snapshot_date")).agg(
        F.collect_set(F.struct("balance", "overdue_amt")).alias("earlier")
    )

    def breaks(off) -> Column:
        """Whether at least one difference is known and none is within the tolerance."""
        known = F.exists("earlier", lambda e: off(e).isNotNull())
        return known & ~F.exists("earlier", lambda e: F.coalesce(F.abs(off(e)) <= tolerance, F.lit(False)))

    def balance_off(earlier: Column) -> Column:
        return c("balance") - (earlier["balance"] - c("paid_amt"))

    def arrears_off(earlier: Column) -> Column:
        due = earlier["overdue_amt"] + c("due_amt") - c("paid_amt")
        return c("overdue_amt") - F.when(due < 0, 0.0).otherwise(due)

    rows = loans.join(states, ["loan_id", "snapshot_date"]).groupBy("loan_id", "snapshot_date").agg(
        F.count("*").alias("rows"), F.count_if(breaks(balance_off)).alias("balance_breaks"), F.count_if(breaks(arrears_off)).alias("arrears_breaks")
    )
    return rows.where("balance_breaks > 0 or arrears_breaks > 0")


def training_loss_audit(labels: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Why labelled loans have no features to learn from, and how often they turn bad.

    ``labels`` has ``Customer_ID``, ``loan_start_date`` and ``label``.  ``sources``
    names an outcome for each table of customer rows: 'kept' for the feature store,
    and for the others what it means if they hold no row up to the loan's start.
    The first that applies counts.  Only each customer's earliest month in a table
    matters, so repeated rows change nothing.
    """
    known, outcome = labels, F.when(F.col("loan_start_date").isNull(), "start_unknown")
    for name, rows in sources.items():
        known = known.join(rows.groupBy("Customer_ID").agg(F.min("snapshot_date").alias(name)), "Customer_ID", "left")
        present = F.coalesce(F.col(name) <= F.col("loan_start_date"), F.lit(False))
        outcome = outcome.when(present if name == "kept" else ~present, name)
    counts = known.groupBy(outcome.otherwise("no_common_month").alias("outcome")).agg(
        F.count("*").alias("rows"), F.sum("label").cast("bigint").alias("bads")
    )
    return counts.withColumn("bad_rate", F.col("bads") / F.col("rows"))
