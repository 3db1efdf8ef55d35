"""Delinquency measures of the loan table and the labels built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.cleaning import cast_schema, fill_numeric_nulls
from riskmart.schemas import LABEL_SCHEMA, LOAN_TYPES


def months_on_book(df: DataFrame) -> DataFrame:
    """``mob`` is the instalment number, not a date difference."""
    return df.withColumn("mob", F.col("installment_num").cast("int"))


def installments_missed(df: DataFrame) -> DataFrame:
    """Arrears over the amount due, rounded up; NULL when undefined.

    Both amounts are 32-bit floats widened to double before dividing, so
    0.3 / 0.1 rounds up to 4.  A zero or missing due amount gives NULL,
    which the zero fill that follows turns into 0.
    """
    ratio = F.try_divide(F.col("overdue_amt").cast("double"), F.col("due_amt").cast("double"))
    return df.withColumn("installments_missed", F.ceil(ratio).try_cast("int"))


def first_missed_date(df: DataFrame) -> DataFrame:
    """Snapshot date minus the missed months, when at least one is missed."""
    n = F.col("installments_missed")
    return df.withColumn(
        "first_missed_date", F.when(n > 0, F.add_months(F.col("snapshot_date"), -n))
    )


def days_past_due(df: DataFrame) -> DataFrame:
    """Calendar days since the first missed date while money is overdue, else 0.

    With money overdue but nothing due there is no first missed date, and
    dpd is NULL.
    """
    return df.withColumn(
        "dpd",
        F.when(
            F.col("overdue_amt") > 0, F.datediff(F.col("snapshot_date"), F.col("first_missed_date"))
        ).otherwise(F.lit(0)).cast("int"),
    )


def derive_delinquency(loans: DataFrame) -> DataFrame:
    """Typed loan rows with mob, installments_missed, first_missed_date, dpd.

    The order matters: the zero fill runs after the division and before the
    date arithmetic, and covers every numeric column, so a NULL instalment
    number becomes mob 0.  Other columns pass through.
    """
    typed = cast_schema(loans, LOAN_TYPES)
    filled = fill_numeric_nulls(installments_missed(months_on_book(typed)))
    return days_past_due(first_missed_date(filled))


def dpd_flag(threshold: int, dpd: str = "dpd") -> Column:
    """1 when dpd reaches ``threshold``; 0 otherwise, NULL dpd included."""
    return F.when(F.col(dpd) >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition(dpd: int, mob: int) -> str:
    return f"{dpd}dpd_{mob}mob"


def label_rows(silver_loans: DataFrame, dpd: int, mob: int) -> DataFrame:
    """The loan state at exactly one mob, as a label row per silver row.

    A loan that has not reached ``mob`` has no row; ``snapshot_date`` is the
    observation month.
    """
    return silver_loans.where(F.col("mob") == mob).select(
        "loan_id",
        "Customer_ID",
        dpd_flag(dpd).alias("label"),
        F.lit(label_definition(dpd, mob)).alias("label_def"),
        "snapshot_date",
    ).select(LABEL_SCHEMA.fieldNames())


def cohort_filter(df: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Loans started strictly before ``cutoff``."""
    return df.where(F.col("loan_start_date") < F.lit(dt.date.fromisoformat(str(cutoff))))


def maturity_split(df: DataFrame, term: int) -> tuple[DataFrame, DataFrame]:
    """Final outcomes (instalment = term) and history (instalment < term)."""
    return df.where(F.col("installment_num") == term), df.where(F.col("installment_num") < term)
