"""Silver layer: each source typed, repaired and filtered.

Every job here is a chain of projections and filters over one month-range
scan: no shuffle, no Python per row.  Repairs run in the order the rules
depend on: NA tokens first, then parsing, then the recount of loans, then
the drop of incomplete rows, then the range filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions import text
from riskmart.operators.cleaning import (
    age_in_range,
    any_missing,
    cast_schema,
    computed_once,
    financial_in_range,
    loan_type_counts,
    nulls_for_na_tokens,
    with_loan_items,
)
from riskmart.operators.delinquency import derive_delinquency
from riskmart.schemas import (
    CLICKSTREAM_TYPES,
    FINANCIAL_DECIMAL_COLUMNS,
    FINANCIAL_INTEGER_COLUMNS,
    LOAN_TYPE_COUNT_COLUMNS,
    SILVER_CLICKSTREAM_SCHEMA,
    SILVER_LOAN_SCHEMA,
)

REASON = "_reason"
DELIVERED = "_delivered"


def _ordered(df: DataFrame, leading: list[str]) -> DataFrame:
    """``leading`` columns in order, then any pass-through columns."""
    return df.select(*leading, *[c for c in df.columns if c not in leading])


def _rejects(repaired: DataFrame) -> DataFrame:
    return repaired.where(F.col(REASON).isNotNull()).select(f"{DELIVERED}.*", F.col(REASON).alias("reason"))


def silver_loans(loans: DataFrame) -> DataFrame:
    """Typed loan snapshots with months on book and days past due.

    One row per input row; repeated and corrected deliveries stay.
    """
    return _ordered(derive_delinquency(loans), SILVER_LOAN_SCHEMA.fieldNames())


def repaired_financials(fin: DataFrame) -> DataFrame:
    """Financial rows after every repair, before any row is dropped, with the
    reason silver would drop each row (NULL for rows it keeps).  The rows are
    computed once, so filters on the reason do not parse the text again."""
    raw_columns = fin.columns
    cleaned = with_loan_items(nulls_for_na_tokens(fin))
    items = F.col("_items")
    repairs = {
        **{c: text.first_decimal(F.col(c)) for c in FINANCIAL_DECIMAL_COLUMNS},
        **{c: text.first_digit_run(F.col(c)) for c in FINANCIAL_INTEGER_COLUMNS},
        "Credit_History_Age": text.credit_history_years(F.col("Credit_History_Age")),
        "Credit_Mix": text.placeholder_to_unknown(F.col("Credit_Mix")),
        "Num_of_Loan": text.count_items(F.col("Type_of_Loan"), items),
        "Payment_Behaviour": text.validate_payment_behaviour(F.col("Payment_Behaviour")),
        **loan_type_counts(items),
    }
    repaired = cleaned.withColumns(repairs).drop("_items")
    output = raw_columns + [c for c in LOAN_TYPE_COUNT_COLUMNS if c not in raw_columns]
    repaired = repaired.select(output)
    reason = F.when(any_missing(repaired, output), F.lit("missing_value")).when(
        ~financial_in_range(), F.lit("out_of_range")
    )
    return computed_once(repaired.withColumn(REASON, reason))


def silver_financials(fin: DataFrame) -> DataFrame:
    """Parsed, repaired and filtered financial snapshots.

    Kept as in the delivered rules, questionable ones included: numbers lose
    their sign, so ``-1`` bank accounts reads 1 and passes; missing credit
    history reads 0.0 and stays; a missing loan list gives a missing loan
    count, so that row is dropped.
    """
    repaired = repaired_financials(fin)
    return repaired.where(F.col(REASON).isNull()).drop(REASON)


def financial_rejects(fin: DataFrame) -> DataFrame:
    """Rows silver financials drops, as delivered, with the reason."""
    return _rejects(repaired_financials(fin.withColumn(DELIVERED, F.struct(*fin.columns))))


def repaired_attributes(attr: DataFrame) -> DataFrame:
    """Attribute rows after repair, without the identity number, with the
    reason silver would drop each row."""
    cleaned = nulls_for_na_tokens(attr)
    repaired = cleaned.withColumns(
        {
            "Age": text.first_digit_run(F.col("Age")),
            "Occupation": text.placeholder_to_unknown(F.col("Occupation")),
            "has_SSN": text.has_ssn(F.col("SSN")),
        }
    ).drop("SSN")
    output = repaired.columns
    reason = F.when(any_missing(repaired, output), F.lit("missing_value")).when(
        ~age_in_range(), F.lit("age_out_of_range")
    )
    return computed_once(repaired.withColumn(REASON, reason))


def silver_attributes(attr: DataFrame) -> DataFrame:
    """Parsed and filtered attributes; the identity number becomes ``has_SSN``.

    The number is replaced before incomplete rows are dropped, so a bad or
    missing identity number never costs a row.
    """
    repaired = repaired_attributes(attr)
    return repaired.where(F.col(REASON).isNull()).drop(REASON)


def attribute_rejects(attr: DataFrame) -> DataFrame:
    """Rows silver attributes drops, as delivered but for the identity number,
    with the reason."""
    kept = [c for c in attr.columns if c != "SSN"]
    return _rejects(repaired_attributes(attr.withColumn(DELIVERED, F.struct(*kept))))


def silver_clickstream(click: DataFrame) -> DataFrame:
    """The twenty measures as 32-bit floats; nothing filled or dropped, and
    customer ids kept exactly, spaces included."""
    return _ordered(cast_schema(click, CLICKSTREAM_TYPES), SILVER_CLICKSTREAM_SCHEMA.fieldNames())
