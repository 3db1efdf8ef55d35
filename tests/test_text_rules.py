"""Parsing rules of the dirty text columns, on small made-up values that
include the awkward cases: signs, exponents, thousands separators,
underscores, full-width digits, NA tokens and missing values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskmart.functions import text
from riskmart.operators import cleaning
from riskmart.sources.raw import read_source


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def test_first_decimal(spark):
    values = ["-3.5", ".5", "1e-05", "1,234.50", "52312.68_", "__10000__", "_", None, "４２.5", "abc"]
    assert apply(spark, text.first_decimal, values) == [3.5, 5.0, 1.0, 1234.5, 52312.68, 10000.0, None, None, 42.5, None]


def test_first_digit_run_removes_commas(spark):
    values = ["-1", "4_", "1,234.50", ".5", "３", "99999999999999999999999", None, "x"]
    assert apply(spark, text.first_digit_run, values) == [1, 4, 1234, 5, 3, None, None, None]


def test_first_digit_run_keeping_commas(spark):
    def rule(c):
        return text.first_digit_run(c, remove_commas=False, dtype="int")

    values = ["1,234.50", "-3", "52312.68_", "NA", "3000000000"]
    assert apply(spark, rule, values) == [1, 3, 52312, None, None]


def test_signed_float(spark):
    values = ["-3.5", "-3", ".5", "1,234.50", "1e-05", "__10000__", None, "_"]
    assert apply(spark, text.signed_float, values) == [-3.5, 3.0, 0.5, 1.0, 1.0, 10000.0, None, None]


def test_credit_history_years(spark):
    values = [
        "1 Year and 1 Month", "3 Months, 2 Years", "9 Years; 1 Year and 6 Months", "5 years",
        "22 Years and 1 Months", "10 Years", "7 Months", None, "NA", "２ Years and 6 Months",
    ]
    assert apply(spark, text.credit_history_years, values) == [1.08, 2.25, 1.5, 0.0, 22.08, 10.0, 0.58, 0.0, 0.0, 2.5]


def test_loan_items_and_counts(spark):
    values = [
        "Auto Loan, Auto Loan, and Payday Loan",
        "Auto Loan AND Student Loan",
        ", and",
        "Land Loan",
        "Home Loan,,\tPayday Loan\t",
        None,
        "NA",
    ]
    items = apply(spark, text.loan_items, values)
    assert items == [
        ["Auto Loan", "Auto Loan", "Payday Loan"],
        ["Auto Loan", "Student Loan"],
        [],
        ["Land Loan"],
        ["Home Loan", "Payday Loan"],
        [],
        [],
    ]
    counts = apply(spark, lambda c: text.count_items(c, text.loan_items(c)), values)
    assert counts == [3, 2, 0, 1, 2, None, None]


def test_placeholder_and_payment_behaviour(spark):
    assert apply(spark, text.placeholder_to_unknown, ["_", "___", "Good", "_Good_", None]) == [
        "Unknown", "Unknown", "Good", "_Good_", None,
    ]
    assert apply(spark, text.validate_payment_behaviour, ["Small_PAYMENTS", "!@9#%8", None, "NA"]) == [
        "Small_PAYMENTS", "Unknown", "Unknown", "Unknown",
    ]


def test_identity_number_flag(spark):
    # Made-up identity numbers for the test.
    values = ["821-00-0265", "#F%$D@*&8", "821-00-02650", None]
    assert apply(spark, text.has_ssn, values) == [1, 0, 0, 0]


@pytest.fixture(scope="module")
def tiny_financials(spark, data_root):
    """Rows in the delivered financials layout, with made-up dirty values."""
    schema = read_source(spark, str(data_root / "sf0.001"), "features_financials").schema
    names = schema.fieldNames()
    base = {n: None for n in names}
    rows = []
    for cid, income, loans, mix in [
        ("CUS_0x1", "34847.84_", "Auto Loan, Payday Loan, and Personal Loan", "_"),
        ("CUS_0x2", "NA", "Auto Loan AND auto loan, Auto Loan", "Good"),
        ("CUS_0x2", "NA", "Auto Loan AND auto loan, Auto Loan", "Good"),
        ("CUS_0x3", None, None, None),
    ]:
        row = dict(base, Customer_ID=cid, Annual_Income=income, Type_of_Loan=loans, Credit_Mix=mix,
                   snapshot_date=dt.date(2023, 1, 1))
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, schema)


def test_cleaning_jobs_keep_every_row(tiny_financials):
    assert cleaning.clean_decimal_columns(tiny_financials).count() == 4
    assert [r.Annual_Income for r in cleaning.clean_decimal_columns(tiny_financials).collect()] == [
        34847.84, None, None, None,
    ]
    assert [r.Num_of_Loan for r in cleaning.recount_loans(tiny_financials).collect()] == [3, 3, 3, None]


def test_loan_type_frequencies_counts_per_row(tiny_financials):
    got = sorted(
        (r.Customer_ID, r.loan_type, r.occurrences) for r in cleaning.loan_type_frequencies(tiny_financials).collect()
    )
    assert got == [
        ("CUS_0x1", "Auto Loan", 1), ("CUS_0x1", "Payday Loan", 1), ("CUS_0x1", "Personal Loan", 1),
        ("CUS_0x2", "Auto Loan", 2), ("CUS_0x2", "Auto Loan", 2), ("CUS_0x2", "auto loan", 1),
        ("CUS_0x2", "auto loan", 1),
    ]


def test_split_loan_list_positions(tiny_financials):
    got = [(r.Customer_ID, r.position, r.loan_type) for r in cleaning.split_loan_list(tiny_financials).collect()]
    assert ("CUS_0x1", 3, "Personal Loan") in got
    assert len(got) == 9
    assert not [g for g in got if g[0] == "CUS_0x3"]
