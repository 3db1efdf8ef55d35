"""Whole jobs over a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from riskmart import runs
from riskmart.schemas import ATTRIBUTES, CLICK_FEATURES, CLICKSTREAM, FINANCIAL_COLUMNS, FINANCIALS, LOANS
from riskmart.sources.store import publish_version, read_table

MARCH, APRIL = dt.date(2023, 3, 1), dt.date(2023, 4, 1)
GOOD = {
    "Annual_Income": "34,847.84_", "Monthly_Inhand_Salary": "1824.8", "Num_Bank_Accounts": "-3", "Num_Credit_Card": "4",
    "Interest_Rate": "3", "Num_of_Loan": "99", "Type_of_Loan": "Auto Loan, Auto Loan, and Payday Loan", "Delay_from_due_date": "5",
    "Num_of_Delayed_Payment": "7_", "Changed_Credit_Limit": "11.27", "Num_Credit_Inquiries": "4", "Credit_Mix": "_",
    "Outstanding_Debt": "809.98", "Credit_Utilization_Ratio": "26.8", "Credit_History_Age": "22 Years and 1 Months",
    "Payment_of_Min_Amount": "No", "Total_EMI_per_month": "49.5", "Amount_invested_monthly": "80.4", "Payment_Behaviour": "!@9#%8",
    "Monthly_Balance": "312.49",
}
CHANGES = {
    "good": {}, "accounts 0": {"Num_Bank_Accounts": "0"}, "accounts 1": {"Num_Bank_Accounts": "1"}, "accounts 20": {"Num_Bank_Accounts": "20"},
    "accounts 21": {"Num_Bank_Accounts": "21"}, "cards 0": {"Num_Credit_Card": "0"}, "cards 20": {"Num_Credit_Card": "20"},
    "cards 21": {"Num_Credit_Card": "21"}, "loans 20": {"Type_of_Loan": "Payday Loan," * 20}, "loans 21": {"Type_of_Loan": "Payday Loan," * 21},
    "income 0": {"Annual_Income": "0"}, "no salary": {"Monthly_Inhand_Salary": None}, "no inquiries": {"Num_Credit_Inquiries": "NA"},
    "no list": {"Type_of_Loan": "nan"}, "no history": {"Credit_History_Age": None},
}
KEPT = {"good", "accounts 1", "accounts 20", "cards 0", "cards 20", "loans 20", "income 0", "no history"}
PEOPLE = [
    ("good", "Ada", "41_", "123-45-6789", "Lawyer"), ("accounts 1", "Bo", "1", "bad", "_______"), ("age 100", "Cy", "100", None, "Lawyer"),
    ("age 0", "Di", "0", "123-45-6789", "Lawyer"), ("age 101", "Ed", "101", "123-45-6789", "Lawyer"), ("no name", None, "30", "123-45-6789", "Lawyer"),
    ("no job", "Flo", "30", "123-45-6789", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    fin = [tuple({**GOOD, **change, "Customer_ID": who, "snapshot_date": MARCH}[c] for c in FINANCIAL_COLUMNS) for who, change in CHANGES.items()]
    kinds = ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'string'}" for c in FINANCIAL_COLUMNS)
    click = [(who, MARCH, 7, None, *range(18)) for who in ("good", "good", "accounts 1 ")]
    loans = [("L1", "good", MARCH, 10, n, 1000.0, 100.0, 0.0, 100.0 * n, 1000.0, month) for n, month in ((0, MARCH), (1, APRIL), (1, dt.date(2023, 4, 15)))]
    tables = {
        LOANS: (loans, "loan_id string, Customer_ID string, loan_start_date date, tenure int, installment_num int, loan_amt double, due_amt double, paid_amt double, overdue_amt double, balance double, snapshot_date date"),
        FINANCIALS: (fin, kinds),
        ATTRIBUTES: ([(*p, MARCH) for p in PEOPLE], "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date date"),
        CLICKSTREAM: (click, "Customer_ID string, snapshot_date date, " + ", ".join(f"{c} bigint" for c in CLICK_FEATURES)),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_silver_financials(spark, folder):
    rows = {r.Customer_ID: r for r in runs.silver_financials(spark, folder).collect()}
    assert set(rows) == KEPT
    good = rows["good"]
    assert (good.Annual_Income, good.Num_Bank_Accounts, good.Num_of_Delayed_Payment, good.Num_of_Loan) == (34847.84, 3, 7, 3)
    assert (good.auto_loan, good.payday_loan, good.student_loan) == (2, 1, 0)
    assert (good.Credit_Mix, good.Payment_Behaviour, good.Credit_History_Age) == ("Unknown", "Unknown", 22.08)
    assert rows["no history"].Credit_History_Age == 0.0 and rows["loans 20"].payday_loan == 20


def test_silver_attributes_and_clickstream(spark, folder):
    rows = sorted(tuple(r) for r in runs.silver_attributes(spark, folder).select("Customer_ID", "Age", "Occupation", "has_SSN").collect())
    assert rows == [("accounts 1", 1, "Unknown", 0), ("age 100", 100, "Lawyer", 0), ("good", 41, "Lawyer", 1)]
    click = runs.silver_clickstream(spark, folder)
    assert dict(click.dtypes)["fe_1"] == "float"
    assert sorted(tuple(r) for r in click.select("Customer_ID", "fe_1", "fe_2", "fe_20").collect()) == [("accounts 1 ", 7, None, 17)] + [("good", 7, None, 17)] * 2


def test_customer_join_and_feature_store(spark, folder):
    joined = runs.join_customer(spark, folder)
    assert sorted((r.Customer_ID, r.Name, r.Num_Bank_Accounts) for r in joined.collect()) == [("accounts 1", "Bo", 1), ("good", "Ada", 3)]
    assert [(r.Customer_ID, r.Name, r.fe_1) for r in runs.feature_store(spark, folder).collect()] == [("good", "Ada", 7.0)] * 2
    [loss] = runs.join_loss_audit(spark, folder).where("financial_customers > 0").collect()
    assert tuple(loss) == (MARCH, 8, 3, 2, 1, 2)


def test_profiles(spark, folder):
    present = {(r.table_name, r.column_name): r.non_null for r in runs.non_null_counts(spark, folder).collect()}
    assert present[FINANCIALS, "Monthly_Inhand_Salary"] == present[FINANCIALS, "Type_of_Loan"] == len(CHANGES) - 1
    assert present[ATTRIBUTES, "SSN"] == 6 and present[CLICKSTREAM, "fe_2"] == 0
    jobs = sorted(r.value or "" for r in runs.distinct_values(spark, folder).where("column_name = 'Occupation'").collect())
    assert jobs == ["", "Lawyer", "_______"]
    incomes = runs.distinct_profile(spark, folder).where("column_name = 'Annual_Income'")
    assert sorted(r.value for r in incomes.collect()) == ["0", "34,847.84_"]
    assert dict(map(tuple, runs.token_vocabulary(spark, folder).collect())) == {"Auto Loan": 24, "Payday Loan": 12 + 41}
    cards = runs.histogram_fixed(spark, folder).where("column_name = 'Num_Credit_Card' and count > 0")
    assert {(r.bin, r["count"]) for r in cards.collect()} == {(0, 1), (4, 12), (20, 1), (21, 1)}
    pay = runs.histogram_auto(spark, folder).where("count > 0").collect()
    assert [(r.bin, r["count"]) for r in pay] == [(5, 14)]


def test_publishing_again_replaces_the_version(spark, tmp_path):
    rows = spark.createDataFrame([(1, MARCH), (2, APRIL)], "id int, snapshot_date date")
    for some in (rows, rows.where("id = 2"), rows.where("id = 1")):
        publish_version(some, str(tmp_path / "version"))
    assert [tuple(r) for r in read_table(spark, str(tmp_path / "version"), rows.schema).collect()] == [(1, MARCH)]
