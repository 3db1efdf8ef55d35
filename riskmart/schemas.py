"""Table names, column lists, type maps and fixed vocabularies."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw source tables, in the order the datamart processes them.
LOANS = "lms_loan_daily"
FINANCIALS = "features_financials"
ATTRIBUTES = "features_attributes"
CLICKSTREAM = "feature_clickstream"
SOURCE_TABLES = (LOANS, FINANCIALS, ATTRIBUTES, CLICKSTREAM)

# Silver and gold table names.
SILVER_LOANS = "silver_loans"
SILVER_FINANCIALS = "silver_financials"
SILVER_ATTRIBUTES = "silver_attributes"
SILVER_CLICKSTREAM = "silver_clickstream"
SILVER_TABLES = (SILVER_LOANS, SILVER_FINANCIALS, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM)
LABEL_STORE = "label_store"
FEATURE_STORE = "feature_store"
GOLD_TABLES = (LABEL_STORE, FEATURE_STORE)

SNAPSHOT = "snapshot_date"
CUSTOMER = "Customer_ID"

# Default run: the loan book's origination window, and the label definition.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-01"
#: Month in which the last loans of the default range end.
OUTCOME_END = "2025-10-01"
DEFAULT_RUN_DATE = "2025-01-01"
LABEL_DPD = 60
LABEL_MOB = 7
COHORT_CUTOFF = "2024-01-01"
LOAN_TERM = 10

# Values that mean "missing" in the two text tables: the default NA strings of
# pandas' CSV reader, which the delivering system's files were written against.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The nine known loan types and the count column each one gets in silver.
LOAN_TYPE_COLUMNS = (
    ("Auto Loan", "auto_loan"),
    ("Credit-Builder Loan", "credit_builder_loan"),
    ("Debt Consolidation Loan", "debt_consolidation_loan"),
    ("Home Equity Loan", "home_equity_loan"),
    ("Mortgage Loan", "mortgage_loan"),
    ("Not Specified", "not_specified"),
    ("Payday Loan", "payday_loan"),
    ("Personal Loan", "personal_loan"),
    ("Student Loan", "student_loan"),
)
LOAN_TYPE_COUNT_COLUMNS = tuple(name for _, name in LOAN_TYPE_COLUMNS)

# Loans: silver types of the delivered columns.
LOAN_TYPES: dict[str, DataType] = {
    "loan_id": StringType(),
    "Customer_ID": StringType(),
    "loan_start_date": DateType(),
    "tenure": IntegerType(),
    "installment_num": IntegerType(),
    "loan_amt": FloatType(),
    "due_amt": FloatType(),
    "paid_amt": FloatType(),
    "overdue_amt": FloatType(),
    "balance": FloatType(),
    "snapshot_date": DateType(),
}
LOAN_DERIVED = ("mob", "installments_missed", "first_missed_date", "dpd")

# Financials: columns parsed as decimals, as digit runs, and kept as text.
FINANCIAL_DECIMAL_COLUMNS = (
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Interest_Rate",
    "Changed_Credit_Limit",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Monthly_Balance",
)
FINANCIAL_INTEGER_COLUMNS = (
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
)
FINANCIAL_COLUMNS = (
    "Customer_ID",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Num_of_Loan",
    "Type_of_Loan",
    "Delay_from_due_date",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
    "snapshot_date",
)

ATTRIBUTE_COLUMNS = ("Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date")
SILVER_ATTRIBUTE_COLUMNS = ("Customer_ID", "Name", "Age", "Occupation", "snapshot_date", "has_SSN")

CLICK_FEATURES = tuple(f"fe_{i}" for i in range(1, 21))
CLICKSTREAM_TYPES: dict[str, DataType] = {
    **{name: FloatType() for name in CLICK_FEATURES},
    "Customer_ID": StringType(),
    "snapshot_date": DateType(),
}

# Keys that identify one delivered record in each raw table.
RECORD_KEYS = {
    LOANS: ("loan_id", SNAPSHOT),
    FINANCIALS: (CUSTOMER, SNAPSHOT),
    ATTRIBUTES: (CUSTOMER, SNAPSHOT),
    CLICKSTREAM: (CUSTOMER, SNAPSHOT),
}

# Tables whose delivered values are all text and use NA tokens for missing.
TEXT_TABLES = (FINANCIALS, ATTRIBUTES)


def struct_of(types: dict[str, DataType]) -> StructType:
    """A nullable StructType with the given columns, in order."""
    return StructType([StructField(name, dtype, True) for name, dtype in types.items()])


SILVER_LOAN_SCHEMA = struct_of(
    {
        **LOAN_TYPES,
        "mob": IntegerType(),
        "installments_missed": IntegerType(),
        "first_missed_date": DateType(),
        "dpd": IntegerType(),
    }
)

SILVER_FINANCIAL_SCHEMA = struct_of(
    {
        **{
            name: (
                DoubleType()
                if name in FINANCIAL_DECIMAL_COLUMNS or name == "Credit_History_Age"
                else LongType()
                if name in FINANCIAL_INTEGER_COLUMNS
                else IntegerType()
                if name == "Num_of_Loan"
                else DateType()
                if name == SNAPSHOT
                else StringType()
            )
            for name in FINANCIAL_COLUMNS
        },
        **{name: IntegerType() for name in LOAN_TYPE_COUNT_COLUMNS},
    }
)

SILVER_ATTRIBUTE_SCHEMA = struct_of(
    {
        "Customer_ID": StringType(),
        "Name": StringType(),
        "Age": LongType(),
        "Occupation": StringType(),
        "snapshot_date": DateType(),
        "has_SSN": IntegerType(),
    }
)

SILVER_CLICKSTREAM_SCHEMA = struct_of(CLICKSTREAM_TYPES)

LABEL_SCHEMA = struct_of(
    {
        "loan_id": StringType(),
        "Customer_ID": StringType(),
        "label": IntegerType(),
        "label_def": StringType(),
        "snapshot_date": DateType(),
    }
)

# Feature store column order: keys, financials with loan-type counts,
# attributes, then the clickstream measures.
FEATURE_STORE_COLUMNS = (
    (CUSTOMER, SNAPSHOT)
    + tuple(c for c in FINANCIAL_COLUMNS if c not in (CUSTOMER, SNAPSHOT))
    + LOAN_TYPE_COUNT_COLUMNS
    + ("Name", "Age", "Occupation", "has_SSN")
    + CLICK_FEATURES
)


def _feature_store_schema() -> StructType:
    fields = {}
    for schema in (SILVER_FINANCIAL_SCHEMA, SILVER_ATTRIBUTE_SCHEMA, SILVER_CLICKSTREAM_SCHEMA):
        for field in schema.fields:
            fields.setdefault(field.name, field.dataType)
    return struct_of({name: fields[name] for name in FEATURE_STORE_COLUMNS})


FEATURE_STORE_SCHEMA = _feature_store_schema()

SILVER_SCHEMAS = {
    SILVER_LOANS: SILVER_LOAN_SCHEMA,
    SILVER_FINANCIALS: SILVER_FINANCIAL_SCHEMA,
    SILVER_ATTRIBUTES: SILVER_ATTRIBUTE_SCHEMA,
    SILVER_CLICKSTREAM: SILVER_CLICKSTREAM_SCHEMA,
}
GOLD_SCHEMAS = {LABEL_STORE: LABEL_SCHEMA, FEATURE_STORE: FEATURE_STORE_SCHEMA}
