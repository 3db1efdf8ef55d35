"""Type casts, missing-value handling, row filters and the column-cleaning
jobs of the two text tables.  All are projections or filters: none shuffles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from riskmart.functions import text
from riskmart.schemas import (
    CUSTOMER,
    FINANCIAL_DECIMAL_COLUMNS,
    FINANCIAL_INTEGER_COLUMNS,
    LOAN_TYPE_COLUMNS,
    SNAPSHOT,
)

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def lenient_cast(c: Column, source: DataType, target: DataType) -> Column:
    """Cast that gives NULL instead of failing on a bad value.

    Text holding a decimal such as ``7.0`` still reaches an integer type, by
    way of a double, as a non-strict cast would.
    """
    if source == target:
        return c
    if isinstance(source, StringType) and isinstance(target, INTEGRAL):
        return F.coalesce(c.try_cast(target), c.try_cast("double").try_cast(target))
    return c.try_cast(target)


def cast_schema(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Cast the named columns in one projection; other columns pass through."""
    source = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {name: lenient_cast(F.col(name), source[name], dtype) for name, dtype in types.items() if name in source}
    )


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """NULL and NaN become ``value`` in every numeric column; dates and text stay."""
    return df.na.fill(value)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (FloatType, DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (default: all) is missing."""
    names = columns if columns is not None else df.columns
    return reduce(lambda a, b: a | b, [is_missing(df, n) for n in names])


def nulls_for_na_tokens(df: DataFrame) -> DataFrame:
    """Every text column's NA tokens become NULL."""
    return df.withColumns(
        {f.name: text.na_to_null(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    )


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, with its columns computed before any later filter.

    Catalyst pushes a filter on derived columns below the projection that
    derives them and inlines their expressions, so every parse would run
    twice per row: once in the filter, once in the projection.  Passing the
    row through a one-element generator (``inline`` of a single struct)
    stops that: a filter on a generator's output cannot move below it, so it
    reads the values already computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def financial_in_range() -> Column:
    """Financial rows kept by silver: income and salary not negative, bank
    accounts 1 to 20, credit cards 0 to 20, loans 0 to 20."""
    c = F.col
    return (
        (c("Annual_Income") >= 0)
        & (c("Monthly_Inhand_Salary") >= 0)
        & c("Num_Bank_Accounts").between(1, 20)
        & c("Num_Credit_Card").between(0, 20)
        & c("Num_of_Loan").between(0, 20)
    )


def age_in_range() -> Column:
    """Attribute rows kept by silver: age 1 to 100."""
    return F.col("Age").between(1, 100)


def _keyed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return df.select(F.col(CUSTOMER), F.col(SNAPSHOT), *[c.alias(n) for n, c in columns.items()])


def clean_decimal_columns(fin: DataFrame) -> DataFrame:
    """The nine money and ratio columns read as unsigned decimals."""
    return _keyed(fin, {c: text.first_decimal(text.na_to_null(F.col(c))) for c in FINANCIAL_DECIMAL_COLUMNS})


def clean_integer_columns(fin: DataFrame) -> DataFrame:
    """The four count columns read as their first digit run, commas removed."""
    return _keyed(fin, {c: text.first_digit_run(text.na_to_null(F.col(c))) for c in FINANCIAL_INTEGER_COLUMNS})


def clean_digit_run_columns(fin: DataFrame) -> DataFrame:
    """Variant count parse: the first digit run with commas kept, as int."""
    return _keyed(
        fin, {c: text.first_digit_run(F.col(c), remove_commas=False, dtype="int") for c in FINANCIAL_INTEGER_COLUMNS}
    )


def clean_signed_float_columns(fin: DataFrame) -> DataFrame:
    """Variant decimal parse keeping the sign of numbers with a decimal point."""
    return _keyed(fin, {c: text.signed_float(F.col(c)) for c in FINANCIAL_DECIMAL_COLUMNS})


def credit_history_years(fin: DataFrame) -> DataFrame:
    return _keyed(fin, {"Credit_History_Age": text.credit_history_years(F.col("Credit_History_Age"))})


def with_loan_items(fin: DataFrame, name: str = "_items") -> DataFrame:
    """Adds the parsed loan-type list in its own projection, so the split runs
    once per row however many columns read it."""
    return fin.withColumn(name, text.loan_items(F.col("Type_of_Loan")))


def split_loan_list(fin: DataFrame) -> DataFrame:
    """One row per item of each loan-type list, with its 1-based position."""
    items = with_loan_items(fin)
    return items.select(
        CUSTOMER, SNAPSHOT, F.posexplode("_items").alias("position", "loan_type")
    ).select(CUSTOMER, SNAPSHOT, (F.col("position") + 1).cast("int").alias("position"), "loan_type")


def recount_loans(fin: DataFrame) -> DataFrame:
    """The declared loan count replaced by the number of listed items."""
    items = with_loan_items(fin)
    return items.select(
        CUSTOMER,
        SNAPSHOT,
        "Type_of_Loan",
        text.count_items(F.col("Type_of_Loan"), F.col("_items")).alias("Num_of_Loan"),
    )


def loan_type_frequencies(fin: DataFrame) -> DataFrame:
    """Per row and distinct item, how often the item occurs in the list.

    Counted inside each row's array, so no shuffle is needed.
    """
    items = with_loan_items(fin)
    pairs = F.transform(
        F.array_distinct("_items"),
        lambda item: F.struct(
            item.alias("loan_type"),
            F.size(F.filter("_items", lambda other: other == item)).cast("int").alias("occurrences"),
        ),
    )
    return items.select(CUSTOMER, SNAPSHOT, F.inline(pairs))


def loan_type_counts(items: Column) -> dict[str, Column]:
    """One count column per known loan type, exact and case-sensitive."""
    return {name: text.count_equal(items, loan_type) for loan_type, name in LOAN_TYPE_COLUMNS}


def loan_type_columns(fin: DataFrame) -> DataFrame:
    items = with_loan_items(fin)
    return items.select(CUSTOMER, SNAPSHOT, *[c.alias(n) for n, c in loan_type_counts(F.col("_items")).items()])


def validate_payment_behaviour(fin: DataFrame) -> DataFrame:
    return _keyed(fin, {"Payment_Behaviour": text.validate_payment_behaviour(text.na_to_null(F.col("Payment_Behaviour")))})


def placeholder_values(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Delivered and repaired values of one category column."""
    raw = F.col(column)
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        CUSTOMER,
        SNAPSHOT,
        raw.alias("raw_value"),
        text.placeholder_to_unknown(text.na_to_null(raw)).alias("value"),
    )
