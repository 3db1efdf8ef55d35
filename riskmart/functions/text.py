"""Parsing rules for the dirty text columns, as Spark column expressions.

Each function takes a column (or name) and returns a column; none collects or
loops over data.  Digits of any script count as digits and are read by their
value, so every rule first maps non-ASCII decimal digits to ASCII with one
``translate``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.schemas import NA_TOKENS

ColumnLike = Column | str

# Named patterns used by the rules below (Java regular expressions).
DECIMAL = r"[0-9]+(\.[0-9]+)?"
DIGITS = r"[0-9]+"
SIGNED = r"[-+]?[0-9]*\.[0-9]+|[0-9]+"
YEARS = r"(?U)([0-9]+)\s*Years?"
MONTHS = r"(?U)([0-9]+)\s*Months?"
BOTH = r"(?U)([0-9]+)\s*Years?\s*and\s*([0-9]+)\s*Months?"
SEPARATOR = r"(?iU)\band\b|,"
EDGE_SPACE = r"(?U)^\s+|\s+$"
BLANK = r"\A_+\z"
SSN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
PLAIN_NUMBER = r"\A\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII value."""
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(c: ColumnLike) -> Column:
    """Replace decimal digits of any script by the ASCII digit of the same value."""
    source, target = _digit_translation()
    return F.translate(_col(c), source, target)


def na_to_null(c: ColumnLike) -> Column:
    """NULL for a value exactly equal to one of the NA tokens, else the value."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def _extract(c: Column, pattern: str, group: int = 0) -> Column:
    """First match of ``pattern`` (or a group of it); NULL when nothing matches."""
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def first_decimal(c: ColumnLike) -> Column:
    """Commas removed, then the first unsigned decimal number, as a double.

    Signs and exponents are not part of the match, so ``-3.5`` reads 3.5 and
    ``1e-05`` reads 1.0.  Text without digits gives NULL.
    """
    text = F.replace(ascii_digits(c), F.lit(","), F.lit(""))
    return _extract(text, DECIMAL).try_cast("double")


def first_digit_run(c: ColumnLike, remove_commas: bool = True, dtype: str = "bigint") -> Column:
    """The first run of digits as an integer; NULL without digits or on overflow.

    With ``remove_commas`` the thousands separators are dropped first, so
    ``1,234.50`` reads 1234; without it the same text reads 1.
    """
    text = ascii_digits(c)
    if remove_commas:
        text = F.replace(text, F.lit(","), F.lit(""))
    return _extract(text, DIGITS).try_cast(dtype)


def signed_float(c: ColumnLike) -> Column:
    """Leftmost signed decimal with a point, or else a digit run, as a float.

    The sign survives only on numbers written with a decimal point: ``-3.5``
    reads -3.5 but ``-3`` reads 3.  Commas are not removed.  The text is read
    as a double and then narrowed, as a float parser fed by a double would.
    """
    return _extract(ascii_digits(c), SIGNED).try_cast("double").cast("float")


def credit_history_years(c: ColumnLike) -> Column:
    """``N Years and M Months`` as N + M/12, rounded to two places.

    The combined form wins when present; otherwise the years and the months
    are each taken from their first mention, 0 when absent.  Matching is
    case-sensitive, and missing or unparsed text gives 0.0.
    """
    text = ascii_digits(c)

    def number(pattern: str, group: int) -> Column:
        return F.coalesce(_extract(text, pattern, group).try_cast("double"), F.lit(0.0))

    combined = number(BOTH, 1) + number(BOTH, 2) / 12.0
    separate = number(YEARS, 1) + number(MONTHS, 1) / 12.0
    value = F.when(text.rlike(BOTH), combined).otherwise(separate)
    return F.coalesce(F.round(value, 2), F.lit(0.0))


def loan_items(c: ColumnLike) -> Column:
    """Items of a loan-type list: split at commas and at the word 'and' in any
    case, each piece stripped of edge white space, empty pieces dropped.
    A missing list (NULL or an NA token) has no items."""
    text = F.coalesce(na_to_null(c), F.lit(""))
    pieces = F.split(text, SEPARATOR, -1)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, EDGE_SPACE, ""))
    return F.filter(stripped, lambda p: p != F.lit(""))


def count_items(c: ColumnLike, items: Column) -> Column:
    """Number of items in the list; NULL when the list itself is missing."""
    return F.when(na_to_null(c).isNotNull(), F.size(items)).cast("int")


def count_equal(items: Column, value: str) -> Column:
    """How many items equal ``value`` exactly (case-sensitive)."""
    return F.size(F.filter(items, lambda item: item == F.lit(value))).cast("int")


def placeholder_to_unknown(c: ColumnLike) -> Column:
    """'Unknown' for a value made only of underscores; other values unchanged."""
    c = _col(c)
    return F.when(c.rlike(BLANK), F.lit("Unknown")).otherwise(c)


def validate_payment_behaviour(c: ColumnLike) -> Column:
    """The value when it mentions 'payment' in any case, else 'Unknown'."""
    c = _col(c)
    return F.when(F.lower(c).contains("payment"), c).otherwise(F.lit("Unknown"))


def has_ssn(c: ColumnLike) -> Column:
    """1 when the value is an identity number ``ddd-dd-dddd``, else 0."""
    return F.coalesce(_col(c).rlike(SSN), F.lit(False)).cast("int")


def plain_number(c: ColumnLike) -> Column:
    """The value as a double when it is an optionally signed decimal with
    optional surrounding spaces; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))
