"""Customer joins of the silver feature tables.

All joins are inner equi-joins on ``Customer_ID`` and ``snapshot_date``
together: the month is part of the key, so no month's values reach another
month.  Nothing is deduplicated; repeated keys multiply.  Every side grows
with the number of customers, so no side is forced to broadcast; Catalyst
picks the strategy and AQE re-plans (and splits skewed partitions) at run
time.  Both joins use the same keys, so the first join's partitioning is
reused by the second and only the new side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.snapshots import latest_date
from riskmart.schemas import (
    CLICK_FEATURES,
    CUSTOMER,
    FEATURE_STORE_COLUMNS,
    FINANCIAL_COLUMNS,
    LOAN_TYPE_COUNT_COLUMNS,
    SNAPSHOT,
)

KEYS = [CUSTOMER, SNAPSHOT]
ATTRIBUTE_VALUES = ("Name", "Age", "Occupation", "has_SSN")
JOIN_CUSTOMER_COLUMNS = FINANCIAL_COLUMNS + LOAN_TYPE_COUNT_COLUMNS + ATTRIBUTE_VALUES


def _extras(df: DataFrame, known) -> list[str]:
    """Pass-through columns: those of ``df`` not named by the store layout."""
    return [c for c in df.columns if c not in known and c not in KEYS]


def join_customer(fin: DataFrame, attr: DataFrame) -> DataFrame:
    """Silver financials with the same customer-month's attributes."""
    return fin.join(attr, KEYS, "inner").select(
        *JOIN_CUSTOMER_COLUMNS, *_extras(fin, JOIN_CUSTOMER_COLUMNS), *_extras(attr, JOIN_CUSTOMER_COLUMNS)
    )


def join_customer_snapshot(profile: DataFrame, click: DataFrame) -> DataFrame:
    """A customer profile with the same customer-month's clickstream row."""
    return profile.join(click, KEYS, "inner")


def feature_rows(fin: DataFrame, attr: DataFrame, click: DataFrame) -> DataFrame:
    """One wide row per matching financial, attribute and clickstream row."""
    joined = join_customer_snapshot(fin.join(attr, KEYS, "inner"), click)
    known = set(FEATURE_STORE_COLUMNS)
    extras = [c for side in (fin, attr, click) for c in _extras(side, known)]
    return joined.select(*FEATURE_STORE_COLUMNS, *dict.fromkeys(extras))


def feature_rows_latest(fin: DataFrame, attr: DataFrame, click: DataFrame) -> DataFrame:
    """Variant layout: clickstream first, dated by the latest source date.

    Each side keeps its own date; rows still match within one month, so the
    latest of the three equals each of them.
    """
    f = fin.withColumnRenamed(SNAPSHOT, "_fin_date")
    a = attr.withColumnRenamed(SNAPSHOT, "_attr_date")
    c = click.withColumnRenamed(SNAPSHOT, "_click_date")
    joined = c.join(a, (c[CUSTOMER] == a[CUSTOMER]) & (c["_click_date"] == a["_attr_date"]), "inner").drop(a[CUSTOMER])
    joined = joined.join(
        f, (joined[CUSTOMER] == f[CUSTOMER]) & (joined["_click_date"] == f["_fin_date"]), "inner"
    ).drop(f[CUSTOMER])
    financial = [x for x in FINANCIAL_COLUMNS if x not in KEYS]
    return joined.withColumn(SNAPSHOT, latest_date(["_fin_date", "_attr_date", "_click_date"])).select(
        CUSTOMER, *CLICK_FEATURES, *ATTRIBUTE_VALUES, *financial, *LOAN_TYPE_COUNT_COLUMNS, SNAPSHOT
    )


def with_features_known_at(rows: DataFrame, features: DataFrame, date: str) -> DataFrame:
    """``rows`` with their customer's features of the latest month up to ``date``.

    The month is looked up from distinct dates and months of each customer, so a
    customer with very many rows still pairs no more than a calendar's worth.
    Rows without such a month are left out; repeated rows on either side multiply.
    """
    dates = rows.select(CUSTOMER, date).distinct()
    months = features.select(CUSTOMER, SNAPSHOT).distinct()
    known = dates.join(months, CUSTOMER).where(F.col(SNAPSHOT) <= F.col(date))
    latest = known.groupBy(CUSTOMER, date).agg(F.max(SNAPSHOT).alias(SNAPSHOT))
    return rows.join(latest, [CUSTOMER, date]).join(features, KEYS)


def customer_month_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per customer-month of one side, pre-aggregated before any join."""
    return df.groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name))
