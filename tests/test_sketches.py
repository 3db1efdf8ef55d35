"""Approximate reports stay within their error of exact counts, and the join
audit agrees with the tables it describes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from riskmart import runs
from riskmart.schemas import ATTRIBUTES, FINANCIALS, NA_TOKENS

from table_comparison import SOURCE_NAMES, duck_views

TEXT_TABLES = (FINANCIALS, ATTRIBUTES)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return data_root / request.param


def test_distinct_customers_are_within_five_percent(spark, folder):
    found = {(r.table_name, r.snapshot_date): r.customers for r in runs.approx_distinct_customers(spark, str(folder)).collect()}
    con = duck_views(folder)
    exact = {
        (name, date): n for name in SOURCE_NAMES
        for date, n in con.execute(f"SELECT snapshot_date, count(DISTINCT Customer_ID) FROM {name} GROUP BY 1").fetchall()
    }
    assert found.keys() == exact.keys()
    assert not {key: (found[key], n) for key, n in exact.items() if abs(found[key] - n) > 0.05 * n}


def test_distinct_values_are_within_five_percent(spark, folder):
    found = {(r.table_name, r.column_name): r.distinct_values for r in runs.approx_distinct_profile(spark, str(folder)).collect()}
    con = duck_views(folder)
    exact = {}
    for name in SOURCE_NAMES:
        for column, kind, *_ in con.execute(f"DESCRIBE {name}").fetchall():
            values = {v for (v,) in con.execute(f'SELECT DISTINCT "{column}" FROM {name}').fetchall()} - {None}
            exact[name, column] = len(values - set(NA_TOKENS) if name in TEXT_TABLES and kind == "VARCHAR" else values)
    assert found.keys() == exact.keys()
    assert not {key: (found[key], n) for key, n in exact.items() if abs(found[key] - n) > 0.05 * n}


def test_top_values_hold_every_clearly_frequent_value(spark, folder):
    found = defaultdict(dict)
    for r in runs.approx_top_values(spark, str(folder)).collect():
        found[r.table_name, r.column_name][r.value] = r["count"]
    con = duck_views(folder)
    for (table, column), top in found.items():
        values = [v for (v,) in con.execute(f'SELECT "{column}" FROM {table}').fetchall() if v is not None and v not in NA_TOKENS]
        counts, margin = Counter(values), 0.01 * len(values)
        assert len(top) <= 10 and all(abs(counts[v] - n) <= margin for v, n in top.items())
        tenth = sorted(counts.values(), reverse=True)[:10][-1] if len(counts) >= 10 else 0
        assert {v for v, n in counts.items() if n > tenth + margin} <= top.keys()
    assert len(found) == 4


def test_quantiles_are_values_of_about_that_rank(spark, folder):
    found = runs.approx_column_quantiles(spark, str(folder)).collect()
    columns = sorted({r.column_name for r in found})
    rows = runs.silver_financial_rows(spark, str(folder)).select(*columns).collect()
    assert len(columns) == 9 and len(found) == 63
    for column in columns:
        values = sorted(float(r[column]) for r in rows if r[column] is not None)
        for r in (r for r in found if r.column_name == column):
            below, up_to, slack = bisect_left(values, r.value), bisect_right(values, r.value), 0.01 * len(values) + 1
            assert below < up_to and below - slack <= r.probability * len(values) <= up_to + slack


def test_join_audit_counts_the_customers_that_survive(spark, folder):
    customers = []
    for job in (runs.silver_financial_rows, runs.silver_attribute_rows, runs.silver_clickstream_rows):
        months = defaultdict(set)
        for r in job(spark, str(folder)).select("snapshot_date", "Customer_ID").collect():
            months[r.snapshot_date].add(r.Customer_ID)
        customers.append(months)
    joined = Counter(r.snapshot_date for r in runs.feature_store_rows(spark, str(folder)).select("snapshot_date").collect())
    found = runs.join_loss_audit(spark, str(folder)).collect()
    assert len(found) == 24
    for r in found:
        money, person, clicks = (months[r.snapshot_date] for months in customers)
        expected = (len(money), len(person), len(clicks), len(money & person & clicks), joined[r.snapshot_date])
        assert tuple(r)[1:] == expected
