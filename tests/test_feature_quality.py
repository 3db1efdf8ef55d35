"""Information value, stability and correlation of features against plain
versions that sort and count.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest

from riskmart.plans.feature_quality import correlation_by_year, information_value, stability_by_month

SCHEMA = "label int, snapshot_date date, amount double, ties int, flat double, none double, name string, huge float"
FEATURES = ["amount", "ties", "flat", "none", "name", "huge"]


@pytest.fixture(scope="module")
def rows():
    random.seed(6)
    maybe = lambda value: None if random.random() < 0.1 else value
    made = [
        (
            int(random.random() < 0.2), dt.date(2023 + i % 2, 1 + i % 3, 1), maybe(random.gauss(0, 9)), maybe(random.randrange(4)),
            7.5, None, maybe(random.choice(["Zoe", "adam", "Émile", "", "eve"])), maybe(3e26 if i == 5 else random.random()),
        )
        for i in range(400)
    ]
    return made + made[:30]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def bin_of(value, ordered):
    cuts = [ordered[math.ceil(k * len(ordered) / 10) - 1] for k in range(1, 10)] if ordered else []
    return 0 if value is None else 1 + sum(cut < value for cut in cuts)


def psi_part(own, all_own, base, all_base):
    a, b = (own + 0.5) / all_own, (base + 0.5) / all_base
    return (a - b) * math.log(a / b)


def test_information_value_equals_sorting(table, rows, tmp_path):
    found = {(r.column_name, r.bin): r for r in information_value(table, FEATURES, str(tmp_path / "ranked")).collect()}
    expected, bad = set(), sum(r[0] for r in rows)
    for place, name in enumerate(FEATURES, 2):
        ordered = sorted(r[place] for r in rows if r[place] is not None)
        every = Counter(bin_of(r[place], ordered) for r in rows)
        bads = Counter(bin_of(r[place], ordered) for r in rows if r[0])
        iv = sum(psi_part(every[b] - bads[b], len(rows) - bad, bads[b], bad) for b in every)
        for b in every:
            own = found[name, b]
            assert (own.rows, own.bads) == (every[b], bads[b]) and own.iv == pytest.approx(iv)
            expected.add((name, b))
    assert set(found) == expected


def test_information_value_is_null_without_both_labels(table, tmp_path):
    one = information_value(table.where("label = 0"), ["ties"], str(tmp_path / "one"))
    assert one.where("woe is null and iv is null and bads = 0").count() == one.count() > 0
    assert information_value(table.limit(0), ["ties"], str(tmp_path / "none")).count() == 0


def test_stability_equals_sorting(table, rows, tmp_path):
    features = table.drop("label")
    found = {(r.column_name, r.snapshot_date): r for r in stability_by_month(features, str(tmp_path / "ranked")).collect()}
    months = Counter(r[1] for r in rows)
    base = min(months)
    numeric = [(place, name) for place, name in enumerate(FEATURES, 2) if name != "name"]
    assert set(found) == {(name, month) for _, name in numeric for month in months}
    for place, name in numeric:
        ordered = sorted(r[place] for r in rows if r[1] == base and r[place] is not None)
        held = Counter((r[1], bin_of(r[place], ordered)) for r in rows)
        for month, size in months.items():
            bins = {b for m, b in held if m in (month, base)}
            psi = sum(psi_part(held[month, b], size, held[base, b], months[base]) for b in bins)
            assert found[name, month].rows == size
            assert found[name, month].psi == (pytest.approx(psi) if ordered else None)


def test_correlation_equals_the_formula(table, rows):
    found = correlation_by_year(table.drop("label")).collect()
    assert len(found) == 2 * 10 and all(r.column_a < r.column_b for r in found)
    for r in found:
        a, b = (FEATURES.index(c) + 2 for c in (r.column_a, r.column_b))
        both = [(float(row[a]), float(row[b])) for row in rows if row[1].year == r.year and None not in (row[a], row[b])]
        assert r.rows == len(both)
        if {"flat", "none"} & {r.column_a, r.column_b}:
            assert r.correlation is None
        else:
            x, y = np.float32(list(zip(*both))) if "huge" in (r.column_a, r.column_b) else np.array(list(zip(*both)))
            assert r.correlation == pytest.approx(np.corrcoef(x.astype(float), y.astype(float))[0, 1], abs=1e-6)
