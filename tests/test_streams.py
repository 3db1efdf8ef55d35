"""Streams that are stopped and started again while rows of earlier months still
arrive, compared with the batch jobs over everything that landed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskmart import runs
from riskmart.sources.raw import read_source
from riskmart.streaming import streams
from riskmart.streaming.changes import Changes

from table_comparison import as_bag

TABLES = ("features_financials", "features_attributes", "feature_clickstream")


def land(spark, source, folder, name, part, parts):
    """One of several deliveries of a table; each holds rows of every month."""
    rows = read_source(spark, source, name).where(F.pmod(F.xxhash64("Customer_ID", "snapshot_date", F.lit(name)), F.lit(parts)) == part)
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}_{part}.parquet")


@pytest.fixture
def deliver(spark, data_root, tmp_path):
    """Delivers a part of the tables into one flat folder, as a servicing system does."""
    source, staging, landing = str(data_root / "sf0.001"), tmp_path / "staging", tmp_path / "landing"
    landing.mkdir()

    def part_of(names, part, parts=2):
        for name in names:
            land(spark, source, staging, name, part, parts)
            file = next((staging / f"{name}_{part}.parquet").glob("part-*.parquet"))
            (landing / f"{name}_{part}.parquet").write_bytes(file.read_bytes())
        return str(landing)

    return part_of


def test_restarted_feature_stream_equals_the_batch_table(spark, data_root, deliver, tmp_path):
    out, (financials, attributes, clickstream) = str(tmp_path / "out"), TABLES
    folder = deliver([financials, clickstream], 0)
    deliver([attributes], 1)
    first = streams.feature_store_stream(spark, folder, out).count()
    deliver([financials, clickstream], 1)  # partners of stored rows arrive late
    deliver([attributes], 0)
    whole = streams.feature_store_stream(spark, folder, out)
    expected = as_bag(runs.feature_store(spark, str(data_root / "sf0.001")).collect())
    assert first < len(expected) and as_bag(whole.collect()) == expected
    assert as_bag(streams.feature_store_stream(spark, folder, out).collect()) == expected


def test_restarted_loan_streams_equal_the_batch_answers(spark, data_root, deliver, tmp_path):
    source = str(data_root / "sf0.001")
    for part in (0, 1):
        folder = deliver(["lms_loan_daily"], part)
        counts = streams.loan_stream_month_counts(spark, folder, str(tmp_path / "counts"))
        first = streams.first_delinquency_stream(spark, folder, str(tmp_path / "first"))
    every = read_source(spark, source, "lms_loan_daily").groupBy("snapshot_date").agg(F.count("*").alias("rows"))
    assert as_bag(counts.collect()) == as_bag(every.collect())
    late = runs.silver_loans_rows(spark, source).where("dpd >= 60").groupBy("loan_id").agg(F.min("mob").alias("first_mob"))
    assert as_bag(first.select("loan_id", "first_mob").collect()) == as_bag(late.collect())


def test_small_landed_files_share_a_batch(spark, deliver, tmp_path):
    for part in range(3):
        folder = deliver(["lms_loan_daily"], part, 3)
    streams.loan_stream_month_counts(spark, folder, str(tmp_path / "counts"))
    assert len(list((tmp_path / "counts").rglob("batch_id=*"))) == 1


def test_folding_changes_no_result_and_leaves_few_files(spark, tmp_path):
    changes = Changes(spark, str(tmp_path), "day int, rows bigint", ["day"], F.max("rows"))
    expected = {}
    for number in range(9):
        batch = {number % 4: number, None: 10 * number}
        expected |= batch
        changes.add(spark.createDataFrame(list(batch.items()), "day int, rows bigint"), number)
        if number in (3, 6):
            changes.fold()
            assert dict(map(tuple, changes.current().collect())) == expected
        assert dict(map(tuple, changes.read().collect())) == expected
    changes.add(spark.createDataFrame([(0, 8), (None, 80)], "day int, rows bigint"), 8)  # repeated after a stop
    for _ in range(3):
        changes.fold()
    assert dict(map(tuple, changes.current().collect())) == expected
    assert len(list(tmp_path.rglob("*.parquet"))) < 12
