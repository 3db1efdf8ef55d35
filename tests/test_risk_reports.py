"""Features known at a loan's start, equal score bands and scores of open loans.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from riskmart import runs
from riskmart.models.default_risk import backtest, score_bands
from riskmart.operators.joins import with_features_known_at
from riskmart.plans import reports
from riskmart.plans.datamart import merge_month
from riskmart.sources.store import write_months


def test_features_come_from_the_latest_month_up_to_the_start(spark):
    loans = [("a", "2024-03-15"), ("a", "2024-03-15"), ("a", "2024-02-01"), ("a", "2023-12-31"), ("a", None), ("b", "2024-05-01"), ("A", "2024-05-01")]
    months = [("a", "2024-01-01", 1), ("a", "2024-02-01", 2), ("a", "2024-02-01", 3), ("a", "2024-04-01", 4), ("b", "2024-06-01", 5)]
    rows = spark.createDataFrame(loans, "Customer_ID string, start string").withColumn("start", F.col("start").cast("date"))
    features = spark.createDataFrame(months, "Customer_ID string, snapshot_date string, value int")
    features = features.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    found = Counter((r.Customer_ID, str(r.start), str(r.snapshot_date), r.value) for r in with_features_known_at(rows, features, "start").collect())
    assert found == {
        ("a", "2024-03-15", "2024-02-01", 2): 2, ("a", "2024-03-15", "2024-02-01", 3): 2,
        ("a", "2024-02-01", "2024-02-01", 2): 1, ("a", "2024-02-01", "2024-02-01", 3): 1,
    }


def test_score_bands_are_equal_and_ordered(spark, tmp_path):
    # Half of all rows share one score, so bands must cut through it.
    scored = spark.range(0, 1003, 1, 7).select("id", F.when(F.col("id") % 2 == 0, 0.5).otherwise(F.rand(1)).alias("score"))
    bands = score_bands(scored, str(tmp_path / "ranked")).groupBy("band").agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
    bands = bands.orderBy("band").collect()
    assert [b.band for b in bands] == list(range(1, 11))
    assert sum(b.n for b in bands) == 1003 and {b.n for b in bands} == {100, 101}
    assert all(above.low >= below.high for above, below in zip(bands, bands[1:]))


def test_backtest_covers_every_later_label(spark, data_root):
    labelled = runs.labelled_features(spark, str(data_root / "sf0.01"))
    path = f"{runs.new_run_folder(spark, 'backtest')}"
    labelled = runs.stored_rows(labelled, f"{path}/loans")
    assert labelled.where("snapshot_date > loan_start_date").isEmpty()
    later = labelled.where("label_date > '2024-06-01'").agg(F.count("*"), F.sum("label")).first()
    assert backtest(labelled, f"{path}/ranked").agg(F.sum("rows"), F.sum("bads")).first() == later


def test_loans_without_an_outcome_are_scored(spark, data_root):
    folder = str(data_root / "sf0.01")
    scored = runs.default_risk_model(spark, folder).groupBy("split").count()
    counts = {r.split: r["count"] for r in scored.collect()}
    months = runs.feature_store(spark, folder).groupBy("Customer_ID").agg(F.min("snapshot_date").alias("first"))
    loans = runs.silver_loans_rows(spark, folder).groupBy("loan_id", "Customer_ID", "loan_start_date").agg(F.max((F.col("mob") == 7).cast("int")).alias("seen"))
    known = loans.join(months, "Customer_ID").where("first <= loan_start_date")
    assert counts["open"] == known.where("seen = 0").count() > 0
    assert sum(counts.values()) == known.count()


def test_merging_a_month_twice_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-02-01"), (2, "2024-02-01")], "id int, snapshot_date string")
    rows, path = rows.withColumn("snapshot_date", F.col("snapshot_date").cast("date")), str(tmp_path / "store")
    write_months(rows, path, ["2024-01-01", "2024-02-01"])
    for _ in range(2):
        merge_month(rows.withColumn("id", F.col("id") + 10), path, "2024-02-01")
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 12, 12]


def test_training_losses_name_the_first_reason(spark, data_root):
    # Customers made up for the test; each table lists who it knows, and from which month on.
    tables = {"kept": {"a": 1}, "financials_missing": {"a": 1, "b": 1, "c": 1, "late": 9}, "financials_rejected": {"a": 1, "c": 1}, "attributes_missing": {"a": 1, "c": 1}}
    sources = {
        name: spark.createDataFrame([(who, dt.date(2023, month, 1)) for who, month in known.items()] * 2, "Customer_ID string, snapshot_date date")
        for name, known in tables.items()
    }
    start = dt.date(2023, 5, 1)
    loans = [("a", start, 1), ("a", None, 0), ("b", start, 1), ("b", start, 0), ("c", start, 0), ("late", start, 1), ("nobody", start, 0)]
    labels = spark.createDataFrame(loans, "Customer_ID string, loan_start_date date, label int")
    found = {tuple(r) for r in reports.training_loss_audit(labels, sources).collect()}
    assert found == {
        ("kept", 1, 1, 1.0), ("start_unknown", 1, 0, 0.0), ("financials_rejected", 2, 1, 0.5), ("no_common_month", 1, 0, 0.0), ("financials_missing", 2, 1, 0.5),
    }
    folder = str(data_root / "sf0.001")
    audit = runs.training_loss_audit(spark, folder).collect()
    assert sum(r.rows for r in audit) == runs.label_rows(spark, folder).count()
