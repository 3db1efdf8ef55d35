"""Properties of the jobs that have no reference SQL: each is checked against
a brute-force batch computation or an exact round trip, on the smallest
delivered tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from riskmart import runs
from riskmart.functions.text import plain_number
from riskmart.operators.cleaning import computed_once
from riskmart.plans import silver
from riskmart.schemas import FEATURE_STORE_SCHEMA
from riskmart.sources.raw import read_source

from table_comparison import as_bag

TABLE_SETS = ["sf0.001", "odd"]


def bag(df, columns=None):
    columns = columns or df.columns
    return as_bag([tuple(r) for r in df.select(*columns).collect()])


@pytest.fixture(params=TABLE_SETS)
def folder(request, data_root):
    return str(data_root / request.param)


def test_loan_stream_equals_batch(spark, folder):
    assert bag(runs.loan_stream_silver(spark, folder)) == bag(runs.silver_loans_rows(spark, folder))


def test_clickstream_stream_equals_batch(spark, folder):
    assert bag(runs.clickstream_stream_silver(spark, folder)) == bag(runs.silver_clickstream_rows(spark, folder))


def test_label_stream_equals_batch(spark, folder):
    assert bag(runs.label_store_stream(spark, folder)) == bag(runs.label_rows(spark, folder))


def test_feature_stream_equals_batch(spark, folder):
    streamed = runs.feature_store_stream(spark, folder)
    batch = runs.feature_store_rows(spark, folder)
    columns = FEATURE_STORE_SCHEMA.fieldNames()
    assert bag(streamed, columns) == bag(batch, columns)


def test_first_delinquency_stream_is_least_mob(spark, folder):
    loans = runs.silver_loans_rows(spark, folder).where(F.col("dpd") >= 60)
    first = loans.groupBy("loan_id").agg(F.min(F.struct("mob", "snapshot_date", "Customer_ID")).alias("f"))
    expected = first.select("loan_id", "f.Customer_ID", F.col("f.mob").alias("first_mob"), "f.snapshot_date")
    assert bag(runs.first_delinquency_stream(spark, folder)) == bag(expected)


def test_loan_stream_month_counts_equal_raw_counts(spark, folder):
    raw = read_source(spark, folder, "lms_loan_daily")
    expected = raw.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
    assert bag(runs.loan_stream_month_counts(spark, folder)) == bag(expected)


def test_feature_store_latest_has_the_same_rows(spark, folder):
    plain = runs.feature_store_rows(spark, folder)
    latest = runs.feature_store_latest(spark, folder)
    columns = latest.columns
    assert sorted(columns) == sorted(FEATURE_STORE_SCHEMA.fieldNames())
    assert bag(latest, columns) == bag(plain, columns)


def test_auto_histogram_counts_every_value(spark, folder):
    fin = read_source(spark, folder, "features_financials")
    hist = runs.histogram_auto(spark, folder)
    present = fin.where(plain_number(F.col("Monthly_Inhand_Salary")).isNotNull()).count()
    assert hist.count() == 10
    assert hist.agg(F.sum("count")).first()[0] == present


def test_identity_number_never_reaches_silver(spark, folder):
    attributes = runs.silver_attribute_rows(spark, folder)
    assert "SSN" not in attributes.columns
    assert "has_SSN" in attributes.columns


def test_rejects_and_silver_partition_the_rows(spark, folder):
    fin = runs._snapshots(spark, folder, "features_financials")
    kept = silver.silver_financials(fin).count()
    rejected = silver.financial_rejects(fin).count()
    assert kept + rejected == fin.count()


def test_resumed_build_equals_uninterrupted_build(spark, data_root):
    folder = str(data_root / "sf0.001")
    resumed = runs.datamart_resume(spark, folder)
    whole = runs.datamart_build(spark, folder)
    assert bag(resumed) == bag(whole)


def test_csv_sink_round_trip(spark, folder):
    exported = runs.csv_sink(spark, folder)
    labels = runs.label_rows(spark, folder)
    as_text = labels.select([F.col(c).cast("string").alias(c) for c in labels.columns])
    assert bag(exported) == bag(as_text)


def test_model_scores_every_joined_loan_and_beats_chance(spark, data_root):
    folder = str(data_root / "sf0.01")
    scored = runs.default_risk_model(spark, folder)
    assert scored.where(F.col("probability").isNull()).count() == 0
    assert scored.where(~F.col("probability").between(0.0, 1.0)).count() == 0
    test = scored.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    labels = {r[0] for r in test.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        pytest.skip("held-out loans carry a single label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC")
    assert evaluator.evaluate(test) > 0.5


def test_computed_once_keeps_rows_and_stops_filter_pushdown(spark):
    # Made-up rows: a text column whose parse a later filter reads.
    df = spark.createDataFrame([("1,234",), ("x",), (None,), ("1,234",)], "raw string")
    parsed = df.select(F.regexp_extract("raw", "[0-9]+", 0).alias("digits"))
    once = computed_once(parsed)
    assert once.schema == parsed.schema
    assert bag(once) == bag(parsed)
    plan = once.where(F.col("digits") != "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")
