"""Restarted builds, quarantined rows and CSV files with awkward values.

All values are made up for the tests.
"""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from riskmart.plans import silver
from riskmart.plans.datamart import Datamart
from riskmart.schemas import SOURCE_TABLES
from riskmart.sources.raw import read_source, read_sources
from riskmart.sources.store import PART_SETTING, Progress, open_months, write_months


def test_restart_skips_finished_steps_until_sources_change(spark, data_root, tmp_path):
    for name in SOURCE_TABLES:
        source, copy = data_root / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet"
        (shutil.copytree if source.is_dir() else shutil.copy)(source, copy)
    ran = []

    class Recorded(Datamart):
        def run_step(self, step, months):
            ran.append(step)
            super().run_step(step, months)

    def start(steps):
        mart = Recorded(spark, read_sources(spark, str(tmp_path)), str(tmp_path / "mart"), "2023-01-01", "2023-02-01")
        mart.refresh(steps=steps, progress=Progress(spark, mart.root, mart.run_key()))

    first, second = "bronze/features_attributes", "bronze/feature_clickstream"
    start([first])
    start([first, second])
    assert ran == [first, second]
    rows = spark.read.parquet(str(tmp_path / f"{SOURCE_TABLES[0]}.parquet"))
    rows.limit(5).write.parquet(str(tmp_path / "changed"))
    (tmp_path / f"{SOURCE_TABLES[0]}.parquet").rename(tmp_path / "old")
    (tmp_path / "changed").rename(tmp_path / f"{SOURCE_TABLES[0]}.parquet")
    start([first])
    assert ran == [first, second, first]


def test_months_are_stored_in_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select("id", F.expr("add_months(date'2023-01-01', int(id % 4))").alias("snapshot_date"))
    counts = write_months(rows, str(tmp_path / "t"), [f"2023-0{m}-01" for m in (1, 2, 3, 4)])
    assert list(counts.values()) == [1000] * 4
    assert len(list((tmp_path / "t").glob("*/*.parquet"))) == 4


def test_stored_months_are_copied_without_a_shuffle(spark, tmp_path):
    months = [f"2023-0{m}-01" for m in (1, 2, 3, 4)]
    rows = spark.range(0, 4000, 1, 40).select("id", F.expr("add_months(date'2023-01-01', int(id % 4))").alias("snapshot_date"))
    write_months(rows, str(tmp_path / "t"), months)
    stored, before = spark.read.parquet(str(tmp_path / "t")), spark.conf.get(PART_SETTING)
    spark.sparkContext.setJobGroup("copied months", "one write")
    counts = write_months(stored, str(tmp_path / "copy"), months, from_months=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getJobInfo(job).stageIds for job in tracker.getJobIdsForGroup("copied months")]
    assert len(stages) == 1 and len(stages[0]) == 1
    assert list(counts.values()) == [1000] * 4
    assert spark.read.parquet(str(tmp_path / "copy")).exceptAll(rows).isEmpty()
    assert len(list((tmp_path / "copy").glob("*/*.parquet"))) == 4
    assert spark.conf.get(PART_SETTING) == before


def test_rows_are_written_as_read_without_a_shuffle(spark, tmp_path):
    months = [f"202{y}-{m:02}-01" for y in range(4) for m in range(1, 13)]  # more than one task writes side by side
    rows = spark.range(0, 4800, 1, 2).select("id", F.expr("add_months(date'2020-01-01', int(id % 48))").alias("snapshot_date"))
    spark.sparkContext.setJobGroup("rows as read", "one write")
    counts = write_months(rows, str(tmp_path / "t"), months, as_read=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getJobInfo(job).stageIds for job in tracker.getJobIdsForGroup("rows as read")]
    assert len(stages) == 1 and len(stages[0]) == 1
    assert list(counts.values()) == [100] * 48
    assert spark.read.parquet(str(tmp_path / "t")).exceptAll(rows).isEmpty()


def test_tasks_write_their_months_without_sorting(spark, tmp_path):
    spark.sql(f"create table by_month (id long, month date) using csv partitioned by (month) location '{tmp_path}'")
    insert = "explain insert into by_month select id, date'2020-01-01' + int(id % 3) from range(9)"
    try:
        assert "Sort" in spark.sql(insert).first()[0]
        with open_months(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
    finally:
        spark.sql("drop table by_month")


def test_rejected_rows_keep_their_delivered_values(spark, data_root):
    folder = str(data_root / "sf0.001")
    fin = read_source(spark, folder, "features_financials")
    rejects = silver.financial_rejects(fin)
    assert rejects.columns == [*fin.columns, "reason"]
    assert rejects.count() and rejects.drop("reason").subtract(fin).isEmpty()
    attr = read_source(spark, folder, "features_attributes").drop("SSN")
    rejects = silver.attribute_rejects(read_source(spark, folder, "features_attributes"))
    assert rejects.count() and rejects.drop("reason").subtract(attr).isEmpty()
