"""Datamarts that are stopped, taken back, brought up to date and cleared of
customers, compared row by row with builds that never saw any of it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskmart.plans.datamart import FEATURE_TABLES, SILVER_SOURCES, STEPS, Datamart, build_datamart
from riskmart.schemas import LOANS
from riskmart.sources.raw import read_sources

from table_comparison import as_bag

RANGE = ("2023-08-01", "2023-09-01", "2024-01-01")
TABLES = [tuple(step.split("/")) for step in STEPS]


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return read_sources(spark, str(data_root / "sf0.001"))


def mart(spark, sources, root):
    return Datamart(spark, sources, str(root), *RANGE)


def contents(spark, sources, root):
    """All rows of all tables, as a new reader sees them."""
    reader = mart(spark, sources, root)
    return {name: as_bag(reader.read(*name).collect()) for name in TABLES}


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    build_datamart(spark, sources, str(root), *RANGE)
    return contents(spark, sources, root)


@pytest.fixture(scope="module")
def asked(sources):
    """Customers with rows in every table; one is written with a space after the id."""
    ids = sources[LOANS].where("snapshot_date between '2023-08-01' and '2023-09-01' and Customer_ID like '%7'").select("Customer_ID").distinct()
    return ids.select(F.concat("Customer_ID", F.lit(" ")).alias("Customer_ID"))


@pytest.fixture(scope="module")
def others(sources, asked):
    ids = asked.select(F.trim("Customer_ID").alias("_id"))
    return {name: rows.join(ids, F.trim("Customer_ID") == F.col("_id"), "left_anti") for name, rows in sources.items()}


def test_readers_never_see_parts_of_a_build(spark, sources, others, built, tmp_path):
    build_datamart(spark, sources, str(tmp_path), *RANGE)
    mart(spark, others, tmp_path).refresh()  # every table is written; the build stops before its switch
    assert contents(spark, sources, tmp_path) == built
    build_datamart(spark, others, str(tmp_path), *RANGE, delivery="others")
    assert contents(spark, sources, tmp_path) != built
    mart(spark, sources, tmp_path).versions.restore_previous()
    assert contents(spark, sources, tmp_path) == built


def test_only_changed_months_are_written(spark, sources, built, tmp_path):
    income = F.when(F.col("snapshot_date") != "2023-09-01", F.col("Annual_Income"))
    earlier = sources | {"features_financials": sources["features_financials"].withColumn("Annual_Income", income).orderBy("Customer_ID")}
    build_datamart(spark, earlier, str(tmp_path), *RANGE)
    before = mart(spark, sources, tmp_path).current
    audit = mart(spark, sources, tmp_path).refresh_changed()
    rebuilt = {(r.layer, r.table_name, str(r.snapshot_date)) for r in audit.where("rebuilt").collect()}
    financial = next(name for name in FEATURE_TABLES if SILVER_SOURCES[name][0] == "features_financials")
    assert rebuilt == {(layer, name, "2023-09-01") for layer, name in (("bronze", "features_financials"), ("silver", financial), ("gold", "feature_store"))}
    assert contents(spark, sources, tmp_path) == built
    after = mart(spark, sources, tmp_path).current
    moved = {(table, str(month)) for table, months in after.items() for month, run in months.items() if before[table].get(month) != run}
    assert {month for _, month in moved} == {"2023-09-01"} and len(moved) == 4
    assert mart(spark, sources, tmp_path).refresh_changed().where("rebuilt").isEmpty()


def shuffles(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_an_audit_counts_all_tables_together(spark, sources, tmp_path, capsys):
    audit = mart(spark, sources, tmp_path).audit()
    assert shuffles(audit, capsys) <= 2  # the counts and the months they are joined to
    assert sorted((r.layer, r.table_name, str(r.snapshot_date), r.rows) for r in audit.collect()) == sorted(
        (*table, month, 0) for table in TABLES[:-2] for month in RANGE[:2]
    )


def test_changed_months_are_found_in_any_rows(spark, tmp_path, capsys):
    """Deliveries made up for the test, with repeated rows, missing values and dates outside the run."""

    def delivery(rows):
        table = spark.createDataFrame(rows, "id string, note string, snapshot_date string")
        table = table.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
        return Datamart(spark, {"notes": table, "others": table.drop("note")}, str(tmp_path), *RANGE)

    first, second = "2023-08-01", "2023-09-01"
    rows = [("a", None, first), ("a", None, first), ("b", "", first), (None, None, second), ("c", "x", None), ("c", "x", "2023-08-15")]
    stored = delivery(rows)
    stored.refresh(steps=["bronze/notes", "bronze/others"])
    stored.switch()

    def changed(rows):
        return {(r.source, str(r.snapshot_date)) for r in delivery(rows).differences().collect()}

    assert changed(rows[::-1]) == changed(rows[:4]) == set()
    assert changed([*rows[:2], ("b", None, first), rows[3]]) == {("notes", first)}
    assert changed([rows[0], rows[2], rows[2], rows[3]]) == {("notes", first), ("others", first)}
    assert changed(rows[:3]) == {("notes", second), ("others", second)}
    assert changed([*rows, rows[3]]) == {("notes", second), ("others", second)}
    assert shuffles(delivery(rows).differences(), capsys) == 1
