"""Ready-to-run jobs over a landing folder of delivered tables.

Each function takes a session and the folder holding the delivered
``<table>.parquet`` files, runs one job of the datamart with its default
parameters, and returns the job's result as a DataFrame.  Jobs that store
tables write them under a fresh folder of the cluster's shared
``spark.checkpoint.dir`` and return what they read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions.dates import month_starts
from riskmart.models.default_risk import backtest, loans_to_score, train_and_score
from riskmart.operators import cleaning, joins
from riskmart.operators.delinquency import dpd_flag
from riskmart.operators.profiling import rows_by_month
from riskmart.operators.snapshots import snapshot_filter as filter_snapshots
from riskmart.plans import feature_quality, forecast, gold, profiles, reports, silver
from riskmart.plans.datamart import STEPS, Datamart, build_datamart
from riskmart.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER,
    DEFAULT_END,
    DEFAULT_RUN_DATE,
    DEFAULT_START,
    FEATURE_STORE,
    FEATURE_STORE_SCHEMA,
    FINANCIALS,
    LABEL_DPD,
    LABEL_MOB,
    LABEL_SCHEMA,
    LABEL_STORE,
    LOANS,
    OUTCOME_END,
    SILVER_ATTRIBUTE_SCHEMA,
    SILVER_ATTRIBUTES,
    SILVER_CLICKSTREAM,
    SILVER_CLICKSTREAM_SCHEMA,
    SILVER_FINANCIAL_SCHEMA,
    SILVER_FINANCIALS,
    SILVER_LOAN_SCHEMA,
    SILVER_LOANS,
    SNAPSHOT,
)
from riskmart.sources import csv as csv_io
from riskmart.sources.raw import read_csv_sources, read_source, read_sources
from riskmart.sources.store import (
    Progress,
    new_run_folder,
    publish_version,
    read_table,
    version_path,
    write_months,
)
from riskmart.streaming import streams

START, END, RUN_DATE = DEFAULT_START, DEFAULT_END, DEFAULT_RUN_DATE
MONTHS = month_starts(START, END)


# Inputs ---------------------------------------------------------------------
def _snapshots(spark: SparkSession, folder: str, table: str, start: str = START, end: str = END) -> DataFrame:
    return filter_snapshots(read_source(spark, folder, table), start, end)


def silver_loans_rows(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return silver.silver_loans(_snapshots(spark, folder, LOANS, start, end))


def silver_financial_rows(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return silver.silver_financials(_snapshots(spark, folder, FINANCIALS, start, end))


def silver_attribute_rows(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return silver.silver_attributes(_snapshots(spark, folder, ATTRIBUTES, start, end))


def silver_clickstream_rows(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return silver.silver_clickstream(_snapshots(spark, folder, CLICKSTREAM, start, end))


def label_rows(spark: SparkSession, folder: str) -> DataFrame:
    return gold.label_store(silver_loans_rows(spark, folder))


def stored_feature_silver(
    spark: SparkSession,
    folder: str,
    job: str,
    names=(SILVER_FINANCIALS, SILVER_ATTRIBUTES, SILVER_CLICKSTREAM),
    start: str = START,
    end: str = END,
) -> list[DataFrame]:
    """The silver feature tables in ``names``, stored and read back.

    Joins run over stored silver, as in the layered build: the stored tables
    carry plain typed columns, so the join's plan stays small however many
    repair rules produced them.
    """
    root = new_run_folder(spark, job)
    known = {
        SILVER_FINANCIALS: (silver_financial_rows, SILVER_FINANCIAL_SCHEMA),
        SILVER_ATTRIBUTES: (silver_attribute_rows, SILVER_ATTRIBUTE_SCHEMA),
        SILVER_CLICKSTREAM: (silver_clickstream_rows, SILVER_CLICKSTREAM_SCHEMA),
    }
    for name in names:
        write_months(known[name][0](spark, folder, start, end), f"{root}/{name}", month_starts(start, end))
    return [read_table(spark, f"{root}/{name}", known[name][1]) for name in names]


def feature_store_rows(
    spark: SparkSession, folder: str, job: str = "feature_store", start: str = START, end: str = END
) -> DataFrame:
    return gold.feature_store(*stored_feature_silver(spark, folder, job, start=start, end=end))


def _stored(spark: SparkSession, df: DataFrame, job: str, name: str, schema) -> DataFrame:
    """Store ``df`` by month under a fresh folder and read it back."""
    path = f"{new_run_folder(spark, job)}/{name}"
    write_months(df, path, MONTHS)
    return read_table(spark, path, schema)


# Bronze and silver ---------------------------------------------------------------
def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store every source's snapshot rows uncleaned; rows stored per table and month."""
    mart = Datamart(spark, read_sources(spark, folder), new_run_folder(spark, "bronze_ingest"), START, END)
    mart.refresh(steps=[s for s in STEPS if s.startswith("bronze/")])
    mart.switch()
    return mart.audit(["bronze"]).where(F.col("rows") > 0).select("table_name", SNAPSHOT, "rows")


def silver_loans(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, silver_loans_rows(spark, folder), "silver_loans", SILVER_LOANS, SILVER_LOAN_SCHEMA)


def silver_financials(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(
        spark, silver_financial_rows(spark, folder), "silver_financials", SILVER_FINANCIALS, SILVER_FINANCIAL_SCHEMA
    )


def silver_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(
        spark, silver_attribute_rows(spark, folder), "silver_attributes", SILVER_ATTRIBUTES, SILVER_ATTRIBUTE_SCHEMA
    )


def silver_clickstream(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(
        spark, silver_clickstream_rows(spark, folder), "silver_clickstream", SILVER_CLICKSTREAM, SILVER_CLICKSTREAM_SCHEMA
    )


def silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """All four silver tables for the range; rows written per table and month."""
    mart = Datamart(
        spark, read_sources(spark, folder), new_run_folder(spark, "silver_backfill"), START, END,
        silver_from_sources=True,
    )
    mart.refresh(steps=[s for s in STEPS if s.startswith("silver/")])
    mart.switch()
    return mart.audit(["silver"]).select("table_name", SNAPSHOT, "rows")


def snapshot_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _snapshots(spark, folder, LOANS)


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.row_count_audit(spark, read_sources(spark, folder), START, END)


def bronze_date_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows outside every snapshot month; counts per table and reason."""
    root = new_run_folder(spark, "bronze_date_rejects")
    sources = read_sources(spark, folder).items()
    return profiles.reject_counts(
        {name: stored_rows(profiles.date_rejects(rows, START, END), f"{root}/{name}") for name, rows in sources}
    )


def stored_rows(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` stored whole at ``path`` and read back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _reject_store(spark: SparkSession, rejects: DataFrame, job: str) -> DataFrame:
    return stored_rows(rejects, f"{new_run_folder(spark, job)}/quarantine").select("Customer_ID", SNAPSHOT, "reason")


def silver_financials_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _reject_store(spark, silver.financial_rejects(_snapshots(spark, folder, FINANCIALS)), "silver_financials_rejects")


def silver_attributes_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _reject_store(spark, silver.attribute_rejects(_snapshots(spark, folder, ATTRIBUTES)), "silver_attributes_rejects")


# Column cleaning -------------------------------------------------------------------
def _fin(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, FINANCIALS)


def clean_decimal_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_decimal_columns(_fin(spark, folder))


def clean_integer_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_integer_columns(_fin(spark, folder))


def clean_digit_run_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_digit_run_columns(_fin(spark, folder))


def clean_signed_float_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_signed_float_columns(_fin(spark, folder))


def credit_history_years(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.credit_history_years(_fin(spark, folder))


def split_loan_list(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.split_loan_list(_fin(spark, folder))


def recount_loans(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.recount_loans(_fin(spark, folder))


def loan_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.loan_type_frequencies(_fin(spark, folder))


def loan_type_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.loan_type_columns(_fin(spark, folder))


def placeholder_to_unknown(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.placeholder_values(_fin(spark, folder), FINANCIALS, "Credit_Mix").unionByName(
        cleaning.placeholder_values(read_source(spark, folder, ATTRIBUTES), ATTRIBUTES, "Occupation")
    )


def validate_payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.validate_payment_behaviour(_fin(spark, folder))


# Gold ----------------------------------------------------------------------------
def label_store(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, label_rows(spark, folder), "label_store", LABEL_STORE, LABEL_SCHEMA)


def feature_store(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(spark, feature_store_rows(spark, folder), "feature_store", FEATURE_STORE, FEATURE_STORE_SCHEMA)


def feature_store_latest(spark: SparkSession, folder: str) -> DataFrame:
    return gold.feature_store_latest(*stored_feature_silver(spark, folder, "feature_store_latest"))


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    fin, attr = stored_feature_silver(spark, folder, "join_customer", (SILVER_FINANCIALS, SILVER_ATTRIBUTES))
    return joins.join_customer(fin, attr)


def _published(spark: SparkSession, df: DataFrame, job: str, name: str, schema) -> DataFrame:
    path = version_path(new_run_folder(spark, job), name, RUN_DATE, START, END)
    publish_version(df, path)
    return read_table(spark, path, schema)


def label_store_publish(spark: SparkSession, folder: str) -> DataFrame:
    return _published(spark, label_rows(spark, folder), "label_store_publish", LABEL_STORE, LABEL_SCHEMA)


def feature_store_publish(spark: SparkSession, folder: str) -> DataFrame:
    return _published(
        spark, feature_store_rows(spark, folder, "feature_store_publish"), "feature_store_publish", FEATURE_STORE,
        FEATURE_STORE_SCHEMA,
    )


def label_store_multi_definition(spark: SparkSession, folder: str) -> DataFrame:
    return gold.label_store_definitions(silver_loans_rows(spark, folder))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five label rows by loan, observation month and label."""
    return label_rows(spark, folder).orderBy("loan_id", "snapshot_date", "label").limit(5)


# Datamart ------------------------------------------------------------------------
def datamart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and both gold stores for the range, published; the audit."""
    return build_datamart(spark, read_sources(spark, folder), new_run_folder(spark, "datamart_build"), START, END, RUN_DATE)


def datamart_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer built from a folder of delivered CSV files; the feature store,
    with the columns that no schema names."""
    mart = Datamart(spark, read_csv_sources(spark, folder), new_run_folder(spark, "datamart_from_csv"), START, END, RUN_DATE)
    mart.refresh(steps=[s for s in mart.steps if not s.startswith("publish/")])
    mart.switch()
    return mart.read("gold", FEATURE_STORE)


def datamart_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A build stopped after its bronze layer and first silver table, then
    started again with the same parameters: the restart skips the committed
    steps and finishes as an uninterrupted build."""
    sources = read_sources(spark, folder)
    root = new_run_folder(spark, "datamart_resume")
    first_part = [s for s in STEPS if s.startswith("bronze/")] + [f"silver/{SILVER_LOANS}"]
    stopped = Datamart(spark, sources, root, START, END, RUN_DATE)
    stopped.refresh(steps=first_part, progress=Progress(spark, root, stopped.run_key()))
    return build_datamart(spark, sources, root, START, END, RUN_DATE)


# Reports ---------------------------------------------------------------------------
def bad_rate_curve(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bad_rate_curve(silver_loans_rows(spark, folder))


def bad_rate_curve_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bad_rate_curve_thresholds(silver_loans_rows(spark, folder))


def vintage_bad_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vintage_bad_rate(silver_loans_rows(spark, folder))


def label_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_rate_by_month(label_rows(spark, folder))


def delinquency_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delinquency_transitions(silver_loans_rows(spark, folder))


def roll_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.roll_rate_by_month(silver_loans_rows(spark, folder))


def delinquency_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Loans expected to be late in each month after the last full one, and those that were."""
    loans = silver_loans_rows(spark, folder, START, OUTCOME_END)
    root = new_run_folder(spark, "delinquency_forecast_backtest")
    return forecast.forecast_backtest(spark, loans, END, lambda rows, name: stored_rows(rows, f"{root}/{name}"))


def delinquency_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delinquency_summary_by_month(silver_loans_rows(spark, folder))


def customer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_exposure(silver_loans_rows(spark, folder))


def mob_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mob_consistency_check(read_source(spark, folder, LOANS))


def loan_ledger_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loans whose balance or arrears don't follow from their payments."""
    return reports.loan_ledger_check(_snapshots(spark, folder, LOANS))


def default_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Default risk of every loan whose customer was known when it started,
    loans without an outcome yet included."""
    rows = loans_to_score(silver_loans_rows(spark, folder), feature_store(spark, folder))
    return train_and_score(stored_rows(rows, f"{new_run_folder(spark, 'default_risk_model')}/loans"))


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Loan labels with the customer's features from when the loan started."""
    return gold.labelled_features(silver_loans_rows(spark, folder), feature_store(spark, folder))


def feature_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """How well each feature tells loans that turn bad from the others, by decile."""
    root = new_run_folder(spark, "feature_information_value")
    rows = stored_rows(labelled_features(spark, folder), f"{root}/loans")
    columns = [c for c in FEATURE_STORE_SCHEMA.fieldNames() if c not in (CUSTOMER, SNAPSHOT)]
    return feature_quality.information_value(rows, columns, f"{root}/ranked")


def feature_stability_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature has drifted from the first month."""
    ranked = f"{new_run_folder(spark, 'feature_stability_by_month')}/ranked"
    return feature_quality.stability_by_month(feature_store(spark, folder), ranked)


def feature_correlation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Which features repeat each other, by calendar year."""
    return feature_quality.correlation_by_year(feature_store(spark, folder))


def training_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Why labelled loans never reach the table that risk models learn from."""
    labels = silver_loans_rows(spark, folder).where(F.col("mob") == LABEL_MOB)
    fin, attr, click = stored_feature_silver(spark, folder, "training_loss_audit")
    return reports.training_loss_audit(
        labels.select(CUSTOMER, "loan_start_date", dpd_flag(LABEL_DPD).alias("label")),
        {
            "kept": gold.feature_store(fin, attr, click),
            "financials_missing": _snapshots(spark, folder, FINANCIALS),
            "financials_rejected": fin,
            "attributes_missing": _snapshots(spark, folder, ATTRIBUTES),
            "attributes_rejected": attr,
            "clickstream_missing": click,
        },
    )


def default_risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Bad rates by score band on label months after those the model learned from."""
    root = new_run_folder(spark, "default_risk_backtest")
    return backtest(stored_rows(labelled_features(spark, folder), f"{root}/loans"), f"{root}/ranked")


def label_outcome_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well lateness at each month on book foretells a matured loan's outcome."""
    loans = silver_loans_rows(spark, folder)
    outcomes = stored_rows(reports.final_outcomes(loans), f"{new_run_folder(spark, 'label_outcome_backtest')}/outcomes")
    return reports.label_outcome_backtest(loans, outcomes)


def customer_repayment_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_repayment_history(silver_loans_rows(spark, folder))


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    loans = _snapshots(spark, folder, LOANS).select(SNAPSHOT)
    counts = rows_by_month(loans, spark, START, END, "loan_rows")
    return counts.select(F.col(SNAPSHOT).alias("month_start"), "loan_rows")


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver loans read back for June to August 2023 only."""
    path = f"{new_run_folder(spark, 'snapshot_scan')}/{SILVER_LOANS}"
    write_months(silver_loans_rows(spark, folder), path, MONTHS)
    return read_table(spark, path, SILVER_LOAN_SCHEMA, month_starts("2023-06-01", "2023-08-01"))


# Profiles -----------------------------------------------------------------------------
def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.non_null_counts(read_sources(spark, folder))


def distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_profile(read_sources(spark, folder, (FINANCIALS, ATTRIBUTES)))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_domains(_fin(spark, folder), read_source(spark, folder, ATTRIBUTES))


def token_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.token_vocabulary(_fin(spark, folder))


def histogram_fixed(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.histogram_fixed(spark, _fin(spark, folder))


def histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.histogram_auto(spark, _fin(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_key_report(read_sources(spark, folder))


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.join_loss_audit(
        spark, silver_financial_rows(spark, folder), silver_attribute_rows(spark, folder),
        silver_clickstream_rows(spark, folder), START, END,
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_customers(read_sources(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_profile(read_sources(spark, folder))


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_column_quantiles(silver_financial_rows(spark, folder))


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_top_values(read_sources(spark, folder, (FINANCIALS, ATTRIBUTES)))


# CSV ------------------------------------------------------------------------------------
def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Label store exported as CSV with a header, read back as text."""
    path = f"{new_run_folder(spark, 'csv_sink')}/label_store_csv"
    csv_io.write_csv(label_rows(spark, folder), path)
    return csv_io.read_csv_strings(spark, path, LABEL_SCHEMA.fieldNames(), na_tokens=False)


# Streams ---------------------------------------------------------------------------------
def _stream_out(spark: SparkSession, job: str) -> str:
    return new_run_folder(spark, job)


def loan_stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    return streams.loan_stream_silver(spark, folder, _stream_out(spark, "loan_stream_silver"))


def clickstream_stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    return streams.clickstream_stream_silver(spark, folder, _stream_out(spark, "clickstream_stream_silver"))


def label_store_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.label_store_stream(spark, folder, _stream_out(spark, "label_store_stream"))


def loan_stream_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return streams.loan_stream_month_counts(spark, folder, _stream_out(spark, "loan_stream_month_counts"))


def first_delinquency_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.first_delinquency_stream(spark, folder, _stream_out(spark, "first_delinquency_stream"))


def feature_store_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.feature_store_stream(spark, folder, _stream_out(spark, "feature_store_stream"))

