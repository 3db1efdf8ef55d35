"""Gold layer: the label store and the feature store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.delinquency import dpd_flag, label_definition, label_rows
from riskmart.operators.joins import feature_rows, feature_rows_latest, with_features_known_at
from riskmart.schemas import CUSTOMER, FEATURE_STORE_COLUMNS, LABEL_DPD, LABEL_MOB, LABEL_SCHEMA, SNAPSHOT


def label_store(silver_loans: DataFrame, dpd: int = LABEL_DPD, mob: int = LABEL_MOB) -> DataFrame:
    """Each loan's outcome at exactly ``mob``: 1 when at least ``dpd`` days past due."""
    return label_rows(silver_loans, dpd, mob)


def label_store_definitions(
    silver_loans: DataFrame, thresholds: Iterable[int] = (30, 60, 90), mobs: Iterable[int] = (6, 7)
) -> DataFrame:
    """Labels for several thresholds and observation points in one scan.

    Rows at the requested mobs are fanned out over the thresholds with an
    ``explode`` of a literal array: no join, and the fan-out is fixed by the
    parameters.
    """
    thresholds = list(thresholds)
    rows = silver_loans.where(F.col("mob").isin(list(mobs)))
    fanned = rows.withColumn("_dpd", F.explode(F.array(*[F.lit(t) for t in thresholds])))
    return fanned.select(
        "loan_id",
        "Customer_ID",
        F.when(F.col("dpd") >= F.col("_dpd"), 1).otherwise(0).cast("int").alias("label"),
        F.concat(F.col("_dpd").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")).alias(
            "label_def"
        ),
        "snapshot_date",
    ).select(LABEL_SCHEMA.fieldNames())


def feature_store(fin: DataFrame, attr: DataFrame, click: DataFrame) -> DataFrame:
    """Silver financials, attributes and clickstream joined per customer-month."""
    return feature_rows(fin, attr, click)


def feature_store_latest(fin: DataFrame, attr: DataFrame, click: DataFrame) -> DataFrame:
    """The same rows, clickstream columns first, dated by the latest source."""
    return feature_rows_latest(fin, attr, click)


def labelled_features(
    silver_loans: DataFrame, features: DataFrame, dpd: int = LABEL_DPD, mob: int = LABEL_MOB
) -> DataFrame:
    """Each loan's label with what was known of the customer when the loan started.

    No feature is younger than the loan, so a model trained on these rows
    learns nothing that an underwriter could not have seen.
    """
    labels = silver_loans.where(F.col("mob") == mob).select(
        "loan_id",
        CUSTOMER,
        dpd_flag(dpd).alias("label"),
        F.lit(label_definition(dpd, mob)).alias("label_def"),
        F.col(SNAPSHOT).alias("label_date"),
        "loan_start_date",
    )
    values = [c for c in FEATURE_STORE_COLUMNS if c not in (CUSTOMER, SNAPSHOT)]
    return with_features_known_at(labels, features, "loan_start_date").select(*labels.columns, SNAPSHOT, *values)
