"""A classifier of the 60-days-past-due label, trained on the feature store.

Each loan is paired with its borrower's latest features up to the day the loan
started (the profile an underwriter would have seen), so no feature comes
from after the decision.  Loans with an outcome are split into training and held-out
sets by a hash of the loan id, which is stable across runs and needs no
random sampling.  Training and scoring are Spark ML jobs: the features are
assembled and scaled on executors, and logistic regression is fitted with
distributed gradient steps.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.delinquency import dpd_flag
from riskmart.operators.joins import with_features_known_at
from riskmart.schemas import (
    CLICK_FEATURES,
    CUSTOMER,
    FINANCIAL_DECIMAL_COLUMNS,
    FINANCIAL_INTEGER_COLUMNS,
    LABEL_DPD,
    LABEL_MOB,
    LOAN_TYPE_COUNT_COLUMNS,
)

NUMERIC_FEATURES = (
    *FINANCIAL_DECIMAL_COLUMNS,
    *FINANCIAL_INTEGER_COLUMNS,
    "Num_of_Loan",
    "Credit_History_Age",
    *LOAN_TYPE_COUNT_COLUMNS,
    "Age",
    "has_SSN",
    *CLICK_FEATURES,
)
HOLDOUT_BUCKETS = 5  # one loan in five is held out
BACKTEST_CUTOFF = "2024-06-01"  # last label month that a backtested model learns from


def loans_to_score(silver_loans: DataFrame, features: DataFrame, dpd: int = LABEL_DPD, mob: int = LABEL_MOB) -> DataFrame:
    """Every loan with its customer's features from when the loan started.

    ``label`` is NULL and ``split`` is ``open`` for loans not seen at ``mob`` yet.
    """
    label = F.max(F.when(F.col("mob") == mob, dpd_flag(dpd))).alias("label")
    loans = silver_loans.groupBy("loan_id", CUSTOMER, "loan_start_date").agg(label)
    held_out = (F.abs(F.xxhash64("loan_id")) % HOLDOUT_BUCKETS) == 0
    split = F.when(F.col("label").isNull(), F.lit("open")).when(held_out, F.lit("test")).otherwise(F.lit("train"))
    return with_features_known_at(loans, features, "loan_start_date").select(
        *loans.columns, split.alias("split"), *NUMERIC_FEATURES
    )


def fitted_score(train: DataFrame) -> Column:
    """Probability of default as a column expression, fitted on ``train``.

    Fitting is a Spark ML pipeline (median imputation, scaling by standard
    deviation, logistic regression).  Scoring applies the fitted parameters
    as ``1 / (1 + exp(-(b + sum(w_i * x_i / s_i))))`` with missing ``x_i``
    replaced by their training medians: it runs inside whole-stage code
    generation, needs no vector columns, and ships only the parameters (one
    number per feature) with the plan.
    """
    columns = list(NUMERIC_FEATURES)
    imputed = [f"{c}_filled" for c in columns]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=columns, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    numbers = train.select(*[F.col(c).cast("double").alias(c) for c in ["label", *columns]])
    if numbers.select("label").distinct().count() < 2:
        return F.lit(0.5)  # one kind of label tells nothing about risk
    imputer, _, scaler, regression = pipeline.fit(numbers).stages
    medians = imputer.surrogateDF.first().asDict()
    score = F.lit(float(regression.intercept))
    for name, deviation, weight in zip(columns, scaler.std.toArray(), regression.coefficients.toArray()):
        if deviation == 0.0 or weight == 0.0:
            continue
        x = F.col(name).cast("double")
        filled = F.when(x.isNull() | F.isnan(x), F.lit(medians[name])).otherwise(x)
        score = score + filled * F.lit(float(weight) / float(deviation))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def train_and_score(loans: DataFrame) -> DataFrame:
    """Fit on the training loans of ``loans_to_score`` and score all of them.

    Returns one row per loan, customer and start date, with label, split and
    probability of default; repeated feature rows give their mean score.
    """
    score = fitted_score(loans.where(F.col("split") == "train"))
    return loans.groupBy("loan_id", CUSTOMER, "loan_start_date", "label", "split").agg(F.avg(score).alias("probability"))


def score_bands(scored: DataFrame, path: str, bands: int = 10) -> DataFrame:
    """``scored`` with a ``band`` of equal size for each row, 1 the highest scores.

    Rows are sorted across tasks by score and stored at ``path``.  A row's
    rank is its place in its task's range plus the rows in the ranges before,
    so no task ever holds all rows.  A hash breaks ties, which spreads a very
    common score over several ranges.
    """
    order = [F.desc("score"), F.asc("tie")]
    ranged = scored.withColumn("tie", F.xxhash64(*scored.columns)).repartitionByRange(*order)
    ranged.withColumn("lane", F.spark_partition_id()).write.parquet(path)
    stored = scored.sparkSession.read.parquet(path)
    sizes = stored.groupBy("lane").agg(F.count(F.lit(1)).alias("size"))
    upto = Window.orderBy("lane")  # one row per task of the sort
    sizes = sizes.select(
        "lane", (F.sum("size").over(upto) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy()).alias("total")
    )
    rank = F.col("before") + F.row_number().over(Window.partitionBy("lane").orderBy(*order)) - 1
    band = F.floor(rank * bands / F.col("total")).cast("int") + 1
    return stored.join(sizes, "lane").select(*scored.columns, band.alias("band"))


def backtest(labelled: DataFrame, path: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Bad rate by score band for labels seen after ``cutoff``, from a model
    that learned only from labels up to then.  Ranked rows are stored at ``path``."""
    known = F.col("label_date") <= F.lit(cutoff).cast("date")
    score = fitted_score(labelled.where(known))
    banded = score_bands(labelled.where(~known).select("loan_id", "label", score.alias("score")), path)
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("label").alias("bads"),
        F.avg("label").alias("bad_rate"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
