"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return them with their own columns.  ``run`` stores every stage's result
in the cluster's shared folder, so a failed stage restarts from its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import jobs, line_dedup, packing, secret_scan, simhash, toxicity
from riskmart.llm.runtime import stored

#: Words that a Python worker remembers in a stage.  Executors also hold what the
#: stages before left in memory, so it is lower than for an operator by itself.
REMEMBERED_WORDS = 150_000


def _recounted(documents: DataFrame) -> DataFrame:
    """``n_chars`` as the changed texts have it."""
    return documents.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model calls toxic."""
    model = toxicity.toxicity_model(docs, jobs.training_labels(spark, sf_dir))
    return docs.where(toxicity.toxicity(docs, model, REMEMBERED_WORDS) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long line runs, and documents that are nothing else."""
    found = line_dedup.without_repeated_runs(docs)
    return _recounted(found.where(r"deleted_lines = 0 or text rlike '\\S'").select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id,
    then the smallest hash of its columns.  Of rows equal in both, one stays."""
    rows = docs.withColumn("row_hash", F.xxhash64(*docs.columns))
    keyed = rows.select(F.struct("doc_id", "row_hash").alias("doc_id"), "text")
    groups = simhash.near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.MAX_BITS)
    counted = groups.groupBy("doc_id").agg(F.min("component_id").alias("kept"), F.count("*").alias("copies"))
    surplus = counted.where("doc_id != kept or copies > 1").select("doc_id.*", (F.col("doc_id") == F.col("kept")).alias("once"))
    surplus = stored(surplus, "near_duplicates")
    single = rows.join(surplus, ["doc_id", "row_hash"], "left_anti")
    repeated = rows.join(surplus.where("once"), ["doc_id", "row_hash"], "left_semi").dropDuplicates(["doc_id", "row_hash"])
    return single.unionByName(repeated).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    return _recounted(secret_scan.mask_secrets(docs, secret_scan.train_forest(spark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.packed_sequences(docs, jobs.vocabulary(jobs.PACKING_VOCABULARY), jobs.SEQUENCE_TOKENS, remembered=REMEMBERED_WORDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
