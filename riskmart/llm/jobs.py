"""The corpus operators applied to whole tables with production settings.

Each function takes a session and a folder of ``<table>.parquet`` files.  The
tokenizer files lie in the folder that ``TOKENIZER_DIR`` names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import (
    byte_pair,
    centroid_clusters,
    exact_dedup,
    harmonic_packing,
    html_text,
    lattice_dedup,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    spelling_variants,
    toxicity,
    word_pieces,
)

PAIR_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
SHINGLE_WORDS, MAX_BITS = 3, 2
SEQUENCE_TOKENS = 2048
SHORT_SEQUENCE_TOKENS = 1024
#: One word in so many is misspelt on purpose, to see that variants are found.
MISSPELT = 199


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    return line_dedup.without_repeated_runs(table(spark, folder, "documents")).select("doc_id", "text", "deleted_lines")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links at cosine 0.9 or more, and its component."""
    return lattice_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.main_text(table(spark, folder, "pages"), html_text.trained_labeller())
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return word_pieces.piece_counts(table(spark, folder, "documents"), vocabulary(PAIR_VOCABULARY))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that models may learn from; a fifth is held out."""
    return table(spark, folder, "labels").where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score."""
    documents = table(spark, folder, "documents")
    model = toxicity.toxicity_model(documents, training_labels(spark, folder))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret found in the documents."""
    return secret_scan.find_secrets(table(spark, folder, "documents"), secret_scan.train_forest(spark))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    return packing.packed_sequences(table(spark, folder, "documents"), vocabulary(PACKING_VOCABULARY), SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of equal texts and the row that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    return byte_pair.round_trip(table(spark, folder, "documents"), vocabulary(PAIR_VOCABULARY))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and how far it lies from the centroid."""
    found = centroid_clusters.centroid_clusters(table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")


def short_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a short training sequence for every piece of every document."""
    return harmonic_packing.harmonic_sequences(table(spark, folder, "documents"), vocabulary(PAIR_VOCABULARY), SHORT_SEQUENCE_TOKENS)


def misspelt_words(documents: DataFrame) -> DataFrame:
    """Every word of the documents, some of them without one of their letters.
    Which ones, and which letter, follows from a checksum of document and word."""
    words = documents.select("doc_id", F.explode(spelling_variants.words_of(F.col("text"))).alias("word"))
    marked = words.withColumn("mark", F.crc32(F.concat_ws(":", "doc_id", "word")))
    at = (F.col("mark") % F.char_length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return marked.select(F.when(F.col("mark") % MISSPELT == 0, shorter).otherwise(F.col("word")).alias("word"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents, the usual form it is a variant of,
    and where following such forms ends."""
    return spelling_variants.spelling_variants(misspelt_words(table(spark, folder, "documents")))
