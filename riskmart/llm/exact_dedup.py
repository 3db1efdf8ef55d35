"""Exact duplicates by a tree merge of sorted digest runs.

Every text becomes a digest, and the digests are dealt into runs by a hash of
the document id.  Runs meet in binomial rounds: each round clears the lowest
bits of the run number, so a fixed number of runs merge into one, and a
digest found in several of them keeps only its best row and their number.
After the last round one run holds each digest once.  The winners then go back
down the same tree.  A text with any number of copies therefore reaches each
task as one row per run, never as a group of all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.runtime import stored

ROUND_BITS = 5
ROUNDS = 2
KEY = ["digest", "proof"]


def digests(documents: DataFrame) -> DataFrame:
    """One row per document: id, length in code points, digest of the text
    without white space, a second hash that proves a match, its run, and a
    number of its own that tells repeated rows apart once the table is stored."""
    text = F.coalesce("text", F.lit(""))
    solid = documents.select("doc_id", F.char_length(text).alias("n"),
                             F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("solid"))
    return solid.select(
        "doc_id", "n",
        F.unhex(F.sha2("solid", 256)).alias("digest"),
        F.xxhash64("solid").alias("proof"),
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << ROUND_BITS * ROUNDS)).alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """The class of equal texts that each document belongs to.

    Texts are equal when they match without white space (space, tab to
    carriage return).  Of equal texts the longest original stays, then the
    smallest id, and of its repeated rows the first.  Returns one row per input
    row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` (true once in each
    class) and ``text_sha256``.  A null text counts as empty;
    other columns are ignored; an empty table gives an empty result.
    """
    leaves = stored(digests(documents), "exact_dedup")
    best = F.struct((-F.col("n")).alias("shorter"), F.col("doc_id").alias("id"), "row")
    level = leaves.select(*KEY, "run", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    levels = []
    for merged in range(ROUNDS + 1):
        level = level.groupBy(*KEY, "run").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        levels.append(level)
        if merged < ROUNDS:
            level = level.withColumn("run", F.shiftright("run", ROUND_BITS))
    top = levels.pop().where("copies > 1")
    down = top.select(*KEY, "run", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), F.col("copies").alias("group_size"))
    for level in reversed(levels):
        below = level.select(*KEY, F.col("run").alias("lower"), F.shiftright("run", ROUND_BITS).alias("run"))
        down = below.join(down, [*KEY, "run"]).select(*KEY, F.col("lower").alias("run"), "keep_id", "keep_row", "group_size")
    group = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return leaves.join(down, [*KEY, "run"], "left").select(
        "doc_id", keep.alias("keep_id"), group.alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
