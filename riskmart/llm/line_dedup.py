"""Repeated runs of lines, found with a suffix array over line numbers.

Every line becomes a number.  A line that occurs once cannot lie in a repeated
run, so such lines cut the documents into islands of repeated lines.  Islands
too short for a run worth deleting go at once, and of islands that are equal
as a whole all but the first are later copies.  The suffixes of the others are
sorted by prefix doubling: their ranks by the first 2^k lines, taken in pairs
2^k lines apart, rank them by the first 2^(k+1).  Suffixes with a common
prefix are an interval of the sorted order, and all but the earliest suffix of
an interval start a later copy.  It is enough to look at the shortest prefixes
and the shortest ends that are long enough to delete: together they cover
every maximal repeated run.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.runtime import stored

JOB = "line_dedup"


def _document_key():
    """Tells documents apart even where an id repeats."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def numbered_lines(documents: DataFrame) -> DataFrame:
    """One row per line: document, place, number and words.  The number has
    128 bits of hash, so equal numbers mean equal lines."""
    lines = documents.select(_document_key().alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    number = F.struct(F.xxhash64("line").alias("x"), F.xxhash64(F.lit("line"), "line").alias("y"))
    return lines.select("doc", "at", number.alias("number"), F.regexp_count("line", F.lit(r"\S+")).alias("words"))


def _islands(lines: DataFrame, min_words: int) -> DataFrame:
    """Unbroken runs of lines that occur more than once, each with at least
    ``min_words`` words: ``doc``, ``start`` and its ``lines``."""
    repeated = stored(lines.groupBy("number").count().where("count > 1").select("number"), JOB)
    line = F.struct("at", "number", "words")
    found = lines.join(repeated, "number", "left_semi").groupBy("doc").agg(F.sort_array(F.collect_set(line)).alias("lines"))
    found = found.select("doc", F.posexplode("lines").alias("nth", "line"))
    found = found.groupBy("doc", (F.col("line.at") - F.col("nth")).alias("island")).agg(F.sort_array(F.collect_list("line")).alias("lines"))
    words = F.aggregate("lines", F.lit(0).cast("long"), lambda total, one: total + one.words)
    return found.where(words >= min_words).select("doc", F.col("lines")[0]["at"].alias("start"), "lines")


def long_enough(words: list[int], least: int) -> list[dict[str, int]]:
    """The shortest runs of at least ``least`` words: for each line that can
    start one the shortest from there, for each that can end one the shortest
    up to there."""
    runs, start, total = set(), 0, 0
    for end, count in enumerate(words):
        total += count
        if total < least:
            continue
        while total >= least:
            runs.add((start, end + 1 - start))
            total -= words[start]
            start += 1
        start -= 1
        total += words[start]
        runs.add((start, end + 1 - start))
    return [{"skip": start, "size": size} for start, size in sorted(runs)]


def _shortest_runs(least: int):
    kind = pa.list_(pa.struct([("skip", pa.int32()), ("size", pa.int32())]))

    @F.arrow_udf("array<struct<skip:int,size:int>>")
    def runs(words: pa.Array) -> pa.Array:
        return pa.array([long_enough(w, least) for w in words.to_pylist()], kind)

    return runs


def _sorted_ranks(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """``suffixes`` with their rank in the order of ``by``; those that share it
    with no other are left out, since nothing longer can repeat there."""
    groups = suffixes.groupBy(*by).agg(F.count("*").alias("members")).where("members > 1")
    ranks = groups.orderBy(*by).select(*by, F.monotonically_increasing_id().alias("place"))
    ranked = suffixes.join(stored(ranks, JOB), by)
    return stored(ranked.select("doc", "at", F.col("place").alias("rank")), JOB)


def _later_runs(islands: DataFrame, min_words: int) -> DataFrame:
    """``doc``, ``at`` and ``size`` of runs that an earlier run equals."""
    runs = islands.select("doc", "start", F.explode(_shortest_runs(min_words)("lines.words")).alias("run"))
    power = F.floor(F.log2("size")).cast("int")
    runs = runs.select("doc", (F.col("start") + F.col("run.skip")).alias("at"), F.col("run.size").alias("size"))
    runs = stored(runs.withColumn("power", power), JOB)
    lines = islands.select("doc", F.inline("lines"))
    levels = [_sorted_ranks(lines, ["number"])]
    for k in range(runs.agg(F.max("power")).first()[0] or 0):
        ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(2**k, 2**k)
        pairs = levels[-1].withColumn("next", F.max("rank").over(ahead)).where("next is not null")
        levels.append(_sorted_ranks(pairs, ["rank", "next"]))
    ranks = reduce(DataFrame.unionByName, (level.withColumn("power", F.lit(k)) for k, level in enumerate(levels)))
    tail = runs.withColumn("end", F.col("at") + F.col("size") - F.pow(F.lit(2), "power").cast("int"))
    tail = tail.join(ranks.withColumnRenamed("rank", "head"), ["doc", "at", "power"])
    tail = tail.join(ranks.select("doc", F.col("at").alias("end"), "power", "rank"), ["doc", "end", "power"])
    return _all_but_first(tail.select("doc", "at", "size", F.struct("size", "head", "rank").alias("content")))


def _all_but_first(runs: DataFrame) -> DataFrame:
    """Runs whose ``content`` occurs earlier, by document id and line, and not
    overlapping: of a line repeated many times in a row, one whole run stays."""
    place = F.struct("doc", "at")
    runs = stored(runs, JOB)
    first = runs.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("members"))
    first = stored(first.where("members > 1").drop("members"), JOB)
    apart = (F.col("doc") != F.col("first.doc")) | (F.col("at") >= F.col("first.at") + F.col("size"))
    return runs.join(first, "content").where(apart).select("doc", "at", "size")


def without_repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted from
    ``text``, and the number of lines deleted in ``deleted_lines``.

    A run is one or more whole lines with at least ``min_words`` words in all.
    Its first copy, by document id and line, stays; shorter repeats stay too.
    A text that consists of later copies becomes empty; an empty table gives an
    empty result.  Rows that repeat both
    id and text get equal results.  A null text stays null; other columns pass
    unchanged, except that a column named ``deleted_lines`` is replaced.
    """
    islands = stored(_islands(stored(numbered_lines(documents), JOB), min_words), JOB)
    numbers = F.col("lines.number")
    content = F.struct(F.xxhash64(numbers).alias("x"), F.xxhash64(F.lit("run"), numbers).alias("y"))
    whole = islands.select("doc", F.col("start").alias("at"), F.size("lines").alias("size"), content.alias("content"))
    copies = stored(_all_but_first(whole), JOB)
    firsts = islands.join(copies.withColumnRenamed("at", "start"), ["doc", "start"], "left_anti")
    shared = stored(_islands(stored(firsts.select("doc", F.inline("lines")), JOB), min_words), JOB)
    later = copies.unionByName(_later_runs(shared, min_words))
    spans = F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1))
    later = stored(later.groupBy("doc").agg(F.array_distinct(F.flatten(spans)).alias("deleted")), JOB)
    documents = documents.drop("deleted_lines")
    # The table of deletions grows with the corpus, so it is never broadcast.
    found = documents.withColumn("doc", _document_key()).join(later.hint("merge"), "doc", "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "deleted")
    text = F.when(F.col("deleted").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return found.select(*(text.alias(c) if c == "text" else F.col(c) for c in documents.columns), F.coalesce(F.size("deleted"), F.lit(0)).alias("deleted_lines"))
