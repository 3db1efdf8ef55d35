"""SimHash near-duplicates through deletion variants of fingerprint segments."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import smallest_reachable
from riskmart.llm.runtime import alone, stored

BITS = 64
#: Shingles hashed at a time, which bounds memory on very long texts.
BLOCK = 1 << 15
#: Fingerprints sharing a variant above which they are linked without comparing all with all.
CROWD = 4096


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The text's 64 majority bits, as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case.  Each run of
    ``shingle`` words, or the whole text if it has fewer, votes with its XXH64
    (seed 42).  A text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > len(ends), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """Column of signed 64-bit fingerprints of a text column."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        of_text = alone(text_fingerprint)
        return pa.array([of_text(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Bit ranges: so few that, of two fingerprints with at most ``max_bits``
    differing bits, one segment differs in at most one bit."""
    count = max(2, max_bits // 2 + 1)
    edges = [BITS * i // count for i in range(count + 1)]
    return list(zip(edges, edges[1:]))


def variant_masks(max_bits: int) -> list[tuple[int, int]]:
    """(mask, tag) for each deletion variant: one segment without one of its
    bits.  The tag, set in bits of another segment, names the deleted bit."""
    return [
        (_signed((1 << high) - (1 << low) & ~(1 << bit)), _signed(bit << (high if high < BITS else 0)))
        for low, high in _segments(max_bits) for bit in range(low, high)
    ]


def _variants(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    keys = F.array(*(F.col("print").bitwiseAND(F.lit(m)).bitwiseOR(F.lit(t)) for m, t in masks))
    return prints.select("print", "first", F.explode(keys).alias("key"))


def _pairs(variants: DataFrame, max_bits: int) -> DataFrame:
    left = variants.select("key", F.col("print").alias("p"), F.col("first").alias("a"))
    right = variants.select("key", F.col("print").alias("q"), F.col("first").alias("b"))
    close = F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_bits
    # Each fingerprint has dozens of variants, which Spark's size estimate leaves out.
    return left.join(right.hint("merge"), (left.key == right.key) & (F.col("p") < F.col("q")) & close).select("a", "b")


def _crowded_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded segments, where comparing all with
    all would be quadratic.  Two fingerprints within ``max_bits`` agree once the
    right ``max_bits`` bits are deleted, and at most 2^max_bits distinct ones can
    agree that way, so each group stays tiny."""
    masks = [_signed((1 << BITS) - 1 - sum(1 << b for b in bits)) for bits in combinations(range(BITS), max_bits)]
    cut = F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("print").bitwiseAND(m)))
    groups = prints.select("first", cut.alias("mask", "rest")).groupBy("mask", "rest")
    alike = groups.agg(F.collect_list("first").alias("alike")).where("size(alike) > 1")
    return alike.select(F.explode("alike").alias("a"), F.array_min("alike").alias("b")).where("a != b")


def fingerprint_links(prints: DataFrame, max_bits: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits``.

    ``prints`` holds distinct fingerprints (``print``) with an id (``first``).
    """
    variants = _variants(prints, variant_masks(max_bits))
    whole = [F.lit(_signed((1 << high) - (1 << low))) for low, high in _segments(max_bits)]
    values = F.posexplode(F.array(*(F.col("print").bitwiseAND(mask) for mask in whole)))
    sizes = prints.select(values.alias("segment", "value")).groupBy("segment", "value").count()
    # A variant's members have one of two values in its segment.
    if sizes.where(F.col("count") > crowd // 2).isEmpty():
        return _pairs(variants, max_bits).distinct()
    full = stored(variants.groupBy("key").count().where(F.col("count") > crowd).select("key"), "simhash")
    members = variants.join(full, "key", "left_semi").select("print", "first").distinct()
    rest = _pairs(variants.join(full, "key", "left_anti"), max_bits)
    return rest.unionByName(_crowded_pairs(members, max_bits)).distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest id
    reachable over fingerprints that differ in at most ``max_bits`` bits.

    One row per input row.  Null and empty texts share fingerprint zero and link
    like any other.  Equal fingerprints are searched once, so copies cost no
    pairs.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = stored(documents.select("doc_id", fingerprint("text", shingle).alias("fingerprint")), "simhash")
    prints = docs.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first"))
    prints = stored(prints, "simhash")
    found = smallest_reachable(fingerprint_links(prints, max_bits))
    homes = prints.join(found, F.col("first") == F.col("node"), "left")
    homes = homes.select(F.col("print").alias("fingerprint"), F.coalesce("component", "first").alias("component_id"))
    return docs.join(stored(homes, "simhash"), "fingerprint").select("doc_id", "fingerprint", "component_id")
