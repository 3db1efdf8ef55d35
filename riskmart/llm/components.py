"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.runtime import stored


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    """Stored, so that the join that follows shuffles two plain tables and
    Spark can split a node with very many links."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return stored(low.select("a", F.least("a", "low").alias("low")), "components")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it can reach, for
    every node named in ``links`` (columns ``a`` and ``b``).

    Alternates two star steps.  The first hangs each node's larger neighbours
    on its smallest one, the second does so with the smaller neighbours.
    Each step keeps the number of links or lowers it, and a long chain halves
    with every pass.  It ends when a pass changes nothing.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "components"), None
    while True:
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = links.agg(F.count("*"), mark).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbours(both), "a").where("b > a")
        large = stored(large.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components")
        low = _lowest_neighbours(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "components")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
