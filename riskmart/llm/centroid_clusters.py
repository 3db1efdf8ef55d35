"""Centroid clustering of embeddings with scalar lookup tables.

Vectors are rounded to integers, so each dimension holds few values.  In every
round a worker tabulates, for each dimension, the squared difference between
every integer that occurs and every centroid.  A vector's distances are then
sums of table rows.  All arithmetic is exact, so the result depends neither on
the order of the rows nor on how they are dealt to workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.runtime import stored

#: Vectors whose distances are summed together, so that the tables stay in the processor's cache.
BLOCK = 2048


def _integers(embedding: Column, dimensions: int, scale: int) -> Column:
    """Integer parts of the scaled components; null for vectors that take no part.
    Integers too large for exact distances are replaced by the largest that is not."""
    usable = (F.size(embedding) == dimensions) & F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    most = isqrt((2**63 - 1) // dimensions) // 2
    whole = F.transform(embedding, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(most)), F.lit(-most)))
    return F.when(usable, whole)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector (row) to every centroid."""
    total = np.zeros((len(vectors), len(centroids)), np.int64)
    for values, places in zip(vectors.T, centroids.T):
        occurring, row = np.unique(values, return_inverse=True)
        total += ((occurring[:, None] - places) ** 2)[row]
    return total


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a batch: first row, vectors, nearest centroid (the first of several) and distance."""
    vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    for at in range(0, len(vectors), BLOCK):
        some = vectors[at:at + BLOCK]
        far = distances(some, centroids)
        yield at, some, far.argmin(axis=1), far.min(axis=1)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the rounded-down mean of the vectors nearest to them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)  # the last place counts vectors
        for batch in batches:
            for _, some, cluster, _ in _nearest(batch, centroids):
                for c in np.unique(cluster):
                    own = some[cluster == c]
                    totals[c] += [*own.sum(axis=0).tolist(), len(own)]
        places = [(c, p, str(total)) for c, row in enumerate(totals) for p, total in enumerate(row) if row[-1]]
        if places:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*places), (pa.int32(), pa.int32(), pa.string()))], ["cluster", "place", "total"])

    parts = vectors.mapInArrow(sums, "cluster int, place int, total string")
    rows = parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    found = {(r.cluster, r.place): int(r.total) for r in rows}
    last = centroids.shape[1]
    return np.array([
        [found[c, p] // found[c, last] for p in range(last)] if (c, last) in found else centroids[c]
        for c in range(len(centroids))
    ], np.int64)


def centroid_clusters(
    embeddings: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, squared ``distance``
    to its centroid, that distance summed over the cluster (``cluster_inertia``)
    and over all vectors (``inertia``), and ``centroid``, the centroid's integers.

    Components are multiplied by ``scale`` and rounded down.  The first centroids
    are the vectors whose ids have the smallest SHA-256 with the seed before
    them.  Every round moves them to the mean of their vectors, rounded down; a
    centroid without vectors stays.  Of equally near centroids the first counts.

    Vectors that are null, of another length, or hold null or non-finite parts
    are left out.  Repeated rows count each.  With fewer vectors than clusters
    every vector is a centroid; an empty table gives an empty result.  Other
    columns are ignored.  A sum beyond the range of long is null.
    """
    vectors = embeddings.select("vec_id", _integers(F.col("embedding"), dimensions, scale).alias("vector"))
    vectors = stored(vectors.where("vector is not null"), "centroid_clusters")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = vectors.orderBy(by_hash, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(vectors, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some, cluster, far in _nearest(batch, centroids):
                columns = [batch["vec_id"].slice(at, len(some)), pa.array(cluster, pa.int32()), pa.array(far)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long"), "centroid_clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("far")).collect()
    inertia = {r.cluster: int(r.far) for r in sums}
    own = [inertia.get(c, 0) for c in range(len(centroids))]

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return found.select(
        "*",
        of_cluster([_as_long(i) for i in own] or [None], "long").alias("cluster_inertia"),
        F.lit(_as_long(sum(own))).cast("long").alias("inertia"),
        of_cluster([",".join(map(str, c)) for c in centroids.tolist()] or [None], "string").alias("centroid"),
    )


def _as_long(value: int) -> int | None:
    return value if value < 2**63 else None

