"""Near-duplicate embeddings through E8 lattice hashing.

Each table projects the unit vectors at random onto eight axes and decodes the
result to the nearest point of the E8 lattice, which names a cell.  A vector
lives in its own cell and visits the neighbouring cell that it lies nearest
to.  Vectors that meet in a cell are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.components import smallest_reachable
from riskmart.llm.runtime import stored

AXES = 8
#: Vectors of a cell compared in one task; larger cells are cut into blocks.
BLOCK = 1500
#: How far beyond its own cell's middle a vector looks for the next cell.
REACH = (1.05, 1.3, 1.6, 2.0, 2.6, 3.5, 5.0)
CELL_ROWS = "table int, cell long, home boolean, id long, copies long, vector binary, cells binary"


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and where the sum is odd
    round the least certain coordinate the other way."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: integers with an even sum, or all of them plus a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int, spacing: float, seed: int = 8) -> np.ndarray:
    """Cell numbers, shaped (vectors, tables, 2): own cell, neighbouring cell."""
    rng, width = np.random.default_rng([seed, units.shape[1]]), units.shape[1]
    cells = np.empty((len(units), tables, 2), np.int64)
    for table in range(tables):
        axes = np.linalg.qr(rng.normal(size=(width, width)))[0][:, :AXES]
        mixer = rng.integers(-(1 << 62), 1 << 62, AXES) | 1
        x = np.zeros((len(units), AXES))
        x[:, :axes.shape[1]] = units @ axes * np.sqrt(width / AXES) / spacing
        home = nearest_lattice_point(x)
        beside = home.copy()
        for reach in REACH:
            far = nearest_lattice_point(home + (x - home) * reach)
            new = (beside == home).all(axis=1)
            beside[new] = far[new]
        for i, point in enumerate((home, beside)):
            cells[:, table, i] = (2 * point).astype(np.int64) @ mixer
    return cells


def _cell_rows(tables: int, spacing: float):
    """One row for each cell that a vector lives in or visits."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(part), BLOCK):
                    some = part.iloc[at:at + BLOCK]
                    x = np.stack(some["embedding"].to_numpy()).astype(np.float64)
                    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
                    x /= np.linalg.norm(x, axis=1, keepdims=True)
                    cells = lattice_cells(x, tables, spacing)
                    frame = pd.DataFrame({"id": some["first"].to_numpy(), "copies": some["copies"].to_numpy(), "vector": [v.tobytes() for v in x], "cells": [c.tobytes() for c in cells]})
                    for table in range(tables):
                        for i in range(2):
                            out = frame.assign(table=table, cell=cells[:, table, i] + width, home=i == 0)
                            yield out[cells[:, table, i] != cells[:, table, 0]] if i else out

    return rows


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table and cell where two vectors meet first, for rows of cell arrays
    shaped (pairs, tables, 2).  A pair meets where one of the two is at home."""
    at_a = (a[:, :, 0] == b[:, :, 0]) | (a[:, :, 0] == b[:, :, 1])
    at_b = a[:, :, 1] == b[:, :, 0]
    table, row = (at_a | at_b).argmax(axis=1), np.arange(len(a))
    return table, np.where(at_a[row, table], a[row, table, 0], b[row, table, 0])


def _compare(least: float, tables: int):
    """Links inside one block pair of a cell: for each linked vector, how many
    others it links with that it met nowhere before, and a vector that stands
    for its linked group here."""

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x = np.stack([np.frombuffer(v) for v in rows["vector"]])
        cells = np.stack([np.frombuffer(c, np.int64).reshape(tables, 2) for c in rows["cells"]])
        home, block, copies = (rows[c].to_numpy() for c in ("home", "block", "copies"))
        table, cell, other = key[0], key[1] - x.shape[1], key[2] != key[3]
        count, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        pairs = []
        for at in range(0, len(rows), 256):
            i, j = np.nonzero(x[at:at + 256] @ x.T >= least)
            i += at
            fits = (i < j) & (home[i] | home[j]) & ((block[i] != block[j]) == other)
            i, j = i[fits], j[fits]
            pairs.append((i, j))
            first_table, first_cell = _first_meeting(cells[i], cells[j])
            new = (first_table == table) & (first_cell == cell)
            np.add.at(count, i[new], copies[j[new]])
            np.add.at(count, j[new], copies[i[new]])
        i, j = (np.concatenate(side) for side in zip(*pairs))
        while (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        linked = np.union1d(i, j)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "n": count[linked], "root": ids[root[linked]]})

    return links


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9, tables: int = 12, spacing: float = 0.7) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors found with a
    cosine of at least ``least``), ``component_id`` (smallest id reachable over
    links, its own included) and ``kept``.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty or zero, or hold null or non-finite parts,
    link with nothing; neither do vectors of different lengths.  With the
    defaults a pair at cosine 0.9 in 64 dimensions is found with a probability
    of 0.99, nearer pairs more surely.  A smaller ``spacing`` with more
    ``tables`` compares fewer vectors of larger corpora.  Other columns are
    ignored; an empty table gives an empty result.
    """
    usable = F.size("embedding") > 0
    usable &= F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable &= F.exists("embedding", lambda v: v != 0)
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes, "lattice_dedup")
    rows = classes.mapInPandas(_cell_rows(tables, spacing), CELL_ROWS)
    rows = stored(rows, "lattice_dedup")
    crowd = rows.groupBy("table", "cell").agg(F.count("*").alias("members"), F.max("home").alias("lived_in"))
    crowd = crowd.where("members > 1 and lived_in").select("table", "cell", F.ceil(F.col("members") / BLOCK).alias("blocks"))
    dealt = rows.join(stored(crowd, "lattice_dedup"), ["table", "cell"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
    found = dealt.groupBy("table", "cell", "low", "high").applyInPandas(_compare(least, tables), "id long, n long, root long")
    found = stored(found, "lattice_dedup")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    parts = smallest_reachable(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    homes = classes.join(counts, F.col("id") == F.col("first"), "left").join(parts, F.col("node") == F.col("first"), "left")
    homes = homes.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    out = vectors.join(stored(homes, "lattice_dedup"), "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
