"""Harmonic packing of token sequences.

A piece of tokens belongs to the class of how many pieces like it fit into a
sequence: one, two, three and so on.  Every sequence of a class takes just
that number of pieces, so workers fill sequences side by side without knowing
of each other.  Documents may be cut, so the end of one that would leave a gap
is cut down to the sizes that classes hold without one.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from riskmart.llm.byte_pair import WORDS, byte_letters
from riskmart.llm.runtime import alone, stored

COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "ids": pa.binary(), "sequence_id": pa.int64(), "offset": pa.int64(),
}
#: A document may leave one token in so many unused before its end is cut again.
SPARE = 100


class FastIds:
    """Token ids of whole texts for one byte-level vocabulary file's content."""

    def __init__(self, spec: str):
        file, letters = json.loads(spec), byte_letters()
        vocab, special = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
        merged = (pair if isinstance(pair, str) else " ".join(pair) for pair in file["model"]["merges"])
        tokens = list(dict.fromkeys([*(t for t in vocab if t in letters), *(pair.replace(" ", "") for pair in merged)]))
        self.ids = np.array([*map(vocab.get, tokens), *special.values()], "<u4")
        ranks = {bytes(letters[c] for c in token): rank for rank, token in enumerate(tokens)}
        marks = {content: len(ranks) + i for i, content in enumerate(special)}
        self.tokenizer = Encoding("vocabulary", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=marks)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return self.ids[self.tokenizer.encode_to_numpy(text, allowed_special="all")].tobytes()


@lru_cache(maxsize=2)
def fast_ids(spec: str) -> FastIds:
    """One tokenizer per worker and vocabulary, kept between tasks."""
    return FastIds(spec)


@lru_cache(maxsize=None)
def cuts(length: int, spare: int, size: int) -> tuple[int, ...]:
    """Lengths that the end of a document is cut into.  It stays whole if its
    class leaves at most ``spare`` tokens unused; else the largest piece that
    fills its class is cut off, and the rest is looked at again."""
    per_sequence = size // length
    if size // per_sequence - length <= spare:
        return (length,)
    full = size // (per_sequence + 1)
    return (full, *cuts(length - full, spare, size))


def document_pieces(tokens: int, size: int) -> list[int]:
    """Lengths of a document's pieces, in order."""
    whole, end = divmod(tokens, size)
    return [size] * whole + (list(cuts(end, min(tokens // SPARE, size), size)) if end else [])


class Sequences:
    """Sequences that one worker fills.  Only those still open are in memory: at
    most one for each class, whatever the number of documents."""

    def __init__(self, size: int, first: int):
        self.size, self.next, self.open = size, first, defaultdict(list)

    def add(self, length: int, row: tuple) -> list[tuple]:
        """Takes a piece; returns the rows of the sequence that it completes."""
        per_sequence = self.size // length
        own = self.open[per_sequence]
        own.append((length, row))
        if len(own) < per_sequence:
            return []
        return self._closed(self.open.pop(per_sequence))

    def _closed(self, pieces: list[tuple[int, tuple]]) -> list[tuple]:
        rows, offset = [], 0
        for length, row in pieces:
            rows.append((*row, self.next, offset))
            offset += length
        self.next += 1
        return rows

    def rest(self) -> Iterator[list[tuple]]:
        """The rows of sequences that no class filled: their pieces share
        sequences, longest first, each where it fits most tightly."""
        room: list[tuple[int, int]] = []
        shared: list[list[tuple[int, tuple]]] = []
        for piece in sorted((p for own in self.open.values() for p in own), key=lambda p: -p[0]):
            at = bisect_left(room, (piece[0],))
            if at == len(room):
                shared.append([])
                free, own = self.size, len(shared) - 1
            else:
                free, own = room.pop(at)
            shared[own].append(piece)
            insort(room, (free - piece[0], own))
        yield from map(self._closed, shared)


def harmonic_sequences(documents: DataFrame, vocabulary: str, size: int = 1024, with_ids: bool = False) -> DataFrame:
    """Places for all documents in sequences of at most ``size`` tokens.

    A document is its ids in a byte-level vocabulary file, then id 0.  Returns
    one row per piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (of the whole document),
    ``sequence_id`` and ``offset`` there, with ``ids`` (little-endian unsigned
    32-bit) if asked for.  The result is stored, so its places stay the same
    however often it is read.

    A null or empty text is one piece that holds only id 0.  Repeated rows are
    packed each; other columns are ignored; an empty table gives an empty result.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = alone(fast_ids(spec.value)).encode
        sequences = Sequences(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + bytes(4)
                tokens, start = len(ids) // 4, 0
                for length in document_pieces(tokens, size):
                    own = ids[4 * start:4 * (start + length)]
                    rows += sequences.add(length, (doc, start, length, zlib.crc32(own), tokens, own if with_ids else None))
                    start += length
            yield _batch(rows)
        for rows in sequences.rest():
            yield _batch(rows)

    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long"
    placed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(packed, kinds)
    return stored(placed if with_ids else placed.drop("ids"), "harmonic_packing")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(COLUMNS)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, COLUMNS.values())], list(COLUMNS))
