"""Packing token sequences by linear grouping and best fit.

Only the number of pieces of each length decides the plan, and there are no
more lengths than tokens in a sequence, so the plan is made from a table of
bounded size however large the corpus is.  Spark then numbers the pieces of
each length and looks up each one's place.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskmart.llm.runtime import Memo, alone, stored

#: Large pieces are those of which at most so many fit into a sequence.
PER_SEQUENCE = 3
#: Groups of equal cardinality that large lengths are rounded up in.
GROUPS = 45
#: Texts whose new words are tokenized together.
TEXTS_AT_ONCE = 500
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"


class WordIds:
    """Token ids of whole texts for vocabularies that drop white space and mark
    word ends, which lets every word be tokenized once and remembered."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocab.values()), bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.words = Memo(self._one, 700_000)
        self.chunks = Memo(self._chunk, 600_000)

    def _one(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Tokenize plain words in one call; each gives ids up to one word end."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):  # else each is tokenized by itself when asked for
            octets, at = ids.tobytes(), 0
            for word, end in zip(words, (4 * ends).tolist()):
                self.words.keep(word, octets[at:end])
                at = end

    def _chunk(self, chunk: bytes) -> bytes:
        word, mark = _parted(chunk)
        return self.words[word] + self.words[mark] if mark else self.words[word]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        known, split, new = self.chunks, [], set()
        for text in texts:
            octets = text.encode()
            if b"<|" not in octets:  # special tokens are found before letters become lower-case
                octets = octets.lower()
            chunks = octets.split()
            found = list(map(known.get, chunks))
            missing = [i for i, ids in enumerate(found) if ids is None]
            new.update([chunks[i] for i in missing])
            split.append((chunks, found, missing))
        words = {_parted(c)[0] for c in new if c not in known.older}
        words = [w for w in words if w not in self.words and w not in self.words.older and w.lower().isalpha()]
        if words:
            self._learn(words)
        for chunks, found, missing in split:
            for i in missing:
                found[i] = known[chunks[i]]
            yield b"".join(found)


def _parted(chunk: bytes) -> tuple[str, str]:
    """A word and the punctuation after it, which are tokenized apart."""
    text = chunk.decode()
    word = text.rstrip(punctuation)
    return (word, text[len(word):]) if word.lower().isalpha() else (text, "")


@lru_cache(maxsize=2)
def word_ids(spec: str) -> WordIds:
    """One tokenizer per worker and vocabulary, kept between tasks."""
    return WordIds(spec)


def token_pieces(documents: DataFrame, vocabulary: str, size: int, with_ids: bool = False, remembered: int | None = None) -> DataFrame:
    """One row per piece of at most ``size`` tokens.  A document is its ids, then
    id 0; only longer ones are cut.  ``ids`` stays null unless asked for."""
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = alone(word_ids(spec.value), remembered).encode, 4 * size
        for batch in batches:
            rows, docs = [], iter(batch["doc_id"].to_pylist())
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [text or "" for text in batch["text"][first:first + TEXTS_AT_ONCE].to_pylist()]
                for ids, doc in zip(encode(texts), docs):
                    ids += bytes(4)
                    for piece, at in enumerate(range(0, len(ids), width)):
                        own = ids[at:at + width]
                        rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def fewest_sequences(need: np.ndarray, mixes: np.ndarray) -> np.ndarray:
    """How often to use each mix of sizes (a row of ``mixes``) to cover ``need``
    with the fewest sequences, as fractions: the simplex method on the dual."""
    mixed, sizes = mixes.shape
    table = np.block([[mixes, np.ones((mixed, 1))], [-need, 0.0]])
    free, basis = np.arange(sizes) + mixed, np.arange(mixed)
    for _ in range(20 * sizes + 100):
        column = int(table[-1, :-1].argmin())
        if table[-1, column] > -1e-7:
            break
        rising = table[:-1, column] > 1e-9
        row = int(np.where(rising, table[:-1, -1] / np.where(rising, table[:-1, column], 1), np.inf).argmin())
        pivot, entering = table[row] / table[row, column], table[:, column].copy()
        pivot[column] = 1 / table[row, column]
        table[:, column] = 0
        table -= np.outer(entering, pivot)
        table[row] = pivot
        free[column], basis[row] = basis[row], free[column]
    uses = np.zeros(mixed)
    slack = free < mixed
    uses[free[slack]] = np.clip(table[-1, :-1][slack], 0, None)
    return uses


class SequencePlan:
    """Where the pieces of each length go, as runs of pieces and sequences.

    A run (length, nth, count, sequence, offset) puts the pieces ``nth`` to
    ``nth + count - 1`` of its length into as many sequences in a row, all at
    one offset.
    """

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.runs, self.sequences = size, [], 0
        self.left, self.used = dict(counts), dict.fromkeys(counts, 0)
        self.room: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences
        self._pack_large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            insort(self.room, (room, first, count))

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _pack_large(self) -> None:
        """Round lengths up within groups of equal cardinality, find the best
        use of mixes of those few sizes, and put actual pieces into them."""
        large = sorted((n for n in self.left if self.size > n > self.size // (PER_SEQUENCE + 1)), reverse=True)
        total, groups, seen = sum(self.left[n] for n in large), [], 0
        for length in large:
            if not groups or seen >= len(groups) * total / GROUPS:
                groups.append([])
            groups[-1].append(length)
            seen += self.left[length]
        sizes = [group[0] for group in groups]
        mixes = [m for k in range(1, PER_SEQUENCE + 1) for m in combinations_with_replacement(range(len(sizes)), k) if sum(sizes[i] for i in m) <= self.size]
        if not mixes:
            return
        need = np.array([sum(self.left[n] for n in group) for group in groups], float)
        uses = fewest_sequences(need, np.array([np.bincount(m, minlength=len(sizes)) for m in mixes], float))
        for mix, use in zip(mixes, np.floor(uses + 1e-6).astype(int).tolist()):
            if use:
                self._substitute([groups[i] for i in mix[:-1] or mix], use)

    def _substitute(self, slots: list[list[int]], use: int) -> None:
        spans = [(self._open(use), use, 0)]
        for group in slots:
            cut = []
            for first, count, filled in spans:
                for length in group:
                    some = min(count, self.left[length])
                    if some:
                        self._put(length, some, first, filled)
                        cut.append((first, some, filled + length))
                        first, count = first + some, count - some
                if count:
                    cut.append((first, count, filled))
            spans = cut
        for first, count, filled in spans:
            self._leave(self.size - filled, first, count)

    def _best_fit(self, length: int) -> None:
        """Fill the tightest sequences first, each with as many as it takes."""
        while rest := self.left[length]:
            at = bisect_left(self.room, (length,))
            if at == len(self.room):
                opened = -(-rest // (self.size // length))
                room, first, count = self.size, self._open(opened), opened
            else:
                room, first, count = self.room.pop(at)
            fits = min(room // length, rest)
            some = min(count, rest // fits)
            for i in range(fits):
                self._put(length, some, first, self.size - room + i * length)
            self._leave(room - fits * length, first, some)
            self._leave(room, first + some, count - some)


def _places(plan: SequencePlan):
    """Looks up sequence and offset of the nth piece of a length."""
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    starts = runs[:, 0] << 48 | runs[:, 1]
    shared = starts, runs

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        starts, runs = shared
        nth = nth.to_numpy(zero_copy_only=False)
        own = runs[np.searchsorted(starts, length.to_numpy(zero_copy_only=False).astype(np.int64) << 48 | nth, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(own[:, 3] + nth - own[:, 1]), pa.array(own[:, 4])], ["sequence_id", "offset"])

    return place


def packed_sequences(
    documents: DataFrame, vocabulary: str, size: int = 2048, with_ids: bool = False, remembered: int | None = None
) -> DataFrame:
    """Places for all documents in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of its
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, with ``ids`` (little-endian unsigned 32-bit) if asked for.  A
    null or empty text is one piece that holds only id 0.  Repeated rows are
    packed each; other columns are ignored; an empty table gives an empty result.
    Workers remember fewer words with a lower ``remembered``, which takes less
    memory and more time and changes no result.
    """
    pieces = token_pieces(documents, vocabulary, size, with_ids, remembered).withColumn("lane", F.spark_partition_id())
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "packing")
    lanes = stored(pieces.groupBy("lane", "length").agg(F.count("*").alias("members")), "packing")
    counts = {r["length"]: r["members"] for r in lanes.groupBy("length").agg(F.sum("members").alias("members")).collect()}
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("lane", "length", F.coalesce(F.sum("members").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("lane", "length").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("nth", F.row_number().over(within) - 1).join(lanes, ["lane", "length"])
    place = _places(SequencePlan(counts, size))("length", F.col("before") + F.col("nth"))
    columns = [c for c in pieces.columns if c != "lane"]
    return numbered.select(*columns, place.alias("place")).select(*columns[:3], F.col("length").cast("long").alias("length"), *columns[4:], "place.*")
