"""Byte-pair encoding in linear time, and decoding through an offset table.

The encoder never replays merges.  It takes the longest token at each place
and keeps it if the pair with the token before is compatible: if byte-pair
merging of the two tokens' bytes would give just these two.  Otherwise it
tries the next shorter token there, and when none is left it steps back.
A chain of compatible pairs is exactly what merging gives.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.runtime import Memo, alone

#: How byte-level vocabularies split text into words before they merge bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space other than single spaces and line feeds.
UNUSUAL_SPACE = re.compile(r"[^\S \n]")
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files:
    printable Latin-1 characters for themselves, the other bytes in order for
    the characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairEncoder:
    """Encoder and decoder for one byte-level vocabulary file's content."""

    def __init__(self, spec: str):
        file = json.loads(spec)
        letters, vocab = byte_letters(), file["model"]["vocab"]
        octets = {t: bytes(letters[c] for c in t) for t in vocab}
        self.size = {i: len(octets[t]) for t, i in vocab.items()}
        self.made = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for order, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[left + right]
            self.merges[vocab[left], vocab[right]] = order
            if whole not in self.parts:
                self.parts[whole], self.made[whole] = (vocab[left], vocab[right]), order
        self.compatible = Memo(lambda pair: self._stays_apart(*pair))
        self.ids = {octets[t]: i for t, i in vocab.items() if self._reachable(i)}
        self.matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.matches.add_word(token.decode("latin-1"), i)
        self.matches.make_automaton()
        self.shorter = {i: self._longest(token[:-1]) for token, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.marks = re.compile("|".join(f"({re.escape(t)})" for t in self.special) or "(?!)")
        table = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*((octets[t], i) for t, i in vocab.items()), *((t.encode(), i) for t, i in self.special.items())]:
            table[i] = token
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])
        self.words = Memo(self._word)
        self.chunks = Memo(lambda chunk: b"".join(map(self.words.__getitem__, WORDS.findall(chunk))))
        self.spaced = Memo(lambda chunk: self.chunks.make(" " + chunk))

    def _stays_apart(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Takes the tokens apart again, latest merge first.  The border would have
        been crossed if the two pieces beside it merge earlier than the merges
        that took each of them up; of equal merges the left one comes first.
        """
        left_taken = right_taken = before
        while True:
            crossing = self.merges.get((left, right), NEVER)
            if crossing < left_taken and crossing <= right_taken and crossing < before:
                return False
            if self.made[left] > self.made[right]:
                left_taken, left = self.made[left], self.parts[left][1]
            elif self.made[right] >= 0:
                right_taken, right = self.made[right], self.parts[right][0]
            else:
                return True

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own bytes gives the token."""
        return token not in self.parts or self._stays_apart(*self.parts[token], before=self.made[token])

    def _longest(self, octets: bytes) -> int | None:
        """The longest token that the bytes start with."""
        length = self.matches.longest_prefix(octets.decode("latin-1"))
        while length and octets[:length] not in self.ids:
            length -= 1
        return self.ids[octets[:length]] if length else None

    def _word(self, word: str) -> bytes:
        octets = word.encode()
        if octets in self.ids:
            return self.ids[octets].to_bytes(4, "little")
        tokens = [token for _, token in self.matches.iter_long(octets.decode("latin-1"))]
        if not all(map(self.compatible.__getitem__, zip(tokens, tokens[1:]))):
            tokens = self._step_back(octets)
        return array("I", tokens).tobytes()

    def _step_back(self, octets: bytes) -> list[int]:
        """Tokens of a word whose longest matches don't all go together."""
        out, at, dead, token = [], 0, set(), self._longest(octets)
        while True:
            end = at + self.size[token]
            if end not in dead and (not out or self.compatible[out[-1], token]):
                out.append(token)
                at = end
                if at == len(octets):
                    return out
                token = self._longest(octets[at:])
                continue
            token = self.shorter[token]
            while token is None:
                dead.add(at)
                last = out.pop()
                at -= self.size[last]
                token = self.shorter[last]

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens.  A space starts a word unless
        white space surrounds it, so other texts are looked up space by space."""
        if "  " in text or "\n " in text or UNUSUAL_SPACE.search(text):
            return b"".join(map(self.words.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return self.chunks[first] + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not self.marks.search(text):
            return self._plain(text)
        parts = (p for p in self.marks.split(text) if p)
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain(p) for p in parts)

    def decode(self, ids: bytes, block: int = 1 << 18) -> bytes:
        """The bytes that ids stand for, copied through the offset table."""
        out, every = [], np.frombuffer(ids, "<u4")
        for at in range(0, len(every), block):
            some = every[at:at + block]
            start = self.offsets[some]
            size = self.offsets[some + 1] - start
            ends = np.cumsum(size)
            out.append(self.bytes[np.repeat(start - ends + size, size) + np.arange(ends[-1])].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def pair_encoder(spec: str) -> PairEncoder:
    """One encoder per worker and vocabulary, kept between tasks."""
    return PairEncoder(spec)


def pair_ids(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """Column of encoded ids (binary, little-endian unsigned 32-bit) of a text column."""
    spec = spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = alone(pair_encoder(spec.value)).encode
        return pa.array((encode(t.as_py() or "") for t in texts), pa.binary())

    return ids(text)


def pair_text(spark: SparkSession, ids: str | Column, vocabulary: str) -> Column:
    """Column of texts decoded from a column of encoded ids."""
    spec = spark.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decode = pair_encoder(spec.value).decode
        return pa.array((decode(r.as_py() or b"").decode("utf-8", "replace") for r in rows), pa.string())

    return texts(ids)


def round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens`` and the SHA-256 of its ids and of
    the text decoded from them.

    Encoding and decoding share one pass, so ids never leave the worker.  Null
    counts as empty text; other columns are ignored; repeated rows each get a
    result; an empty table gives an empty one.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder, out = alone(pair_encoder(spec.value)), []
        for text in texts:
            ids = encoder.encode(text.as_py() or "")
            decoded = encoder.decode(ids).decode("utf-8", "replace").encode()
            out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.int64(), pa.string(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("made")).select("doc_id", "made.*")
