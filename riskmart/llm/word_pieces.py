"""Greedy word-piece counts with a linear longest-match automaton.

The vocabulary is a trie.  Each node knows what greedy matching does when the
text leaves the trie there: how many pieces it has then completed and at
which node the unfinished rest lies.  Counting so reads every byte once and
builds no pieces.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.byte_pair import byte_letters
from riskmart.llm.runtime import Memo, alone


class MatchCounter:
    """Counts greedy longest matches; ``pieces`` must hold every single byte
    that a word may contain."""

    def __init__(self, pieces: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    ends[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][byte]
            ends[node] = True
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = [(0, byte, node) for byte, node in self.next[0].items()]
        for parent, byte, node in queue:
            if ends[node]:
                self.popped[node] = 1
            else:
                count, back = self.popped[parent], self.fail[parent]
                while byte not in self.next[back]:
                    if not back:
                        raise ValueError(f"no piece for byte {byte}")
                    count, back = count + self.popped[back], self.fail[back]
                self.popped[node], self.fail[node] = count, self.next[back][byte]
            queue += [(node, b, child) for b, child in self.next[node].items()]
        self.words = Memo(self.count)

    def count(self, word: bytes) -> int:
        """Pieces of a word that starts with the mark of a word's beginning."""
        node, count, following, popped, fail = 0, 0, self.next, self.popped, self.fail
        for byte in b" " + word:
            while byte not in following[node]:
                count += popped[node]
                node = fail[node]
            node = following[node][byte]
        while node:
            count += popped[node]
            node = fail[node]
        return count


@lru_cache(maxsize=2)
def match_counter(spec: str) -> MatchCounter:
    """One automaton per worker and vocabulary, kept between tasks."""
    letters = byte_letters()
    return MatchCounter([bytes(letters[c] for c in piece) for piece in json.loads(spec)["model"]["vocab"]])


def piece_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``n_pieces``.

    Words are runs without ASCII white space.  Each is cut from its start into
    the longest pieces of a byte-level vocabulary, a piece with a leading space
    standing for a word's beginning.  Null counts as empty text, which has no
    pieces; other columns are ignored; repeated rows each get a result.
    """
    spec = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text(encoding="utf-8"))

    @F.arrow_udf("struct<n_words:long,n_pieces:long>")
    def counts(texts: pa.Array) -> pa.Array:
        known = alone(match_counter(spec.value)).words
        words = [(t.as_py() or "").encode().split() for t in texts]
        columns = [pa.array(map(len, words), pa.int64()), pa.array((sum(map(known.__getitem__, w)) for w in words), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_pieces"])

    return documents.select("doc_id", counts("text").alias("made")).select("doc_id", "made.*")
