"""Groups of spelling variants: words that differ by one letter.

Words are compared by how often each letter occurs in them.  Two words at one
inserted, deleted or replaced letter have counts at a squared distance of two
at most, and matrix products give those distances for whole blocks of words.
Only pairs that pass are compared letter by letter.

Blocks hold words of one length, divided by how many letters of a word fall into
each part of the alphabet.  One edit moves a word to an adjacent block at most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.llm.runtime import stored

#: Letters of the Latin-1 range, accents included.
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that counts tell apart; accented ones share a place with plain ones, which only adds pairs to verify.
LETTERS = 32
#: Parts of the alphabet that divide the words of one length into blocks.
PARTS = 4
#: Words of a block, and words it is compared with, in one task.
OWN, OTHERS = 4096, 16384
#: Cells of a matrix held at a time.
CELLS = 1 << 22
#: Longest way from a word to its root: every step multiplies the occurrences by five or more.
DOUBLINGS = 5


def words_of(text: Column) -> Column:
    """Runs of letters in a text, with A-Z in lower case."""
    small = lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, CAPITALS, SMALL)).otherwise(w)
    return F.transform(F.regexp_extract_all(text, F.lit(RUN), F.lit(0)), small)


def _homes_and_visits(batches):
    """A row for each block that a word is in, or whose words it may be near to.
    Of two adjacent blocks only one's words visit the other."""
    one = np.eye(PARTS, dtype=np.int64)
    steps = [0 * one[0], *-one, *(one[i] - one[j] for i in range(PARTS) for j in range(i))]
    for batch in batches:
        counts = np.array([np.bincount(np.frombuffer(w.encode("latin-1"), np.uint8) % PARTS, minlength=PARTS) for w in batch["word"]]).reshape(-1, PARTS)
        for step in steps:
            place = counts + step
            some = batch[(place >= 0).all(axis=1)]
            yield some.assign(block=[p.tolist() for p in place[(place >= 0).all(axis=1)]], home=not step.any())


def _letters(words: list[bytes]) -> np.ndarray:
    """Letters of words that are all of one length, one row each."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How often each letter occurs in each word."""
    sizes = [len(w) for w in words]
    row = np.repeat(np.arange(len(words)), sizes) * LETTERS
    letters = np.frombuffer(b"".join(words), np.uint8) % LETTERS
    exact = np.float32 if max(sizes, default=0) < 2000 else np.float64
    return np.bincount(row + letters, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(exact)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Whether words differ by one edit, pair by pair.  All of ``a`` have one
    length; those of ``b`` have the same, or all have one letter more."""
    x, y = _letters(a), _letters(b)
    size = x.shape[1]
    if size == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    before = np.column_stack([x != y[:, :-1], np.ones(len(x), bool)]).argmax(axis=1)  # letters alike from the start
    after = np.column_stack([(x != y[:, 1:])[:, ::-1], np.ones(len(x), bool)]).argmax(axis=1)  # and from the end
    return before + after >= size


def near_pairs(own: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of two lists that are one edit apart.  The others are
    all as long as the own ones, or all one letter longer."""
    x, y = letter_counts(own), letter_counts(others)
    far_x, far_y = (x * x).sum(axis=1), (y * y).sum(axis=1)
    rows, width = max(1, CELLS // max(1, len(y))), max(1, CELLS // len(own[0]))
    found = [(np.zeros(0, np.int64),) * 2]
    for at in range(0, len(x), rows):
        squared = far_x[at:at + rows, None] + far_y - 2 * (x[at:at + rows] @ y.T)
        i, j = np.nonzero(squared <= 2)
        for part in range(0, len(i), width):
            a, b = i[part:part + width] + at, j[part:part + width]
            near = one_edit_apart([own[k] for k in a.tolist()], [others[k] for k in b.tolist()])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """For words of one part of a block and those they are compared with: how many
    near words each has here, and the one with most occurrences."""
    rows = rows.sort_values("word", ignore_index=True)
    octets = rows["word"].str.encode("latin-1")
    size, own = octets.str.len(), np.flatnonzero(rows["own"])
    pairs = []
    for more in (0, 1):
        other = np.flatnonzero(~rows["own"] & (size == size[own[0]] + more)) if len(own) else own
        if len(other):
            a, b = near_pairs(octets[own].tolist(), octets[other].tolist())
            a, b = own[a], other[b]
            once = ~rows["home"].to_numpy()[b] | (a < b)  # words of the block meet each other twice
            pairs += [(a[once], b[once]), (b[once], a[once])]
    if not pairs:
        return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})
    word, near = (np.concatenate(side) for side in zip(*pairs))
    n = rows["n"].to_numpy()
    order = np.lexsort((near, -n[near], word))
    word, first, count = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    names = rows["word"].to_numpy()
    return pd.DataFrame({"word": names[word], "n_near": count, "near_n": n[best], "near": names[best]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the near word with most occurrences (``near``,
    ``near_n``; of several the first in code-point order) for every word that has
    one.  ``words`` has a row for each ``word`` with its occurrences ``n``."""
    rows = words.select("word", "n").mapInPandas(_homes_and_visits, "word string, n long, block array<int>, home boolean")
    rows = stored(rows, "spelling_variants")
    sizes = rows.groupBy("block").agg(
        F.ceil(F.count_if("home") / OWN).alias("parts"), F.ceil(F.count("*") / OTHERS).alias("shares")
    )
    rows = rows.join(stored(sizes.where("parts > 0"), "spelling_variants"), "block")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = rows.where("home").withColumn("part", F.pmod(F.xxhash64("word"), "parts")).withColumn("share", every("shares"))
    others = rows.withColumn("share", F.pmod(F.xxhash64("word"), "shares")).withColumn("part", every("parts"))
    columns = ["block", "part", "share", "word", "n", "home"]
    met = own.select(*columns, F.lit(True).alias("own")).unionByName(others.select(*columns, F.lit(False).alias("own")))
    found = met.groupBy("block", "part", "share").applyInPandas(_compare, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Adds ``root``: the end of the way from word to form to its form.  Every
    join doubles how far a word looks."""
    ahead = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling_variants")
    for _ in range(DOUBLINGS):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            break
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_variants")
    return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(occurrences: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """One row per word of the column ``word`` with at least ``shortest`` letters
    and ``least`` occurrences: ``word``, ``form``, ``root``, ``n`` (occurrences),
    ``n_near`` (words at one inserted, deleted or replaced letter) and ``form_n``.

    A word's form is its near word with most occurrences, of several the first in
    code-point order, if that has at least ``times`` as many (five or more); else
    null.  Following forms from a word ends at its root, which is the word itself
    if it has no form.

    Words hold letters of the Latin-1 range (see ``words_of``).  Nulls don't
    count, other columns are ignored, and an empty table gives an empty result.
    """
    words = occurrences.groupBy("word").agg(F.count("*").alias("n")).where((F.char_length("word") >= shortest) & (F.col("n") >= least))
    words = stored(words, "spelling_variants")
    near = stored(near_words(words), "spelling_variants")
    known = F.col("near_n") >= times * F.col("n")
    joined = stored(words.join(near, "word", "left").select(
        "word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("near_n")).alias("form_n"),
    ), "spelling_variants")
    return _with_roots(joined).select("word", "form", "root", "n", "n_near", "form_n")
