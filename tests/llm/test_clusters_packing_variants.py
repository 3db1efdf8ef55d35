"""Clustering, harmonic packing and spelling variants against plain versions.

All vectors, texts and words here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskmart.llm import centroid_clusters, harmonic_packing, jobs, spelling_variants

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    """Clustering by the definition, vector by vector."""
    kept = [(i, [math.floor(64 * x) for x in np.float32(v).astype(float).tolist()]) for i, v in rows]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(far for _, far, own in found if own == k) for k in range(len(centroids))]
    return sorted((i, k, far, inertia[k], sum(inertia), ",".join(map(str, centroids[k]))) for i, far, k in found)


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 8))
    vectors = [(i, (middles[i % 5] + 0.3 * rng.normal(size=8)).astype(np.float32).tolist()) for i in range(300)]
    vectors += [vectors[7], vectors[7], (7, vectors[8][1]), (300, [0.0] * 8), (301, [-2.5] * 8)]  # repeated rows and a shared id
    odd = [(400, None), (401, []), (402, [1.0] * 7), (403, [1.0] * 7 + [None]), (404, [1.0] * 7 + [float("nan")]), (405, [1.0] * 7 + [float("-inf")])]
    table = spark.createDataFrame([(*r, "clash") for r in vectors + odd], VECTORS).repartition(7)
    for clusters, rounds in ((6, 3), (40, 2)):
        found = centroid_clusters.centroid_clusters(table, clusters, rounds, dimensions=8)
        assert sorted(map(tuple, found.collect())) == plain_clusters(vectors, clusters, rounds)


def test_clusters_of_few_huge_or_no_vectors(spark):
    rows = [(1, [3e38, 0.0], ""), (2, [-3e38, 0.0], ""), (None, [0.5, 0.5], "")]
    found = centroid_clusters.centroid_clusters(spark.createDataFrame(rows, VECTORS), dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in found)[0] == (0, 2, 0, 0) and len(found) == 3
    none = centroid_clusters.centroid_clusters(spark.createDataFrame([], VECTORS))
    assert none.count() == 0 and "cluster_inertia" in none.columns


def test_table_sums_are_squared_distances():
    rng = np.random.default_rng(1)
    x, c = rng.integers(-90, 90, (500, 12)), rng.integers(-90, 90, (9, 12))
    assert (centroid_clusters.distances(x, c) == ((x[:, None] - c) ** 2).sum(axis=2)).all()


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_sequences(rows, documents, size):
    """Every id lies in one piece, and sequences have no gaps; returns their sizes."""
    library, pieces, ends = Tokenizer.from_file(vocabulary()), defaultdict(list), defaultdict(int)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    expected = defaultdict(list)
    for doc, text in documents:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        for length in harmonic_packing.document_pieces(len(ids), size):
            expected[doc].append((start, length, zlib.crc32(ids[start:start + length].tobytes()), len(ids)))
            start += length
        assert start == len(ids)
    assert {d: sorted(p) for d, p in pieces.items()} == {d: sorted(p) for d, p in expected.items()}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= size
    return list(ends.values())


def test_harmonic_packing_leaves_little_padding(spark):
    random.seed(2)
    documents = [(i, " ".join(random.choices(["sun", "moon", "tide", "café"], k=int(random.lognormvariate(4.5, 1.2))))) for i in range(1500)]
    table = spark.createDataFrame(documents, "doc_id long, text string").repartition(2)
    filled = check_sequences(harmonic_packing.harmonic_sequences(table, vocabulary(), 256).collect(), documents, 256)
    assert len(filled) * 256 < 1.01 * sum(filled)


def test_harmonic_packing_of_odd_rows(spark):
    documents = [(1, None), (2, ""), (3, " \n"), (4, "word " * 5000), (5, "same"), (5, "same"), (6, "<|endoftext|> é\U0001f600")]
    table = spark.createDataFrame([(*d, 9) for d in documents], "doc_id long, text string, start int")
    packed = harmonic_packing.harmonic_sequences(table, vocabulary(), 64, with_ids=True)
    check_sequences(packed.collect(), documents, 64)
    assert packed.where("length(ids) != 4 * length").isEmpty()
    assert harmonic_packing.harmonic_sequences(table.limit(0), vocabulary()).count() == 0


def one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def plain_variants(counts):
    """Variants by the definition, all words against all."""
    form, rows = {}, []
    near = {w: sorted((-counts[o], o) for o in counts if o != w and one_edit(w, o)) for w in counts}
    for w, n in counts.items():
        if near[w] and -near[w][0][0] >= 5 * n:
            form[w] = near[w][0][1]
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("own, others", [(4096, 16384), (5, 7)])
def test_variants_equal_all_pairs(spark, monkeypatch, own, others):
    monkeypatch.setattr(spelling_variants, "OWN", own)
    monkeypatch.setattr(spelling_variants, "OTHERS", others)
    random.seed(4)
    words = {"".join(random.choices("abÀé", k=random.choice((6, 6, 7, 8)))): random.choice((5, 6, 30, 150)) for _ in range(200)}
    chain = dict(zip(("colour", "colours", "colourss", "xcolourss"), (5**5, 5**4, 5**3, 25)))
    words |= chain | {"q" * 3000: 5, "q" * 3001: 25}
    rare = {"seldom": 4, "short": 90}
    rows = [(w, n) for w, n in {**words, **rare}.items()]
    table = spark.createDataFrame(rows, "word string, n int").selectExpr("explode(array_repeat(word, n)) word", "n")
    found = [tuple(r) for r in spelling_variants.spelling_variants(table).collect()]
    assert sorted(found, key=str) == plain_variants(words)
    assert next(r[2] for r in found if r[0] == "xcolourss") == "colour"


def test_words_and_planted_slips(spark):
    documents = [(i, "Grüße, COLOUR-film x2y ÀÉ") for i in range(600)] + [(None, None), (7, ""), (8, "12 .")]
    table = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, word string")
    expected = []
    for doc, text in documents[:600]:
        for word in ("grüße", "colour", "film", "x", "y", "ÀÉ"):
            mark = zlib.crc32(f"{doc}:{word}".encode())
            at = mark % len(word)
            expected.append(word[:at] + word[at + 1:] if mark % 199 == 0 else word)
    assert sorted(r.word for r in jobs.misspelt_words(table).collect()) == sorted(expected)
    assert len(set(expected)) > 6
    assert spelling_variants.spelling_variants(jobs.misspelt_words(table.limit(0))).count() == 0
