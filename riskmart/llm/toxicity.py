"""Toxicity scores from a string-kernel support vector machine.

Two words are alike by the letter triples they share, where one letter inside a
triple may be skipped at a discount.  Insults with gaps or inserted
characters, and unseen forms of a known stem, so stay close to the insult.
A sentence is the sum of its words' likeness to landmark words (the Nyström
method), and a support vector machine separates the sentences.  Only documents
carry labels, so each toxic document lends its most suspicious sentence, chosen
anew as the machine learns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.runtime import Memo, alone

#: Weight of a triple with a letter skipped, where one without has 1.
DISCOUNT = 0.6
LANDMARKS = 128
#: Sentences whose products are added up together.
BLOCK = 4096
SPELLED_OUT = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\w)")
GAP = re.compile(r"[\W_]+")


def sentences(text: str) -> list[list[str]]:
    """Lower-case words by sentence; words spelled out letter by letter are joined."""
    text = SPELLED_OUT.sub(lambda m: GAP.sub("", m[0]), text.lower())
    return [s.split() for s in text.replace("\n", ". ").split(". ")]


def _triple_counts(word: str) -> dict[str, float]:
    word, found = "^" + word, {}
    for a, b, c, d in zip(word, word[1:], word[2:], word[3:] + " "):
        ab = a + b
        found[ab + c] = found.get(ab + c, 0.0) + 1
        if d != " ":
            found[ab + d] = found.get(ab + d, 0.0) + DISCOUNT
            acd = a + c + d
            found[acd] = found.get(acd, 0.0) + DISCOUNT
    return found


def triples(word: str) -> dict[str, float]:
    """Weights of a word's letter triples, scaled to unit length."""
    found = _triple_counts(word)
    norm = math.sqrt(sum([v * v for v in found.values()])) or 1.0
    return {t: v / norm for t, v in found.items()}


class WordKernel:
    """Likeness of any word to the landmarks."""

    def __init__(self, landmarks: list[str]):
        known = [triples(word) for word in landmarks]
        self.rows = {t: i for i, t in enumerate(sorted(set().union(*known)))}
        self.table = np.zeros((len(self.rows), len(landmarks)), np.float32)
        for i, own in enumerate(known):
            for triple, weight in own.items():
                self.table[self.rows[triple], i] = weight
        self.none = np.zeros(len(landmarks), np.float32)

    def __call__(self, word: str) -> np.ndarray:
        rows, known = self.rows, _triple_counts(word)
        shared = [t for t in known if t in rows]
        if not shared:
            return self.none
        alike = np.array([known[t] for t in shared], np.float32) @ self.table.take([rows[t] for t in shared], 0)
        alike *= alike / np.float32(sum([v * v for v in known.values()]))
        return alike * alike  # the fourth power: chance overlaps count for little


def choose_landmarks(documents: list[list[list[str]]], toxic: np.ndarray, count: int = LANDMARKS) -> tuple[list[str], int]:
    """Words that tell most between the classes, most of them from toxic texts;
    a word too much like a chosen one is passed over.  Also returns how many of
    the first ones speak for toxic texts, which is fewer in a small vocabulary."""
    seen = [Counter(), Counter()]
    for document, label in zip(documents, toxic):
        seen[label].update({GAP.sub("", w) for s in document for w in s} - {""})
    totals = np.bincount(toxic, minlength=2) + 1.0
    tell = {w: math.log((seen[1][w] + 0.3) / totals[1]) - math.log((seen[0][w] + 0.3) / totals[0]) for w in seen[1] | seen[0]}
    ranked = sorted(tell, key=lambda w: (-tell[w] * math.sqrt(seen[1][w]), w))
    usual = [w for w, _ in seen[0].most_common(count // 4)]
    chosen: list[dict[str, float]] = []
    words = []
    for word in ranked[:20 * count]:
        own = triples(word)
        if all(sum(v * other.get(t, 0) for t, v in own.items()) < 0.8 for other in chosen):
            chosen.append(own)
            words.append(word)
            if len(words) == count - len(usual):
                break
    return words + usual, sum(tell[w] > 0 for w in words)


def _blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Rows by the few thousand, so that no second copy of a large table is made."""
    return (rows[at:at + BLOCK] for at in range(0, len(rows), BLOCK))


def _products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.concatenate([part @ w for part in _blocks(x)])


def support_vector_weights(x: np.ndarray, rows: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps, learned from some
    ``rows`` of ``x`` with signs ``y``; last weight is the bias."""
    inside = np.ones(len(rows), bool)
    for _ in range(30):
        gram, target = ridge * np.eye(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
        for own in _blocks(np.flatnonzero(inside)):
            part = np.column_stack([x[rows[own]], np.ones(len(own))])
            gram += part.T @ (part * weight[own, None])
            target += part.T @ (weight[own] * y[own])
        w = np.linalg.solve(gram, target)
        now = y * (_products(x, w[:-1])[rows] + w[-1]) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return w


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(slope, x.T @ (y - p) - ridge * w), -5, 5)
    return w


class ToxicityModel:
    """A trained machine; ``score`` gives a text's probability of being toxic."""

    def __init__(self, landmarks: list[str], beta: np.ndarray, bias: float):
        self.kernel, self.beta, self.bias = WordKernel(landmarks), beta, bias
        self.final = np.zeros(4)
        self.words = Memo(lambda word: float(self.kernel(word) @ self.beta), 500_000)
        self.chunks = Memo(lambda chunk: self.words[GAP.sub("", chunk)])

    def __reduce__(self):
        return _restored, (self.kernel, self.beta, self.bias, self.final)

    def features(self, text: str) -> tuple[float, float, float]:
        """The most toxic sentence, the three most toxic ones and the share of toxic ones."""
        known = self.chunks.__getitem__
        scores = sorted((sum(map(known, s)) for s in sentences(text)), reverse=True)
        top = [max(0.0, min(s, 4.0)) for s in scores[:3]]
        return top[0], sum(top), sum(s + self.bias > 0 for s in scores) / len(scores)

    def score(self, text: str) -> float:
        *weights, bias = self.final
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(w * f for w, f in zip(weights, self.features(text)))))))


def _restored(kernel: WordKernel, beta: np.ndarray, bias: float, final: np.ndarray) -> ToxicityModel:
    model = ToxicityModel([], beta, bias)
    model.kernel, model.final = kernel, final
    return model


def train(texts: list[str], labels: list[int], passes: int = 3) -> ToxicityModel:
    """Learn from labelled texts.  With one class only, every text is put into it;
    without any labels no text counts as toxic."""
    toxic = np.array(labels, int)
    if len(set(labels)) < 2:
        model = ToxicityModel(["^"], np.zeros(1), 0.0)
        model.final[3] = 10.0 if any(labels) else -10.0
        return model
    documents = [[list(map(intern, s)) for s in sentences(t)] for t in texts]
    landmarks, rude = choose_landmarks(documents, toxic)
    kernel = WordKernel(landmarks)
    words = Memo(lambda word: kernel(GAP.sub("", word)), 20_000)
    between = np.array([kernel(w) for w in landmarks])
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    whiten = vectors * (1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    owner = np.repeat(np.arange(len(documents)), list(map(len, documents)))
    x = np.zeros((len(owner), len(landmarks)), np.float32)
    for row, sentence in zip(x, (s for d in documents for s in d)):
        if sentence:
            row[:] = np.sum([words[w] for w in sentence], axis=0)
    del documents, words
    telling = x[:, :rude].sum(axis=1)
    for part in _blocks(x):
        part[:] = part @ whiten
    clean = np.flatnonzero(toxic[owner] == 0)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for _ in range(passes):
        best = np.array([a + telling[a:b].argmax() for a, b in zip(starts, [*starts[1:], len(owner)])])
        used = np.concatenate([best[toxic == 1], clean])
        y = np.where(toxic[owner[used]] == 1, 1.0, -1.0)
        weight = np.where(y > 0, len(clean) / max(1, (y > 0).sum()) / 4, 1.0)
        w = support_vector_weights(x, used, y, weight)
        telling = _products(x, w[:-1])
    del x
    model = ToxicityModel(landmarks, whiten @ w[:-1], float(w[-1]))
    model.words.limit = model.chunks.limit = 50_000  # here; workers remember more
    found = np.array([model.features(t) for t in texts])
    model.final = logistic_weights(found, toxic)
    model.words.forget()
    model.chunks.forget()
    return model


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` texts of either label, chosen by a hash of their ids."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    by_hash = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("toxic") == label).orderBy(by_hash, "doc_id").limit(per_class) for label in (0, 1)]
    return documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def toxicity_model(documents: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of either class, a bound
    that keeps the sample within the driver's memory at every corpus size.  The
    scores are then set to the rate of toxic documents among all labelled ones."""
    rows = labelled_sample(documents, labels, per_class).collect()
    rows = sorted((r.text or "", r.toxic) for r in rows)
    model = train([t for t, _ in rows], [label for _, label in rows])
    toxic, clean = (sum(label == kind for _, label in rows) for kind in (1, 0))
    every = labels.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if toxic and clean:
        model.final[3] += math.log(every[0] / every[1]) - math.log(toxic / clean)
    return model


def toxicity(documents: DataFrame, model: ToxicityModel, remembered: int | None = None):
    """Column with the probability that ``text`` is toxic; null counts as empty.
    Workers remember fewer words with a lower ``remembered``, which takes less
    memory and more time and changes no score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        score = alone(shared.value, remembered).score
        return pa.array((score(t.as_py() or "") for t in texts), pa.float64())

    return scores("text")
