"""Main text of web pages, by a recurrent network that labels every block.

A page becomes the sequence of its text blocks.  Each block is described by the
tags and class names on its path, a hashed vector of its words, its length and
its share of linked text.  A bidirectional LSTM reads the sequence both ways,
so each label depends on the whole page, and blocks labelled as main text are
kept.  The network is small and trains in seconds on made-up pages.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.html_pages import MARK, PageMaker
from riskmart.llm.runtime import Memo

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(?P<hidden>script|style|noscript|template|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that stand within a line of text, and those that have no content.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr input link meta param source track".split())
CLOSED_BY_NEXT = set("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
PATH_WIDTH, WORD_WIDTH = 96, 32
WIDTH = PATH_WIDTH + WORD_WIDTH + 4
HIDDEN = 20
PAGES_AT_ONCE = 64


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order, white space made single, with the path of tags
    and names that leads to each."""
    blocks, stack, pieces, at, linked, in_link = [], [], [], 0, 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(tuple(stack), text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    for found in MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at:found.start()])
            linked += in_link * (found.start() - at)
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag in INLINE:
            in_link = (not found["end"]) if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
        elif tag:
            close()
            if found["end"]:
                open_at = next((i for i in reversed(range(len(stack))) if stack[i].split(" ", 1)[0] == tag), None)
                if open_at is not None:
                    del stack[open_at:]
            elif tag not in EMPTY:
                last = stack[-1].split(" ", 1)[0] if stack else ""
                if last == tag and tag in CLOSED_BY_NEXT or last == "p":
                    stack.pop()
                names = " ".join("".join(n) for n in NAMES.findall(found["attributes"]))
                stack.append(f"{tag} {names.lower()}".strip())
    pieces.append(page[at:])
    close()
    return blocks


def _slot(name: str, width: int) -> int:
    return zlib.crc32(name.encode()) % width


class Describer:
    """Turns blocks into the network's input rows."""

    def __init__(self):
        self.paths = Memo(self._path, 20_000)
        self.slots = Memo(lambda word: _slot(word, WORD_WIDTH))

    @staticmethod
    def _path(path: tuple[str, ...]) -> np.ndarray:
        row = np.zeros(PATH_WIDTH)
        for element in path:
            for name in re.findall(r"[^\W\d_]+\d?", element):
                row[_slot(name, PATH_WIDTH)] = 1
        return row

    def rows(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), WIDTH), np.float32)
        for row, block in zip(out, blocks):
            row[:PATH_WIDTH] = self.paths[block.path]
            words = block.text.lower().split()
            counts = np.bincount(list(map(self.slots.__getitem__, words)), minlength=WORD_WIDTH)
            row[PATH_WIDTH:-4] = counts / len(words)
            row[-4:] = np.log1p(len(words)) / 4, block.linked, block.text[-1] in ".!?", 1
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = {"out": rng.normal(0, 0.2, (2 * HIDDEN + 1,))}
        for way in ("forward", "backward"):
            self.weights[way] = rng.normal(0, 0.15, (WIDTH, 4 * HIDDEN))
            self.weights[way + " again"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _read(self, x: np.ndarray, real: np.ndarray, way: str) -> list[tuple]:
        """States for each step of a batch shaped (steps, pages, features)."""
        again = self.weights[way + " again"]
        driven = x @ self.weights[way]
        h = c = np.zeros((x.shape[1], HIDDEN))
        states = []
        for step in range(len(x)) if way == "forward" else reversed(range(len(x))):
            gates = driven[step] + h @ again
            take, keep, show = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            cell = (keep * c + take * new) * real[step]
            states.append((step, h, c, take, keep, show, new, cell))
            c, h = cell, show * np.tanh(cell) * real[step]
        states.append((None, h, c))
        return states

    def _outputs(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, dict]:
        both, states = np.ones((*x.shape[:2], 2 * HIDDEN + 1)), {}
        for i, way in enumerate(("forward", "backward")):
            states[way] = self._read(x, real, way)
            for now, after in zip(states[way], states[way][1:]):
                both[now[0], :, i * HIDDEN:(i + 1) * HIDDEN] = after[1]
        return both, states

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, each block's chance to be main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        for at in range(0, len(order), PAGES_AT_ONCE):
            some = order[at:at + PAGES_AT_ONCE]
            x, real = padded([pages[i] for i in some])
            chance = _sigmoid(self._outputs(x, real)[0] @ self.weights["out"])
            for column, i in enumerate(some):
                out[i] = chance[:len(pages[i]), column]
        return out

    def slopes(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss of a batch changes with each weight."""
        both, states = self._outputs(x, real)
        off = (_sigmoid(both @ self.weights["out"]) - labels) * real[:, :, 0] / real.sum()
        slopes = {"out": np.einsum("sp,sph->h", off, both)}
        for i, way in enumerate(("forward", "backward")):
            again, driven = self.weights[way + " again"], np.zeros((*x.shape[:2], 4 * HIDDEN))
            slopes[way + " again"] = np.zeros_like(again)
            to_h = to_c = np.zeros((x.shape[1], HIDDEN))
            for step, h, c, take, keep, show, new, cell in reversed(states[way][:-1]):
                to_h = (to_h + np.outer(off[step], self.weights["out"][i * HIDDEN:(i + 1) * HIDDEN])) * real[step]
                seen = np.tanh(cell)
                to_c = (to_c + to_h * show * (1 - seen**2)) * real[step]
                gates = np.hstack([to_c * new * take * (1 - take), to_c * c * keep * (1 - keep), to_h * seen * show * (1 - show), to_c * take * (1 - new**2)])
                driven[step] = gates
                slopes[way + " again"] += h.T @ gates
                to_h, to_c = gates @ again.T, to_c * keep
            slopes[way] = np.tensordot(x, driven, ((0, 1), (0, 1)))
        return slopes


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different lengths as one batch, and where it is real."""
    steps = max(1, *map(len, pages))
    x, real = np.zeros((steps, len(pages), WIDTH)), np.zeros((steps, len(pages), 1))
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 900, passes: int = 14, seed: int = 11) -> BlockLabeller:
    """A labeller trained with Adam on made-up pages."""
    maker, describer, labeller = PageMaker(seed), Describer(), BlockLabeller()
    known = []
    for _ in range(pages):
        blocks = page_blocks(maker.page())
        labels = np.array([b.text.startswith(MARK) for b in blocks], float)
        if blocks:
            known.append((describer.rows([b._replace(text=b.text.lstrip(MARK) or ".") for b in blocks]), labels))
    known.sort(key=lambda page: len(page[1]))
    batches = [known[i:i + 30] for i in range(0, len(known), 30)]
    speed, size, step = {k: 0.0 for k in labeller.weights}, {k: 0.0 for k in labeller.weights}, 0
    rng = np.random.default_rng(seed)
    for turn in range(passes):
        for i in rng.permutation(len(batches)):
            x, real = padded([rows for rows, _ in batches[i]])
            labels = np.zeros(x.shape[:2])
            for column, (_, own) in enumerate(batches[i]):
                labels[:len(own), column] = own
            step += 1
            for name, slope in labeller.slopes(x, real, labels).items():
                speed[name] = 0.9 * speed[name] + 0.1 * slope
                size[name] = 0.99 * size[name] + 0.01 * slope**2
                rate = 0.02 * (1 - turn / passes) + 0.001
                labeller.weights[name] -= rate * speed[name] / (1 - 0.9**step) / (np.sqrt(size[name] / (1 - 0.99**step)) + 1e-8)
    return labeller


@lru_cache(maxsize=1)
def _describer() -> Describer:
    return Describer()


def main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """``page_id``, ``url`` and the page's main ``text``: its blocks of main
    text, one per line.

    A null or empty page, and one without main text, gives an empty text.
    Other columns are ignored; repeated rows each get a result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), 4 * PAGES_AT_ONCE):
                some = [page_blocks(p.as_py() or "") for p in batch[at:at + 4 * PAGES_AT_ONCE]]
                chances = shared.value.chances([_describer().rows(blocks) for blocks in some])
                out += ["\n".join(b.text for b, chance in zip(blocks, own) if chance >= 0.5) for blocks, own in zip(some, chances)]
            yield pa.array(out, pa.string())

    return pages.select("page_id", "url", texts("html").alias("text"))
