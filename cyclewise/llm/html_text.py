"""Main text of web pages, block by block, with a recurrent labeller.

A page is read as the sequence of its text blocks. Each block is described by the
tags, classes and ids on its path, its hashed words and a few measures. A small
bidirectional LSTM reads the whole sequence and labels every block as main text or
not. It is trained on pages of the same table: their own markup says which blocks are
the article and which are menus, footers or adverts. For training those containers are
also renamed at random to others in common use, so the labeller knows page layouts that
the sample lacks.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named

PATH_BUCKETS, WORD_BUCKETS, MEASURES = 256, 64, 4
FEATURES = PATH_BUCKETS + WORD_BUCKETS + MEASURES
HIDDEN = 16
SAMPLE_PAGES = 300
STEPS = 300
RUN_BLOCKS = 40

# No part of a tag can run past the next "<" outside quotes, so a page full of tags that never
# end is still read in one pass.
ATTRIBUTES = r"""((?:[^<>"']|"[^"]*"|'[^']*')*+)"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>"
    rf"|<(/?)([a-zA-Z][^\s<>/]*+){ATTRIBUTES}>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
NAME_WORDS = re.compile(r"[a-z]+")
# Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag, and the head: its end tag may be left out, and what can stand
# in it has no text or is skipped.
EMPTY = set("area base br col embed head hr img input link meta param source track wbr".split())
# Elements that an equal element closes when it is opened again.
REOPENED = set("p li dt dd tr td th option".split())

# Names of tags, classes and ids that contain the main text, or what isn't part of it.
MAIN = ["article", "main", "div content", "div post body", "section story", "div entry content", "div", "section", "div article"]
WRAPPERS = ["div", "div wrapper", "div container", "div page", "div row"]
OTHER = [
    "nav", "header", "footer", "aside", "form", "div ad", "div ads", "div advert", "div sidebar", "div comments",
    "section comments", "div comment", "ol comment list", "div cookie notice", "div notice", "div banner", "div menu",
    "ul menu", "div navigation", "div breadcrumbs", "div footer", "div header", "div newsletter", "div subscribe", "div related",
    "div share", "div social", "div promo", "div popup", "div sponsored", "aside related", "dialog", "div widget",
]
MAIN_WORDS = {"article", "main"}
OTHER_WORDS = set(" ".join(OTHER).split()) - {"div", "section", "ul", "ol", "list"}


def blocks(page: str) -> list[tuple[list[str], str]]:
    """The page's text blocks in order: the containers around each, and its text.

    Scripts, styles, comments and markup are left out, character references are
    decoded, and white space inside a block is one space.
    """
    out: list[tuple[list[str], str]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []

    def close() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            out.append(([names for _, names in path], joined))
        text.clear()

    at = 0
    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        if not token[4]:
            continue
        tag = token[4].lower()
        if tag in INLINE:
            continue
        close()
        if tag in EMPTY:
            continue
        if token[3]:
            depth = next((k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag), None)
            if depth is not None:
                del path[depth:]
            continue
        if tag in REOPENED and path and path[-1][0] == tag:
            path.pop()
        own = " ".join(a or b or c for a, b, c in NAMES.findall(token[5])) if "=" in token[5] else ""
        path.append((tag, " ".join([tag, *NAME_WORDS.findall(own.lower())])))
    text.append(page[at:])
    close()
    return out


@functools.lru_cache(maxsize=1 << 17)
def _bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets


@functools.lru_cache(maxsize=1 << 12)
def _path_features(path: tuple[str, ...]) -> np.ndarray:
    row = np.zeros(FEATURES, np.float32)
    row[[_bucket(name, PATH_BUCKETS) for names in path for name in names.split()]] = 1
    return row


def features(path: list[str], text: str) -> np.ndarray:
    """A block's tag path, the shares of its hashed words, and measures."""
    row = _path_features(tuple(path)).copy()
    words = text.split()
    hashed = np.fromiter((_bucket(word, WORD_BUCKETS) for word in words), np.int64, len(words))
    row[PATH_BUCKETS:-MEASURES] = np.bincount(hashed, minlength=WORD_BUCKETS) / max(1, len(words))
    stops = text.count(". ") + 1
    row[-MEASURES:] = min(len(text), 2000) / 2000, min(stops, 20) / 20, stops / (1 + len(words)), len(words) > 10
    return row


def markup_label(path: list[str]) -> int | None:
    """1 for a block in an article, 0 for one in another named container, None if unknown."""
    names = {name for part in path for name in part.split()}
    if names & OTHER_WORDS:
        return 0
    return 1 if names & MAIN_WORDS else None


class Labeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (FEATURES + HIDDEN + 1, 4 * HIDDEN)
        self.weights = {way: rng.normal(0, 0.08, shape).astype(np.float32) for way in ("ahead", "back")}
        self.weights["out"] = rng.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, learn: bool) -> tuple[np.ndarray, list]:
        """Hidden states of (pages, blocks, features); a masked block keeps the state before it.

        What gradients need of each step is kept only to ``learn``.
        """
        w = self.weights[way]
        pages, length, _ = x.shape
        given = x @ w[:FEATURES] + w[-1]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, saved = np.zeros((pages, length, HIDDEN), np.float32), []
        for t in range(length) if way == "ahead" else range(length - 1, -1, -1):
            z = given[:, t] + h @ w[FEATURES:-1]
            gates = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[:, t, None]
            new = f * c + i * g
            if learn:
                saved.append((t, h, c, i, f, o, g, new, m))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            states[:, t] = h
        return states, saved

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The chance of each block to be main text."""
        return self._forward(x, mask, learn=False)[0]

    def _forward(self, x, mask, learn):
        runs = {way: self._run(way, x, mask, learn) for way in ("ahead", "back")}
        both = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)
        out = self.weights["out"]
        return 1 / (1 + np.exp(-(both @ out[:-1] + out[-1]))), both, runs

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, known: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over the ``known`` blocks."""
        chance, both, runs = self._forward(x, mask, learn=True)
        error = np.where(known, chance - labels, 0).astype(np.float32) / max(known.sum(), 1)
        out = self.weights["out"]
        grads = {"out": np.append(np.einsum("pt,pth->h", error, both), error.sum())}
        for k, way in enumerate(("ahead", "back")):
            w, saved = self.weights[way], runs[way][1]
            grad = np.zeros_like(w)
            dh_next = dc_next = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, c, i, f, o, g, new, m in reversed(saved):
                dh = dh_next + error[:, t, None] * out[k * HIDDEN : (k + 1) * HIDDEN]
                tanh = np.tanh(new)
                inner, kept = np.where(m, dh, 0), np.where(m, 0, dh)
                dc = np.where(m, dc_next, 0) + inner * o * (1 - tanh * tanh)
                dz = np.concatenate(
                    [dc * g * i * (1 - i), dc * c * f * (1 - f), inner * tanh * o * (1 - o), dc * i * (1 - g * g)], axis=1
                )
                grad[:FEATURES] += x[:, t].T @ dz
                grad[FEATURES:-1] += h.T @ dz
                grad[-1] += dz.sum(0)
                dh_next = kept + dz @ w[FEATURES:-1].T
                dc_next = dc * f + np.where(m, 0, dc_next)
            grads[way] = grad
        return grads


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of several pages as one array, and which of its blocks are real."""
    if len(pages) == 1:
        return pages[0][None], np.ones((1, len(pages[0])), bool)
    x = np.zeros((len(pages), max(map(len, pages)), FEATURES), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for k, rows in enumerate(pages):
        x[k, : len(rows)] = rows
        mask[k, : len(rows)] = True
    return x, mask


def renamed(page: list[tuple[list[str], str]], rng: np.random.Generator) -> tuple[np.ndarray, list[int | None]]:
    """Features and labels of a page whose main and other containers got other names.

    Some of the other blocks move into the article, as comments and adverts often do.
    """
    labels = [markup_label(path) for path, _ in page]
    main = "article" if rng.random() < 0.4 else str(rng.choice(MAIN))
    rows, names = [], {}
    around = rng.choice(WRAPPERS, rng.integers(0, 3)).tolist()
    for (path, text), label in zip(page, labels):
        if label is not None:
            own = tuple(path)
            if label:
                inner = [p for p in path if p.split()[0] not in MAIN_WORDS]
                path = [*inner[:2], *around, main, *inner[2:]]
            else:
                if own not in names:
                    names[own] = around + [main] * (rng.random() < 0.3) + [str(rng.choice(OTHER))]
                path = ["html", "body", *names[own], *(["p"] if rng.random() < 0.5 else [])]
        if rng.random() < 0.4:  # short articles and long notices exist too
            text = " ".join((text.split() * 3)[: rng.integers(1, 30)])
        rows.append(features(path, text))
    return np.stack(rows), labels


def some_run(page: list, rng: np.random.Generator, length: int) -> list:
    """Up to ``length`` blocks in a row from anywhere on the page, its two ends more often."""
    start = int(rng.integers(-length // 2, len(page)))
    return page[min(max(start, 0), max(len(page) - length, 0)) :][:length]


def train(pages: list[str], steps: int = STEPS, seed: int = 0, run_blocks: int = RUN_BLOCKS) -> Labeller:
    """A labeller for pages like these; Adam over ``steps`` random batches.

    Each step sees runs of up to ``run_blocks`` blocks of random pages.
    """
    rng, model = np.random.default_rng(seed), Labeller(seed)
    parsed = [found for p in pages if (found := blocks(p))]
    if not parsed:
        return model
    mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
    spread = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = [some_run(parsed[k], rng, run_blocks) for k in rng.integers(0, len(parsed), 16)]
        made = [renamed(p, rng) for p in chosen]
        x, mask = padded([rows for rows, _ in made])
        labels, known = np.zeros(mask.shape), np.zeros(mask.shape, bool)
        for k, (_, own) in enumerate(made):
            labels[k, : len(own)] = [label or 0 for label in own]
            known[k, : len(own)] = [label is not None for label in own]
        for k, grad in model.gradients(x, mask, labels, known).items():
            mean[k] = 0.9 * mean[k] + 0.1 * grad
            spread[k] = 0.999 * spread[k] + 0.001 * grad * grad
            pace = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            model.weights[k] = (model.weights[k] - pace * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(np.float32)
    return model


def fit(pages: DataFrame, column: str = "html", sample: int = SAMPLE_PAGES, longest: int = 1 << 16) -> Labeller:
    """Train on up to ``sample`` different pages of at most ``longest`` characters, those with the
    smallest hashes; pages whose markup names no article or other part teach nothing.

    A limit on the hashes, set by the number of pages, leaves a few times the sample to
    sort and send, whatever the size of the table.
    """
    share = min(1.0, 4 * sample / max(1, pages.count()))
    page, place = named(column), F.xxhash64("page")
    few = pages.filter(F.length(page) <= longest).select(page.alias("page"))
    few = few.filter(place <= int((2 * share - 1) * ((1 << 63) - 1024))).distinct()
    rows = few.orderBy(place, "page").limit(sample).collect()
    return train([r.page for r in rows])


@dataclass(frozen=True)
class _Parsed:
    texts: list[str]
    rows: np.ndarray


def main_texts(pages: list[str], model: Labeller, cells: int = 1 << 14) -> list[str]:
    """The main text of each page; pages of similar length are labelled together."""
    out = [""] * len(pages)
    parsed = {}
    for k, page in enumerate(pages):
        if found := blocks(page):
            rows = np.empty((len(found), FEATURES), np.float32)
            for row, (path, text) in zip(rows, found):
                row[:] = features(path, text)
            parsed[k] = _Parsed([text for _, text in found], rows)
    order = sorted(parsed, key=lambda k: len(parsed[k].texts))
    while order:
        longest = len(parsed[order[-1]].texts)
        group = [order.pop() for _ in range(min(len(order), max(1, cells // longest)))]
        chances = model.chances(*padded([parsed[k].rows for k in group]))
        for k, chance in zip(group, chances):
            out[k] = " ".join(text for text, c in zip(parsed[k].texts, chance) if c >= 0.5)
    return out


EXTRACTED = StructType([StructField("main_text", StringType())])


def extract(pages: DataFrame, model: Labeller, column: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: all blocks labelled as main text, joined by a space.

    NULL and empty pages, and pages without main text, have an empty one. Repeated rows
    are each answered; an own column of that name is replaced.
    """

    def extracted(values: pa.Array) -> pa.Array:
        texts = main_texts(values.fill_null("").to_pylist(), model)
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["main_text"])

    @F.arrow_udf(EXTRACTED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, extracted)

    return append(pages, run(named(column)), EXTRACTED)
