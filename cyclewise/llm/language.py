"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed letter pairs and triples, each word with its
edges, scaled to length one. The labelled vectors of each language are clustered on
the unit sphere; a new text gets the language of the centroid with the highest
cosine, and is marked as far when even that cosine is low.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named
from cyclewise.operators.joins import lookup_join

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 3
SAMPLE = 500
LEAST_COSINE = 0.2
SPACE = 32


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space for what isn't a letter."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(unicodedata.normalize("NFC", char.lower())[0])
    return table


def gram_counts(text: str) -> np.ndarray | None:
    """Counts of hashed letter pairs and triples; None if the text has no letter."""
    codes = letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not (codes != SPACE).any():
        return None
    codes = np.concatenate([[SPACE], codes, [SPACE]]).astype(np.uint64)
    pair = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA6B)
    triple = pair[:-1] * np.uint64(0xC2B2AE35) + codes[2:] * np.uint64(0x27D4EB2F)
    worded = (codes[:-1] != SPACE) | (codes[1:] != SPACE)
    inner = codes[1:-1] != SPACE
    hashed = np.concatenate([pair[worded], triple[inner]])
    return np.bincount((hashed ^ (hashed >> np.uint64(15))) % np.uint64(DIMENSIONS), minlength=DIMENSIONS)


@dataclass(frozen=True)
class Model:
    """Languages, their centroids in rows, and the weight of each dimension."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    weights: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return weighted / max(np.linalg.norm(weighted), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest centroid's language and the cosine with it."""
        counts = gram_counts(text or "")
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        cosines = self.centroids @ self.vector(counts)
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0))


def clustered(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors, begun far from each other."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == c].sum(0) for c in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Learn from up to ``sample`` texts of each language, those with the smallest hashes.

    Rows with a NULL text or language and texts without a letter teach nothing.
    """
    place = F.xxhash64(*(named(c) for c in labelled.columns))
    rows = labelled.select(named(text).alias("text"), named(lang).alias("lang"), place.alias("place"))
    rows = rows.filter("text IS NOT NULL AND lang IS NOT NULL")
    # A share of the hashes that holds about twice the sample is ranked, not all texts.
    share = (2.0 * sample / F.count(F.lit(1))).alias("share")
    shares = rows.groupBy("lang").agg(share)
    few = lookup_join(rows, shares, "lang", "inner").filter(F.col("place") / float(1 << 64) + 0.5 <= F.col("share") + 1e-3)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = few.withColumn("rank", rank).filter(F.col("rank") <= sample)

    def packed(texts: pa.Array) -> pa.Array:
        counts = map(gram_counts, texts.to_pylist())
        return pa.array([None if c is None else c.astype(np.float32).tobytes() for c in counts], pa.binary())

    @F.arrow_udf("binary")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, packed)

    found = chosen.select("lang", counted("text").alias("counts")).filter("counts IS NOT NULL").toArrow().to_pylist()
    if not found:
        return Model((), np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS))
    found.sort(key=lambda r: (r["lang"], r["counts"]))
    counts = np.stack([np.frombuffer(r["counts"], np.float32) for r in found])
    own = np.array([r["lang"] for r in found], object)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    units = np.log1p(counts) * weights
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    groups = {name: clustered(units[own == name], CENTROIDS) for name in sorted(set(own))}
    names = tuple(name for name, group in groups.items() for _ in group)
    return Model(names, np.vstack(list(groups.values())), weights)


IDENTIFIED = StructType(
    [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("far", BooleanType())]
)


def identify(docs: DataFrame, model: Model, text: str = "text", least: float = LEAST_COSINE) -> DataFrame:
    """``docs`` with ``lang_pred``, its cosine ``score``, and ``far``: whether the text is too
    far from every centroid for the prediction to be relied on.

    NULL texts and texts without a letter have the language ``und`` and score 0. Own
    columns with the three names are replaced.
    """

    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        names = pa.array([name for name, _ in found], pa.string())
        far = pa.array([score < least for _, score in found], pa.bool_())
        return pa.StructArray.from_arrays([names, pa.array([s for _, s in found], pa.float64()), far], IDENTIFIED.names)

    @F.arrow_udf(IDENTIFIED)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, predicted)

    return append(docs, predict(named(text)), IDENTIFIED)
