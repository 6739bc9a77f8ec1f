"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a distance are found by the generalised pigeonhole principle.
Correlated bits are grouped into parts. Thresholds of the parts that add up to the
distance less the number of parts plus one can't all be exceeded, so two close
fingerprints agree within the threshold on some part. Dynamic programming picks the
thresholds, unequal where that is cheaper, from the number of candidates that the
bits' statistics over all fingerprints let expect; it also picks the number of parts.
Candidates are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cyclewise.llm.buckets import Forest, in_blocks, map_groups
from cyclewise.llm.columns import in_slices, named
from cyclewise.operators.components import component_labels
from cyclewise.workspace import shared_dir

SEED = 42
BITS = 64
BLOCK = 2048
# Moving a probe costs about as much as comparing this many fingerprints.
PROBE_COST = 100


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit is that of most hashes of word shingles, repeats included; 0 for no words.

    Words lie between ASCII white space, A-Z in lower case; fewer words than a shingle
    make up one.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), ">u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, a long that replaces an own column of that name."""

    @F.arrow_udf(LongType())
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(
            batches, lambda t: pa.array([fingerprint(x or b"", shingle) for x in t.cast(pa.binary()).to_pylist()], pa.int64())
        )

    return docs.withColumn("fingerprint", compute(named(text)))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bits, for each pair of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both += bits.T @ bits
        at = np.arange(BITS * BITS)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(both.ravel(), pa.float64())], ["at", "n"])

    both = np.zeros(BITS * BITS)
    counts = prints.select("fingerprint").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
    for row in counts.collect():  # one row for each pair of bits
        both[row.at] = row.n
    return prints.count(), both.reshape(BITS, BITS)


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(">i8").view(np.uint8)).reshape(-1, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Parts of about equal width, each begun by the free bit that is most correlated with
    the other free ones and filled with those most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    close = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(close, 0)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        group = [max(free, key=lambda b: close[b, free].sum())]
        while len(group) < width:
            rest = [b for b in free if b not in group]
            group.append(max(rest, key=lambda b: close[b, group].sum()))
        groups.append(sorted(group))
        free = [b for b in free if b not in group]
    return groups


def probes(width: int, threshold: int) -> int:
    """How many values lie within ``threshold`` bits of one of ``width`` bits."""
    total, layer = 0, 1
    for flipped in range(threshold + 1):
        total += layer
        layer = layer * (width - flipped) // (flipped + 1)
    return total


def allocate(groups: list[list[int]], both: np.ndarray, n: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, -1 for a part that isn't probed, and their estimated cost."""
    share = np.diag(both) / max(n, 1)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        alike = n * float(np.prod([share[b] ** 2 + (1 - share[b]) ** 2 for b in group]))
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, min(distance, len(group)) + 1):
                new = cost + probes(len(group), t) * (PROBE_COST + alike)
                if spent + t not in step or new < step[spent + t][0]:
                    step[spent + t] = (new, [*chosen, t])
        best = step
    return best[distance - len(groups) + 1]


def plan_search(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for the number of parts that costs least."""
    options = []
    for parts in range(1, min(distance + 1, BITS) + 1):
        groups = group_bits(both, n, parts)
        cost, thresholds = allocate(groups, both, n, distance)
        options.append((cost, parts, list(zip(groups, thresholds))))
    return [(g, t) for g, t in min(options)[2] if t >= 0]


def probe_rows(prints: DataFrame, search: list[tuple[list[int], int]]) -> DataFrame:
    """(id, bucket) for each value within a part's threshold of the own one; the id is the
    fingerprint."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.int64)
            for part, (group, threshold) in enumerate(search):
                value = bits[:, group] @ (1 << np.arange(len(group), dtype=np.int64))
                for size in range(threshold + 1):
                    for flipped in combinations(range(len(group)), size):
                        changed = value ^ sum(1 << b for b in flipped)
                        # Values of up to 2 ** 62 keep their part apart; a full 64-bit part is alone.
                        bucket = changed * len(search) + part
                        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bucket)], ["id", "bucket"])

    return prints.select("fingerprint").mapInArrow(expand, "id long, bucket long")


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints at ``distance`` bits or fewer, directly or
    through others; ``prints`` has distinct ones."""
    n, both = bit_counts(prints)
    rows = in_blocks(probe_rows(prints, plan_search(both, n, distance)), BLOCK)

    def compare(group: pa.Table) -> pa.RecordBatch:
        own, side = group["id"].to_numpy(), group["side"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        forest = Forest(len(own))
        for a in range(0, len(left), 256):
            rows = left[a : a + 256]
            near = np.bitwise_count((own[rows, None] ^ own[None, right]).view(np.uint64)) <= distance
            i, j = np.nonzero(near)
            forest.link(rows[i], right[j])
        i, j = forest.edges()
        return pa.RecordBatch.from_arrays([pa.array(own[i]), pa.array(own[j])], ["a", "b"])

    return map_groups(rows, compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``docs``.

    Fingerprints at ``distance`` bits or fewer are linked; ``component_id`` is the
    smallest key that can be reached, the own one included. Documents without words
    have fingerprint 0 and link like others. Rows that share a key are linked by their
    own texts; NULL keys are never the smallest, and a component of only such rows has
    a NULL id. Other columns are left out.
    """
    shared_dir(docs.sparkSession)
    own = docs.select(named(key).cast("long").alias("id"), named(text).alias("text"))
    own = with_fingerprint(own, shingle).drop("text").checkpoint()
    classes = own.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    labels = component_labels(close_links(classes, distance)).withColumnRenamed("id", "fingerprint")
    grouped = classes.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component_id"))
    found = grouped.join(smallest, "label").select("fingerprint", "component_id")
    return own.join(found, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
