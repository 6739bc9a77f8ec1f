"""Near-duplicate vectors by an exact similarity join over subspaces.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of 2 - 2c.
After one random rotation they are cut into blocks of coordinates. Squared distances
of the blocks add up to that of the vectors, so at least one block stays within its
share of the budget, in proportion to its width. Each block is range-joined under
that share by slabs along its first coordinate; pairs that pass on any block are
verified on whole vectors in double precision, and counted on the first such block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.buckets import Forest, in_blocks, map_groups
from cyclewise.llm.columns import named
from cyclewise.operators.components import component_labels
from cyclewise.workspace import shared_dir

BLOCKS = 4
GROUP_ROWS = 16384
# Above the rounding of squared distances between unit vectors.
SLACK = 1e-9


@functools.lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """The same random orthogonal matrix in every process."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def cuts(size: int, blocks: int) -> list[tuple[int, int]]:
    """Start and end of each block of coordinates."""
    edges = np.linspace(0, size, min(blocks, size) + 1).astype(int).tolist()
    return list(zip(edges, edges[1:]))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated."""
    # Scaling by the largest component first keeps squares of extreme values finite.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ rotation(vectors.shape[1])


def _matrix(column) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def slab_rows(classes: DataFrame, budget: float, blocks: int) -> DataFrame:
    """Each vector once for each block in its own slab, and as a guest in the next slab if
    that is within the block's share of the budget."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = rotated(_matrix(rows.column("vector")))
                for k, (a, b) in enumerate(cuts(size, blocks)):
                    reach = np.sqrt(budget * (b - a) / size + SLACK)
                    slab = unit[:, a] // (2 * reach)
                    near = (slab + 1) * 2 * reach - unit[:, a] <= reach
                    for guest, at in ((False, np.arange(len(unit))), (True, np.flatnonzero(near))):
                        # Slabs number at most a few hundred on either side of zero.
                        bucket = (size * blocks + k) * (1 << 20) + (1 << 19) + slab[at].astype(np.int64) + guest
                        out = rows.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [*out.columns, pa.array(bucket), pa.array(np.full(len(at), k), pa.int32()), pa.array(np.full(len(at), guest))],
                            [*out.schema.names, "bucket", "block", "guest"],
                        )

    kind = classes.schema["vector"].dataType.simpleString()
    schema = f"id long, copies long, vector {kind}, bucket long, block int, guest boolean"
    return classes.select("id", "copies", "vector").mapInArrow(expand, schema)


def compare_group(group: pa.Table, least: float, blocks: int) -> pa.RecordBatch:
    """(id, n_links, linked): the copies of other vectors linked with each id in this group,
    and one id through which its links can be followed."""
    unit = rotated(_matrix(group["vector"]))
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    guest, side = group["guest"].to_numpy(), group["side"].to_numpy()
    low, high, block = (group[c][0].as_py() for c in ("low", "high", "block"))
    left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
    edges = cuts(unit.shape[1], blocks)
    shares = [(2 - 2 * least) * (b - a) / unit.shape[1] + SLACK for a, b in edges]

    def within(k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = edges[k]
        p, q = unit[x, a:b], unit[y, a:b]
        return (p * p).sum(1)[:, None] + (q * q).sum(1) - 2 * (p @ q.T) <= shares[k]

    links, forest = np.zeros(len(unit), np.int64), Forest(len(unit))
    for at in range(0, len(left), 256):
        x = left[at : at + 256]
        y = right[right > x[0]] if low == high else right
        near = within(block, x, y)
        x, y = x[near.any(1)], y[near.any(0)]
        if not len(x):
            continue
        near = within(block, x, y) & ~(guest[x][:, None] & guest[y]) & (unit[x] @ unit[y].T >= least)
        if low == high:
            near &= x[:, None] < y
        for earlier in range(block):
            near &= ~within(earlier, x, y)
        links[x] += near @ copies[y]
        links[y] += copies[x] @ near
        i, j = np.nonzero(near)
        forest.link(x[i], y[j])
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(links[found]), pa.array(ids[forest.label[found]])], ["id", "n_links", "linked"]
    )


def near_vectors(
    vectors: DataFrame, least: float = 0.95, key: str = "vec_id", vector: str = "embedding", blocks: int = BLOCKS
) -> DataFrame:
    """(key, n_links, component_id, kept) for each row of ``vectors``.

    Vectors are linked at a cosine of ``least`` or more. ``n_links`` counts the other
    rows linked directly; ``component_id`` is the smallest key that can be reached, the
    own one included, and ``kept`` marks the row that has it. Vectors that are NULL,
    empty or zero, or hold a NULL or non-finite component, link with nothing, nor do
    vectors of different lengths. Rows that share a key are rows of their own; NULL
    keys are never the smallest. Other columns are left out.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(named(key).cast("long").alias("key"), named(vector).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = rows.filter(usable).groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = classes.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    joined = in_blocks(slab_rows(classes, 2 - 2 * least, blocks), GROUP_ROWS)
    found = map_groups(joined, lambda g: compare_group(g, least, blocks), "id long, n_links long, linked long").checkpoint()
    labels = component_labels(found.select("id", "linked"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    grouped = classes.join(labels, "id", "left").join(counts, "id", "left").withColumn("label", F.coalesce("label", "id"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component"))
    results = grouped.join(smallest, "label").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    linked = rows.filter(usable).join(results, "vector").select("key", "n_links", "component")
    alone = rows.filter(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return linked.unionByName(alone).select(
        F.col("key").alias(key),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component"), F.lit(False)).alias("kept"),
    )
