"""Comparing all rows that share a bucket, however large the bucket is.

A bucket of more rows than a limit is cut into blocks by a hash of the row, and each
pair of blocks becomes a group of its own. So no task holds more than two blocks,
and every pair of rows still meets. What a group finds is written as counts and as a
forest of links, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.joins import lookup_join

GROUP = ["bucket", "low", "high"]


def in_blocks(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` (id, bucket, ...) with ``low``, ``high`` and ``side``: the pair of blocks
    for which this copy of the row stands, and the row's own block."""
    large = rows.groupBy("bucket").count().filter(F.col("count") > limit)
    large = large.select("bucket", F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = lookup_join(rows, large, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), parts).cast("int"))
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.select("*", F.least("side", "met").alias("low"), F.greatest("side", "met").alias("high")).drop("met", "parts")


def map_groups(rows: DataFrame, work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """What ``work`` returns for the rows of each group of ``in_blocks`` that holds several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _closed_by_none(batches):
            if batch is None:
                yield from _results(held, work)
                continue
            if not batch.num_rows:
                continue
            starts = _starts(batch)
            if held and _key(held[-1], -1) != _key(batch, 0):
                yield from _results(held, work)
                held = []
            for a, b in zip(starts, [*starts[1:], batch.num_rows]):
                held.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield from _results(held, work)
                    held = []

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(run, schema)


def _closed_by_none(batches):
    yield from batches
    yield None


def _key(batch: pa.RecordBatch, at: int) -> tuple:
    at %= batch.num_rows
    return tuple(batch.column(c)[at].as_py() for c in GROUP)


def _starts(batch: pa.RecordBatch) -> list[int]:
    new = np.zeros(batch.num_rows, bool)
    new[0] = True
    for c in GROUP:
        values = batch.column(c).to_numpy(zero_copy_only=False)
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new).tolist()


def _results(held: list[pa.RecordBatch], work) -> Iterator[pa.RecordBatch]:
    if sum(b.num_rows for b in held) > 1:
        found = work(pa.Table.from_batches(held))
        if found is not None and found.num_rows:
            yield found


class Forest:
    """Links among ``n`` rows, kept as the smallest linked row that each one knows."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the rows ``a`` with the rows ``b``, pair by pair."""
        label = self.label
        while len(a):
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, np.maximum(label[a], label[b]), least)
            while (label != label[label]).any():
                label[:] = label[label]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from each row that isn't the smallest of its tree to the one that is."""
        low = np.flatnonzero(self.label != np.arange(len(self.label)))
        return low, self.label[low]
