"""Hard negatives for contrastive training: rows of other labels that score almost as
high as an anchor's positives.

Each positive asks for the best negatives within a window of scores below its own. The
windows of one anchor overlap, so their upper limits cut the scores into disjoint slots.
Every task keeps the best few negatives of each slot, Spark merges them slot by slot, and
a window reads on from its own slot downwards. So all windows are answered by one pass.

Anchors meet all rows in blocks of bounded size. Scores are whole numbers, so neither
the order of additions nor the way rows are dealt can change a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.columns import named
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir

BLOCK_ROWS = 8192
# Anchors compared at a time within a block.
STRIP = 64
LOWEST = np.iinfo(np.int64).min
# Whole numbers below this are exact in double precision.
EXACT = float(1 << 53)


def whole_numbers(column, scale: float) -> np.ndarray:
    """Each vector's components times ``scale``, rounded down, as rows of doubles."""
    flat = pa.chunked_array(column.chunks).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64) * scale).reshape(len(column), -1)


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, which must fit into 64 bits."""
    bound = max(np.abs(anchors).max(initial=0), 1) * max(np.abs(rows).max(initial=0), 1) * rows.shape[1]
    if bound < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def best_per_slot(scores: np.ndarray, limits: np.ndarray, lowest: np.ndarray, ids: np.ndarray, keep: int):
    """Anchor, row, score and slot of the ``keep`` best scores of each anchor's slots.

    ``limits`` holds each anchor's upper limits in descending order; slot ``j`` reaches
    from limit ``j`` down to the next one, the last slot down to ``lowest``.
    """
    at, row = np.nonzero((scores <= limits[:, :1]) & (scores >= lowest[:, None]))
    score = scores[at, row]
    order = np.lexsort((ids[row], -score, at))
    at, row, score = at[order], row[order], score[order]
    slot = (score[:, None] <= limits[at]).sum(1) - 1
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (slot[1:] != slot[:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    kept = np.arange(len(at)) - start < keep
    return at[kept], row[kept], score[kept], slot[kept]


def _compare(anchors: DataFrame, rows: DataFrame, keys: list[str], best: Callable, scale: float) -> DataFrame:
    """(anchor_id, id, score, slot): what ``best`` finds for each anchor among the rows that
    share its ``keys``, block by block."""
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"))
    blocks = anchors.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = parts.join(blocks, keys).checkpoint()
    met = [*keys, "part", "block"]

    def place(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = lookup_join(anchors, dealt, keys, "inner").withColumn("block", place("blocks")).withColumn("part", every("parts"))
    right = lookup_join(rows, dealt, keys, "inner").withColumn("part", place("parts")).withColumn("block", every("blocks"))

    def work(some: pa.Table, all_rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * 4]
        if some.num_rows and all_rows.num_rows:
            queries, vectors = whole_numbers(some["vector"], scale), whole_numbers(all_rows["vector"], scale)
            names, ids = some["id"].to_numpy(), all_rows["id"].to_numpy()
            labels = all_rows["label"].to_numpy()
            for a in range(0, len(queries), STRIP):
                strip = some.slice(a, STRIP)
                scores = scores_of(queries[a : a + STRIP], vectors)
                own = strip["label"].to_numpy()[:, None] == labels
                itself = names[a : a + STRIP, None] == ids
                at, row, score, slot = best(strip, scores, own, itself, ids)
                found.append([names[a : a + STRIP][at], ids[row], score, slot])
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(["anchor_id", "id", "score", "slot"], columns)))

    left = left.toDF(*left.columns)  # Both sides stem from one table; this tells their columns apart.
    return left.groupBy(*met).cogroup(right.groupBy(*met)).applyInArrow(work, "anchor_id long, id long, score long, slot long")


def _first(found: DataFrame, keys: list[str], keep: int) -> DataFrame:
    """The ``keep`` highest scores of each group with their rank; Spark also cuts each
    task's groups before it shuffles them."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: float = 256.0,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``table`` has ``vec_id``, ``embedding`` and ``label``. A score is the inner product of
    two vectors after each component is multiplied by ``scale`` and rounded down; equal
    scores are ordered by id. An anchor's positives are its best other rows with its label.
    Each positive gets the best rows of other labels that score ``low`` to ``high`` percent
    of it. An anchor alone in its label and a positive with an empty window give no row.

    Rows without id, label or vector, with a component that is NULL or not finite, or
    with no components take no part. Of several rows with one id, the smallest counts.
    Vectors of different lengths are never compared. Other columns are ignored.
    """
    shared_dir(table.sparkSession)
    vector = named("embedding").cast("array<double>")
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: F.coalesce((x < limit) & (x > -limit), F.lit(False)))
    rows = table.select(
        named("vec_id").cast("long").alias("id"), named("label").cast("long").alias("label"), named("embedding").alias("vector"),
        is_anchor.alias("anchor"),
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*")
    rows = rows.withColumn("length", F.size("vector")).checkpoint()
    anchors = rows.filter("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def same_label(strip, scores, own, itself, ids):
        scores = np.where(itself, LOWEST, scores)
        kth = min(positives, scores.shape[1])
        least = np.maximum(np.partition(scores, -kth, axis=1)[:, -kth], LOWEST + 1)
        return best_per_slot(scores, np.full((len(scores), 1), np.iinfo(np.int64).max), least, ids, positives)

    chosen = _first(_compare(anchors, rows, ["length", "label"], same_label, scale), ["anchor_id"], positives)
    chosen = chosen.select(
        "anchor_id",
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(F.col("score").cast("decimal(20,0)") * low / 100).cast("long").alias("from"),
        F.floor(F.col("score").cast("decimal(20,0)") * high / 100).cast("long").alias("upto"),
    ).filter(F.col("from") <= F.col("upto")).checkpoint()

    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("upto"), asc=False).alias("limits"), F.min("from").alias("lowest")
    )

    def other_labels(strip, scores, own, itself, ids):
        limits = np.full((strip.num_rows, positives), LOWEST)
        for k, own_limits in enumerate(strip["limits"].to_pylist()):
            limits[k, : len(own_limits)] = own_limits
        return best_per_slot(np.where(own | itself, LOWEST, scores), limits, strip["lowest"].to_numpy(), ids, negatives)

    found = _compare(anchors.join(windows, "id"), rows, ["length"], other_labels, scale)
    entry = F.struct((-F.col("score")).alias("below"), "id", "score", "slot")
    slots = _first(found, ["anchor_id", "slot"], negatives).groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("slots"))

    # Slots in descending order are one sorted list; a window starts at its own limit.
    under = F.slice(F.filter("slots", lambda s: s["score"] <= F.col("upto")), 1, negatives)
    inside = F.filter(under, lambda s: s["score"] >= F.col("from"))
    return chosen.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "n")).select(
        "anchor_id",
        "positive_id",
        (F.col("at") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"),
        "positive_score",
        F.col("n.score").alias("negative_score"),
    )
