"""Mixing documents of several sources to target weights.

Each source is one long line of words, its documents in random order, and starts again
once all are taken. The mix takes each line up to the source's target. The lines are cut
into blocks of equal length. A tree deals the exact number of blocks of every source to
the output shards: each node splits its blocks among its two halves as a random draw
without replacement would, so every shard is a fair sample of the mix and none is
larger than another by more than a block. A shard then draws its blocks, which no other
one gets, and shuffles its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.columns import named
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Blocks and shards in words and blocks: about 100 MB of text a shard.
BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 256
# Shards that one task deals for.
TASK_SHARDS = 64
# Each source's documents are added up in slices by their random number, 2 ** 12 of them.
SLICE_BITS = 12
RESULT = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """(source, weight): ``weights`` again and again over the different sources by code point, NULL last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    at = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), at).cast("double").alias("weight"))


def _key(source: Column) -> Column:
    """A text that joins like any other where ``source`` is NULL."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (words, weight, ...) with ``target``: ``share`` of all words by weight, none
    above ``most`` times its source's words; what that cuts off goes to the others.

    By ascending limit for its weight, a source is cut if it gets more than its limit from what
    those before it left. The highest such rate is the one that the others share. This
    orders one row per source.
    """
    limit = F.col("words") * most
    before = Window.orderBy(F.asc_nulls_last(F.try_divide(limit, F.col("weight"))), "key").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.asc_nulls_last(F.try_divide(limit, F.col("weight"))), "key").rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("words").over(Window.partitionBy()) * share
    rate = F.try_divide(total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.sum("weight").over(onward))
    rated = sources.withColumn("rate", rate)
    level = F.coalesce(F.max("rate").over(Window.partitionBy()), F.lit(0.0))
    return rated.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level)).drop("rate")


def deal(blocks: np.ndarray, taken: np.ndarray, shards: tuple[int, int], wanted: tuple[int, int], seed: int) -> Iterator:
    """(shard, first, number): which run of each source's blocks every ``wanted`` shard gets.

    ``blocks`` holds each source's number for the range ``shards``, ``taken`` how many the
    shards before it have. Draws depend on the range only, so all tasks agree on them.
    """
    low, high = shards
    if high <= wanted[0] or wanted[1] <= low:
        return
    if high - low == 1:
        yield low, taken, blocks
        return
    middle = (low + high) // 2
    share = int(blocks.sum()) * (middle - low) // (high - low)
    left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(blocks, share)
    yield from deal(left, taken, (low, middle), wanted, seed)
    yield from deal(blocks - left, taken + left, (middle, high), wanted, seed)


def permuted(places: np.ndarray, size: int) -> np.ndarray:
    """A different block of 0 to ``size`` - 1 for each place. Documents are in random order
    already, so it is enough that neighbours, and the copies of a document, part."""
    step = max(1, int(size * 0.618))
    while gcd(step, size) > 1:
        step += 1
    return places * step % size


def shard_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """(key, block, shard) for all blocks of ``quotas`` (key, blocks), dealt to ``shards``."""
    tasks = ceil(shards / TASK_SHARDS)
    listed = quotas.agg(F.sort_array(F.collect_list(F.struct("key", "blocks"))).alias("quotas"))
    asked = listed.select("quotas", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task")).repartition(tasks, "task")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = [q["key"] for q in row["quotas"]]
                number = np.array([q["blocks"] for q in row["quotas"]], np.int64)
                wanted = (row["task"] * TASK_SHARDS, (row["task"] + 1) * TASK_SHARDS)
                for shard, first, own in deal(number, np.zeros_like(number), (0, shards), wanted, seed):
                    for k in np.flatnonzero(own).tolist():
                        found = permuted(np.arange(first[k], first[k] + own[k]), int(number[k]))
                        named_key = pa.array([keys[k]] * len(found), pa.string())
                        yield pa.RecordBatch.from_arrays([named_key, pa.array(found), pa.array(np.full(len(found), shard))], ["key", "block", "shard"])

    return asked.mapInArrow(run, "key string, block long, shard long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``source`` and, unless ``size`` gives each document's words, ``text``. The
    mix takes ``share`` times all words. ``weights`` (source, weight) divides them; a source
    without weight gets none, and a target stops at ``most`` times its source's words.
    ``copies`` lists each time that the mix takes the document: ``words``, the size but where
    the target ends within it, its ``shard``, and its ``place`` in there. A document
    without words is never taken. Repeated rows are documents of their own. Own columns of the
    four names are replaced.

    The same documents give the same mix, however they are partitioned. There may be up
    to 10**9 blocks.
    """
    shared_dir(docs.sparkSession)
    size = word_count(named("text")) if size is None else size
    epochs = ceil(most)
    rows = docs.select(
        F.struct("*").alias("doc"),
        _key(named("source")).alias("key"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), *map(named, sorted(docs.columns))).alias("at"),
    ).withColumn("slice", F.shiftrightunsigned("at", 64 - SLICE_BITS))
    slices = rows.groupBy("key", "slice").agg(F.sum("size").alias("words")).checkpoint()

    weighed = weights.select(_key(named("source")).alias("key"), named("weight").cast("double").alias("weight"))
    totals = slices.groupBy("key").agg(F.sum("words").alias("words")).join(weighed, "key", "left").fillna(0.0, ["weight"])
    sources = source_targets(totals, share, most).select(
        "key", F.col("words").alias("source_size"), "target", F.round("target").cast("long").alias("quota")
    ).withColumn("blocks", F.ceil(F.col("quota") / block_words).cast("long")).checkpoint()
    blocks = sources.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    dealt = shard_blocks(sources.select("key", "blocks"), max(1, ceil(blocks / SHARD_BLOCKS)), seed).checkpoint()

    earlier = F.sum("words").over(Window.partitionBy("key").orderBy("slice")) - F.col("words")
    starts = slices.select("key", "slice", earlier.alias("offset")).join(sources.drop("blocks"), "key")
    placed = lookup_join(rows, starts, ["key", "slice"], "inner")
    line = Window.partitionBy("key", "slice").orderBy("at", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("start", F.col("offset") + F.sum("size").over(line) - F.col("size"))
    copies = []
    for epoch in range(epochs):
        start = F.col("start") + epoch * F.col("source_size")
        placed = placed.withColumn("block", F.floor(start / block_words))
        placed = lookup_join(placed, dealt.withColumnRenamed("shard", f"shard_{epoch}"), ["key", "block"], "left").drop("block")
        copies.append(F.struct(
            F.greatest(F.lit(0), F.least("size", F.col("quota") - start)).alias("words"),
            F.col(f"shard_{epoch}").alias("shard"),
            F.xxhash64("at", F.lit(epoch)).alias("place"),
        ))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in RESULT]
    taken = F.filter(F.array(*copies), lambda copy: copy["words"] > 0)
    return placed.select(*own, "size", "source_size", "target", taken.alias("copies"))


def shard_rows(mixed: DataFrame) -> DataFrame:
    """A row for each copy of ``mix_sources`` in training order: partitioned by ``shard`` and
    shuffled within it. ``words`` tells how much of a copy belongs to the mix."""
    own = [named(c) for c in mixed.columns if c.lower() not in (*RESULT, "words", "shard", "place")]
    return mixed.select(*own, F.inline("copies")).repartition("shard").sortWithinPartitions("shard", "place")
