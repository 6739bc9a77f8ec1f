"""Connected components of a graph given as a table of links.

Every round contracts the graph in two steps: each node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. Chains halve, so
the number of rounds grows with the logarithm of the longest one. Only links are
kept, one table of them after each round in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.workspace import shared_dir


def component_labels(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id that can be reached, of each node of ``links``.

    ``links`` has two columns of one ordered type, in either direction; links that hold
    a NULL are ignored, and a link of a node to itself only names the node.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col("`" + c.replace("`", "``") + "`") for c in links.columns)
    all_links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(a.isNotNull() & b.isNotNull())
    start = all_links.distinct().checkpoint()
    edges, state = start.filter("u <> v"), None
    while state != (state := _fingerprint(edges)):
        edges = _smaller_to_least(_larger_to_least(edges)).distinct().checkpoint()
    alone = start.select(F.explode(F.array("u", "v")).alias("id")).distinct().join(
        edges.select(F.col("u").alias("id")), "id", "left_anti"
    )
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
        alone.select("id", F.col("id").alias("label"))
    )


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 31)))).first())


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    joined = both.join(least, "u").filter("v > u")
    return joined.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))
