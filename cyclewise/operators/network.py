"""The ride network: stations as nodes, rides between them as edges.

Both algorithms iterate DataFrame joins over the edge list. The edge list
has one row per station pair, so it is bounded by the network, not by the ride
log, which is read once to build it. Lineage is cut with ``checkpoint()``
(written to the shared checkpoint folder) every iteration, so plans stay
small and a lost executor recomputes from the last checkpoint only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.components import component_labels
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir


def station_pairs(trips: DataFrame) -> DataFrame:
    """Rides from each station to each, ``src, dst, w``, written once to the shared
    checkpoint folder; NULL stations are pairs of their own."""
    shared_dir(trips.sparkSession)
    ends = [F.col("start_station").alias("src"), F.col("end_station").alias("dst")]
    return trips.groupBy(*ends).agg(F.count(F.lit(1)).alias("w")).checkpoint()


def station_nodes(pairs: DataFrame) -> DataFrame:
    """Non-NULL station ids seen as origin or destination."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("id")).filter("id IS NOT NULL").distinct()


def weighted_edges(pairs: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` weighted by rides, without self-loops."""
    return pairs.filter("src <> dst")


def pagerank(
    trips: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
) -> DataFrame:
    """Weighted PageRank; rank mass of nodes without out-edges is spread evenly.

    Iterates until the largest change of any rank falls below ``tol`` times
    that rank, which ``damping`` below one ensures.
    """
    pairs = station_pairs(trips)
    nodes = station_nodes(pairs).checkpoint(eager=True)
    edges = weighted_edges(pairs)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    probs = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    probs = probs.checkpoint(eager=True)
    dangling = nodes.join(out_w.select(F.col("src").alias("id")), "id", "left_anti").checkpoint(eager=True)
    n = nodes.count()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    while True:
        contrib = (
            probs.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        lost = dangling.join(ranks, "id").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new = nodes.join(contrib, "id", "left").select(
            "id",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + lost / F.lit(float(n)))
            ).alias("rank"),
        )
        # Each step reads the previous ranks twice; checkpointing every step
        # keeps the plan the same size instead of doubling it.
        new = new.checkpoint(eager=True)
        delta = (
            new.join(ranks.withColumnRenamed("rank", "old"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")))
            .first()[0]
        )
        ranks = new
        if delta is None or delta < tol:
            break
    return ranks.select(F.col("id").cast("int").alias("station_id"), "rank")


def connected_components(trips: DataFrame, min_rides: int = 5) -> DataFrame:
    """Connected groups of stations linked by at least ``min_rides`` rides in
    either direction combined; each group is named by its smallest id."""
    pairs = station_pairs(trips)
    ends = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    links = weighted_edges(pairs).groupBy(*ends).agg(F.sum("w").alias("w")).filter(F.col("w") >= min_rides)
    alone = station_nodes(pairs).select(F.col("id").alias("a"), F.col("id").alias("b"))
    labels = component_labels(links.select("a", "b").unionByName(alone)).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").cast("int").alias("station_id"),
        F.col("label").cast("int").alias("component"),
        F.col("size").cast("bigint").alias("size"),
    )


def fastest_paths(trip_log: DataFrame, min_rides: int = 5) -> DataFrame:
    """(from_station, to_station, seconds, rides, direct_seconds): the shortest riding time
    between any two stations, with changes of bike on the way, and the fewest rides for it.

    A link needs ``min_rides`` rides and takes their lower median. Every round extends the paths
    that the last one found or shortened by one link. The tables have one row per pair of
    stations, whatever the number of rides.
    """
    shared_dir(trip_log.sparkSession)
    ends = [F.col("idunplug_station").alias("a"), F.col("idplug_station").alias("b")]
    rides = trip_log.select("_id", *ends, "travel_time").filter("a <> b AND travel_time > 0").distinct()
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY travel_time)").cast("long")
    links = rides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), median.alias("direct_seconds"))
    links = links.filter(F.col("n") >= min_rides).drop("n").checkpoint()
    # Seconds and rides in one number, so that the smallest one is the fastest with the fewest rides.
    unit = 1 << 20
    paths = changed = links.select("a", "b", (F.col("direct_seconds") * unit + 1).alias("cost")).checkpoint()
    steps = paths.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("cost").alias("more"))
    # A given number keeps Spark from joining small partitions that many paths leave from.
    tasks = 2 * trip_log.sparkSession.sparkContext.defaultParallelism
    while changed.limit(1).count():
        onward = lookup_join(changed.repartition(tasks, "a"), steps, "b", "inner").filter("a <> c")
        found = onward.groupBy("a", F.col("c").alias("b")).agg(F.min(F.col("cost") + F.col("more")).alias("cost"))
        known = paths.select("a", "b", F.col("cost").alias("before"))
        changed = found.join(known, ["a", "b"], "left").filter("before IS NULL OR cost < before").drop("before").checkpoint()
        paths = paths.unionByName(changed).groupBy("a", "b").agg(F.min("cost").alias("cost")).checkpoint()
    return paths.join(links, ["a", "b"], "left").select(
        F.col("a").alias("from_station"),
        F.col("b").alias("to_station"),
        F.floor(F.col("cost") / unit).alias("seconds"),
        (F.col("cost") % unit).cast("int").alias("rides"),
        "direct_seconds",
    )
