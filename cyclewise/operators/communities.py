"""Groups of stations that exchange most of their rides among themselves.

Modularity compares the rides inside groups with those expected if every station kept its
number of rides but chose partners at random. Stations move, many at once, to the group
of a neighbour that raises it most; then whole groups move; then single stations again.
Moves made at the same time can spoil each other, so only half of the willing ones move in a
round, chosen by hash. Several runs with other choices share each round's jobs, and the best
one counts. All tables are bounded by the network, not by the ride log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.operators.joins import BROADCAST_BYTE_LIMIT, table_bytes
from cyclewise.operators.network import station_nodes, station_pairs, weighted_edges
from cyclewise.workspace import new_location

Near = Callable[[DataFrame], DataFrame]


def flow_communities(trips: DataFrame, runs: int = 8) -> DataFrame:
    """(station_id, community, size, modularity) for every station that rides start or end at.

    A community is named by its smallest station. ``modularity`` is that of the whole division,
    NULL without rides between different stations. Round trips don't count. More ``runs``
    find better divisions at the cost of larger rounds.
    """
    pairs = station_pairs(trips)
    nodes = station_nodes(pairs)
    oneway = weighted_edges(pairs)
    back = oneway.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    edges = oneway.unionByName(back).groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    stations = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k"))
    state = stations.select(F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run"), "node", "k", F.col("node").alias("best"))
    state = _stored(state)
    # No table that the rounds join to the edges has more rows, or twice as many columns.
    near = F.broadcast if 2 * table_bytes(state) <= BROADCAST_BYTE_LIMIT else _as_is

    found: dict[int, float] = {}
    for block in ("node", "best", "node"):
        state, found = _move_blocks(edges, state, block, near)

    run, modularity = max(found.items(), key=lambda item: (item[1], -item[0]), default=(0, None))
    labels = nodes.join(state.filter(F.col("run") == run).select(F.col("node").alias("id"), "best"), "id", "left")
    # Stations without rides to others carry no label and stay alone.
    labels = labels.select("id", F.coalesce("best", "id").alias("label"))
    groups = labels.groupBy("label").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("size"))
    return labels.join(groups, "label").select(
        F.col("id").cast("int").alias("station_id"),
        F.col("community").cast("int").alias("community"),
        "size",
        F.lit(modularity).cast("double").alias("modularity"),
    )


def _stored(table: DataFrame) -> DataFrame:
    """``table``, written and read again. A checkpoint would keep what the optimizer derived about
    equal columns, which doubles with every round here."""
    path = new_location(table.sparkSession, "station-communities")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _as_is(table: DataFrame) -> DataFrame:
    return table


def _move_blocks(
    edges: DataFrame, state: DataFrame, block: str, near: Near, patience: int = 1, least_gain: float = 0.02
) -> tuple[DataFrame, dict[int, float]]:
    """Let all stations of one ``block`` change groups together, from each run's ``best`` division,
    until no run gains ``least_gain`` of its modularity in ``patience`` rounds. Returns the
    stations with the best groups found, and each run's modularity."""
    total = edges.agg(F.sum("w")).first()[0]
    of_block = Window.partitionBy("run", block)
    state = state.select(
        "run",
        "node",
        "k",
        "best",
        F.col(block).alias("block"),
        F.sum("k").over(of_block).alias("k_block"),
        (F.min("node").over(of_block) == F.col("node")).alias("first"),
        F.col("best").alias("community"),
    )
    found: dict[int, float] = {}
    stale = step = 0
    while total and stale < patience:
        step += 1
        judged = _stored(_judge(edges, state, total, step, near))
        runs = judged.groupBy("run").agg(F.sum("part").alias("modularity"), F.max("willing").alias("willing")).collect()
        better = {r.run: r.modularity for r in runs if r.run not in found or r.modularity > found[r.run]}
        gained = any(run not in found or q > found[run] + least_gain * abs(found[run]) + 1e-12 for run, q in better.items())
        found |= better
        best = F.when(F.col("run").isin(list(better)), F.col("community")).otherwise(F.col("best"))
        state = judged.withColumns({"best": best, "community": F.col("next")}).drop("next", "part", "willing")
        stale = 0 if gained else stale + 1
        if not any(r.willing for r in runs):
            break
    return state, found


def _judge(edges: DataFrame, state: DataFrame, total: int, step: int, near: Near) -> DataFrame:
    """``state`` with the group that each station's block joins next, whether the block would
    rather be in another group, and at one station of each block its part of the modularity."""
    there = state.select("run", F.col("node").alias("dst"), F.col("community").alias("to"), F.col("block").alias("to_block"))
    here = state.select("run", F.col("node").alias("src"), "block", "k_block", F.col("community").alias("own"))
    inside = F.when(F.col("block") == F.col("to_block"), F.col("w")).otherwise(0)
    met = edges.join(near(there), "dst").join(near(here), ["run", "src"])
    met = met.select("run", "block", "k_block", "own", "to", (F.col("w") - inside).alias("outer"), inside.alias("inner"))
    # A block can always stay, also where none of its rides do.
    own = F.col("community")
    stay = state.filter("first").select("run", "block", "k_block", own.alias("own"), own.alias("to"), F.lit(0).alias("outer"), F.lit(0).alias("inner"))
    links = met.unionByName(stay).groupBy("run", "block", "k_block", "own", "to").agg(F.sum("outer").alias("outer"), F.sum("inner").alias("inner"))

    groups = state.groupBy("run", own.alias("to")).agg(F.sum("k").alias("k_group"))
    staying = F.col("to") == F.col("own")
    others = F.col("k_group") - F.when(staying, F.col("k_block")).otherwise(0)
    score = F.col("outer") - F.col("k_block") * (others / total)
    part = (F.col("outer") + F.col("inner")) / total - F.col("k_block") / total * (F.col("k_group") / total)
    picks = links.join(near(groups), ["run", "to"]).groupBy("run", "block", "own").agg(
        F.max(F.struct(score.alias("score"), "to")).alias("top"),
        F.max(F.when(staying, score)).alias("now"),
        F.max(F.when(staying, part)).alias("part"),
    )
    willing = F.col("top.score") - F.col("now") > 1e-12 * total
    turn = F.pmod(F.xxhash64("run", "block", F.lit(step)), F.lit(2)) == 0
    target = F.when(willing & turn, F.col("top.to")).otherwise(F.col("own"))
    picks = picks.select("run", "block", "part", willing.alias("willing"), target.alias("next"))
    return state.join(near(picks), ["run", "block"]).withColumn("part", F.when(F.col("first"), F.col("part")))
