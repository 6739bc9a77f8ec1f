"""Where rides start and end: station rankings, names and station lookups.

Rankings aggregate rides per station first; the ordering window then runs
over one row per station id (the size of the network, not of the ride log).
Top-k lists use ``orderBy().limit()``, which plans as ``TakeOrderedAndProject``
(a per-task heap of k rows) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.operators.usage import ride_count
from cyclewise.schemas import CURRENT_STATE_COLUMNS
from cyclewise.functions import timeparts as tp
from cyclewise.workspace import shared_dir

DIRECTION_COLUMN = {"start": "start_station", "end": "end_station"}

def _busiest_first():
    return [F.desc("rides"), F.asc_nulls_last("station_id")]


def rides_per_station(trips: DataFrame, direction: str) -> DataFrame:
    """``(station_id, rides)`` by origin ('start') or destination ('end');
    a NULL station is a group of its own."""
    col = DIRECTION_COLUMN[direction]
    return trips.groupBy(F.col(col).alias("station_id")).agg(ride_count())


def station_ranking(trips: DataFrame, direction: str) -> DataFrame:
    """Every station, busiest first; ties by smaller id, NULL last; ranks 1..n."""
    counts = rides_per_station(trips, direction)
    w = Window.orderBy(*_busiest_first())
    return counts.select("station_id", "rides", F.row_number().over(w).cast("int").alias("rank"))


def top_stations(trips: DataFrame, direction: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``station_ranking``."""
    return _top(rides_per_station(trips, direction), k)


def top_of_both_ends(trips: DataFrame, k: int) -> dict[str, DataFrame]:
    """``top_stations`` of both directions from one pass over the rides."""
    shared_dir(trips.sparkSession)
    ends = F.array(*(F.struct(F.lit(d).alias("direction"), F.col(c).alias("station_id")) for d, c in DIRECTION_COLUMN.items()))
    counts = trips.select(F.inline(ends)).groupBy("direction", "station_id").agg(ride_count()).checkpoint()
    return {d: _top(counts.filter(F.col("direction") == d).drop("direction"), k) for d in DIRECTION_COLUMN}


def _top(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(*_busiest_first()).limit(k)
    w = Window.orderBy(*_busiest_first())
    return top.select("station_id", "rides", F.row_number().over(w).cast("int").alias("rank"))


def station_names(states: DataFrame) -> DataFrame:
    """One name per station id: from the greatest snapshot period, the greatest
    name by code point. One row per id, so joins never multiply rows."""
    best = F.max(F.struct("source_period", "name"))
    return (
        states.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("station_id"))
        .agg(best.getField("name").alias("name"))
    )


def with_station_names(ranking: DataFrame, states: DataFrame) -> DataFrame:
    """Adds ``name`` to each ranking row; unknown or NULL ids keep NULL."""
    return ranking.join(station_names(states), "station_id", "left")


def popular_stations_report(trips: DataFrame, states: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest origins and destinations with their names."""
    tops = [top.withColumn("direction", F.lit(d)) for d, top in top_of_both_ends(trips, k).items()]
    both = tops[0].unionByName(tops[1])
    named = both.join(station_names(states), "station_id", "left")
    return named.select("direction", "rank", "station_id", "rides", "name")


def top_station_probe(trips: DataFrame, first_states: DataFrame) -> DataFrame:
    """Counts snapshot lines whose first station is, or is not, the busiest
    destination. The busiest id is a one-value scalar subquery."""
    busiest = top_stations(trips, "end", 1).select("station_id").scalar()
    matched = first_states.select((F.col("id") == busiest).alias("is_match"))
    return matched.groupBy("is_match").agg(F.count(F.lit(1)).alias("snapshots"))


def top_station_overlap(trips: DataFrame, k: int = 10) -> DataFrame:
    """Which stations are in both the top-``k`` origin and destination lists."""
    tops = top_of_both_ends(trips, k)
    s = tops["start"].select(
        F.col("station_id").alias("s_id"), F.col("rank").alias("start_rank")
    )
    e = tops["end"].select(
        F.col("station_id").alias("e_id"), F.col("rank").alias("end_rank")
    )
    joined = s.join(e, s["s_id"].eqNullSafe(e["e_id"]), "full")
    return joined.select(
        F.when(F.col("start_rank").isNotNull(), F.col("s_id")).otherwise(F.col("e_id")).alias("station_id"),
        "start_rank",
        "end_rank",
        (F.col("start_rank").isNotNull() & F.col("end_rank").isNotNull()).alias("in_both"),
    )


def station_endpoints(trips: DataFrame) -> DataFrame:
    """One row per non-NULL ride end: ``(station_id, departures, arrivals)`` with
    one side 1 and the other 0. Both directions in one pass, one shuffle."""
    ends = F.explode(
        F.array(
            F.struct(F.col("start_station").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("end_station").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    ).alias("e")
    return trips.select(ends).select("e.*").filter(F.col("station_id").isNotNull())


def unknown_station_rides(trips: DataFrame, states: DataFrame) -> DataFrame:
    """Station ids used by rides but listed in no snapshot, with ride counts."""
    counts = station_endpoints(trips).groupBy("station_id").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
    )
    known = states.filter(F.col("id").isNotNull()).select(F.col("id").alias("station_id")).distinct()
    return counts.join(known, "station_id", "left_anti")


def latest_station_rows(rows: DataFrame) -> DataFrame:
    """One row per station id: the latest by the first 19 characters of the
    snapshot time, then the smallest position (remaining fields break exact
    ties). ``max`` over a struct is a partial aggregate, so a station listed in
    every snapshot costs one row per task. Keeps ``pos`` for later merges."""
    fields = [c for c in CURRENT_STATE_COLUMNS if c != "id"]
    order = F.struct(
        tp.time19(F.col("snapshot_time")).alias("t"),
        (-F.col("pos")).alias("neg_pos"),
        *[F.col(c) for c in fields],
        F.col("pos"),
    )
    latest = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(order).alias("s"))
    return latest.select("id", *[F.col("s").getField(c).alias(c) for c in fields], F.col("s.pos").alias("pos"))


def station_current_state(states: DataFrame) -> DataFrame:
    """Each station's row in the latest snapshot listing it."""
    return latest_station_rows(states.select(*CURRENT_STATE_COLUMNS, "pos"))


def merge_current_state(stored: DataFrame, incoming_states: DataFrame) -> DataFrame:
    """Upsert of new snapshot rows into a stored current-state dimension: the
    later snapshot (then the smaller position) wins per id, so an older
    snapshot arriving late never replaces a newer one."""
    cols = CURRENT_STATE_COLUMNS + ["pos"]
    return latest_station_rows(stored.select(cols).unionByName(incoming_states.select(cols)))


def station_capacity_demand(trips: DataFrame, current: DataFrame) -> DataFrame:
    """Departures per station against its latest number of docks."""
    deps = rides_per_station(trips, "start").filter(F.col("station_id").isNotNull()).withColumnRenamed(
        "rides", "departures"
    )
    docks = current.select(F.col("id").alias("station_id"), "total_bases")
    joined = deps.join(docks, "station_id", "full")
    departures = F.coalesce(F.col("departures"), F.lit(0)).cast("bigint")
    return joined.select(
        "station_id",
        departures.alias("departures"),
        "total_bases",
        F.try_divide(departures.cast("double"), F.nullif(F.col("total_bases"), F.lit(0))).alias(
            "departures_per_dock"
        ),
    )
