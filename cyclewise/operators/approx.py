"""Bounded-memory estimates and sampling.

Every estimate is a mergeable sketch aggregated in one pass: partial sketches
are built per task and merged after the shuffle, so memory per group is fixed
by the sketch size, not by the number of rides in the group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error.


def user_days_by_month(trips: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rides and estimated distinct rider-day codes per departure month."""
    rows = trips.filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("user_day_code").isNotNull()
    )
    out = rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rides"),
        F.hll_sketch_agg("user_day_code", lg_k).alias("sketch"),
    )
    return out.select(
        "year", "month", "rides", F.hll_sketch_estimate("sketch").cast("bigint").alias("user_days_est")
    )


def travel_time_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 durations per user type; each estimate is a
    value of the group with rank error at most ``1/accuracy`` of its size."""
    timed = trips.filter(F.col("travel_time").isNotNull())
    q = F.percentile_approx("travel_time", [0.5, 0.9, 0.99], accuracy)
    out = timed.groupBy("user_type").agg(F.count(F.lit(1)).alias("timed"), q.alias("q"))
    return out.select(
        "user_type",
        "timed",
        F.col("q")[0].cast("bigint").alias("p50_s"),
        F.col("q")[1].cast("bigint").alias("p90_s"),
        F.col("q")[2].cast("bigint").alias("p99_s"),
    )


def heavy_origin_stations(trips: DataFrame, phi: float = 0.01, max_tracked: int = 16384) -> DataFrame:
    """Origin stations with more than ``phi`` of all rides, with estimated counts.

    One pass computes the row count and a frequent-items sketch tracking at
    most ``max_tracked`` ids; its count error is a small fraction of the rows
    (about 3.5 / max_tracked). A station is reported when its estimate reaches
    0.75 * phi of the rows: every true heavy hitter clears that bar and no
    station under half of phi can reach it.
    """
    rows = trips.filter(F.col("start_station").isNotNull())
    k = int(math.ceil(2.0 / phi))
    summary = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(start_station, {k}, {max_tracked})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").cast("int").alias("station_id"), F.col("t.count").cast("bigint").alias("rides_est")
    )
    return items.filter(F.col("rides_est") >= F.lit(0.75 * phi) * F.col("n")).select("station_id", "rides_est")


def stored_row_sample(stored: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of a table read from Parquet: each row is kept with
    probability ``fraction`` by a hash of its file, its place there and ``seed``.
    So the same files and seed give the same rows, however Spark splits the files."""
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return stored.filter(F.pmod(place, F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000)))
