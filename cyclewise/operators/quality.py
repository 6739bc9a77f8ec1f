"""Data-quality checks of the usage log and the snapshot feed.

Audits that need "distinct whole rows" first aggregate by a digest of every column
(repeated lines collapse map-side), then roll the groups up per file, so the
log is shuffled once whatever the number of measures, and without its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.functions.digests import row_digest
from cyclewise.schemas import RAW_TRIP, TRIP_COLUMNS
from cyclewise.sources.trips import usage_period
from cyclewise.operators.usage import ride_count


def trip_quality_audit(trip_log: DataFrame) -> DataFrame:
    """Per usage file: rows, missing values, unknown codes, late rows, repeats."""
    d = F.col("unplug_hourTime").getField("$date")
    period = usage_period(F.col("source_file"))
    faults = {
        "null_time": d.isNull(),
        "null_user_type": F.col("user_type").isNull(),
        "null_age": F.col("ageRange").isNull(),
        "null_station": F.col("idunplug_station").isNull() | F.col("idplug_station").isNull(),
        "bad_user_type": ~F.col("user_type").between(0, 3),
        "bad_age": ~F.col("ageRange").between(0, 6),
        "late_rows": F.concat(tp.year_of(d), tp.month_of(d)) != F.coalesce(period, F.lit("")),
    }
    # Equal rows have the same faults, so these fit beside the digest, one bit each.
    bits = {name: 1 << k for k, name in enumerate(faults)}
    found = sum((F.when(faults[name], bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    digest = row_digest([f.name for f in RAW_TRIP.fields])
    groups = trip_log.groupBy("source_file", found.alias("faults"), digest.alias("row")).agg(F.count(F.lit(1)).alias("n"))

    def rows_with(bit: int) -> Column:
        return F.sum(F.when(F.col("faults").bitwiseAND(bit) != 0, F.col("n")).otherwise(0)).cast("bigint")

    return groups.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        *(rows_with(bit).alias(name) for name, bit in bits.items()),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def late_ride_audit(trips: DataFrame) -> DataFrame:
    """Rides by delivery period against departure month."""
    counts = trips.groupBy("source_period", "year", "month").agg(ride_count())
    return counts.withColumn(
        "is_late", F.concat(F.col("year"), F.col("month")) != F.col("source_period")
    )


def duplicate_ride_audit(trip_log: DataFrame) -> DataFrame:
    """Ride ids on more than one row: copies, files, and whether the copies
    agree on every column but the file.

    Rows are first reduced per (id, file, content); equality of all copies
    is then ``min(content) <=> max(content)``, which needs no second distinct.
    """
    rest = [f.name for f in RAW_TRIP.fields if f.name != "_id"]
    content = F.struct(*[F.col(c) for c in rest]).alias("content")
    per_file = trip_log.groupBy("_id", "source_file", content).agg(F.count(F.lit(1)).alias("n"))
    out = per_file.groupBy("_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
        F.min("content").alias("lo"),
        F.max("content").alias("hi"),
    )
    return out.filter(F.col("copies") > 1).select(
        F.col("_id").alias("ride_id"),
        "copies",
        "files",
        F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
    )


def trip_dedup(trips: DataFrame) -> DataFrame:
    """One row per ride id: the copy from the earliest delivery period.

    Rows without an id are kept as they are. ``min`` over a struct led by the
    period is a partial aggregate, so a much-repeated id stays cheap.
    """
    rest = [c for c in TRIP_COLUMNS if c not in ("ride_id", "source_period")]
    keyed = trips.filter(F.col("ride_id").isNotNull())
    first = keyed.groupBy("ride_id").agg(
        F.min(F.struct("source_period", *rest)).alias("r")
    )
    kept = first.select("ride_id", *[F.col("r").getField(c).alias(c) for c in rest + ["source_period"]])
    return kept.select(TRIP_COLUMNS).unionByName(
        trips.filter(F.col("ride_id").isNull()).select(TRIP_COLUMNS)
    )


def travel_time_outliers(trip_log: DataFrame, max_seconds: int = 10800) -> DataFrame:
    """Rides with a missing, non-positive or implausibly long duration."""
    t = F.col("travel_time")
    reason = (
        F.when(t.isNull(), F.lit("missing"))
        .when(t <= 0, F.lit("non_positive"))
        .when(t > max_seconds, F.lit("too_long"))
    )
    return trip_log.select(
        F.col("_id").alias("ride_id"), "source_file", "travel_time", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def snapshot_quality_audit(feed: DataFrame) -> DataFrame:
    """Per (snapshot time, file): lines, stations listed, missing counts,
    over-capacity elements and repeated ids, computed per line with array
    functions (no explode) and summed."""
    s = F.col("stations")
    listed = F.coalesce(F.array_size(s), F.lit(0))

    def count_where(pred) -> Column:
        return F.coalesce(F.array_size(F.filter(s, pred)), F.lit(0))

    over = count_where(
        lambda x: x.dock_bikes.isNotNull()
        & x.free_bases.isNotNull()
        & x.reservations_count.isNotNull()
        & x.total_bases.isNotNull()
        & ((x.dock_bikes + x.free_bases + x.reservations_count) > x.total_bases)
    )
    ids = F.filter(F.transform(s, lambda x: x.id), lambda i: i.isNotNull())
    distinct_ids = F.coalesce(F.array_size(F.array_distinct(ids)), F.lit(0))
    per_line = feed.select(
        F.col("_id").alias("snapshot_time"),
        "source_file",
        listed.alias("stations"),
        count_where(lambda x: x.dock_bikes.isNull()).alias("null_dock_bikes"),
        count_where(lambda x: x.total_bases.isNull()).alias("null_total_bases"),
        over.alias("over_capacity"),
        (listed - distinct_ids).alias("duplicate_ids"),
    )
    measures = ["stations", "null_dock_bikes", "null_total_bases", "over_capacity", "duplicate_ids"]
    return per_line.groupBy("snapshot_time", "source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
    )
