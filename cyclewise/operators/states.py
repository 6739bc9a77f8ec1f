"""Station states over time: names, fill levels, stock and its changes.

Snapshot times are ordered by their first 19 characters as written. Windows
partition by station id; each station contributes one row per snapshot, so
window partitions are even across stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.functions.text import nfc_trim
from cyclewise.operators.joins import lookup_join


def _normalized_texts(states: DataFrame, column: str) -> DataFrame:
    """Distinct raw texts of ``column`` with their NFC-trimmed form and
    comparison key; Python runs once per distinct text."""
    return (
        states.select(column)
        .distinct()
        .withColumn(f"{column}_nfc", nfc_trim(F.col(column)))
        .withColumn(f"{column}_key", F.lower(F.col(f"{column}_nfc")))
    )


def _with_normalized(states: DataFrame, column: str) -> DataFrame:
    """Adds the NFC-trimmed text and comparison key of ``column``; a NULL
    text keeps NULLs (no mapping row matches it)."""
    mapping = _normalized_texts(states.filter(F.col(column).isNotNull()), column)
    return lookup_join(states, mapping, column, "left")


def first_per_time(states: DataFrame) -> DataFrame:
    """One row per (id, 19-character snapshot time): the smallest position."""
    keyed = states.filter(F.col("id").isNotNull()).withColumn(
        "t", tp.time19(F.col("snapshot_time"))
    )
    others = [c for c in keyed.columns if c not in ("id", "t", "pos")]
    best = keyed.groupBy("id", "t").agg(F.min(F.struct("pos", *others)).alias("r"))
    return best.select("id", "t", "r.*")


def name_history(states: DataFrame) -> DataFrame:
    """Validity intervals of each station's (name, address), compared after
    NFC, trimming and case folding. A station missing from some snapshots
    keeps its run; ``valid_to`` is the next run's start, NULL for the last."""
    named = _with_normalized(_with_normalized(states.filter(F.col("id").isNotNull()), "name"), "address")
    rows = first_per_time(
        named.select("snapshot_time", "pos", "id", "name_nfc", "name_key", "address_nfc", "address_key")
    )
    w = Window.partitionBy("id").orderBy("t")
    prev_name = F.lag("name_key").over(w)
    prev_addr = F.lag("address_key").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~prev_name.eqNullSafe(F.col("name_key")) | ~prev_addr.eqNullSafe(F.col("address_key"))
    marked = rows.withColumn("start", changed.cast("int"))
    runs = marked.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = runs.filter(F.col("start") == 1).select(
        "id",
        F.col("t").alias("valid_from"),
        F.col("name_nfc").alias("name"),
        F.col("address_nfc").alias("address"),
    )
    return starts.withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    ).select("id", "valid_from", "valid_to", "name", "address")


def merge_name_history(stored: DataFrame, new_states: DataFrame) -> DataFrame:
    """Merge new snapshot rows into a stored history: each stored interval
    stands for its first snapshot, so the open (last) interval of each
    station is closed when a later snapshot brings a different name or
    address, and continued otherwise.

    The result equals the history of all snapshots when the new ones are
    later than the stored ones, as a snapshot feed delivers them. A snapshot
    older than the stored history's latest one cannot be placed exactly
    (the snapshots inside a stored interval are not kept); rebuild with
    ``name_history`` over the full states table in that case."""
    as_states = stored.select(
        F.col("valid_from").alias("snapshot_time"),
        F.lit(None).cast("string").alias("source_period"),
        F.lit(-1).alias("pos"),
        "id",
        "name",
        "address",
    )
    incoming = new_states.select("snapshot_time", "source_period", "pos", "id", "name", "address")
    return name_history(as_states.unionByName(incoming))


def name_changes(history: DataFrame) -> DataFrame:
    """Stations whose compared name took more than one value over the history
    (a missing name is not a name)."""
    h = history.withColumn("key", F.lower(F.col("name")))
    w = Window.partitionBy("id").orderBy("valid_from")
    h = h.withColumn("first_key", F.first("key").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    differs = F.col("key") != F.col("first_key")
    out = h.groupBy("id").agg(
        F.count_distinct("key").cast("int").alias("names_seen"),
        F.min_by("name", "valid_from").alias("first_name"),
        F.max_by("name", "valid_from").alias("last_name"),
        F.min(F.when(differs, F.col("valid_from"))).alias("changed_at"),
    )
    return out.filter(F.col("names_seen") > 1)


def fill_stats(states: DataFrame) -> DataFrame:
    """Per station, over distinct observed states: mean fill, and how often
    it is empty, full or unavailable."""
    rows = states.filter(F.col("id").isNotNull()).distinct()
    fill = F.when(
        F.col("dock_bikes").isNotNull() & (F.col("total_bases") > 0),
        F.col("dock_bikes") / F.col("total_bases"),
    )

    def share(col: str, hit) -> F.Column:
        return F.avg(F.when(F.col(col).isNotNull(), hit.cast("double")))

    return rows.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("observations"),
        F.avg(fill).alias("avg_fill"),
        share("dock_bikes", F.col("dock_bikes") == 0).alias("empty_share"),
        share("free_bases", F.col("free_bases") == 0).alias("full_share"),
        share("no_available", F.col("no_available") == 1).alias("unavailable_share"),
    )


def hourly_stock(states: DataFrame) -> DataFrame:
    """Mean docked bikes per station and hour of day of the snapshot."""
    rows = states.filter(F.col("id").isNotNull() & F.col("dock_bikes").isNotNull()).distinct()
    hour = F.substring("snapshot_time", 12, 2).try_cast("int")
    return (
        rows.withColumn("hour_of_day", hour)
        .groupBy("id", "hour_of_day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("observations"), F.avg("dock_bikes").alias("avg_dock_bikes"))
    )


def network_stock(feed: DataFrame) -> DataFrame:
    """Docked bikes, free docks and listed stations of the whole network per
    snapshot time; identical repeated lines count once."""
    s = F.col("stations")
    lines = feed.distinct()

    def total(field: str) -> F.Column:
        return F.aggregate(
            F.transform(s, lambda x: F.coalesce(x[field].cast("bigint"), F.lit(0).cast("bigint"))),
            F.lit(0).cast("bigint"),
            lambda acc, v: acc + v,
        )

    per_line = lines.select(
        F.col("_id").alias("snapshot_time"),
        F.coalesce(F.array_size(s), F.lit(0)).alias("stations"),
        F.coalesce(F.array_size(F.filter(s, lambda x: x.activate == 1)), F.lit(0)).alias("active_stations"),
        F.coalesce(total("dock_bikes"), F.lit(0)).alias("docked_bikes"),
        F.coalesce(total("free_bases"), F.lit(0)).alias("free_docks"),
    )
    return per_line.groupBy("snapshot_time").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("stations", "active_stations", "docked_bikes", "free_docks")]
    )


def stock_changes(states: DataFrame) -> DataFrame:
    """Change in docked bikes since each station's previous snapshot time.

    Times are compared by their first 19 characters; when a time repeats,
    the row with the smallest position stands for it, with its time text as
    written."""
    rows = first_per_time(states.select("snapshot_time", "pos", "id", "dock_bikes"))
    w = Window.partitionBy("id").orderBy("t")
    prev = F.lag("dock_bikes").over(w)
    return rows.select(
        "id",
        "snapshot_time",
        "dock_bikes",
        prev.alias("prev_dock_bikes"),
        (F.col("dock_bikes") - prev).alias("change"),
    )
