"""Station snapshot files: one JSON snapshot per line, listing stations.

A snapshot line carries its time text in ``_id`` and an array of stations.
Files are named ``<fleet>_Stations_YYYYMM.json``. The states table flattens
every element; the first-station view keeps element 0 only, which is how the
original analysis read these files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.schemas import (
    RAW_SNAPSHOT,
    STATION,
    STATION_FIELDS,
    STATION_STATE_COLUMNS,
    STATION_STATES,
)

STATION_PERIOD_PATTERN = r"Stations_(\d{6})"


def station_period(source_file: Column) -> Column:
    """The six digits after ``Stations_`` in a snapshot file name."""
    return F.nullif(F.regexp_extract(source_file, STATION_PERIOD_PATTERN, 1), F.lit(""))


def read_station_files(spark: SparkSession, paths: str | Sequence[str], strict: bool = False) -> DataFrame:
    """Read snapshot JSON with the declared schema; malformed lines fail the job.

    A missing key or an empty station list reads as NULLs; with ``strict``
    such a line fails the read (``dock_bikes`` may still be absent).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if strict:
        check_station_files(spark, paths)
    raw = spark.read.schema(RAW_SNAPSHOT).option("mode", "FAILFAST").json(paths)
    return raw.withColumn("source_file", F.col("_metadata.file_name"))


def check_station_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail if a snapshot line lacks ``stations``, lists none, or its first
    station lacks one of the station keys other than ``dock_bikes``."""
    required = [f.name for f in STATION.fields if f.name != "dock_bikes"]
    text = spark.read.text(list(paths)).select(
        F.col("_metadata.file_name").alias("source_file"), F.btrim(F.col("value")).alias("line")
    ).filter(F.length("line") > 0)
    doc = F.try_parse_json(F.col("line"))
    first = F.try_variant_get(doc, "$.stations[0]", "variant")
    missing = F.lit(False)
    for key in required:
        missing = missing | F.try_variant_get(first, f'$["{key}"]', "variant").isNull()
    bad = text.filter(doc.isNull() | first.isNull() | missing).limit(1).collect()
    if bad:
        raise ValueError(f"incomplete snapshot line in {bad[0].source_file}")


def station_states(feed: DataFrame) -> DataFrame:
    """Every station of every snapshot line, with its 0-based position.

    An empty or null array gives no row; repeated lines give repeated rows.
    ``dock_bikes`` is read from its own field and ``activate`` is dropped.
    """
    exploded = feed.select(
        F.col("_id").alias("snapshot_time"),
        station_period(F.col("source_file")).alias("source_period"),
        F.posexplode("stations").alias("pos", "s"),
    )
    return exploded.select(
        "snapshot_time",
        "source_period",
        F.col("pos").cast("int").alias("pos"),
        *[F.col("s").getField(c).alias(c) for c in STATION_FIELDS],
    )


def first_station_states(feed: DataFrame) -> DataFrame:
    """The first listed station of each snapshot line, one row per line.

    A line with an empty or null array still gives a row whose station
    columns are all NULL.
    """
    first = F.get(F.col("stations"), 0)
    return feed.select(
        F.col("_id").alias("snapshot_time"),
        station_period(F.col("source_file")).alias("source_period"),
        *[first.getField(c).alias(c) for c in STATION_FIELDS],
    )


def write_station_states(states: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store station states partitioned by snapshot period."""
    states.select(STATION_STATE_COLUMNS).write.mode(mode).partitionBy("source_period").parquet(path)


def read_station_states(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATION_STATES).parquet(path).select(STATION_STATE_COLUMNS)
