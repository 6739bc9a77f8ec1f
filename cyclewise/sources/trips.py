"""Usage files: read, tag with their period, normalise, store.

A monthly usage file holds one JSON ride per line and is named
``YYYYMM_Usage_<fleet>.json``. The period in the name is the delivery month;
a ride can be delivered in a later month's file than the one it departed in.
Everything here is a projection, so Catalyst prunes columns and pushes filters
on raw columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.schemas import RAW_TRIP, TRIP_COLUMNS, TRIPS
from cyclewise.storage import deal_out

USAGE_PERIOD_PATTERN = r"(\d{6})_Usage"


def usage_period(source_file: Column) -> Column:
    """The six digits before ``_Usage`` in a usage file name."""
    return F.nullif(F.regexp_extract(source_file, USAGE_PERIOD_PATTERN, 1), F.lit(""))


def normalize_trips(raw: DataFrame, *kept: str) -> DataFrame:
    """Raw usage rows (with ``source_file``) to the normalised trips columns.

    Ids and codes are copied unchanged; the departure text is cut into
    ``year, month, day, hour`` at fixed positions, with no time-zone shift; an
    empty part is NULL, as it is once stored. Columns named in ``kept`` stay.
    """
    d = F.col("unplug_hourTime").getField("$date")
    return raw.select(
        F.col("_id").alias("ride_id"),
        "user_day_code",
        "idplug_base",
        "user_type",
        "idunplug_base",
        "travel_time",
        F.col("idunplug_station").alias("start_station"),
        F.col("idplug_station").alias("end_station"),
        F.col("ageRange").alias("age"),
        F.nullif(tp.year_of(d), F.lit("")).alias("year"),
        F.nullif(tp.month_of(d), F.lit("")).alias("month"),
        tp.day_of(d).alias("day"),
        tp.clock_of(d).alias("hour"),
        "zip_code",
        usage_period(F.col("source_file")).alias("source_period"),
        *kept,
    )


def read_usage_files(spark: SparkSession, paths: str | Sequence[str], strict: bool = False) -> DataFrame:
    """Read usage JSON files with the declared schema; no inference pass.

    A malformed line or a missing file fails the job. Blank lines are skipped.
    An id written as ``{"$oid": text}`` reads as that text.
    A missing key reads as NULL; with ``strict`` the files are first checked
    line by line (the same checks as re-delivered lines get) and any line
    missing a key or holding a wrongly typed value fails the read.
    Each row carries the name of the file it came from as ``source_file``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if strict:
        check_usage_files(spark, paths)
    raw = spark.read.schema(RAW_TRIP).option("mode", "FAILFAST").json(paths)
    # Some exports wrap the ride id as {"$oid": "..."}; keep the id text itself.
    ride_id = F.when(
        F.col("_id").startswith("{"), F.get_json_object(F.col("_id"), "$['$oid']")
    ).otherwise(F.col("_id"))
    return raw.withColumn("_id", ride_id).withColumn("source_file", F.col("_metadata.file_name"))


def check_usage_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail if any non-blank line of the files is not a complete usage record."""
    # Imported here because the line validator itself builds on this module.
    from cyclewise.sources.usage_lines import parse_usage_lines

    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    bad = parse_usage_lines(lines).filter(F.col("status") == "rejected").select("source_file", "reason")
    first = bad.limit(1).collect()
    if first:
        raise ValueError(f"usage line rejected ({first[0].reason}) in {first[0].source_file}")


def usage_file_paths(template: str, year: str, months: Iterable[int]) -> list[str]:
    """Paths of chosen monthly files from a template with a ``{period}`` field."""
    return [template.format(period=f"{year}{int(m):02d}") for m in months]


def trips_from_files(spark: SparkSession, paths: str | Sequence[str], strict: bool = False) -> DataFrame:
    """Read usage files into normalised trips."""
    return normalize_trips(read_usage_files(spark, paths, strict=strict))


def select_periods(raw: DataFrame, year: str, months: Iterable[int]) -> DataFrame:
    """Keep the rows of the chosen monthly files of a stored usage log.

    The predicate is on the file name column, so it is evaluated at the scan
    and, for a log partitioned by file, prunes whole partitions.
    """
    wanted = [f"{year}{int(m):02d}" for m in months]
    return raw.filter(usage_period(F.col("source_file")).isin(wanted))


def union_periods(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL of period tables of the same shape; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_trips(trips: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store normalised trips partitioned by departure year and month, a few files each."""
    dealt = deal_out(trips.select(TRIP_COLUMNS), ["year", "month"])
    dealt.write.mode(mode).partitionBy("year", "month").parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored trips table; the declared schema keeps ``month='01'`` text."""
    return spark.read.schema(TRIPS).parquet(path).select(TRIP_COLUMNS)
