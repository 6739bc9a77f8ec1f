"""The yearly usage report: one load, every report table.

The year's usage files are parsed once into a staged trips table (and its
snapshot lines into a staged states table); every report then reads the
staged Parquet, which prunes to the columns each report needs. Each report
is written as a new version under ``<out>/<report>/year=<year>``, so a re-run
replaces the year's earlier output for readers without deleting anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import stations, usage
from cyclewise.plans.loads import trip_period_scan
from cyclewise.sources import tables
from cyclewise.sources.stations import (
    first_station_states,
    read_station_states,
    station_period,
    station_states,
    write_station_states,
)
from cyclewise.sources.trips import read_trips, write_trips
from cyclewise.storage import write_new_version
from cyclewise.workspace import new_location

PARALLEL_REPORTS = 4

Report = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]

# Report name -> builder of (trips, states, first_states, code_book).
REPORTS: dict[str, Report] = {
    "user_type_report": lambda t, s, f, c: usage.user_type_report(t, c),
    "employee_occasional_ratio": lambda t, s, f, c: usage.user_type_ratio(t, 3, 2),
    "popular_stations_report": lambda t, s, f, c: stations.popular_stations_report(t, s, 10),
    "top_station_probe": lambda t, s, f, c: stations.top_station_probe(t, f),
    "monthly_ride_averages": lambda t, s, f, c: usage.monthly_ride_averages(t),
    "season_report": lambda t, s, f, c: usage.season_report(usage.monthly_ride_averages(t)),
    "day_night_totals": lambda t, s, f, c: usage.day_night_totals(t),
    "user_type_by_day_part": lambda t, s, f, c: usage.by_day_part(t, "user_type"),
    "age_report": lambda t, s, f, c: usage.age_report(t, c),
    "age_by_day_part": lambda t, s, f, c: usage.by_day_part(t, "age"),
    "travel_time_by_day_part": lambda t, s, f, c: usage.travel_time_by_day_part(t),
}


def write_annual_reports(
    trips: DataFrame, feed: DataFrame, code_book: DataFrame, out: str, year: str
) -> DataFrame:
    """Stage the year's trips and snapshot lines once, write every report and
    return ``(report, rows_written)``."""
    spark = trips.sparkSession
    staging = f"{out}/_staging/{year}/{uuid.uuid4().hex}"
    write_trips(trips, f"{staging}/trips", mode="errorifexists")
    feed.write.mode("errorifexists").parquet(f"{staging}/feed")
    staged_trips = read_trips(spark, f"{staging}/trips")
    staged_feed = spark.read.parquet(f"{staging}/feed")
    write_station_states(station_states(staged_feed), f"{staging}/states", mode="errorifexists")
    staged_states = read_station_states(spark, f"{staging}/states")
    firsts = first_station_states(staged_feed)

    @inheritable_thread_target(spark)
    def write_one(name: str) -> DataFrame:
        built = REPORTS[name](staged_trips, staged_states, firsts, code_book)
        path = write_new_version(built, f"{out}/{name}/year={year}")
        return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("report"), "rows_written"
        )

    # The reports are small, independent jobs over the staged tables; running
    # a few at once keeps the cluster busy instead of idling between them.
    with ThreadPoolExecutor(max_workers=PARALLEL_REPORTS) as pool:
        counts = list(pool.map(write_one, REPORTS))
    return reduce(DataFrame.unionByName, counts)


def annual_usage_report(
    spark: SparkSession, tables_dir: str, year: str = "2018", out: str | None = None
) -> DataFrame:
    """Load one year's usage and snapshot files once and write every report."""
    root = out or new_location(spark, "annual_reports")
    trips = trip_period_scan(spark, tables_dir, year=year, months=range(1, 13))
    feed = tables.station_feed(spark, tables_dir).filter(
        F.col("source_file").contains(f"Stations_{year}") & station_period(F.col("source_file")).startswith(year)
    )
    return write_annual_reports(trips, feed, tables.code_book(spark, tables_dir), root, year)
