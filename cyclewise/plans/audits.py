"""Data-quality jobs over the usage log and the station feed.

Each job takes the Spark session and the folder holding the input tables.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import quality
from cyclewise.plans.sql_views import TRIPS_CTE, with_views
from cyclewise.sources import tables


def trip_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage file: rows, missing values, unknown codes, late rows, repeats."""
    return quality.trip_quality_audit(tables.trip_log(spark, tables_dir))


TRIP_QUALITY_AUDIT_SQL = """WITH g AS (
  SELECT *, count(*) AS n FROM trip_log GROUP BY ALL
), f AS (
  SELECT *, unplug_hourTime['$date'] AS d,
         nullif(regexp_extract(source_file, '(\\d{6})_Usage', 1), '') AS period FROM g
)
SELECT source_file, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE d IS NULL), 0)::BIGINT AS null_time,
       coalesce(sum(n) FILTER (WHERE user_type IS NULL), 0)::BIGINT AS null_user_type,
       coalesce(sum(n) FILTER (WHERE ageRange IS NULL), 0)::BIGINT AS null_age,
       coalesce(sum(n) FILTER (WHERE idunplug_station IS NULL OR idplug_station IS NULL), 0)::BIGINT AS null_station,
       coalesce(sum(n) FILTER (WHERE user_type IS NOT NULL AND user_type NOT BETWEEN 0 AND 3), 0)::BIGINT AS bad_user_type,
       coalesce(sum(n) FILTER (WHERE ageRange IS NOT NULL AND ageRange NOT BETWEEN 0 AND 6), 0)::BIGINT AS bad_age,
       coalesce(sum(n) FILTER (WHERE d IS NOT NULL AND substr(d, 1, 4) || substr(d, 6, 2) <> coalesce(period, '')), 0)::BIGINT
         AS late_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM f GROUP BY source_file"""


def late_ride_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides by delivery period against departure month."""
    return quality.late_ride_audit(tables.trips(spark, tables_dir))


LATE_RIDE_AUDIT_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT source_period, year, month, count(*) AS rides, year || month <> source_period AS is_late
FROM trips GROUP BY source_period, year, month""",
)


def duplicate_ride_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids on more than one row, with copies, files and whether identical."""
    return quality.duplicate_ride_audit(tables.trip_log(spark, tables_dir))


DUPLICATE_RIDE_AUDIT_SQL = """SELECT _id AS ride_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT row(user_day_code, idplug_base, user_type, idunplug_base, travel_time, idunplug_station,
                          ageRange, idplug_station, unplug_hourTime, zip_code)) = 1 AS identical
FROM trip_log GROUP BY _id HAVING count(*) > 1"""


def travel_time_outliers(spark: SparkSession, tables_dir: str, max_seconds: int = 10800) -> DataFrame:
    """Rides with a missing, non-positive or implausibly long duration."""
    return quality.travel_time_outliers(tables.trip_log(spark, tables_dir), max_seconds)


TRAVEL_TIME_OUTLIERS_SQL = """SELECT _id AS ride_id, source_file, travel_time,
       CASE WHEN travel_time IS NULL THEN 'missing' WHEN travel_time <= 0 THEN 'non_positive' ELSE 'too_long' END
         AS reason
FROM trip_log WHERE travel_time IS NULL OR travel_time <= 0 OR travel_time > 10800"""


def snapshot_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot line key: stations listed, missing counts, over-capacity, repeated ids."""
    return quality.snapshot_quality_audit(tables.station_feed(spark, tables_dir))


SNAPSHOT_QUALITY_AUDIT_SQL = """WITH l AS (
  SELECT _id AS snapshot_time, source_file, coalesce(len(stations), 0) AS stations,
    coalesce(len(list_filter(stations, lambda x: x.dock_bikes IS NULL)), 0) AS null_dock_bikes,
    coalesce(len(list_filter(stations, lambda x: x.total_bases IS NULL)), 0) AS null_total_bases,
    coalesce(len(list_filter(stations, lambda x: x.dock_bikes IS NOT NULL AND x.free_bases IS NOT NULL
        AND x.reservations_count IS NOT NULL AND x.total_bases IS NOT NULL
        AND x.dock_bikes + x.free_bases + x.reservations_count > x.total_bases)), 0) AS over_capacity,
    coalesce(len(stations), 0)
      - coalesce(len(list_distinct(list_filter(list_transform(stations, lambda x: x.id), lambda i: i IS NOT NULL))), 0)
      AS duplicate_ids
  FROM station_feed
)
SELECT snapshot_time, source_file, count(*) AS lines, sum(stations)::BIGINT AS stations,
       sum(null_dock_bikes)::BIGINT AS null_dock_bikes, sum(null_total_bases)::BIGINT AS null_total_bases,
       sum(over_capacity)::BIGINT AS over_capacity, sum(duplicate_ids)::BIGINT AS duplicate_ids
FROM l GROUP BY snapshot_time, source_file"""
