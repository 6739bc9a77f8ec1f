"""Jobs for planning vans, refills and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import communities, demand, fleet, idle, network, sequences, vans
from cyclewise.plans.fleet import TIMED_CTE, _time_sql
from cyclewise.plans.sql_views import STATES_CTE, with_views
from cyclewise.plans.station_reports import current_dimension
from cyclewise.sources import tables


def nightly_van_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations hand over the bikes they gained each day, and which get them."""
    return vans.nightly_van_plan(tables.trip_log(spark, tables_dir), current_dimension(spark, tables_dir))


def frequent_station_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of three or more stations that many riders visit within a day."""
    return sequences.frequent_sequences(fleet.rider_day_chains(tables.trip_log(spark, tables_dir)))


def fastest_station_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest riding time between any two stations, with changes of bike."""
    return network.fastest_paths(tables.trip_log(spark, tables_dir))


def flow_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of stations that exchange most of their rides among themselves, as districts
    for planning and van crews."""
    return communities.flow_communities(tables.trips(spark, tables_dir))


def demand_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weeks in which a station's demand moved to a new level."""
    return demand.demand_changepoints(tables.trip_log(spark, tables_dir))


def time_to_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long stations last before they run out of bikes."""
    return idle.time_to_empty(tables.states(spark, tables_dir))


TIME_TO_EMPTY_SQL = with_views(
    STATES_CTE,
    f"""seen AS (
  SELECT id, {_time_sql("snapshot_time")} AS ts, dock_bikes > 0 AS stocked FROM states
  WHERE id IS NOT NULL AND dock_bikes IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY pos, dock_bikes) = 1
)""",
    """starts AS (
  SELECT id, ts FROM (SELECT *, lag(stocked) OVER (PARTITION BY id ORDER BY ts) AS before FROM seen)
  WHERE stocked AND before IS NOT TRUE
)""",
    """stretches AS (
  SELECT s.id, epoch(coalesce(min(e.ts) FILTER (NOT e.stocked), max(e.ts)) - s.ts)::BIGINT AS seconds,
         count(*) FILTER (NOT e.stocked) > 0 AS emptied
  FROM starts s JOIN seen e ON e.id = s.id AND e.ts >= s.ts GROUP BY s.id, s.ts
)""",
    "points AS (SELECT DISTINCT id, seconds FROM stretches WHERE emptied UNION SELECT id, 0 FROM stretches)",
    """risks AS (
  SELECT p.id, p.seconds, count(*) FILTER (s.seconds >= p.seconds) AS at_risk,
         count(*) FILTER (s.seconds = p.seconds AND s.emptied) AS emptied
  FROM points p JOIN stretches s USING (id) GROUP BY p.id, p.seconds
)""",
    body="""SELECT id AS station_id, seconds, at_risk, emptied,
       product(1 - emptied / at_risk) OVER (PARTITION BY id ORDER BY seconds) AS survival FROM risks""",
)


def bike_standing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long bikes stand in their docks between two rides, by station."""
    return idle.bike_standing_times(tables.trip_log(spark, tables_dir))


BIKE_STANDING_TIMES_SQL = with_views(
    TIMED_CTE,
    """departures AS (
  SELECT DISTINCT idunplug_station AS s, idunplug_base AS b, t FROM timed
  WHERE s IS NOT NULL AND b IS NOT NULL AND t IS NOT NULL
)""",
    """arrivals AS (
  SELECT DISTINCT _id, idplug_station AS s, idplug_base AS b, t + to_seconds(travel_time) AS t FROM timed
  WHERE travel_time > 0 AND s IS NOT NULL AND b IS NOT NULL AND timed.t IS NOT NULL
)""",
    "numbered AS (SELECT *, row_number() OVER () AS n FROM arrivals)",
    """left_at AS (
  SELECT a.n, a.s, a.b, a.t, min(d.t) AS gone FROM numbered a
  LEFT JOIN departures d ON d.s = a.s AND d.b = a.b AND d.t >= a.t GROUP BY ALL
)""",
    """stood AS (
  SELECT l.s, CASE WHEN count(o.n) = 0 THEN epoch(l.gone - l.t) END AS seconds FROM left_at l
  LEFT JOIN numbered o ON o.s = l.s AND o.b = l.b AND o.n <> l.n AND o.t BETWEEN l.t AND l.gone
  GROUP BY l.n, l.s, l.t, l.gone
)""",
    body="""SELECT s AS station_id, count(*) AS arrivals, count(seconds) AS followed,
       quantile_cont(seconds, 0.5)::DOUBLE AS median_seconds FROM stood GROUP BY s""",
)
