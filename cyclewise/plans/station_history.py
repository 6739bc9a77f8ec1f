"""Jobs over station states through time: names, fill, stock.

Each job takes the Spark session and the folder holding the input tables.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import states as st
from cyclewise.plans.sql_views import STATES_CTE, with_views
from cyclewise.sources import tables
from cyclewise.storage import latest_version_path, write_new_version
from cyclewise.workspace import new_location

HISTORY_COLUMNS = ["id", "valid_from", "valid_to", "name", "address"]


def station_name_history(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Merge the snapshots into the stored name and address history (closing
    open intervals whose station changed) and return the stored history."""
    root = history_root or new_location(spark, "station_name_history")
    incoming = tables.states(spark, tables_dir)
    stored_path = latest_version_path(spark, root)
    if stored_path is None:
        merged = st.name_history(incoming)
    else:
        merged = st.merge_name_history(spark.read.parquet(stored_path), incoming)
    path = write_new_version(merged, root)
    return spark.read.parquet(path).select(HISTORY_COLUMNS)


_RUNS_CTE = """rows AS (
  SELECT id, t, name, address, lower(name) AS nk, lower(address) AS ak FROM (
    SELECT id, substr(snapshot_time, 1, 19) AS t, trim(nfc_normalize(name)) AS name,
           trim(nfc_normalize(address)) AS address,
           row_number() OVER (PARTITION BY id, substr(snapshot_time, 1, 19)
                              ORDER BY pos, snapshot_time, name, address) AS rn
    FROM states WHERE id IS NOT NULL) x WHERE rn = 1
), marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR (lag(nk) OVER w) IS DISTINCT FROM nk
                   OR (lag(ak) OVER w) IS DISTINCT FROM ak THEN 1 ELSE 0 END AS start
  FROM rows WINDOW w AS (PARTITION BY id ORDER BY t)
), history AS (
  SELECT id, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to, name, address
  FROM marked WHERE start = 1
)"""

STATION_NAME_HISTORY_SQL = with_views(STATES_CTE, _RUNS_CTE, body="SELECT * FROM history")


def station_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose name changed (ignoring case, white space and Unicode form)."""
    return st.name_changes(st.name_history(tables.states(spark, tables_dir)))


STATION_NAME_CHANGES_SQL = with_views(
    STATES_CTE,
    _RUNS_CTE,
    body="""SELECT id, CAST(count(DISTINCT lower(name)) AS INTEGER) AS names_seen,
       arg_min(name, valid_from) AS first_name, arg_max(name, valid_from) AS last_name,
       min(valid_from) FILTER (WHERE lower(name) <> fk) AS changed_at
FROM (SELECT *, first_value(lower(name)) OVER (PARTITION BY id ORDER BY valid_from) AS fk FROM history) h
GROUP BY id HAVING count(DISTINCT lower(name)) > 1""",
)


def station_fill_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full each station tends to be, and how often empty, full or unavailable."""
    return st.fill_stats(tables.states(spark, tables_dir))


STATION_FILL_STATS_SQL = with_views(
    STATES_CTE,
    body="""SELECT id, count(*) AS observations,
       avg(CASE WHEN dock_bikes IS NOT NULL AND total_bases > 0 THEN dock_bikes / total_bases END) AS avg_fill,
       avg(CASE WHEN dock_bikes IS NOT NULL THEN (dock_bikes = 0)::INT END) AS empty_share,
       avg(CASE WHEN free_bases IS NOT NULL THEN (free_bases = 0)::INT END) AS full_share,
       avg(CASE WHEN no_available IS NOT NULL THEN (no_available = 1)::INT END) AS unavailable_share
FROM (SELECT DISTINCT * FROM states WHERE id IS NOT NULL) d GROUP BY id""",
)


def station_hourly_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean docked bikes per station and hour of day of the snapshot."""
    return st.hourly_stock(tables.states(spark, tables_dir))


STATION_HOURLY_STOCK_SQL = with_views(
    STATES_CTE,
    body="""SELECT id, TRY_CAST(substr(snapshot_time, 12, 2) AS INTEGER) AS hour_of_day, count(*) AS observations,
       avg(dock_bikes) AS avg_dock_bikes
FROM (SELECT DISTINCT * FROM states WHERE id IS NOT NULL AND dock_bikes IS NOT NULL) d GROUP BY 1, 2""",
)


def network_stock_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docked bikes, free docks and listed stations of the network per snapshot."""
    return st.network_stock(tables.station_feed(spark, tables_dir))


NETWORK_STOCK_BY_SNAPSHOT_SQL = """SELECT _id AS snapshot_time,
       sum(coalesce(len(stations), 0))::BIGINT AS stations,
       sum(coalesce(len(list_filter(stations, lambda x: x.activate = 1)), 0))::BIGINT AS active_stations,
       sum(coalesce(list_sum(list_transform(stations, lambda x: coalesce(x.dock_bikes, 0))), 0))::BIGINT AS docked_bikes,
       sum(coalesce(list_sum(list_transform(stations, lambda x: coalesce(x.free_bases, 0))), 0))::BIGINT AS free_docks
FROM (SELECT DISTINCT * FROM station_feed) f GROUP BY _id"""


def station_stock_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in docked bikes since each station's previous snapshot."""
    return st.stock_changes(tables.states(spark, tables_dir))


STATION_STOCK_CHANGES_SQL = with_views(
    STATES_CTE,
    body="""SELECT id, snapshot_time, dock_bikes, lag(dock_bikes) OVER w AS prev_dock_bikes,
       dock_bikes - lag(dock_bikes) OVER w AS change
FROM (SELECT id, snapshot_time, substr(snapshot_time, 1, 19) AS t, dock_bikes,
             row_number() OVER (PARTITION BY id, substr(snapshot_time, 1, 19)
                                ORDER BY pos, snapshot_time, dock_bikes) AS rn
      FROM states WHERE id IS NOT NULL) x
WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY t)""",
)
