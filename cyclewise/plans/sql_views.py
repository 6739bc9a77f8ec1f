"""Plain-SQL statements of the normalised views, for cross-checking jobs.

Each job in ``cyclewise.plans`` may carry a SQL text stating what it returns,
written independently of the DataFrame code. The texts run on any engine
that has the four input tables as views (``trip_log``, ``station_feed``,
``usage_lines``, ``code_book``) and DuckDB-style ``unnest``; the fragments
below are the shared WITH-clause views they build on.
"""

# Normalised trips over trip_log (the trips table).
TRIPS_CTE = """trips AS (
  SELECT _id AS ride_id, user_day_code, idplug_base, user_type, idunplug_base, travel_time,
         idunplug_station AS start_station, idplug_station AS end_station, ageRange AS age,
         substr(unplug_hourTime['$date'], 1, 4) AS year,
         substr(unplug_hourTime['$date'], 6, 2) AS month,
         substr(unplug_hourTime['$date'], 9, 2) AS day,
         substr(unplug_hourTime['$date'], 12, 8) AS hour,
         zip_code,
         nullif(regexp_extract(source_file, '(\\d{6})_Usage', 1), '') AS source_period
  FROM trip_log
)"""

# Trips with the day part of their departure hour.
PARTS_CTE = """parts AS (
  SELECT *, CASE WHEN h BETWEEN 6 AND 18 THEN 'day' WHEN h BETWEEN 0 AND 23 THEN 'night' END AS day_part
  FROM (SELECT *, TRY_CAST(substr(hour, 1, 2) AS INTEGER) AS h FROM trips) t
)"""

# Every station of every snapshot line.
STATES_CTE = """states AS (
  SELECT _id AS snapshot_time,
         nullif(regexp_extract(source_file, 'Stations_(\\d{6})', 1), '') AS source_period,
         CAST(pos AS INTEGER) AS pos,
         s.id AS id, s.name AS name, s.number AS number, s.address AS address,
         s.longitude AS longitude, s.latitude AS latitude, s.total_bases AS total_bases,
         s.free_bases AS free_bases, s.dock_bikes AS dock_bikes,
         s.reservations_count AS reservations_count, s.light AS light, s.no_available AS no_available
  FROM (SELECT _id, source_file, unnest(stations) AS s, generate_subscripts(stations, 1) - 1 AS pos
        FROM station_feed) x
)"""

# Latest row per station id (first 19 characters of the time, then smallest position).
CURRENT_CTE = """current_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY substr(snapshot_time, 1, 19) DESC, pos ASC,
                                 snapshot_time DESC, name DESC, address DESC) AS rn
    FROM states WHERE id IS NOT NULL) r
  WHERE rn = 1
)"""


def with_views(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body
