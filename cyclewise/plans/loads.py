"""Load jobs: build the trips and station-states tables from the deliveries.

Jobs that store a table write it under a location given by the caller, or a
fresh location under the shared folder (``spark.checkpoint.dir``). No job
deletes or overwrites existing files: replacements are written as new
versions or new attempts, and readers pick the committed one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.operators import quality
from cyclewise.operators.joins import lookup_join
from cyclewise.plans.sql_views import STATES_CTE, TRIPS_CTE, with_views
from cyclewise.schemas import STATION_STATE_COLUMNS, TRIP_COLUMNS, TRIPS
from cyclewise.sources import tables
from cyclewise.sources import usage_lines as ul
from cyclewise.sources.stations import first_station_states as first_states
from cyclewise.sources.stations import (
    read_station_files,
    read_station_states,
    station_states,
    write_station_states,
)
from cyclewise.sources.trips import normalize_trips, read_trips, trips_from_files, usage_period, write_trips
from cyclewise.storage import child_names, latest_version_path, write_marker, write_new_version
from cyclewise.workspace import new_location, shared_dir

TRIP_COLS_SQL = ", ".join(TRIP_COLUMNS)


def trip_month_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Normalise every usage line and store the trips table partitioned by
    departure year and month; returns the stored table."""
    path = out or new_location(spark, "trips")
    write_trips(tables.trips(spark, tables_dir), path, mode="errorifexists")
    return read_trips(spark, path)


TRIP_MONTH_LOAD_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips")


def load_usage_files(
    spark: SparkSession, paths: str | list[str], out: str, strict: bool = False
) -> DataFrame:
    """Read monthly usage JSON files (declared schema; a malformed line or a
    missing file fails), normalise them and store the trips table at ``out``
    partitioned by departure year and month; returns the stored table."""
    write_trips(trips_from_files(spark, paths, strict=strict), out, mode="errorifexists")
    return read_trips(spark, out)


def load_station_files(
    spark: SparkSession, paths: str | list[str], out: str, strict: bool = False
) -> DataFrame:
    """Read snapshot JSON files and store the flattened station states at
    ``out`` partitioned by period; returns the stored table."""
    states = station_states(read_station_files(spark, paths, strict=strict))
    write_station_states(states, out, mode="errorifexists")
    return read_station_states(spark, out)


def _period_filter(periods: list[str]):
    """Pushable pre-filter on the file name plus the exact period check."""
    pushed = F.lit(False)
    for p in periods:
        pushed = pushed | F.col("source_file").contains(f"{p}_Usage")
    return pushed & usage_period(F.col("source_file")).isin(periods)


def trip_period_scan(
    spark: SparkSession, tables_dir: str, year: str = "2018", months: Iterable[int] = range(1, 13)
) -> DataFrame:
    """Normalised trips of the chosen monthly files of one year only.

    The file-name predicate reaches the Parquet scan, so files of other
    periods are skipped by row-group statistics or partition pruning.
    """
    periods = [f"{year}{int(m):02d}" for m in months]
    return normalize_trips(tables.trip_log(spark, tables_dir).filter(_period_filter(periods)))


TRIP_PERIOD_SCAN_SQL = with_views(
    TRIPS_CTE,
    body="SELECT * FROM trips WHERE source_period IN ("
    + ", ".join(f"'2018{m:02d}'" for m in range(1, 13))
    + ")",
)


def station_snapshot_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flatten every station of every snapshot line and store the states
    table partitioned by period; returns the stored table."""
    path = out or new_location(spark, "station_states")
    write_station_states(tables.states(spark, tables_dir), path, mode="errorifexists")
    return read_station_states(spark, path)


STATION_SNAPSHOT_LOAD_SQL = with_views(STATES_CTE, body="SELECT " + ", ".join(STATION_STATE_COLUMNS) + " FROM states")


def first_station_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first listed station of each snapshot line, flattened."""
    return first_states(tables.station_feed(spark, tables_dir))


FIRST_STATION_STATES_SQL = """SELECT _id AS snapshot_time,
       nullif(regexp_extract(source_file, 'Stations_(\\d{6})', 1), '') AS source_period,
       stations[1].id AS id, stations[1].name AS name, stations[1].number AS number,
       stations[1].address AS address, stations[1].longitude AS longitude, stations[1].latitude AS latitude,
       stations[1].total_bases AS total_bases, stations[1].free_bases AS free_bases,
       stations[1].dock_bikes AS dock_bikes, stations[1].reservations_count AS reservations_count,
       stations[1].light AS light, stations[1].no_available AS no_available
FROM station_feed"""


def validate_usage_lines(
    spark: SparkSession, lines: DataFrame, out: str, strict: bool = False
) -> DataFrame:
    """Validate raw lines, store accepted rides as trips under ``out/trips``
    and rejected lines with their reason under ``out/quarantine``; returns
    the per-line outcomes. In strict mode any rejected line fails the run."""
    parsed = ul.parse_usage_lines(lines).persist()
    try:
        report = ul.validation_report(parsed)
        if strict and report.filter(F.col("status") == "rejected").limit(1).count() > 0:
            raise ValueError("rejected usage lines found in strict mode")
        write_trips(ul.accepted_trips(parsed), f"{out}/trips", mode="errorifexists")
        ul.quarantine(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
        report.write.mode("errorifexists").parquet(f"{out}/report")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/report")


def usage_line_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-line outcomes for the re-delivered usage lines."""
    path = out or new_location(spark, "usage_validation")
    return validate_usage_lines(spark, tables.usage_lines(spark, tables_dir), path)


_TRIM = "trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_KEYS = [
    "_id", "user_day_code", "idplug_base", "user_type", "idunplug_base", "travel_time",
    "idunplug_station", "ageRange", "idplug_station", "unplug_hourTime", "zip_code",
]
_INTS = ["idplug_base", "user_type", "idunplug_base", "travel_time", "idunplug_station", "ageRange", "idplug_station"]


def _int_ok(k: str) -> str:
    t = f"json_type(j, '$.\"{k}\"')"
    v = f"TRY_CAST(json_extract_string(j, '$.\"{k}\"') AS DOUBLE)"
    return f"({t} IN ('NULL', 'BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND {v} = floor({v})))"


USAGE_LINE_VALIDATION_SQL = (
    """WITH l AS (
  SELECT source_file, line_no, """
    + _TRIM
    + """ AS body FROM usage_lines
), p AS (
  SELECT source_file, line_no, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM l WHERE length(body) > 0
), c AS (
  SELECT *, CASE
    WHEN j IS NULL THEN 'bad_json'
    WHEN """
    + " OR ".join(f"json_type(j, '$.\"{k}\"') IS NULL" for k in _KEYS)
    + """ THEN 'missing_key'
    WHEN NOT ("""
    + " AND ".join(_int_ok(k) for k in _INTS)
    + """)
      OR NOT (json_type(j, '$.unplug_hourTime') = 'NULL'
              OR (json_type(j, '$.unplug_hourTime') = 'OBJECT'
                  AND coalesce(json_type(j, '$.unplug_hourTime."$date"') IN ('VARCHAR', 'NULL'), false))) THEN 'bad_type'
  END AS reason FROM p
)
SELECT source_file, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN j IS NULL THEN NULL
            WHEN json_type(j, '$._id') = 'OBJECT' THEN json_extract_string(j, '$._id."$oid"')
            ELSE json_extract_string(j, '$._id') END AS ride_id
FROM c"""
)


def merge_redelivered(trips: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted re-delivered rides into trips by ride id: the accepted
    line with the greatest (file, line number) replaces every stored row of
    its ride id; ids not yet stored are added; rows without an id stay."""
    keyed = accepted.filter(F.col("ride_id").isNotNull())
    rest = [c for c in TRIP_COLUMNS if c != "ride_id"]
    winners = keyed.groupBy("ride_id").agg(
        F.max(F.struct("source_file", "line_no", *rest)).alias("w")
    ).select("ride_id", *[F.col("w").getField(c).alias(c) for c in rest])
    # The winners are read twice (the anti join and the union) and counted for
    # the size check, so they are written once to the shared checkpoint folder.
    shared_dir(trips.sparkSession)
    winners = winners.checkpoint(eager=True)
    kept = lookup_join(trips, winners.select("ride_id"), "ride_id", "left_anti")
    return kept.select(TRIP_COLUMNS).unionByName(winners.select(TRIP_COLUMNS))


def usage_redelivery_upsert(
    spark: SparkSession, tables_dir: str, trips_root: str | None = None
) -> DataFrame:
    """Validate the re-delivered lines, then merge the accepted ones into the
    stored trips table (kept as versions under ``trips_root``); returns the
    merged table. Running it again yields the same table."""
    root = trips_root or new_location(spark, "trips_versions")
    current = latest_version_path(spark, root)
    # Without a stored version yet, the trips of the usage log are the table
    # to merge into; the merged result becomes its first stored version.
    stored = tables.trips(spark, tables_dir) if current is None else read_trips(spark, current)
    parsed = ul.parse_usage_lines(tables.usage_lines(spark, tables_dir))
    merged = merge_redelivered(stored, ul.accepted_trips(parsed, keep_line_key=True))
    path = write_new_version(merged, root, partition_by=["year", "month"])
    return read_trips(spark, path)


def trip_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep the earliest-delivered copy of each ride id and store the result."""
    path = out or new_location(spark, "trips_dedup")
    write_trips(quality.trip_dedup(tables.trips(spark, tables_dir)), path, mode="errorifexists")
    return read_trips(spark, path)


TRIP_DEDUP_SQL = with_views(
    TRIPS_CTE,
    body=f"""SELECT {TRIP_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_period NULLS FIRST, """
    + ", ".join(f"{c} NULLS FIRST" for c in TRIP_COLUMNS if c not in ("ride_id", "source_period"))
    + f""") AS rn FROM trips
  WHERE ride_id IS NOT NULL) t WHERE rn = 1
UNION ALL SELECT {TRIP_COLS_SQL} FROM trips WHERE ride_id IS NULL""",
)


def _committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Committed files of a restartable load: file key -> attempt id."""
    names = child_names(spark, f"{root}/_committed")
    return dict(sorted(name.split("@", 1) for name in names if "@" in name))


def _file_key(source_file: Column) -> Column:
    """A name for a delivered file that any file system takes."""
    return F.md5(F.coalesce(source_file, F.lit("")))


def load_files(spark: SparkSession, trip_log: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Load a usage log file by file into ``root`` so that a run stopped at any
    point and started again stores each file's rows exactly once.

    All files that aren't committed yet are written in one pass, each to a
    folder of its own inside a new attempt; then a marker
    ``_committed/<file key>@<attempt>`` commits each. A restart skips committed
    files, so a partly written attempt is never read. ``stop_after`` ends the
    run after that many newly loaded files (to resume later).
    """
    keyed = trip_log.withColumn("file_key", _file_key(F.col("source_file")))
    # One value per delivered file: a short list, not data.
    files = sorted(r[0] for r in keyed.select("file_key").distinct().collect())
    done = _committed(spark, root)
    pending = [f for f in files if f not in done][:stop_after]
    if pending:
        attempt = uuid.uuid4().hex
        rows = normalize_trips(keyed.filter(F.col("file_key").isin(pending)), "file_key")
        rows.hint("rebalance", "file_key").write.partitionBy("file_key").parquet(f"{root}/data/{attempt}")
        for key in pending:
            write_marker(spark, f"{root}/_committed/{key}@{attempt}")
    return read_loaded(spark, root)


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The committed contents of a file-by-file load."""
    paths = [f"{root}/data/{attempt}/file_key={key}" for key, attempt in _committed(spark, root).items()]
    if not paths:
        return spark.createDataFrame([], TRIPS)
    return spark.read.schema(TRIPS).parquet(*paths).select(TRIP_COLUMNS)


def trip_load_restart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Restartable file-by-file load of the usage log; returns the stored table."""
    return load_files(spark, tables.trip_log(spark, tables_dir), root or new_location(spark, "trip_load"))

