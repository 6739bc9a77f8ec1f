"""Structured Streaming jobs over arriving usage rows and snapshot lines.

Each ``start_*`` function starts a query that keeps its state in a checkpoint
under ``root`` and can be stopped and started again at any time; the
matching ``(spark, tables_dir)`` job runs it over the stored tables with an
``availableNow`` trigger and returns the final result. No watermark is set:
late rides (a ride delivered months after it departed) still update their
month, as the counts must include every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cyclewise.functions import timeparts as tp
from cyclewise.operators.stations import latest_station_rows, station_current_state
from cyclewise.plans.loads import TRIP_MONTH_LOAD_SQL, USAGE_LINE_VALIDATION_SQL
from cyclewise.plans.sql_views import TRIPS_CTE, with_views
from cyclewise.plans.station_reports import STATION_CURRENT_STATE_SQL
from cyclewise.schemas import CURRENT_STATE_COLUMNS, RAW_STATION_FEED, RAW_TRIP_LOG, TRIPS, USAGE_LINES
from cyclewise.sources import usage_lines as ul
from cyclewise.sources.stations import station_states
from cyclewise.sources.trips import normalize_trips, read_trips
from cyclewise.storage import is_dir, latest_version_path, write_new_version
from cyclewise.streaming.batches import commit_batch, latest_per_key, read_output
from cyclewise.workspace import new_location, table_path


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A stored table read as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, root: str, trigger: dict):
    return df.writeStream.option("checkpointLocation", f"{root}/_checkpoint").trigger(**trigger)


# Running ride counts per departure month.

DAY_COUNTS = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("rides", T.LongType()),
    ]
)


def start_rides_by_month(raw: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running ride counts per departure day (and so per month); every
    micro-batch emits the days it changed to a committed result table."""
    spark = raw.sparkSession
    trips = normalize_trips(raw).filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    per_day = trips.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rides"))

    def sink(batch: DataFrame, bid: int) -> None:
        commit_batch(spark, root, bid, {"day_counts": batch})

    return _writer(per_day, root, trigger or {"availableNow": True}).outputMode("update").foreachBatch(sink).start()


def rides_by_month_result(spark: SparkSession, root: str) -> DataFrame:
    days = latest_per_key(read_output(spark, root, "day_counts", DAY_COUNTS), ["year", "month", "day"])
    return days.groupBy("year", "month").agg(
        F.sum("rides").cast("bigint").alias("rides"), F.count("day").cast("bigint").alias("active_days")
    )


def streaming_rides_by_month(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running ride counts and active days per departure month, from the usage stream."""
    root = root or new_location(spark, "stream_rides_by_month")
    _run(start_rides_by_month(stream_table(spark, tables_dir, "trip_log", RAW_TRIP_LOG), root))
    return rides_by_month_result(spark, root)


# Departures per origin station and clock hour.

HOURLY = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("rides", T.LongType()),
    ]
)


def start_station_hourly_departures(raw: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    spark = raw.sparkSession
    d = F.col("unplug_hourTime").getField("$date")
    rows = raw.select(
        F.col("idunplug_station").alias("station_id"), tp.hour_window_start(d).alias("window_start")
    ).filter(F.col("station_id").isNotNull() & F.col("window_start").isNotNull())
    counts = rows.groupBy("station_id", "window_start").agg(F.count(F.lit(1)).alias("rides"))

    def sink(batch: DataFrame, bid: int) -> None:
        commit_batch(spark, root, bid, {"hourly": batch})

    return _writer(counts, root, trigger or {"availableNow": True}).outputMode("update").foreachBatch(sink).start()


def station_hourly_departures_result(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_key(read_output(spark, root, "hourly", HOURLY), ["station_id", "window_start"])


def streaming_station_hourly_departures(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Departures per origin station in hourly windows of departure time."""
    root = root or new_location(spark, "stream_station_hourly")
    _run(start_station_hourly_departures(stream_table(spark, tables_dir, "trip_log", RAW_TRIP_LOG), root))
    return station_hourly_departures_result(spark, root)


# Latest state of every station.


def start_station_latest_state(feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each station's latest state; every micro-batch upserts the changed
    stations into the stored dimension (a new version under ``root/table``).
    An older snapshot arriving late never replaces a newer one."""
    spark = feed.sparkSession
    latest = station_current_state(station_states(feed))

    def sink(batch: DataFrame, bid: int) -> None:
        stored = latest_version_path(spark, f"{root}/table")
        merged = batch if stored is None else latest_station_rows(spark.read.parquet(stored).unionByName(batch))
        write_new_version(merged, f"{root}/table")

    return _writer(latest, root, trigger or {"availableNow": True}).outputMode("update").foreachBatch(sink).start()


def station_latest_state_result(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version_path(spark, f"{root}/table")
    return spark.read.parquet(path).select(CURRENT_STATE_COLUMNS)


def streaming_station_latest_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each station's latest state, maintained as snapshot lines arrive."""
    root = root or new_location(spark, "stream_station_state")
    _run(start_station_latest_state(stream_table(spark, tables_dir, "station_feed", RAW_STATION_FEED), root))
    return station_latest_state_result(spark, root)


# Continuous ingest of usage rows into the trips table.


def start_trip_ingest(raw: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append normalised trips to ``root/trips`` partitioned by year and month.

    The file sink records committed files in its own log, so a restarted
    query neither loses nor repeats rows, and readers see only committed files.
    """
    trips = normalize_trips(raw).select([f.name for f in TRIPS.fields]).hint("rebalance", "year", "month")
    return (
        _writer(trips, root, trigger or {"availableNow": True})
        .format("parquet")
        .partitionBy("year", "month")
        .option("path", f"{root}/trips")
        .outputMode("append")
        .start()
    )


def streaming_trip_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest usage rows into the trips table, exactly once across restarts."""
    root = root or new_location(spark, "stream_trip_ingest")
    _run(start_trip_ingest(stream_table(spark, tables_dir, "trip_log", RAW_TRIP_LOG), root))
    return read_trips(spark, f"{root}/trips")


# Validation of arriving raw lines.

REPORT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ride_id", T.StringType()),
    ]
)


def start_usage_validation(lines: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate raw lines as they arrive: accepted rides go to ``trips``,
    rejected lines with their reason to ``quarantine``, outcomes to ``report``."""
    spark = lines.sparkSession

    def sink(batch: DataFrame, bid: int) -> None:
        parsed = ul.parse_usage_lines(batch).persist()
        try:
            commit_batch(
                spark,
                root,
                bid,
                {
                    "report": ul.validation_report(parsed),
                    "trips": ul.accepted_trips(parsed),
                    "quarantine": ul.quarantine(parsed),
                },
            )
        finally:
            parsed.unpersist()

    return _writer(lines, root, trigger or {"availableNow": True}).foreachBatch(sink).start()


def usage_validation_result(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, "report", REPORT).drop("_batch")


def streaming_usage_validation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-line outcomes of the raw usage lines, validated as a stream."""
    root = root or new_location(spark, "stream_usage_validation")
    _run(start_usage_validation(stream_table(spark, tables_dir, "usage_lines", USAGE_LINES), root))
    return usage_validation_result(spark, root)


# Plain-SQL statements of the final results, for cross-checking.

STREAMING_RIDES_BY_MONTH_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT year, month, count(*) AS rides, count(DISTINCT day) AS active_days
FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month""",
)

STREAMING_STATION_HOURLY_DEPARTURES_SQL = """SELECT station_id, window_start, count(*) AS rides FROM (
  SELECT idunplug_station AS station_id,
         try_strptime(replace(substr(unplug_hourTime['$date'], 1, 13), 'T', ' ') || ':00:00', '%Y-%m-%d %H:%M:%S')
           AS window_start
  FROM trip_log) t
WHERE station_id IS NOT NULL AND window_start IS NOT NULL GROUP BY station_id, window_start"""

STREAMING_STATION_LATEST_STATE_SQL = STATION_CURRENT_STATE_SQL

STREAMING_TRIP_INGEST_SQL = TRIP_MONTH_LOAD_SQL

STREAMING_USAGE_VALIDATION_SQL = USAGE_LINE_VALIDATION_SQL
