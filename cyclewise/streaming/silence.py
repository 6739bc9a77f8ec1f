"""Alerts for stations that stop reporting, while snapshot lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cyclewise.functions import timeparts as tp
from cyclewise.plans.sql_views import STATES_CTE, with_views
from cyclewise.schemas import RAW_STATION_FEED
from cyclewise.storage import latest_version_path, write_new_version
from cyclewise.streaming.batches import commit_batch, read_output
from cyclewise.streaming.jobs import _run, _writer, stream_table
from cyclewise.workspace import new_location

SNAPSHOTS = T.StructType([T.StructField("at", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])


def silences(snapshots: DataFrame) -> DataFrame:
    """(station_id, last_seen, missed, back_at): each run of snapshots that lack a station
    which an earlier one lists; ``back_at`` is NULL while the station is silent.

    ``snapshots`` has the time and the station ids of each line; lines of one time are one
    snapshot, and the order of lines doesn't matter. The numbering orders one row per snapshot.
    """
    reports = snapshots.select("at", F.explode("ids").alias("station_id")).distinct()
    in_time = Window.orderBy("at")
    numbers = reports.select("at").distinct().select(
        "at", F.row_number().over(in_time).alias("n"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last")
    )
    by_time = Window.partitionBy("station_id").orderBy("at")
    seen = reports.join(numbers, "at").withColumn("back", F.lead("at").over(by_time)).withColumn(
        "missed", F.coalesce(F.lead("n").over(by_time), F.col("last") + 1) - F.col("n") - 1
    )
    return seen.filter("missed > 0").select(
        "station_id", tp.clock_time(F.col("at")).alias("last_seen"), F.col("missed").cast("long").alias("missed"), tp.clock_time(F.col("back")).alias("back_at")
    )


def start_silence_alerts(feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts under ``root/alerts`` up to date: each micro-batch stores the ids that its
    snapshots list, then a new version of all alerts, open and closed. A late line can
    split, shorten or close an alert; a batch that is run again changes nothing."""
    spark = feed.sparkSession
    ids = F.array_distinct(F.filter(F.transform("stations", lambda s: s["id"]), lambda s: s.isNotNull()))
    lines = feed.select(tp.clock_seconds(F.col("_id")).alias("at"), ids.alias("ids")).filter((F.size("ids") > 0) & F.col("at").isNotNull())

    def sink(batch: DataFrame, bid: int) -> None:
        commit_batch(spark, root, bid, {"snapshots": batch})
        write_new_version(silences(read_output(spark, root, "snapshots", SNAPSHOTS)), f"{root}/alerts")

    return _writer(lines, root, trigger or {"availableNow": True}).foreachBatch(sink).start()


def silence_alerts_result(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the alerts; none before the first batch."""
    path = latest_version_path(spark, f"{root}/alerts")
    return spark.read.parquet(path) if path else silences(spark.createDataFrame([], SNAPSHOTS))


def silent_station_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stations that stopped reporting, and when they came back."""
    root = root or new_location(spark, "silence_alerts")
    _run(start_silence_alerts(stream_table(spark, tables_dir, "station_feed", RAW_STATION_FEED), root))
    return silence_alerts_result(spark, root)


SILENT_STATION_ALERTS_SQL = with_views(
    STATES_CTE,
    """seen AS (
  SELECT DISTINCT id, TRY_CAST(replace(substr(snapshot_time, 1, 19), 'T', ' ') AS TIMESTAMP) AS ts
  FROM states WHERE id IS NOT NULL AND ts IS NOT NULL
)""",
    """missing AS (
  SELECT s.id, t.ts, max(r.ts) AS last_seen FROM (SELECT DISTINCT id FROM seen) s CROSS JOIN (SELECT DISTINCT ts FROM seen) t
  JOIN seen r ON r.id = s.id AND r.ts < t.ts WHERE (s.id, t.ts) NOT IN (SELECT (id, ts) FROM seen) GROUP BY ALL
)""",
    body="""SELECT m.id AS station_id, m.last_seen, count(DISTINCT m.ts) AS missed, min(b.ts) AS back_at
FROM missing m LEFT JOIN seen b ON b.id = m.id AND b.ts > m.last_seen GROUP BY m.id, m.last_seen""",
)
