"""Streaming jobs: final results equal their SQL statements, and restarts
neither lose nor repeat rows."""

from __future__ import annotations

import collections
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from cyclewise.schemas import RAW_STATION_FEED, RAW_TRIP_LOG, TRIP_COLUMNS
from cyclewise.sources import tables
from cyclewise.streaming import jobs, silence
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck, tables_dir

CASES = [
    (jobs.streaming_rides_by_month, jobs.STREAMING_RIDES_BY_MONTH_SQL),
    (jobs.streaming_station_hourly_departures, jobs.STREAMING_STATION_HOURLY_DEPARTURES_SQL),
    (jobs.streaming_station_latest_state, jobs.STREAMING_STATION_LATEST_STATE_SQL),
    (jobs.streaming_trip_ingest, jobs.STREAMING_TRIP_INGEST_SQL),
    (jobs.streaming_usage_validation, jobs.STREAMING_USAGE_VALIDATION_SQL),
    (silence.silent_station_alerts, silence.SILENT_STATION_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    d = tables_dir("odd")
    assert_same(job(spark, d), duck(d), sql)


def _multiset(df):
    return collections.Counter(repr(r) for r in rows_of_spark(df.select(TRIP_COLUMNS)))


def test_ingest_survives_stop_and_restart(spark):
    d = tables_dir("odd")
    src = tempfile.mkdtemp(prefix="src-")
    log = tables.trip_log(spark, d)
    # Split the log into several files so the stream sees several batches.
    log.repartition(6, "source_file").write.parquet(os.path.join(src, "trip_log.parquet"))
    root = tempfile.mkdtemp(prefix="ingest-")
    stream = jobs.stream_table(spark, src, "trip_log", RAW_TRIP_LOG, max_files=1)
    q = jobs.start_trip_ingest(stream, root, trigger={"processingTime": "0 seconds"})
    deadline = time.time() + 60
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    jobs._run(jobs.start_trip_ingest(jobs.stream_table(spark, src, "trip_log", RAW_TRIP_LOG, max_files=2), root))
    jobs._run(jobs.start_trip_ingest(jobs.stream_table(spark, src, "trip_log", RAW_TRIP_LOG), root))
    stored = spark.read.schema(tables.trips(spark, d).schema).parquet(os.path.join(root, "trips"))
    assert _multiset(stored) == _multiset(tables.trips(spark, d))


def test_running_counts_across_restarts(spark):
    d = tables_dir("odd")
    src = tempfile.mkdtemp(prefix="src-")
    log = tables.trip_log(spark, d)
    periods = sorted(r[0] for r in log.select("source_file").distinct().collect())
    half = periods[: len(periods) // 2]
    log.filter(F.col("source_file").isin(half)).write.parquet(os.path.join(src, "trip_log.parquet", "part=1"))
    root = tempfile.mkdtemp(prefix="months-")
    jobs._run(jobs.start_rides_by_month(jobs.stream_table(spark, src, "trip_log", RAW_TRIP_LOG), root))
    # Later files arrive, including rides that departed in months already counted.
    log.filter(~F.col("source_file").isin(half)).write.parquet(os.path.join(src, "trip_log.parquet", "part=2"))
    jobs._run(jobs.start_rides_by_month(jobs.stream_table(spark, src, "trip_log", RAW_TRIP_LOG), root))
    assert_same(jobs.rides_by_month_result(spark, root), duck(d), jobs.STREAMING_RIDES_BY_MONTH_SQL)


def test_latest_state_ignores_older_snapshots_arriving_later(spark):
    d = tables_dir("odd")
    feed = tables.station_feed(spark, d)
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    newer, older = files[len(files) // 2:], files[: len(files) // 2]
    src = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="latest-")
    target = os.path.join(src, "station_feed.parquet")
    feed.filter(F.col("source_file").isin(newer)).write.parquet(os.path.join(target, "part=1"))
    jobs._run(jobs.start_station_latest_state(jobs.stream_table(spark, src, "station_feed", RAW_STATION_FEED), root))
    feed.filter(F.col("source_file").isin(older)).write.parquet(os.path.join(target, "part=2"))
    jobs._run(jobs.start_station_latest_state(jobs.stream_table(spark, src, "station_feed", RAW_STATION_FEED), root))
    assert_same(jobs.station_latest_state_result(spark, root), duck(d), jobs.STREAMING_STATION_LATEST_STATE_SQL)


def test_alert_opens_and_closes_across_restarts(spark, tmp_path):
    root, src = str(tmp_path / "alerts"), tmp_path / "feed"
    # Made-up snapshots: station 2 stops reporting, comes back, and a late line shortens its silence.
    steps = [([(1, [1, 2]), (2, [1])], [(2, 1, 1, None)]), ([(4, [1]), (5, [2, 1])], [(2, 1, 2, 5)]), ([(3, [2]), (2, [1])], [(1, 2, 1, 4), (2, 1, 1, 3), (2, 3, 1, 5)])]
    for number, (lines, expected) in enumerate(steps):
        rows = [(f"2019-01-0{day}T00:00:00.000+0100", [{"id": k} for k in ids], "Test_Stations_201901.json") for day, ids in lines]
        spark.createDataFrame(rows, RAW_STATION_FEED).write.parquet(str(src / "station_feed.parquet" / f"part={number}"))
        jobs._run(silence.start_silence_alerts(jobs.stream_table(spark, str(src), "station_feed", RAW_STATION_FEED), root))
        found = silence.silence_alerts_result(spark, root).collect()
        assert sorted((r.station_id, r.last_seen.day, r.missed, r.back_at and r.back_at.day) for r in found) == expected
