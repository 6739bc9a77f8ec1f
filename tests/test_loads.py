"""Load jobs: stored tables equal their SQL statements; restarts and merges
store every row exactly once."""

from __future__ import annotations

import collections
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cyclewise.operators import usage
from cyclewise.plans import loads
from cyclewise.schemas import TRIP_COLUMNS
from cyclewise.sources import tables
from cyclewise.sources import usage_lines as ul
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck, tables_dir

CASES = [
    (loads.trip_month_load, loads.TRIP_MONTH_LOAD_SQL),
    (loads.trip_period_scan, loads.TRIP_PERIOD_SCAN_SQL),
    (loads.station_snapshot_load, loads.STATION_SNAPSHOT_LOAD_SQL),
    (loads.first_station_states, loads.FIRST_STATION_STATES_SQL),
    (loads.usage_line_validation, loads.USAGE_LINE_VALIDATION_SQL),
    (loads.trip_dedup, loads.TRIP_DEDUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def _multiset(df):
    return collections.Counter(repr(r) for r in rows_of_spark(df.select(TRIP_COLUMNS)))


def test_restart_stores_each_file_once(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="load-")
    log = tables.trip_log(spark, d)
    first = loads.load_files(spark, log, root, stop_after=3)
    assert first.count() < log.count() and len(loads._committed(spark, root)) == 3
    # An attempt that died half-way: files without a commit marker.
    tables.trips(spark, d).limit(5).write.parquet(os.path.join(root, "data", "dead", "file_key=x"))
    loads.load_files(spark, log, root, stop_after=2)
    expected = _multiset(tables.trips(spark, d))
    assert _multiset(loads.load_files(spark, log, root)) == expected
    assert _multiset(loads.load_files(spark, log, root)) == expected


def test_restart_takes_new_files_of_known_and_unknown_periods(spark):
    log = tables.trip_log(spark, tables_dir("odd")).limit(50)
    root = tempfile.mkdtemp(prefix="load-")
    loads.load_files(spark, log, root)
    # Made up for the test: a second file of a finished period, and one without a period.
    more = log.limit(10).withColumn("source_file", F.lit("201801_Usage_Second.json"))
    odd = log.limit(7).withColumn("source_file", F.lit("extra rides.json"))
    assert loads.load_files(spark, log.unionByName(more).unionByName(odd), root).count() == 67


# Broken lines, made up for the test: more or less than one JSON object.
@pytest.mark.parametrize("tail", [" xyz", "{}", "}", ', {"a": 1}', "]", ' , "x"'])
def test_lines_hold_one_object_only(spark, tail):
    good = tables.usage_lines(spark, tables_dir("odd")).filter("line LIKE '%}'").limit(1).collect()[0].line
    rows = [("f", 1, good), ("f", 2, good.strip() + tail), ("f", 3, "\u00a0\u2003"), ("f", 4, f"\u00a0{good}")]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    found = {r.line_no: r.reason for r in ul.parse_usage_lines(lines).collect()}
    assert found[2] == "bad_json" and found[1] == found[4] != "bad_json" and 3 not in found


def test_redelivery_merge_is_idempotent(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="upsert-")
    once = loads.usage_redelivery_upsert(spark, d, trips_root=root)
    twice = loads.usage_redelivery_upsert(spark, d, trips_root=root)
    assert _multiset(once) == _multiset(twice)
    accepted = ul.accepted_trips(ul.parse_usage_lines(tables.usage_lines(spark, d)))
    ids = accepted.filter(F.col("ride_id").isNotNull()).select("ride_id").distinct()
    trips = tables.trips(spark, d)
    kept = trips.join(ids, "ride_id", "left_anti").count()
    assert once.count() == kept + ids.count()
    # Every merged id appears exactly once.
    dup = once.join(ids, "ride_id").groupBy("ride_id").count().filter("count > 1").count()
    assert dup == 0


def test_redelivery_winner_is_last_line(spark):
    # Made-up lines for the test: the same ride sent twice, then a new ride.
    rows = [
        ("201911_Usage_Fleet_r2.json", 1, '{"_id": "a1", "user_day_code": "u", "idplug_base": 1, "user_type": 1, '
         '"idunplug_base": 2, "travel_time": 100, "idunplug_station": 5, "ageRange": 0, "idplug_station": 6, '
         '"unplug_hourTime": {"$date": "2019-11-01T08:00:00.000+0100"}, "zip_code": 28001}'),
        ("201911_Usage_Fleet_r2.json", 2, '{"_id": {"$oid": "a1"}, "user_day_code": "u", "idplug_base": 1, '
         '"user_type": 1, "idunplug_base": 2, "travel_time": 512.0, "idunplug_station": 5, "ageRange": 0, '
         '"idplug_station": 7, "unplug_hourTime": {"$date": "2019-11-01T08:00:00.000+0100"}, "zip_code": "x"}'),
        ("201912_Usage_Fleet_r2.json", 1, "   "),
        ("201912_Usage_Fleet_r2.json", 2, '{"_id": "b2", "user_type": "1"}'),
        ("201912_Usage_Fleet_r2.json", 3, '{"_id": "b3", "user_day_code": null, "idplug_base": null, '
         '"user_type": "1", "idunplug_base": null, "travel_time": null, "idunplug_station": null, '
         '"ageRange": null, "idplug_station": null, "unplug_hourTime": null, "zip_code": null}'),
        ("201912_Usage_Fleet_r2.json", 4, '{"_id": "b4", "truncated'),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    parsed = ul.parse_usage_lines(lines)
    outcome = {(r.source_file[:6], r.line_no): (r.status, r.reason, r.ride_id) for r in parsed.collect()}
    assert outcome[("201911", 1)] == ("ok", None, "a1")
    assert outcome[("201911", 2)] == ("ok", None, "a1")
    assert outcome[("201912", 2)] == ("rejected", "missing_key", "b2")
    assert outcome[("201912", 3)] == ("rejected", "bad_type", "b3")
    assert outcome[("201912", 4)] == ("rejected", "bad_json", None)
    assert ("201912", 1) not in outcome
    acc = ul.accepted_trips(parsed, keep_line_key=True)
    first = acc.filter("line_no = 1").select("zip_code", "travel_time").first()
    assert (first.zip_code, first.travel_time) == ("28001", 100)
    empty = spark.createDataFrame([], tables.trips(spark, tables_dir("odd")).schema)
    merged = loads.merge_redelivered(empty, acc).collect()
    assert len(merged) == 1 and merged[0].end_station == 7 and merged[0].travel_time == 512


def test_strict_validation_fails_on_rejects(spark):
    # A made-up broken line for the test.
    lines = spark.createDataFrame(
        [("201911_Usage_Fleet_r2.json", 1, "{not json")], "source_file string, line_no bigint, line string"
    )
    with pytest.raises(ValueError):
        loads.validate_usage_lines(spark, lines, tempfile.mkdtemp(prefix="strict-") + "/out", strict=True)


def test_ride_sent_again_in_a_later_file_is_one_ride(spark):
    log = tables.trip_log(spark, tables_dir("odd")).filter("user_day_code IS NOT NULL").limit(1)
    again = log.withColumn("source_file", F.lit("201912_Usage_Later.json")).withColumn("travel_time", F.lit(7).cast("long"))
    other = log.withColumn("_id", F.lit("another ride"))
    found = usage.rides_per_user_day(log.unionByName(log).unionByName(again).unionByName(other)).collect()
    assert [tuple(r) for r in found] == [(2, 1, 2)]
