"""Jobs over time against their SQL statements, and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cyclewise.operators import fleet as op
from cyclewise.plans import imports, usage_reports
from cyclewise.schemas import RAW_TRIP_LOG, STATION_STATES
from cyclewise.sources import tables
from cyclewise.storage import latest_version_path
from tests.compare import assert_same
from tests.conftest import tables_dir


def rides(spark, *rows):
    """Made-up rides: id, departure, seconds, origin, destination."""
    columns = ("_id", "unplug_hourTime", "travel_time", "idunplug_station", "idplug_station")
    made = []
    for row in rows:
        ride = dict(zip(columns, row)) | {"user_day_code": "a"}
        ride["unplug_hourTime"] = {"$date": ride["unplug_hourTime"]}
        made.append(tuple(ride.get(c) for c in RAW_TRIP_LOG.names))
    return spark.createDataFrame(made, RAW_TRIP_LOG)


def test_long_ride_counts_on_every_date(spark):
    log = rides(
        spark,
        ("r1", "2019-03-30T23:00:00.000+0100", 2 * 86400, 1, 2),
        ("r2", "2019-03-31 02:30:00.000+0200", 60, 2, 1),
        ("r3", "2019-03-31T02:31:00.000+0200", 60, 1, 1),
        ("r3", "2019-03-31T02:31:00.000+0200", 90, 1, 1),
    )
    day = lambda d, h=0, m=0: dt.datetime(2019, d // 100, d % 100, h, m)
    found = [tuple(r) for r in op.bikes_away_peak(log).orderBy("date").collect()]
    assert found == [
        (dt.date(2019, 3, 30), 1, day(330, 23)),
        (dt.date(2019, 3, 31), 2, day(331, 2, 30)),
        (dt.date(2019, 4, 1), 1, day(401)),
    ]


def test_chain_skips_the_station_a_rider_stays_at(spark):
    log = rides(
        spark,
        ("r1", "2019-03-30T08:00:00", 60, 1, 2),
        ("r2", "2019-03-30 09:00:00", 60, 2, 1),
        ("r2", "2019-03-30T09:00:00", 60, 2, 1),
        ("r3", "2019-03-30T10:00:00", 60, None, 1),
    )
    assert [tuple(r) for r in op.rider_day_chains(log).collect()] == [("a", 3, [1, 2, 1, None, 1], 2)]


def test_bikes_brought_by_van_are_unexplained(spark):
    def state(time, bikes):
        own = {"snapshot_time": time, "pos": 0, "id": 1, "dock_bikes": bikes}
        return tuple(own.get(c) for c in STATION_STATES.names)

    states = spark.createDataFrame([state("2019-03-30T23:59:59", 3), state("2019-04-02T08:00:00", 9)], STATION_STATES)
    log = rides(
        spark,
        ("r1", "2019-03-30T23:59:59", 60, 1, 1),  # leaves with the first snapshot, returns after it
        ("r2", "2019-04-02T08:00:00", 60, 1, 1),  # leaves with the second, returns too late
        ("r3", "2019-04-01T08:00:00", None, 1, 1),
    )
    (row,) = op.stock_reconciliation(log, states).collect()
    assert (row.stock_change, row.departures, row.arrivals, row.unexplained) == (6, 2, 1, 7)


def test_import_keeps_text_and_replaces_files(spark, tmp_path):
    exports, root = tmp_path / "exports", str(tmp_path / "tables")
    usage, stations = exports / "usage", exports / "stations"
    usage.mkdir(parents=True)
    stations.mkdir()
    # Made-up export lines.
    ride = {"_id": "r1", "unplug_hourTime": {"$date": "2019-01-05T08:00:00.000+0100"}, "zip_code": " 28\n01 ", "travel_time": 5}
    odd = [ride | {"_id": "r2", "unplug_hourTime": None}, ride | {"_id": "r3", "unplug_hourTime": {"$date": None}}]
    (usage / "201901_Usage_Test.json").write_text("\n".join(map(json.dumps, [ride, ride, *odd])))
    (usage / "201902_Usage_Test.json").write_text(json.dumps(ride))
    (stations / "Test_Stations_201901.json").write_text(json.dumps({"_id": "2019-01-01T00:00:00", "stations": []}))
    (exports / "code_book.json").write_text(json.dumps({"field": "user_type", "code": 1, "label": "annual"}))

    counts = {r.file_name: (r.rows, r.distinct_rows) for r in imports.import_exports(spark, str(exports), root).collect()}
    assert counts["201901_Usage_Test.json"] == (4, 3) and counts["code_book.json"] == (1, 1)
    stored = latest_version_path(spark, root)
    times = {r._id: r.unplug_hourTime for r in tables.trip_log(spark, stored).collect()}
    assert times["r2"] is None and times["r3"] is not None and times["r3"][0] is None
    assert {r.zip_code for r in tables.trip_log(spark, stored).collect()} == {" 28\n01 "}
    assert tables.station_feed(spark, stored).collect()[0].stations == []
    assert usage_reports.season_report(spark, stored).collect()[0].season == "winter"

    again = [str(usage / "201902_Usage_Test.json")]
    second = imports.import_files(spark, again, [], str(exports / "code_book.json"), root)
    assert {r.file_name: (r.rows, r.distinct_rows) for r in imports.file_counts(spark, second).collect()} == counts
    (usage / "201903_Usage_Test.json").write_text('{"_id": "r4"')
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        imports.import_exports(spark, str(exports), root)
    assert latest_version_path(spark, root) == second
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        imports.import_files(spark, [str(usage / "201812_Usage_Test.json")], [], str(exports / "code_book.json"), root)
