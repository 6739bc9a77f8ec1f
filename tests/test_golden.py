"""Ten made-up rides and three made-up snapshots, written as JSON export files,
read back with the declared-schema readers and checked against hand-worked
answers; plus the reader's edge cases (blank lines, bad JSON, missing files)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from cyclewise.operators import stations as st
from cyclewise.operators import usage
from cyclewise.sources.stations import first_station_states, read_station_files, station_states
from cyclewise.sources.trips import read_usage_files, select_periods, trips_from_files

# (id, departure, user_type, ageRange, start, end, travel_time); made up for the test.
RIDES = [
    ("r01", "2018-01-01T00:00:00.000+0100", 1, 4, 1, 2, 300),
    ("r02", "2018-01-01T05:59:59.000+0100", 1, 0, 1, 2, 600),
    ("r03", "2018-01-15T06:00:00.000+0100", 3, 5, 2, 1, 900),
    ("r04", "2018-02-10T07:00:00.000+0100", 1, 4, 1, 3, 120),
    ("r05", "2018-04-05T18:00:00.000+0200", 2, 3, 3, 2, 1800),
    ("r06", "2018-04-05T18:59:59.000+0200", 1, 4, 2, 2, 240),
    ("r07", "2018-07-20T19:00:00.000+0200", 1, 1, 1, 9, 420),
    ("r08", "2018-07-20T23:00:00.000+0200", 3, 0, 3, 1, 60),
    ("r09", "2018-07-20T12:00:00.000+0200", 0, 2, 4, 3, 480),
    ("r10", "2018-12-31T23:59:59.000+0100", 1, 6, 1, 2, 360),
]

SNAPSHOTS = [
    [{"id": 1, "name": "Alpha"}, {"id": 2, "name": "Beta"}, {"id": 3, "name": "Gamma"}],
    [{"id": 2, "name": "Beta"}, {"id": 1, "name": "Alpha"}],
    [{"id": 1, "name": "Alpha"}, {"id": 4, "name": "Delta"}],
]


def _ride(r):
    rid, when, ut, age, s, e, tt = r
    return {
        "_id": rid, "user_day_code": "u", "idplug_base": 1, "idunplug_base": 2, "user_type": ut,
        "ageRange": age, "idunplug_station": s, "idplug_station": e, "travel_time": tt,
        "unplug_hourTime": {"$date": when}, "zip_code": "08001",
    }


@pytest.fixture(scope="module")
def files():
    root = tempfile.mkdtemp(prefix="golden-")
    by_month = {}
    for r in RIDES:
        by_month.setdefault(r[1][:4] + r[1][5:7], []).append(json.dumps(_ride(r)))
    for period, lines in by_month.items():
        with open(os.path.join(root, f"{period}_Usage_Fleet.json"), "w") as fh:
            fh.write("\n\n".join(lines) + "\n")
    with open(os.path.join(root, "Fleet_Stations_201812.json"), "w") as fh:
        for i, s in enumerate(SNAPSHOTS):
            fh.write(json.dumps({"_id": f"2018-12-0{i + 1}T00:00:00.000+0100", "stations": s}) + "\n")
    return root, sorted(by_month)


@pytest.fixture(scope="module")
def trips(spark, files):
    root, periods = files
    return trips_from_files(spark, [os.path.join(root, f"{p}_Usage_Fleet.json") for p in periods]).persist()


@pytest.fixture(scope="module")
def snaps(spark, files):
    return read_station_files(spark, os.path.join(files[0], "Fleet_Stations_201812.json"))


def _d(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_time_parts_and_period(trips):
    r = trips.filter("ride_id = 'r01'").first()
    assert (r.year, r.month, r.day, r.hour, r.source_period) == ("2018", "01", "01", "00:00:00", "201801")
    assert trips.count() == 10


def test_user_types_and_ratio(trips):
    assert _d(usage.rides_by(trips, "user_type"), "user_type", "rides") == {0: 1, 1: 6, 2: 1, 3: 2}
    assert usage.user_type_ratio(trips).first().ratio == 2.0


def test_rankings(trips):
    start = [(r.station_id, r.rides) for r in st.station_ranking(trips, "start").orderBy("rank").collect()]
    end = [(r.station_id, r.rides) for r in st.station_ranking(trips, "end").orderBy("rank").collect()]
    assert start == [(1, 5), (2, 2), (3, 2), (4, 1)]
    assert end == [(2, 5), (1, 2), (3, 2), (9, 1)]


def test_months_and_seasons(trips):
    m = {(r.month): (r.rides, r.active_days, r.avg_daily_rides) for r in usage.monthly_ride_averages(trips).collect()}
    assert m == {"01": (3, 2, 1.5), "02": (1, 1, 1.0), "04": (2, 1, 2.0), "07": (3, 1, 3.0), "12": (1, 1, 1.0)}
    s = {r.season: (r.season_score, r.months, round(r.share_pct, 6))
         for r in usage.season_report(usage.monthly_ride_averages(trips)).collect()}
    assert s == {"winter": (2.5, 2, 29.411765), "spring": (2.0, 1, 23.529412),
                 "summer": (3.0, 1, 35.294118), "autumn": (1.0, 1, 11.764706)}


def test_day_parts(trips):
    assert _d(usage.day_night_totals(trips), "day_part", "rides") == {"day": 5, "night": 5}
    by_type = {(r.day_part, r.user_type): (r.rides, r.share) for r in usage.by_day_part(trips, "user_type").collect()}
    assert by_type == {("day", 0): (1, 0.2), ("day", 1): (2, 0.4), ("day", 2): (1, 0.2), ("day", 3): (1, 0.2),
                       ("night", 1): (4, 0.8), ("night", 3): (1, 0.2)}
    tt = {r.day_part: (r.avg_seconds, r.median_seconds) for r in usage.travel_time_by_day_part(trips).collect()}
    assert tt == {"day": (708.0, 480.0), "night": (348.0, 360.0)}


def test_age_histogram(spark, trips):
    book = spark.createDataFrame([("ageRange", c, f"a{c}") for c in range(7)], "field string, code int, label string")
    hist = [(r.age, r.rides) for r in usage.age_report(trips, book).orderBy("age").collect()]
    assert hist == [(0, 2), (1, 1), (2, 1), (3, 1), (4, 3), (5, 1), (6, 1)]
    no_six = trips.filter("age <> 6")
    assert (6, 0) in [(r.age, r.rides) for r in usage.age_report(no_six, book).collect()]


def test_stations_probe_names_overlap(trips, snaps):
    firsts = first_station_states(snaps)
    assert [r.id for r in firsts.orderBy("snapshot_time").collect()] == [1, 2, 1]
    assert station_states(snaps).count() == 7
    probe = _d(st.top_station_probe(trips, firsts), "is_match", "snapshots")
    assert probe == {True: 1, False: 2}
    named = st.with_station_names(st.station_ranking(trips, "end"), station_states(snaps))
    assert [r.name for r in named.orderBy("rank").collect()] == ["Beta", "Alpha", "Gamma", None]
    ov = {r.station_id: (r.start_rank is not None, r.end_rank is not None) for r in st.top_station_overlap(trips).collect()}
    assert ov == {1: (True, True), 2: (True, True), 3: (True, True), 4: (True, False), 9: (False, True)}


def test_same_month_two_years_and_late_rows(spark):
    # Made-up rides: January of two years, and a February ride delivered in the January file.
    rows = [
        ("a", "2018-01-03T10:00:00.000+0100", "201801_Usage_Fleet.json"),
        ("b", "2019-01-03T10:00:00.000+0100", "201901_Usage_Fleet.json"),
        ("c", "2018-02-01T00:30:00.000+0100", "201801_Usage_Fleet.json"),
    ]
    raw = spark.createDataFrame(
        [(i, None, None, 1, None, 60, 1, 0, 2, (d,), None, f) for i, d, f in rows],
        "_id string, user_day_code string, idplug_base int, user_type int, idunplug_base int, travel_time bigint, "
        "idunplug_station int, ageRange int, idplug_station int, unplug_hourTime struct<`$date`: string>, "
        "zip_code string, source_file string",
    )
    from cyclewise.sources.trips import normalize_trips

    t = normalize_trips(raw)
    months = {(r.year, r.month) for r in usage.monthly_ride_averages(t).collect()}
    assert months == {("2018", "01"), ("2019", "01"), ("2018", "02")}
    c = t.filter("ride_id = 'c'").first()
    assert (c.month, c.source_period) == ("02", "201801")
    assert select_periods(raw, "2018", [2]).count() == 0


def test_reader_fails_on_bad_json_and_missing_file(spark):
    root = tempfile.mkdtemp(prefix="bad-")
    bad = os.path.join(root, "201801_Usage_Fleet.json")
    with open(bad, "w") as fh:
        fh.write('{"_id": "x", "travel_time": 5}\n{"_id": "y", "trav\n')
    with pytest.raises(Exception):
        read_usage_files(spark, bad).count()
    with pytest.raises(Exception):
        read_usage_files(spark, os.path.join(root, "209901_Usage_Fleet.json")).count()


def test_results_do_not_depend_on_session_time_zone(spark, trips):
    before = sorted(map(tuple, usage.monthly_ride_averages(trips).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = sorted(map(tuple, usage.monthly_ride_averages(trips.unpersist()).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_strict_reads_fail_on_missing_keys(spark, files):
    root = tempfile.mkdtemp(prefix="strict-")
    path = os.path.join(root, "201803_Usage_Fleet.json")
    ride = _ride(RIDES[0])
    del ride["zip_code"]
    with open(path, "w") as fh:
        fh.write(json.dumps(_ride(RIDES[1])) + "\n" + json.dumps(ride) + "\n")
    lax = read_usage_files(spark, path).collect()
    assert len(lax) == 2 and sorted(r.zip_code is None for r in lax) == [False, True]
    with pytest.raises(ValueError):
        read_usage_files(spark, path, strict=True)
    full = {k: 1 for k in ["activate", "name", "reservations_count", "light", "total_bases", "free_bases",
                           "number", "longitude", "no_available", "address", "latitude", "id"]}
    snap = os.path.join(root, "Fleet_Stations_201803.json")
    with open(snap, "w") as fh:
        fh.write(json.dumps({"_id": "t1", "stations": [full]}) + "\n")
    assert read_station_files(spark, snap, strict=True).count() == 1
    with open(snap, "a") as fh:
        fh.write(json.dumps({"_id": "t2", "stations": []}) + "\n")
    assert first_station_states(read_station_files(spark, snap)).filter("id IS NULL").count() == 1
    with pytest.raises(ValueError):
        read_station_files(spark, snap, strict=True)


def test_files_load_into_stored_tables(spark, files):
    from cyclewise.plans import loads

    root, periods = files
    out = tempfile.mkdtemp(prefix="stored-")
    stored = loads.load_usage_files(spark, [os.path.join(root, f"{p}_Usage_Fleet.json") for p in periods],
                                    os.path.join(out, "trips"), strict=True)
    assert sorted(r.ride_id for r in stored.collect()) == [r[0] for r in RIDES]
    assert any(n.startswith("year=2018") for n in os.listdir(os.path.join(out, "trips")))
    assert {r.month for r in stored.filter("year = '2018'").collect()} == {"01", "02", "04", "07", "12"}
    states = loads.load_station_files(spark, os.path.join(root, "Fleet_Stations_201812.json"),
                                      os.path.join(out, "states"))
    assert states.count() == 7 and {r.source_period for r in states.collect()} == {"201812"}


def test_ratio_is_null_without_occasional_rides(trips):
    assert usage.user_type_ratio(trips.filter("user_type <> 2")).first().ratio is None


def test_object_id_unwrapped_and_numeric_zip_read_as_text(spark):
    # A made-up ride for the test, with its id as an object and a numeric postal code.
    ride = _ride(RIDES[2])
    ride["_id"] = {"$oid": "5c1b4c000000000000002a7c"}
    ride["zip_code"] = 28001
    path = os.path.join(tempfile.mkdtemp(prefix="shapes-"), "201801_Usage_Fleet.json")
    with open(path, "w") as fh:
        fh.write(json.dumps(ride) + "\n")
    row = read_usage_files(spark, path).first()
    assert row["_id"] == "5c1b4c000000000000002a7c"
    assert row.zip_code == "28001"
