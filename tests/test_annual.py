"""The yearly report writes every report and counts its rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cyclewise.plans import annual, loads
from cyclewise.sources import tables
from cyclewise.sources.stations import first_station_states, station_period, station_states
from tests.conftest import tables_dir


def test_rows_written_match_reports(spark):
    d = tables_dir("odd")
    out = tempfile.mkdtemp(prefix="annual-")
    got = {r.report: r.rows_written for r in annual.annual_usage_report(spark, d, year="2018", out=out).collect()}
    assert set(got) == set(annual.REPORTS)
    trips = loads.trip_period_scan(spark, d, year="2018")
    feed = tables.station_feed(spark, d).filter(station_period(F.col("source_file")).startswith("2018"))
    s, f, c = station_states(feed), first_station_states(feed), tables.code_book(spark, d)
    for name, build in annual.REPORTS.items():
        assert got[name] == build(trips, s, f, c).count(), name
    # A second run replaces the year's output: readers see one version's rows.
    again = {r.report: r.rows_written for r in annual.annual_usage_report(spark, d, year="2018", out=out).collect()}
    assert again == got
