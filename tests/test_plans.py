"""Physical plans: pruned scans, pushed filters, partial aggregation, top-k
heaps, one scan per report and no Python evaluation where none is needed."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cyclewise.plans import loads
from cyclewise.plans import station_reports as sr
from cyclewise.plans import usage_reports as ur
from tests.conftest import tables_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JVM_ONLY = [
    ur.user_type_report, ur.employee_occasional_ratio, ur.monthly_ride_averages, ur.season_report,
    ur.day_night_totals, ur.user_type_by_day_part, ur.age_by_day_part, ur.age_report,
    ur.travel_time_by_day_part, ur.trips_with_labels, ur.hourly_profile, ur.daily_rides,
    sr.start_station_ranking, sr.popular_stations_report, sr.top_station_probe, sr.od_flow_matrix,
    sr.station_daily_net_flow, sr.base_usage, sr.station_hour_pivot,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_scan_reads_only_needed_columns(spark):
    plan = plan_of(ur.user_type_report(spark, tables_dir("sf0.01")))
    trip_scan = [l for l in plan.splitlines() if l.startswith("ReadSchema") and "user_type" in l]
    assert trip_scan and trip_scan[0].strip() == "ReadSchema: struct<user_type:int>"


def test_partial_aggregation_before_shuffle(spark):
    plan = plan_of(ur.day_night_totals(spark, tables_dir("sf0.01")))
    assert "partial_count" in plan


def test_monthly_averages_scan_once(spark):
    plan = plan_of(ur.monthly_ride_averages(spark, tables_dir("sf0.01")))
    scans = [l for l in plan.splitlines() if re.match(r"^\(\d+\) Scan parquet", l)]
    assert len(scans) == 1


def test_median_counts_durations_before_the_last_shuffle(spark):
    plan = plan_of(ur.travel_time_by_day_part(spark, tables_dir("sf0.01")))
    assert re.search(r"hashpartitioning\(day_part#\d+, travel_time#\d+L", plan)


def test_top_lists_use_a_heap(spark):
    plan = plan_of(sr.popular_stations_report(spark, tables_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_period_scan_pushes_file_predicate(spark):
    plan = plan_of(loads.trip_period_scan(spark, tables_dir("sf0.01"), year="2018", months=[3]))
    assert "PushedFilters" in plan and "StringContains(source_file,201803_Usage)" in plan
