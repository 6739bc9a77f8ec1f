"""Single-step jobs against their SQL statements, on clean and on odd data."""

from __future__ import annotations

import pytest

from cyclewise.plans import loads, steps
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = [
    (steps.station_scan, steps.STATION_SCAN_SQL),
    (steps.trip_normalize, steps.TRIP_NORMALIZE_SQL),
    (steps.trip_time_parts, steps.TRIP_TIME_PARTS_SQL),
    (steps.station_first, loads.FIRST_STATION_STATES_SQL),
    (steps.station_all, steps.STATION_ALL_SQL),
    (steps.code_labels, steps.CODE_LABELS_SQL),
    (steps.day_part, steps.DAY_PART_SQL),
    (steps.trips_at_time, steps.TRIPS_AT_TIME_SQL),
    (steps.trips_in_month, steps.TRIPS_IN_MONTH_SQL),
    (steps.night_trips, steps.NIGHT_TRIPS_SQL),
    (steps.day_trips, steps.DAY_TRIPS_SQL),
    (steps.top_station_names, steps.TOP_STATION_NAMES_SQL),
    (steps.rides_by_user_type, steps.RIDES_BY_USER_TYPE_SQL),
    (steps.user_type_ratio, steps.USER_TYPE_RATIO_SQL),
    (steps.rides_by_start_station, steps.RIDES_BY_START_STATION_SQL),
    (steps.rides_by_end_station, steps.RIDES_BY_END_STATION_SQL),
    (steps.rides_by_month, steps.RIDES_BY_MONTH_SQL),
    (steps.active_days_by_month, steps.ACTIVE_DAYS_BY_MONTH_SQL),
    (steps.avg_daily_rides_by_month, steps.AVG_DAILY_RIDES_BY_MONTH_SQL),
    (steps.season_scores, steps.SEASON_SCORES_SQL),
    (steps.season_share, steps.SEASON_SHARE_SQL),
    (steps.rides_by_day_part, steps.RIDES_BY_DAY_PART_SQL),
    (steps.rides_by_age, steps.RIDES_BY_AGE_SQL),
    (steps.user_type_share_by_day_part, steps.USER_TYPE_SHARE_BY_DAY_PART_SQL),
    (steps.age_share_by_day_part, steps.AGE_SHARE_BY_DAY_PART_SQL),
    (steps.top_start_stations, steps.TOP_START_STATIONS_SQL),
    (steps.top_end_stations, steps.TOP_END_STATIONS_SQL),
    (steps.age_histogram, steps.AGE_HISTOGRAM_SQL),
    (steps.preview, steps.PREVIEW_SQL),
    (steps.union_periods, steps.UNION_PERIODS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_trip_scan_keeps_raw_rows(spark):
    d = tables_dir("odd")
    assert steps.trip_scan(spark, d).count() == duck(d).execute(steps.TRIP_SCAN_SQL).fetchall().__len__()
