"""Usage reports against their SQL statements, on clean and on odd data."""

from __future__ import annotations

import pytest

from cyclewise.plans import usage_reports as ur
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = [
    (ur.user_type_report, ur.USER_TYPE_REPORT_SQL),
    (ur.employee_occasional_ratio, ur.EMPLOYEE_OCCASIONAL_RATIO_SQL),
    (ur.monthly_ride_averages, ur.MONTHLY_RIDE_AVERAGES_SQL),
    (ur.season_report, ur.SEASON_REPORT_SQL),
    (ur.day_night_totals, ur.DAY_NIGHT_TOTALS_SQL),
    (ur.user_type_by_day_part, ur.USER_TYPE_BY_DAY_PART_SQL),
    (ur.age_by_day_part, ur.AGE_BY_DAY_PART_SQL),
    (ur.age_report, ur.AGE_REPORT_SQL),
    (ur.travel_time_by_day_part, ur.TRAVEL_TIME_BY_DAY_PART_SQL),
    (ur.rides_at_time, ur.RIDES_AT_TIME_SQL),
    (ur.rides_in_month, ur.RIDES_IN_MONTH_SQL),
    (ur.night_rides, ur.NIGHT_RIDES_SQL),
    (ur.day_rides, ur.DAY_RIDES_SQL),
    (ur.trips_with_labels, ur.TRIPS_WITH_LABELS_SQL),
    (ur.ride_preview, ur.RIDE_PREVIEW_SQL),
    (ur.age_by_user_type, ur.AGE_BY_USER_TYPE_SQL),
    (ur.hourly_profile, ur.HOURLY_PROFILE_SQL),
    (ur.season_by_user_type, ur.SEASON_BY_USER_TYPE_SQL),
    (ur.user_type_by_month, ur.USER_TYPE_BY_MONTH_SQL),
    (ur.round_trip_share, ur.ROUND_TRIP_SHARE_SQL),
    (ur.travel_time_stats_by_user_type, ur.TRAVEL_TIME_STATS_BY_USER_TYPE_SQL),
    (ur.rides_per_user_day, ur.RIDES_PER_USER_DAY_SQL),
    (ur.daily_rides, ur.DAILY_RIDES_SQL),
    (ur.daily_rides_rolling_week, ur.DAILY_RIDES_ROLLING_WEEK_SQL),
    (ur.monthly_growth, ur.MONTHLY_GROWTH_SQL),
    (ur.weekday_profile, ur.WEEKDAY_PROFILE_SQL),
    (ur.rides_calendar_rollup, ur.RIDES_CALENDAR_ROLLUP_SQL),
    (ur.rides_cube_type_age_part, ur.RIDES_CUBE_TYPE_AGE_PART_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
