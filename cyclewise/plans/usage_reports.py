"""Jobs over the trips table: who rides, and when.

Each job takes the Spark session and the folder holding the input tables and
returns the result as a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the input tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import approx, filters, usage
from cyclewise.operators import calendar as cal
from cyclewise.plans.sql_views import PARTS_CTE, TRIPS_CTE, with_views
from cyclewise.schemas import TRIP_COLUMNS
from cyclewise.sources import tables
from cyclewise.sources.trips import normalize_trips

TRIP_COLS_SQL = ", ".join(TRIP_COLUMNS)


def user_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per user type with label and share of all rides."""
    return usage.user_type_report(tables.trips(spark, tables_dir), tables.code_book(spark, tables_dir))


USER_TYPE_REPORT_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT t.user_type, c.label AS user_type_label, t.rides, t.rides / sum(t.rides) OVER () AS share
FROM (SELECT user_type, count(*) AS rides FROM trips GROUP BY user_type) t
LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'user_type') c ON c.code = t.user_type""",
)


def employee_occasional_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rides per occasional-user ride."""
    return usage.user_type_ratio(tables.trips(spark, tables_dir), numerator=3, denominator=2)


EMPLOYEE_OCCASIONAL_RATIO_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT staff_rides, occasional_rides,
       CASE WHEN occasional_rides = 0 THEN NULL ELSE staff_rides / occasional_rides END AS ratio
FROM (SELECT count(*) FILTER (WHERE user_type = 3) AS staff_rides,
             count(*) FILTER (WHERE user_type = 2) AS occasional_rides FROM trips) t""",
)


def monthly_ride_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, active days and average daily rides per departure month."""
    return usage.monthly_ride_averages(tables.trips(spark, tables_dir))


MONTHLY_RIDE_AVERAGES_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT year, month, count(*) AS rides, count(DISTINCT day) AS active_days,
       count(*) / count(DISTINCT day) AS avg_daily_rides
FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month""",
)

_SEASON_SQL = """CASE WHEN TRY_CAST(month AS INTEGER) BETWEEN 1 AND 3 THEN 'winter'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 4 AND 6 THEN 'spring'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 7 AND 9 THEN 'summer'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 10 AND 12 THEN 'autumn' END"""


def season_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season scores (sums of monthly average daily rides) and their share of the year."""
    return usage.season_report(usage.monthly_ride_averages(tables.trips(spark, tables_dir)))


SEASON_REPORT_SQL = with_views(
    TRIPS_CTE,
    """monthly AS (
  SELECT year, month, count(*) / count(DISTINCT day) AS avg_daily_rides
  FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
)""",
    f"""seasons AS (
  SELECT year, {_SEASON_SQL} AS season, sum(avg_daily_rides) AS season_score, count(*) AS months
  FROM monthly GROUP BY 1, 2
)""",
    body="""SELECT year, season, season_score, months,
       100 * season_score / sum(season_score) OVER (PARTITION BY year) AS share_pct
FROM seasons WHERE season IS NOT NULL""",
)


def day_night_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides by day (hours 6-18) and night (0-5, 19-23)."""
    return usage.day_night_totals(tables.trips(spark, tables_dir))


DAY_NIGHT_TOTALS_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="SELECT day_part, count(*) AS rides FROM parts WHERE day_part IS NOT NULL GROUP BY day_part",
)


def user_type_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per user type within day and night, with share of the day part."""
    return usage.by_day_part(tables.trips(spark, tables_dir), "user_type")


USER_TYPE_BY_DAY_PART_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT day_part, user_type, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY day_part) AS share
FROM parts WHERE day_part IS NOT NULL GROUP BY day_part, user_type""",
)


def age_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per age range within day and night, with share of the day part."""
    return usage.by_day_part(tables.trips(spark, tables_dir), "age")


AGE_BY_DAY_PART_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT day_part, age, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY day_part) AS share
FROM parts WHERE day_part IS NOT NULL GROUP BY day_part, age""",
)


def age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram over age codes 0-6 (zero-filled) plus other values seen."""
    return usage.age_report(tables.trips(spark, tables_dir), tables.code_book(spark, tables_dir))


AGE_REPORT_SQL = with_views(
    TRIPS_CTE,
    """counts AS (SELECT age, count(*) AS rides FROM trips GROUP BY age)""",
    """codes AS (SELECT CAST(range AS INTEGER) AS age FROM range(0, 7))""",
    body="""SELECT a.age, c.label AS age_label, a.rides FROM (
  SELECT codes.age AS age, coalesce(counts.rides, 0) AS rides FROM codes LEFT JOIN counts ON counts.age = codes.age
  UNION ALL
  SELECT age, rides FROM counts WHERE age IS NULL OR age NOT BETWEEN 0 AND 6
) a LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'ageRange') c ON c.code = a.age""",
)


def travel_time_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, mean and median duration by day part."""
    return usage.travel_time_by_day_part(tables.trips(spark, tables_dir))


TRAVEL_TIME_BY_DAY_PART_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT day_part, count(*) AS rides, avg(travel_time) AS avg_seconds,
       median(travel_time)::DOUBLE AS median_seconds
FROM parts WHERE day_part IS NOT NULL GROUP BY day_part""",
)


def rides_at_time(spark: SparkSession, tables_dir: str, time: str = "18:00:00") -> DataFrame:
    """Rides whose departure clock text equals ``time`` exactly."""
    return filters.trips_at_time(tables.trips(spark, tables_dir), time)


RIDES_AT_TIME_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips WHERE hour = '18:00:00'")


def rides_in_month(spark: SparkSession, tables_dir: str, year: str = "2019", month: str = "02") -> DataFrame:
    """Rides that departed in a month, whatever file delivered them."""
    return filters.trips_in_month(tables.trips(spark, tables_dir), month, year)


RIDES_IN_MONTH_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips WHERE year = '2019' AND month = '02'")


def night_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that departed at night (hours 0-5 and 19-23)."""
    return filters.night_trips(tables.trips(spark, tables_dir))


NIGHT_RIDES_SQL = with_views(
    TRIPS_CTE, PARTS_CTE, body=f"SELECT {TRIP_COLS_SQL} FROM parts WHERE day_part = 'night'"
)


def day_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that departed by day (hours 6-18)."""
    return filters.day_trips(tables.trips(spark, tables_dir))


DAY_RIDES_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=f"SELECT {TRIP_COLS_SQL} FROM parts WHERE day_part = 'day'")


def trips_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride with readable user-type and age labels and its day part."""
    t = usage.with_day_part(tables.trips(spark, tables_dir))
    out = filters.code_labels(t, tables.code_book(spark, tables_dir))
    return out.select(
        "ride_id", "user_type", "age", "hour", "source_period", "user_type_label", "age_label", "day_part"
    )


TRIPS_WITH_LABELS_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT p.ride_id, p.user_type, p.age, p.hour, p.source_period,
       u.label AS user_type_label, a.label AS age_label, p.day_part
FROM parts p
LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'user_type') u ON u.code = p.user_type
LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'ageRange') a ON a.code = p.age""",
)


def ride_preview(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` rides in a fixed order (ride id, period, then the rest)."""
    rest = [c for c in TRIP_COLUMNS if c not in ("ride_id", "source_period")]
    return filters.preview(tables.trips(spark, tables_dir), k, ["ride_id", "source_period", *rest])


RIDE_PREVIEW_SQL = with_views(
    TRIPS_CTE,
    body="SELECT * FROM trips ORDER BY ride_id NULLS LAST, source_period NULLS LAST, "
    + ", ".join(f"{c} NULLS LAST" for c in TRIP_COLUMNS if c not in ("ride_id", "source_period"))
    + " LIMIT 10",
)


def age_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of rides by user type and age range."""
    return usage.age_by_user_type(tables.trips(spark, tables_dir))


AGE_BY_USER_TYPE_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT user_type, age, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY user_type) AS share_of_type
FROM trips GROUP BY user_type, age""",
)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per departure hour of day and user type."""
    return usage.hourly_profile(tables.trips(spark, tables_dir))


HOURLY_PROFILE_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT h AS hour_of_day, user_type, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY user_type) AS share_of_type
FROM parts WHERE h BETWEEN 0 AND 23 GROUP BY h, user_type""",
)


def season_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per year, season and user type, with the type's share of its year."""
    return usage.season_by_user_type(tables.trips(spark, tables_dir))


SEASON_BY_USER_TYPE_SQL = with_views(
    TRIPS_CTE,
    body=f"""SELECT year, {_SEASON_SQL} AS season, user_type, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY year, user_type) AS share_of_year
FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3""",
)


def user_type_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per departure month and user type, with share of the month."""
    return usage.user_type_by_month(tables.trips(spark, tables_dir))


USER_TYPE_BY_MONTH_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT year, month, user_type, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, user_type""",
)


def round_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user type, rides that return the bike to their origin station."""
    return usage.round_trip_share(tables.trips(spark, tables_dir))


ROUND_TRIP_SHARE_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT user_type, count(*) AS rides,
       count(*) FILTER (WHERE start_station IS NOT NULL AND start_station = end_station) AS round_trips,
       count(*) FILTER (WHERE start_station IS NOT NULL AND start_station = end_station) / count(*) AS share
FROM trips GROUP BY user_type""",
)


def travel_time_stats_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duration quartiles and 90th percentile per user type."""
    return usage.travel_time_stats(tables.trips(spark, tables_dir))


TRAVEL_TIME_STATS_BY_USER_TYPE_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT user_type, count(*) AS rides, count(travel_time) AS timed,
       min(travel_time) AS min_s,
       quantile_cont(travel_time, 0.25)::DOUBLE AS p25_s,
       quantile_cont(travel_time, 0.5)::DOUBLE AS median_s,
       quantile_cont(travel_time, 0.75)::DOUBLE AS p75_s,
       quantile_cont(travel_time, 0.9)::DOUBLE AS p90_s,
       max(travel_time) AS max_s
FROM trips GROUP BY user_type""",
)


def rides_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the number of distinct rides per rider-day code."""
    return usage.rides_per_user_day(tables.trip_log(spark, tables_dir))


RIDES_PER_USER_DAY_SQL = """SELECT n AS rides_in_day, count(*) AS user_days, n * count(*) AS rides
FROM (SELECT user_day_code, count(DISTINCT _id) AS n
      FROM trip_log WHERE user_day_code IS NOT NULL GROUP BY user_day_code) c
GROUP BY n"""


def zip_code_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and rider-days per normalised postal code."""
    return usage.zip_code_activity(tables.trips(spark, tables_dir))


def approx_user_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and estimated distinct rider-days per departure month (HLL sketch)."""
    return approx.user_days_by_month(tables.trips(spark, tables_dir))


def approx_travel_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per user type with bounded rank error."""
    return approx.travel_time_quantiles(tables.trips(spark, tables_dir))


def approx_top_start_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter origin stations with estimated counts, in one sketch pass."""
    return approx.heavy_origin_stations(tables.trips(spark, tables_dir), phi=0.01)


def ride_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible Bernoulli sample of about one ride in a hundred."""
    return normalize_trips(approx.stored_row_sample(tables.trip_log(spark, tables_dir), fraction=0.01, seed=7))


def daily_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and distinct rider-days per departure date."""
    return cal.daily_rides(tables.trips(spark, tables_dir))


_DATE_SQL = "TRY_CAST(year || '-' || month || '-' || day AS DATE)"

DAILY_RIDES_SQL = with_views(
    TRIPS_CTE,
    body=f"""SELECT d AS date, count(*) AS rides, count(DISTINCT user_day_code) AS user_days
FROM (SELECT *, {_DATE_SQL} AS d FROM trips
      WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) t
WHERE d IS NOT NULL GROUP BY d""",
)


def daily_rides_rolling_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rides on every calendar day with a trailing seven-day mean."""
    return cal.rolling_week(cal.daily_rides(tables.trips(spark, tables_dir)))


DAILY_RIDES_ROLLING_WEEK_SQL = with_views(
    TRIPS_CTE,
    f"""daily AS (
  SELECT d AS date, count(*) AS rides
  FROM (SELECT {_DATE_SQL} AS d FROM trips WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) t
  WHERE d IS NOT NULL GROUP BY d
)""",
    """days AS (
  SELECT CAST(g AS DATE) AS date FROM (SELECT min(date) AS lo, max(date) AS hi FROM daily) s,
       generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
)""",
    body="""SELECT date, rides,
       sum(rides) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         / least(row_number() OVER (ORDER BY date), 7) AS avg_7d
FROM (SELECT days.date, coalesce(daily.rides, 0) AS rides FROM days LEFT JOIN daily ON daily.date = days.date) f""",
)


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's rides against the previous month and a year before."""
    return cal.monthly_growth(usage.monthly_ride_averages(tables.trips(spark, tables_dir)))


MONTHLY_GROWTH_SQL = with_views(
    TRIPS_CTE,
    """m AS (
  SELECT year, month, count(*) AS rides,
         TRY_CAST(year AS INTEGER) * 12 + TRY_CAST(month AS INTEGER) - 1 AS i
  FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
)""",
    body="""SELECT m.year, m.month, m.rides, p.rides AS prev_month_rides, m.rides / p.rides - 1 AS mom_change,
       y.rides AS prev_year_rides, m.rides / y.rides - 1 AS yoy_change
FROM m LEFT JOIN m p ON p.i = m.i - 1 LEFT JOIN m y ON y.i = m.i - 12""",
)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per ISO weekday and day part, with the average per occurring date."""
    return cal.weekday_profile(tables.trips(spark, tables_dir))


WEEKDAY_PROFILE_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body=f"""SELECT CAST(isodow(d) AS INTEGER) AS weekday, day_part, count(*) AS rides, count(DISTINCT d) AS dates,
       count(*) / count(DISTINCT d) AS avg_rides_per_date
FROM (SELECT *, {_DATE_SQL} AS d FROM parts) p
WHERE d IS NOT NULL AND day_part IS NOT NULL GROUP BY 1, 2""",
)


def rides_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per day, month, year and in total."""
    return cal.calendar_rollup(tables.trips(spark, tables_dir))


RIDES_CALENDAR_ROLLUP_SQL = with_views(
    TRIPS_CTE,
    """d AS (SELECT * FROM trips WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL)""",
    body="""SELECT 'day' AS level, year, month, day, count(*) AS rides FROM d GROUP BY year, month, day
UNION ALL SELECT 'month', year, month, NULL, count(*) FROM d GROUP BY year, month
UNION ALL SELECT 'year', year, NULL, NULL, count(*) FROM d GROUP BY year
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*) FROM d""",
)


def rides_cube_type_age_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides for every combination of user type, age and day part, with subtotals."""
    return cal.type_age_part_cube(tables.trips(spark, tables_dir))


RIDES_CUBE_TYPE_AGE_PART_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT user_type, age, day_part,
       concat_ws(',', CASE WHEN grouping(user_type) = 1 THEN 'user_type' END,
                      CASE WHEN grouping(age) = 1 THEN 'age' END,
                      CASE WHEN grouping(day_part) = 1 THEN 'day_part' END) AS rolled_up,
       count(*) AS rides
FROM parts GROUP BY CUBE (user_type, age, day_part)""",
)
