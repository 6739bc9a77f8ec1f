"""Single-step jobs: each runs one building block of the usage analysis over
the stored tables, so every step of a report can be inspected on its own.

Each job takes the Spark session and the folder holding the input tables.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.operators import filters, stations, usage
from cyclewise.plans.sql_views import PARTS_CTE, STATES_CTE, TRIPS_CTE, with_views
from cyclewise.schemas import STATION_STATE_COLUMNS, TRIP_COLUMNS
from cyclewise.sources import tables
from cyclewise.sources.stations import first_station_states, station_period, station_states

TRIP_COLS_SQL = ", ".join(TRIP_COLUMNS)
_RAW_COLS = (
    "_id, user_day_code, idplug_base, user_type, idunplug_base, travel_time, idunplug_station, ageRange, "
    "idplug_station, unplug_hourTime, zip_code, source_file"
)


def trip_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw usage rows as delivered, read with the declared schema."""
    return tables.trip_log(spark, tables_dir)


TRIP_SCAN_SQL = f"SELECT {_RAW_COLS} FROM trip_log"


def station_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw snapshot lines tagged with their file's period."""
    feed = tables.station_feed(spark, tables_dir)
    return feed.withColumn("source_period", station_period(F.col("source_file")))


STATION_SCAN_SQL = """SELECT _id, stations, source_file,
       nullif(regexp_extract(source_file, 'Stations_(\\d{6})', 1), '') AS source_period FROM station_feed"""


def trip_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows renamed and cut into the normalised trips columns."""
    return tables.trips(spark, tables_dir)


TRIP_NORMALIZE_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips")


def trip_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, day and clock text of each departure, as written."""
    d = F.col("unplug_hourTime").getField("$date")
    return tables.trip_log(spark, tables_dir).select(
        F.col("_id").alias("ride_id"),
        tp.year_of(d).alias("year"),
        tp.month_of(d).alias("month"),
        tp.day_of(d).alias("day"),
        tp.clock_of(d).alias("hour"),
    )


TRIP_TIME_PARTS_SQL = with_views(TRIPS_CTE, body="SELECT ride_id, year, month, day, hour FROM trips")


def station_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first listed station of each snapshot line."""
    return first_station_states(tables.station_feed(spark, tables_dir))


def station_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed station of every snapshot line, with its position."""
    return station_states(tables.station_feed(spark, tables_dir))


STATION_ALL_SQL = with_views(STATES_CTE, body="SELECT " + ", ".join(STATION_STATE_COLUMNS) + " FROM states")


def code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised trips with readable user-type and age labels."""
    out = filters.code_labels(tables.trips(spark, tables_dir), tables.code_book(spark, tables_dir))
    return out.select(*TRIP_COLUMNS, "user_type_label", "age_label")


CODE_LABELS_SQL = with_views(
    TRIPS_CTE,
    body=f"""SELECT {", ".join("t." + c for c in TRIP_COLUMNS)}, u.label AS user_type_label, a.label AS age_label
FROM trips t
LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'user_type') u ON u.code = t.user_type
LEFT JOIN (SELECT DISTINCT code, label FROM code_book WHERE field = 'ageRange') a ON a.code = t.age""",
)


def day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised trips with their day part (NULL for an unreadable time)."""
    return usage.with_day_part(tables.trips(spark, tables_dir))


DAY_PART_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=f"SELECT {TRIP_COLS_SQL}, day_part FROM parts")


def trips_at_time(spark: SparkSession, tables_dir: str, time: str = "18:00:00") -> DataFrame:
    """Rides whose departure clock text equals ``time``."""
    return filters.trips_at_time(tables.trips(spark, tables_dir), time)


TRIPS_AT_TIME_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips WHERE hour = '18:00:00'")


def trips_in_month(spark: SparkSession, tables_dir: str, month: str = "07") -> DataFrame:
    """Rides that departed in a calendar month of any year, whatever file delivered them."""
    return filters.trips_in_month(tables.trips(spark, tables_dir), month)


TRIPS_IN_MONTH_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips WHERE month = '07'")


def night_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that departed in hours 0-5 or 19-23."""
    return filters.night_trips(tables.trips(spark, tables_dir))


NIGHT_TRIPS_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=f"SELECT {TRIP_COLS_SQL} FROM parts WHERE day_part = 'night'")


def day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides that departed in hours 6-18."""
    return filters.day_trips(tables.trips(spark, tables_dir))


DAY_TRIPS_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=f"SELECT {TRIP_COLS_SQL} FROM parts WHERE day_part = 'day'")


def top_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest destinations with their current names; unknown ids keep NULL."""
    top = stations.top_stations(tables.trips(spark, tables_dir), "end", 10)
    return stations.with_station_names(top, tables.states(spark, tables_dir)).select(
        "station_id", "rides", "rank", "name"
    )


TOP_STATION_NAMES_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    """names AS (
  SELECT id AS station_id, max(name) AS name FROM states s
  WHERE id IS NOT NULL AND source_period = (SELECT max(source_period) FROM states s2 WHERE s2.id = s.id)
  GROUP BY id
)""",
    body="""SELECT r.station_id, r.rides, r.rank, n.name FROM (
  SELECT station_id, rides,
         CAST(row_number() OVER (ORDER BY rides DESC, station_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT end_station AS station_id, count(*) AS rides FROM trips GROUP BY 1) c) r
LEFT JOIN names n ON n.station_id = r.station_id WHERE r.rank <= 10""",
)


def rides_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_type, rides)``; NULL and unknown codes are groups of their own."""
    return usage.rides_by(tables.trips(spark, tables_dir), "user_type")


RIDES_BY_USER_TYPE_SQL = with_views(TRIPS_CTE, body="SELECT user_type, count(*) AS rides FROM trips GROUP BY 1")


def user_type_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff rides per occasional-user ride."""
    return usage.user_type_ratio(tables.trips(spark, tables_dir), 3, 2)


USER_TYPE_RATIO_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT staff_rides, occasional_rides,
       CASE WHEN occasional_rides = 0 THEN NULL ELSE staff_rides / occasional_rides END AS ratio
FROM (SELECT count(*) FILTER (WHERE user_type = 3) AS staff_rides,
             count(*) FILTER (WHERE user_type = 2) AS occasional_rides FROM trips) t""",
)


def rides_by_start_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station_id, rides)`` by origin."""
    return stations.rides_per_station(tables.trips(spark, tables_dir), "start")


RIDES_BY_START_STATION_SQL = with_views(
    TRIPS_CTE, body="SELECT start_station AS station_id, count(*) AS rides FROM trips GROUP BY 1"
)


def rides_by_end_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(station_id, rides)`` by destination."""
    return stations.rides_per_station(tables.trips(spark, tables_dir), "end")


RIDES_BY_END_STATION_SQL = with_views(
    TRIPS_CTE, body="SELECT end_station AS station_id, count(*) AS rides FROM trips GROUP BY 1"
)

_MONTHLY_BODY = """SELECT year, month, count(*) AS rides, count(DISTINCT day) AS active_days,
       count(*) / count(DISTINCT day) AS avg_daily_rides
FROM trips WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month"""


def rides_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, month, rides)`` by departure month."""
    return usage.rides_by_month(tables.trips(spark, tables_dir))


RIDES_BY_MONTH_SQL = with_views(TRIPS_CTE, f"m AS ({_MONTHLY_BODY})", body="SELECT year, month, rides FROM m")


def active_days_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, month, active_days)``: days with at least one ride."""
    return usage.active_days_by_month(tables.trips(spark, tables_dir))


ACTIVE_DAYS_BY_MONTH_SQL = with_views(
    TRIPS_CTE, f"m AS ({_MONTHLY_BODY})", body="SELECT year, month, active_days FROM m"
)


def avg_daily_rides_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, active days and their ratio per departure month."""
    return usage.monthly_ride_averages(tables.trips(spark, tables_dir))


AVG_DAILY_RIDES_BY_MONTH_SQL = with_views(TRIPS_CTE, body=_MONTHLY_BODY)

_SEASON_CASE = """CASE WHEN TRY_CAST(month AS INTEGER) BETWEEN 1 AND 3 THEN 'winter'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 4 AND 6 THEN 'spring'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 7 AND 9 THEN 'summer'
            WHEN TRY_CAST(month AS INTEGER) BETWEEN 10 AND 12 THEN 'autumn' END"""


def season_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year, season, season_score, months)``: sums of monthly average daily rides."""
    return season_share(spark, tables_dir).select("year", "season", "season_score", "months")


SEASON_SCORES_SQL = with_views(
    TRIPS_CTE,
    f"m AS ({_MONTHLY_BODY})",
    body=f"""SELECT * FROM (SELECT year, {_SEASON_CASE} AS season, sum(avg_daily_rides) AS season_score,
       count(*) AS months FROM m GROUP BY 1, 2) s WHERE season IS NOT NULL""",
)


def season_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season scores with each season's percentage of its year."""
    return usage.season_report(usage.monthly_ride_averages(tables.trips(spark, tables_dir)))


SEASON_SHARE_SQL = with_views(
    TRIPS_CTE,
    f"m AS ({_MONTHLY_BODY})",
    body=f"""SELECT year, season, season_score, months,
       100 * season_score / sum(season_score) OVER (PARTITION BY year) AS share_pct
FROM (SELECT year, {_SEASON_CASE} AS season, sum(avg_daily_rides) AS season_score, count(*) AS months
      FROM m GROUP BY 1, 2) s WHERE season IS NOT NULL""",
)


def rides_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day_part, rides)`` for day and night."""
    return usage.day_night_totals(tables.trips(spark, tables_dir))


RIDES_BY_DAY_PART_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="SELECT day_part, count(*) AS rides FROM parts WHERE day_part IS NOT NULL GROUP BY day_part",
)


def rides_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(age, rides)`` for every age value seen, NULL included."""
    return usage.rides_by(tables.trips(spark, tables_dir), "age")


RIDES_BY_AGE_SQL = with_views(TRIPS_CTE, body="SELECT age, count(*) AS rides FROM trips GROUP BY 1")


def user_type_share_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per user type within each day part, with the share of the day part."""
    return usage.by_day_part(tables.trips(spark, tables_dir), "user_type")


_SHARE_BODY = """SELECT day_part, {k}, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY day_part) AS share
FROM parts WHERE day_part IS NOT NULL GROUP BY day_part, {k}"""

USER_TYPE_SHARE_BY_DAY_PART_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=_SHARE_BODY.format(k="user_type"))


def age_share_by_day_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per age range within each day part, with the share of the day part."""
    return usage.by_day_part(tables.trips(spark, tables_dir), "age")


AGE_SHARE_BY_DAY_PART_SQL = with_views(TRIPS_CTE, PARTS_CTE, body=_SHARE_BODY.format(k="age"))


def _top_sql(col: str) -> str:
    return with_views(
        TRIPS_CTE,
        body=f"""SELECT station_id, rides,
       CAST(row_number() OVER (ORDER BY rides DESC, station_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {col} AS station_id, count(*) AS rides FROM trips GROUP BY 1) c
ORDER BY rank LIMIT 10""",
    )


def top_start_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest origin stations with their rank."""
    return stations.top_stations(tables.trips(spark, tables_dir), "start", k)


TOP_START_STATIONS_SQL = _top_sql("start_station")


def top_end_stations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest destination stations with their rank."""
    return stations.top_stations(tables.trips(spark, tables_dir), "end", k)


TOP_END_STATIONS_SQL = _top_sql("end_station")


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides for exactly the age codes 0-6, in code order, absent codes as 0."""
    return usage.age_histogram(tables.trips(spark, tables_dir)).orderBy("age")


AGE_HISTOGRAM_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT c.age, coalesce(t.rides, 0) AS rides
FROM (SELECT CAST(range AS INTEGER) AS age FROM range(0, 7)) c
LEFT JOIN (SELECT age, count(*) AS rides FROM trips GROUP BY age) t ON t.age = c.age""",
)


def preview(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` station states in a fixed order (time, position, then the rest)."""
    return filters.preview(tables.states(spark, tables_dir), k)


PREVIEW_SQL = with_views(
    STATES_CTE,
    body="SELECT " + ", ".join(STATION_STATE_COLUMNS) + " FROM states ORDER BY "
    + ", ".join(f"{c} NULLS LAST" for c in STATION_STATE_COLUMNS) + " LIMIT 10",
)


def union_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered periods as one table, read once; repeated rows and rows of
    files without a period are kept."""
    return tables.trips(spark, tables_dir)


UNION_PERIODS_SQL = with_views(TRIPS_CTE, body="SELECT * FROM trips")
