"""Jobs about stations: rankings, names, flows and docks.

Each job takes the Spark session and the folder holding the input tables.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.functions.text import nfc_trim
from cyclewise.operators import flows, network, stations
from cyclewise.operators.joins import lookup_join
from cyclewise.plans.sql_views import CURRENT_CTE, PARTS_CTE, STATES_CTE, TRIPS_CTE, with_views
from cyclewise.schemas import CURRENT_STATE_COLUMNS
from cyclewise.sources import tables
from cyclewise.sources.stations import first_station_states
from cyclewise.storage import latest_version_path, write_new_version
from cyclewise.workspace import new_location, shared_dir


def start_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every origin station ranked by rides, busiest first."""
    return stations.station_ranking(tables.trips(spark, tables_dir), "start")


def _ranking_sql(col: str) -> str:
    return with_views(
        TRIPS_CTE,
        body=f"""SELECT station_id, rides,
       CAST(row_number() OVER (ORDER BY rides DESC, station_id ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {col} AS station_id, count(*) AS rides FROM trips GROUP BY {col}) c""",
    )


START_STATION_RANKING_SQL = _ranking_sql("start_station")


def end_station_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every destination station ranked by rides, busiest first."""
    return stations.station_ranking(tables.trips(spark, tables_dir), "end")


END_STATION_RANKING_SQL = _ranking_sql("end_station")

_NAMES_CTE = """names AS (
  SELECT id AS station_id, max(name) AS name FROM states s
  WHERE id IS NOT NULL
    AND source_period = (SELECT max(source_period) FROM states s2 WHERE s2.id = s.id)
  GROUP BY id
)"""


def popular_stations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest origins and destinations, with counts and names."""
    return stations.popular_stations_report(
        tables.trips(spark, tables_dir), tables.states(spark, tables_dir), k=10
    )


_TOP_BOTH_CTE = """ranked AS (
  SELECT direction, station_id, rides,
         CAST(row_number() OVER (PARTITION BY direction ORDER BY rides DESC, station_id ASC NULLS LAST) AS INTEGER)
           AS rank
  FROM (SELECT 'start' AS direction, start_station AS station_id, count(*) AS rides FROM trips GROUP BY 2
        UNION ALL
        SELECT 'end', end_station, count(*) FROM trips GROUP BY 2) c
)"""

POPULAR_STATIONS_REPORT_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    _NAMES_CTE,
    _TOP_BOTH_CTE,
    body="""SELECT r.direction, r.rank, r.station_id, r.rides, n.name
FROM ranked r LEFT JOIN names n ON n.station_id = r.station_id WHERE r.rank <= 10""",
)


def top_station_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot lines whose first station is, or is not, the busiest destination."""
    return stations.top_station_probe(
        tables.trips(spark, tables_dir), first_station_states(tables.station_feed(spark, tables_dir))
    )


TOP_STATION_PROBE_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT stations[1].id = (SELECT end_station FROM trips GROUP BY end_station
                              ORDER BY count(*) DESC, end_station ASC NULLS LAST LIMIT 1) AS is_match,
       count(*) AS snapshots
FROM station_feed GROUP BY 1""",
)


def top_station_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the ten busiest origins are also among the ten busiest destinations."""
    return stations.top_station_overlap(tables.trips(spark, tables_dir), k=10)


TOP_STATION_OVERLAP_SQL = with_views(
    TRIPS_CTE,
    _TOP_BOTH_CTE,
    body="""SELECT CASE WHEN s.rank IS NOT NULL THEN s.station_id ELSE e.station_id END AS station_id,
       s.rank AS start_rank, e.rank AS end_rank, s.rank IS NOT NULL AND e.rank IS NOT NULL AS in_both
FROM (SELECT * FROM ranked WHERE direction = 'start' AND rank <= 10) s
FULL OUTER JOIN (SELECT * FROM ranked WHERE direction = 'end' AND rank <= 10) e
  ON s.station_id IS NOT DISTINCT FROM e.station_id""",
)


def station_names_for_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The origin ranking with a current name on each row, rows unchanged."""
    ranking = stations.station_ranking(tables.trips(spark, tables_dir), "start")
    return stations.with_station_names(ranking, tables.states(spark, tables_dir)).select(
        "station_id", "rides", "rank", "name"
    )


STATION_NAMES_FOR_RANKING_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    _NAMES_CTE,
    body="""SELECT r.station_id, r.rides, r.rank, n.name FROM (
  SELECT station_id, rides,
         CAST(row_number() OVER (ORDER BY rides DESC, station_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT start_station AS station_id, count(*) AS rides FROM trips GROUP BY 1) c) r
LEFT JOIN names n ON n.station_id = r.station_id""",
)


def unknown_station_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids used by rides but absent from every snapshot."""
    return stations.unknown_station_rides(tables.trips(spark, tables_dir), tables.states(spark, tables_dir))


UNKNOWN_STATION_RIDES_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    body="""SELECT station_id, sum(dep) AS departures, sum(arr) AS arrivals FROM (
  SELECT start_station AS station_id, 1 AS dep, 0 AS arr FROM trips
  UNION ALL SELECT end_station, 0, 1 FROM trips) e
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM states WHERE id IS NOT NULL)
GROUP BY station_id""",
)


def current_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's latest state, built once and written to the shared
    checkpoint folder: jobs look it up several times (origin, destination,
    size checks), and the snapshot states it is built from grow with time."""
    shared_dir(spark)
    return stations.station_current_state(tables.states(spark, tables_dir)).checkpoint(eager=True)


def station_current_state(spark: SparkSession, tables_dir: str, dim_root: str | None = None) -> DataFrame:
    """Upsert each station's latest state into a stored station dimension and
    return the stored dimension (one row per id).

    ``dim_root`` holds the dimension's versions; a fresh location under the
    shared folder is used when none is given.
    """
    root = dim_root or new_location(spark, "station_dimension")
    incoming = tables.states(spark, tables_dir)
    stored_path = latest_version_path(spark, root)
    if stored_path is None:
        merged = stations.station_current_state(incoming)
    else:
        merged = stations.merge_current_state(spark.read.parquet(stored_path), incoming)
    path = write_new_version(merged, root)
    return spark.read.parquet(path).select(CURRENT_STATE_COLUMNS)


STATION_CURRENT_STATE_SQL = with_views(
    STATES_CTE,
    CURRENT_CTE,
    body="SELECT " + ", ".join(CURRENT_STATE_COLUMNS) + " FROM current_state",
)


def station_capacity_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per station against its number of docks."""
    return stations.station_capacity_demand(tables.trips(spark, tables_dir), current_dimension(spark, tables_dir))


STATION_CAPACITY_DEMAND_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    CURRENT_CTE,
    body="""SELECT coalesce(d.station_id, c.id) AS station_id, coalesce(d.rides, 0) AS departures, c.total_bases,
       CASE WHEN c.total_bases IS NULL OR c.total_bases = 0 THEN NULL
            ELSE coalesce(d.rides, 0) / c.total_bases END AS departures_per_dock
FROM (SELECT start_station AS station_id, count(*) AS rides FROM trips WHERE start_station IS NOT NULL GROUP BY 1) d
FULL OUTER JOIN current_state c ON c.id = d.station_id""",
)


def rides_with_station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride with the current names of its origin and destination."""
    current = current_dimension(spark, tables_dir)
    names = current.select(F.col("id").alias("sid"), nfc_trim(F.col("name")).alias("nm"))
    rides = tables.trips(spark, tables_dir).select("ride_id", "start_station", "end_station", "source_period")
    s = names.select(F.col("sid").alias("start_station"), F.col("nm").alias("start_name"))
    e = names.select(F.col("sid").alias("end_station"), F.col("nm").alias("end_name"))
    out = lookup_join(lookup_join(rides, s, "start_station"), e, "end_station")
    return out.select("ride_id", "start_station", "end_station", "source_period", "start_name", "end_name")


RIDES_WITH_STATION_NAMES_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    CURRENT_CTE,
    body="""SELECT t.ride_id, t.start_station, t.end_station, t.source_period,
       trim(nfc_normalize(s.name)) AS start_name, trim(nfc_normalize(e.name)) AS end_name
FROM trips t LEFT JOIN current_state s ON s.id = t.start_station LEFT JOIN current_state e ON e.id = t.end_station""",
)


def ride_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's great-circle distance between its stations and mean speed."""
    return flows.ride_distance(tables.trips(spark, tables_dir), current_dimension(spark, tables_dir))


_DEG = "TRY_CAST(replace(trim({c}), ',', '.') AS DOUBLE)"

RIDE_DISTANCE_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    CURRENT_CTE,
    f"""coords AS (
  SELECT id, radians({_DEG.format(c='latitude')}) AS lat, radians({_DEG.format(c='longitude')}) AS lon,
         {_DEG.format(c='latitude')} AS lat_deg FROM current_state
)""",
    body="""SELECT ride_id, start_station, end_station, travel_time, distance_km,
       CASE WHEN travel_time > 0 THEN distance_km / (travel_time / 3600.0) END AS speed_kmh
FROM (SELECT t.*, CASE WHEN t.start_station = t.end_station
                         THEN CASE WHEN s.lat IS NOT NULL AND s.lon IS NOT NULL THEN 0.0 END
                       ELSE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((e.lat - s.lat) / 2), 2)
                            + cos(s.lat) * cos(e.lat) * pow(sin((e.lon - s.lon) / 2), 2)))) END AS distance_km
      FROM trips t LEFT JOIN coords s ON s.id = t.start_station LEFT JOIN coords e ON e.id = t.end_station) x""",
)


def base_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases and returns per dock of each station."""
    return flows.base_usage(tables.trips(spark, tables_dir))


_BASE_USAGE_BODY = """SELECT station_id, base, sum(u) AS unplugs, sum(p) AS plugs FROM (
  SELECT start_station AS station_id, idunplug_base AS base, 1 AS u, 0 AS p FROM trips
  UNION ALL SELECT end_station, idplug_base, 0, 1 FROM trips) e
WHERE station_id IS NOT NULL AND base IS NOT NULL GROUP BY station_id, base"""

BASE_USAGE_SQL = with_views(TRIPS_CTE, body=_BASE_USAGE_BODY)


def idle_bases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docks of the latest capacity that never released or received a bike."""
    return flows.idle_bases(current_dimension(spark, tables_dir), flows.base_usage(tables.trips(spark, tables_dir)))


IDLE_BASES_SQL = with_views(
    TRIPS_CTE,
    STATES_CTE,
    CURRENT_CTE,
    f"usage AS ({_BASE_USAGE_BODY})",
    body="""SELECT d.station_id, d.base FROM (
  SELECT id AS station_id, CAST(unnest(generate_series(1, total_bases)) AS INTEGER) AS base
  FROM current_state WHERE total_bases > 0) d
WHERE NOT EXISTS (SELECT 1 FROM usage u WHERE u.station_id = d.station_id AND u.base = d.base)""",
)


def station_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin station's departures in each hour of the day, as one row."""
    return flows.station_hour_pivot(tables.trips(spark, tables_dir))


STATION_HOUR_PIVOT_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="SELECT start_station AS station_id, "
    + ", ".join(f"count(*) FILTER (WHERE h = {h}) AS h{h:02d}" for h in range(24))
    + ", count(*) AS total FROM parts WHERE start_station IS NOT NULL AND h BETWEEN 0 AND 23 GROUP BY 1",
)


def busiest_hour_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin station's busiest departure hour."""
    return flows.busiest_hour_per_station(tables.trips(spark, tables_dir))


BUSIEST_HOUR_PER_STATION_SQL = with_views(
    TRIPS_CTE,
    PARTS_CTE,
    body="""SELECT station_id, h AS peak_hour, rides AS peak_rides, total FROM (
  SELECT start_station AS station_id, h, count(*) AS rides,
         sum(count(*)) OVER (PARTITION BY start_station) AS total,
         row_number() OVER (PARTITION BY start_station ORDER BY count(*) DESC, h ASC) AS rn
  FROM parts WHERE start_station IS NOT NULL AND h BETWEEN 0 AND 23 GROUP BY start_station, h) x
WHERE rn = 1""",
)


def od_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides and mean duration per origin-destination pair."""
    return flows.od_flow_matrix(tables.trips(spark, tables_dir))


OD_FLOW_MATRIX_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT start_station, end_station, count(*) AS rides, avg(travel_time) AS avg_travel_time
FROM trips GROUP BY start_station, end_station""",
)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest routes between two different stations."""
    return flows.top_routes(flows.od_flow_matrix(tables.trips(spark, tables_dir)), k=20)


TOP_ROUTES_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT CAST(row_number() OVER (ORDER BY rides DESC, start_station, end_station) AS INTEGER) AS rank,
       start_station, end_station, rides
FROM (SELECT start_station, end_station, count(*) AS rides FROM trips
      WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND start_station <> end_station
      GROUP BY 1, 2) r
ORDER BY rank LIMIT 20""",
)


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, arrivals and net gain per station and departure date."""
    return flows.station_daily_net_flow(tables.trips(spark, tables_dir))


STATION_DAILY_NET_FLOW_SQL = with_views(
    TRIPS_CTE,
    """dated AS (
  SELECT *, TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM trips
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
)""",
    body="""SELECT station_id, d AS date, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_flow
FROM (SELECT start_station AS station_id, d, 1 AS dep, 0 AS arr FROM dated
      UNION ALL SELECT end_station, d, 0, 1 FROM dated) e
WHERE station_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2""",
)


def top_start_stations_by_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five busiest origin stations of every departure month."""
    t = tables.trips(spark, tables_dir).filter(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("start_station").isNotNull()
    )
    counts = t.groupBy("year", "month", F.col("start_station").alias("station_id")).agg(
        F.count(F.lit(1)).alias("rides")
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("rides"), F.asc("station_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("year", "month", "rank", "station_id", "rides")


TOP_START_STATIONS_BY_MONTH_SQL = with_views(
    TRIPS_CTE,
    body="""SELECT year, month, rank, station_id, rides FROM (
  SELECT year, month, start_station AS station_id, count(*) AS rides,
         CAST(row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, start_station) AS INTEGER) AS rank
  FROM trips WHERE year IS NOT NULL AND month IS NOT NULL AND start_station IS NOT NULL
  GROUP BY year, month, start_station) r
WHERE rank <= 5""",
)


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of stations over origin-destination ride flows."""
    return network.pagerank(tables.trips(spark, tables_dir), damping=0.85)


def station_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of stations linked by at least five rides."""
    return network.connected_components(tables.trips(spark, tables_dir), min_rides=5)


def station_rebalancing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations steadily lose bikes: net flow summarised over active days."""
    return flows.rebalancing_need(flows.station_daily_net_flow(tables.trips(spark, tables_dir)))


STATION_REBALANCING_NEED_SQL = with_views(
    TRIPS_CTE,
    """dated AS (
  SELECT *, TRY_CAST(year || '-' || month || '-' || day AS DATE) AS d FROM trips
  WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
)""",
    """net AS (
  SELECT station_id, d, sum(arr) - sum(dep) AS net_flow
  FROM (SELECT start_station AS station_id, d, 1 AS dep, 0 AS arr FROM dated
        UNION ALL SELECT end_station, d, 0, 1 FROM dated) e
  WHERE station_id IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
)""",
    body="""SELECT station_id, count(*) AS days, sum(net_flow)::BIGINT AS total_net_flow, avg(net_flow) AS avg_net_flow,
       avg(CASE WHEN net_flow < 0 THEN 1.0 ELSE 0.0 END) AS losing_day_share, min(net_flow)::BIGINT AS worst_day_net_flow
FROM net GROUP BY station_id""",
)
