"""Following bikes and riders over time: how many bikes are out, where riders go next,
and whether the stock that stations report fits the recorded rides.

Times are compared in seconds as written, without any zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.functions.timeparts import DAY, HOUR
from cyclewise.workspace import shared_dir

#: Rows that one task sorts at a time, about 100 MB of ride ends.
SORTED_ROWS = 500_000


def _departure() -> Column:
    return F.col("unplug_hourTime").getField("$date")


def bikes_away_peak(trip_log: DataFrame) -> DataFrame:
    """(date, peak_bikes, peak_at): the most bikes away from their docks at one moment.

    Rows of one ride id are one ride, the one that departs first and then the shortest.
    Changes are added up per second and then within each date, so the only ordering over
    everything is that of one row per date.
    """
    timed = trip_log.select("_id", tp.clock_seconds(_departure()).alias("left"), "travel_time")
    timed = timed.filter("left IS NOT NULL AND travel_time > 0")
    rides = timed.groupBy("_id").agg(F.min(F.struct("left", "travel_time")).alias("r")).select("r.*")
    ends = F.array(
        F.struct(F.col("left").alias("second"), F.lit(1).alias("change")),
        F.struct((F.col("left") + F.col("travel_time")).alias("second"), F.lit(-1).alias("change")),
    )
    changes = rides.select(F.explode(ends).alias("e")).groupBy("e.second").agg(F.sum("e.change").alias("change"))

    within = Window.partitionBy("day").orderBy("second")
    levels = changes.withColumn("day", F.floor(F.col("second") / DAY)).withColumn("level", F.sum("change").over(within))
    midnight = F.col("day") * DAY
    days = levels.groupBy("day").agg(
        F.sum("change").alias("change"),
        F.min("second").alias("first"),
        F.max(F.struct("level", (-F.col("second")).alias("earliest"))).alias("top"),
    )
    # Until a date's first change, as many bikes are away as on the evening before.
    still = (F.col("first") > midnight) & (F.col("top.level") <= 0)
    days = days.select(
        "day",
        "change",
        F.when(still, 0).otherwise(F.col("top.level")).alias("rise"),
        F.when(still, midnight).otherwise(-F.col("top.earliest")).alias("at"),
    )
    by_day = Window.orderBy("day")
    before = F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("before", F.coalesce(before, F.lit(0)))
    last = F.coalesce(F.lead("day").over(by_day) - 1, F.col("day"))
    dates = days.withColumn("last", last).withColumn("date", F.explode(F.sequence("day", "last")))
    own = F.col("date") == F.col("day")
    peaks = dates.select(
        F.date_from_unix_date(F.col("date").cast("int")).alias("date"),
        (F.col("before") + F.when(own, F.col("rise")).otherwise(F.col("change"))).alias("peak_bikes"),
        tp.clock_time(F.when(own, F.col("at")).otherwise(F.col("date") * DAY)).alias("peak_at"),
    )
    return peaks.filter("peak_bikes > 0")


def rider_day_chains(trip_log: DataFrame) -> DataFrame:
    """(user_day_code, rides, chain, loops): the stations of each rider-day in order.

    A ride's start is left out where the ride before ended there. ``loops`` counts the
    rides that end where the first one began. Rows of one ride id count once. One shuffle
    by rider-day code serves both groupings; a code covers one rider's rides of one date.
    """
    order = {
        "at": F.translate(tp.time19(_departure()), "T", " "),
        "ride": F.col("_id"),
        "start": F.col("idunplug_station"),
        "end": F.col("idplug_station"),
    }
    # NULLs come last.
    keys = [k for name, c in order.items() for k in (c.isNull().alias(f"no_{name}"), c.alias(name))]
    rows = trip_log.filter("user_day_code IS NOT NULL").select("user_day_code", "_id", F.struct(*keys).alias("r"))
    rides = rows.repartition("user_day_code").groupBy("user_day_code", "_id").agg(F.min("r").alias("r"))
    days = rides.groupBy("user_day_code").agg(F.sort_array(F.collect_list("r")).alias("r"))

    def visited(ride: Column, at: Column) -> Column:
        goes_on = (at > 0) & (ride["start"] == F.get("r", at - 1)["end"])
        return F.when(goes_on, F.array(ride["end"])).otherwise(F.array(ride["start"], ride["end"]))

    return days.select(
        "user_day_code",
        F.size("r").cast("long").alias("rides"),
        F.flatten(F.transform("r", visited)).alias("chain"),
        F.size(F.filter("r", lambda ride: ride["end"] == F.get("r", F.lit(0))["start"])).cast("long").alias("loops"),
    )


def ride_ends(trip_log: DataFrame) -> DataFrame:
    """(ride_id, station_id, second, leaving): both ends of each ride that have a station
    and a time; a ride arrives its travel time after it left."""
    left = trip_log.withColumn("left", tp.clock_seconds(_departure()))
    ends = F.array(
        F.struct(F.col("idunplug_station").alias("station_id"), F.col("left").alias("second"), F.lit(True).alias("leaving")),
        F.struct(
            F.col("idplug_station").alias("station_id"),
            (F.col("left") + F.col("travel_time")).alias("second"),
            F.lit(False).alias("leaving"),
        ),
    )
    found = left.select(F.col("_id").alias("ride_id"), F.explode(ends).alias("e")).select("ride_id", "e.*")
    return found.filter("station_id IS NOT NULL AND second IS NOT NULL")


def observed_stock(states: DataFrame) -> DataFrame:
    """(station_id, observed, bikes): docked bikes at each time that a station is listed with
    them; of several entries of one time, the first in the list counts."""
    seen = states.filter("id IS NOT NULL AND dock_bikes IS NOT NULL").select(
        F.col("id").alias("station_id"), tp.clock_seconds(F.col("snapshot_time")).alias("observed"), "pos", "dock_bikes"
    )
    seen = seen.filter("observed IS NOT NULL").groupBy("station_id", "observed")
    return seen.agg(F.min(F.struct("pos", "dock_bikes"))["dock_bikes"].alias("bikes"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks over which to spread ``rows`` that each task sorts: more rows take more tasks,
    not more memory in each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / SORTED_ROWS))


def stock_reconciliation(trip_log: DataFrame, states: DataFrame) -> DataFrame:
    """Each change of a station's docked bikes against the rides since the last snapshot.

    ``unexplained`` is positive where bikes were brought and negative where they were
    taken. Rides find the next snapshot within their station and date, so that a busy
    station is spread over its dates; a snapshot stands on each date since the one before.
    """
    shared_dir(trip_log.sparkSession)
    by_time = Window.partitionBy("station_id").orderBy("observed")
    stock = observed_stock(states).select(
        "station_id",
        "observed",
        F.lag("observed").over(by_time).alias("previous"),
        (F.col("bikes") - F.lag("bikes").over(by_time)).alias("stock_change"),
    ).checkpoint()

    days = F.sequence(F.floor(F.coalesce("previous", "observed") / DAY), F.floor(F.col("observed") / DAY))
    marks = stock.select("station_id", "observed", F.explode(days).alias("day"))
    marks = marks.withColumn("second", F.least("observed", (F.col("day") + 1) * DAY - 1))
    ends = ride_ends(trip_log).filter("ride_id IS NOT NULL").withColumn("day", F.floor(F.col("second") / DAY))
    both = ends.unionByName(marks, allowMissingColumns=True)
    both = both.repartition(task_count(trip_log.sparkSession, 2 * trip_log.count()), "station_id", "day")
    # Backwards in time; at the same second, a snapshot includes the ride.
    backwards = Window.partitionBy("station_id", "day").orderBy(
        F.desc("second"), F.col("ride_id").isNotNull(), F.desc("observed")
    )
    until = F.last("observed", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    placed = both.withColumn("observed", until).filter("ride_id IS NOT NULL AND observed IS NOT NULL")
    counts = placed.select("station_id", "observed", "leaving", "ride_id").distinct().groupBy("station_id", "observed").agg(
        F.count_if("leaving").alias("departures"), F.count_if(~F.col("leaving")).alias("arrivals")
    )
    joined = stock.filter("previous IS NOT NULL").join(counts, ["station_id", "observed"], "left")
    return joined.fillna(0, ["departures", "arrivals"]).select(
        "station_id",
        tp.clock_time(F.col("previous")).alias("previous_at"),
        tp.clock_time(F.col("observed")).alias("observed_at"),
        "stock_change",
        "departures",
        "arrivals",
        (F.col("stock_change") - F.col("arrivals") + F.col("departures")).alias("unexplained"),
    )


def outage_impact(trip_log: DataFrame, states: DataFrame) -> DataFrame:
    """Rides at stations during each outage against those of usual hours.

    An outage is a run of a station's snapshots that report it unavailable. Each clock
    hour has the state of the last snapshot before it. What is expected is the mean of
    the station's open hours at the same hour of day, NULL if there is none for an hour.
    """
    shared_dir(trip_log.sparkSession)
    out = F.coalesce(F.col("no_available") == 1, F.lit(False))
    snapshots = states.filter("id IS NOT NULL").select(
        F.col("id").alias("station_id"), tp.clock_seconds(F.col("snapshot_time")).alias("at"), out.alias("out")
    )
    snapshots = snapshots.filter("at IS NOT NULL").groupBy("station_id", "at").agg(F.max("out").alias("out"))
    by_time = Window.partitionBy("station_id").orderBy("at")
    begins = F.col("out") & ~F.coalesce(F.lag("out").over(by_time), F.lit(False))
    runs = snapshots.withColumn("begins", F.when(begins, F.col("at"))).select(
        "station_id",
        "at",
        F.lead("at").over(by_time).alias("next"),
        F.when(F.col("out"), F.last("begins", ignorenulls=True).over(by_time)).alias("outage"),
    ).checkpoint()
    outages = runs.filter("outage IS NOT NULL").groupBy("station_id", "outage").agg(F.max_by("next", "at").alias("until"))

    spans = runs.withColumn("from_hour", F.ceil(F.col("at") / HOUR)).withColumn("to_hour", F.ceil(F.col("next") / HOUR) - 1)
    hours = spans.filter("from_hour <= to_hour").select(
        "station_id", "outage", F.explode(F.sequence("from_hour", "to_hour")).alias("hour")
    )
    rides = ride_ends(trip_log).groupBy("station_id", F.floor(F.col("second") / HOUR).alias("hour")).agg(
        F.count_if("leaving").alias("departures"), F.count_if(~F.col("leaving")).alias("arrivals")
    )
    counted = hours.join(rides, ["station_id", "hour"], "left").fillna(0, ["departures", "arrivals"])
    counted = counted.withColumn("clock", F.pmod("hour", F.lit(24))).checkpoint()
    usual = counted.filter("outage IS NULL").groupBy("station_id", "clock").agg(
        F.avg("departures").alias("usual_departures"), F.avg("arrivals").alias("usual_arrivals")
    )
    complete = F.count("usual_departures") == F.count(F.lit(1))
    lost = counted.filter("outage IS NOT NULL").join(usual, ["station_id", "clock"], "left")
    lost = lost.groupBy("station_id", "outage").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.when(complete, F.sum("usual_departures")).alias("expected_departures"),
        F.when(complete, F.sum("usual_arrivals")).alias("expected_arrivals"),
    )
    joined = outages.join(lost, ["station_id", "outage"], "left")

    def known(name: str) -> Column:
        return F.when(F.col("hours").isNull(), 0).otherwise(F.col(name)).alias(name)

    return joined.select(
        "station_id",
        tp.clock_time(F.col("outage")).alias("outage_from"),
        tp.clock_time(F.col("until")).alias("outage_until"),
        *map(known, ["hours", "departures", "arrivals", "expected_departures", "expected_arrivals"]),
    )
