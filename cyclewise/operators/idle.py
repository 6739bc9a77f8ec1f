"""How long bikes and stock last: standing times between rides, and the time until a
station is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.operators.fleet import observed_stock


def bike_standing_times(trip_log: DataFrame) -> DataFrame:
    """(station_id, arrivals, followed, median_seconds) for each station where bikes arrive.

    Events are first added up per dock and second. A bike's standing time is known if it is
    the only one to arrive at its second, and the dock's next event, or another of that second,
    is a departure without an arrival. Docks are small, so no key grows hot.
    """
    left = tp.clock_seconds(F.col("unplug_hourTime").getField("$date"))
    ends = F.array(
        F.struct(F.col("idunplug_station").alias("station_id"), F.col("idunplug_base").alias("base"), left.alias("at"), F.lit(0).alias("arrives")),
        F.struct(
            F.col("idplug_station").alias("station_id"),
            F.col("idplug_base").alias("base"),
            F.when(F.col("travel_time") > 0, left + F.col("travel_time")).alias("at"),
            F.lit(1).alias("arrives"),
        ),
    )
    events = trip_log.select("_id", F.inline(ends)).filter("station_id IS NOT NULL AND base IS NOT NULL AND at IS NOT NULL").distinct()
    docks = events.groupBy("station_id", "base", "at").agg(
        F.sum("arrives").alias("arrivals"), F.sum(1 - F.col("arrives")).alias("departures")
    )
    order = Window.partitionBy("station_id", "base").orderBy("at")
    free_next = F.lead("arrivals").over(order) == 0
    stood = F.when(F.col("departures") > 0, 0).when(free_next, F.lead("at").over(order) - F.col("at"))
    timed = docks.withColumn("stood", F.when(F.col("arrivals") == 1, stood)).filter("arrivals > 0")
    return timed.groupBy("station_id").agg(
        F.sum("arrivals").alias("arrivals"), F.count("stood").alias("followed"), F.percentile("stood", 0.5).alias("median_seconds")
    )


def time_to_empty(states: DataFrame) -> DataFrame:
    """(station_id, seconds, at_risk, emptied, survival): the Kaplan-Meier estimate of how long
    a station with bikes keeps some, stretches not yet ended included.

    A stretch lasts from a station's first observation with bikes to its next one without, or
    to its last one if none follows.
    """
    by_time = Window.partitionBy("station_id").orderBy("observed")
    has_bikes = F.col("bikes") > 0
    begins = has_bikes & ~F.coalesce(F.lag(has_bikes).over(by_time), F.lit(False))
    marked = observed_stock(states).select(
        "station_id", "observed", has_bikes.alias("has_bikes"), F.sum(begins.cast("int")).over(by_time).alias("stretch")
    )
    # The first observation without bikes after a stretch still carries its number.
    ends = marked.filter("stretch > 0").groupBy("station_id", "stretch").agg(
        F.min("observed").alias("start"), F.min(F.when(~F.col("has_bikes"), F.col("observed"))).alias("end"), F.max("observed").alias("last")
    )
    lengths = ends.select("station_id", (F.coalesce("end", "last") - F.col("start")).alias("seconds"), F.col("end").isNotNull().cast("long").alias("emptied"))
    start = lengths.select("station_id").distinct().select("station_id", F.lit(0).cast("long").alias("seconds"), F.lit(0).cast("long").alias("emptied"), F.lit(0).alias("n"))
    counted = lengths.withColumn("n", F.lit(1)).unionByName(start).groupBy("station_id", "seconds").agg(
        F.sum("n").alias("n"), F.sum("emptied").alias("emptied")
    )
    longer = Window.partitionBy("station_id").orderBy(F.desc("seconds"))
    shorter = Window.partitionBy("station_id").orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    risks = counted.withColumn("at_risk", F.sum("n").over(longer))
    rate = 1 - F.col("emptied") / F.col("at_risk")
    return risks.withColumn("survival", F.product(rate).over(shorter)).filter("emptied > 0 OR seconds = 0").select(
        "station_id", "seconds", "at_risk", "emptied", "survival"
    )
