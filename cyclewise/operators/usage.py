"""Who rides and when: counts by user type, age range, day part, month, season.

All operators take normalised trips and return small aggregated tables. Each
is one scan with a partial (map-side) aggregate before the shuffle, so a hot
group (say, the undefined age code holding a third of all rides) costs one
row per task, not one row per ride. Shares divide by a window over the
already-aggregated rows, never over raw trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.functions.text import nfkc_trim
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir


def ride_count():
    """``count(*) AS rides``; counts every row, NULL keys included."""
    return F.count(F.lit(1)).alias("rides")


def with_day_part(trips: DataFrame) -> DataFrame:
    """Adds ``day_part`` ('day' for hours 6-18, 'night' for 0-5 and 19-23)."""
    return trips.withColumn("day_part", tp.day_part(F.col("hour")))


def share_within(count: str, partition: Sequence[str] = ()) -> Column:
    """``count`` divided by its sum over rows sharing ``partition``."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.col(count) / F.sum(count).over(w)


def labels(code_book: DataFrame, field: str, code_col: str, label_col: str) -> DataFrame:
    """One label per code of a coded field."""
    return (
        code_book.filter(F.col("field") == field)
        .dropDuplicates(["code"])
        .select(F.col("code").alias(code_col), F.col("label").alias(label_col))
    )


def rides_by(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys).agg(ride_count())


def user_type_report(trips: DataFrame, code_book: DataFrame) -> DataFrame:
    """Rides per user type value (NULL and unknown codes included), with label
    and share of all rides."""
    counts = rides_by(trips, "user_type")
    named = counts.join(labels(code_book, "user_type", "user_type", "user_type_label"), "user_type", "left")
    return named.select(
        "user_type", "user_type_label", "rides", share_within("rides").alias("share")
    )


def user_type_ratio(trips: DataFrame, numerator: int = 3, denominator: int = 2) -> DataFrame:
    """Rides of one user type per ride of another; NULL when the latter has none."""
    num = F.count_if(F.col("user_type") == numerator).cast("bigint")
    den = F.count_if(F.col("user_type") == denominator).cast("bigint")
    out = trips.agg(num.alias("staff_rides"), den.alias("occasional_rides"))
    return out.withColumn(
        "ratio", F.try_divide(F.col("staff_rides").cast("double"), F.col("occasional_rides"))
    )


def rides_per_day(trips: DataFrame) -> DataFrame:
    """Rides per departure year, month and day text; NULL years and months left out."""
    dated = trips.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    return dated.groupBy("year", "month", "day").agg(ride_count())


def monthly_ride_averages(trips: DataFrame) -> DataFrame:
    """Rides, days with a ride and average rides per such day, per departure month."""
    return monthly_averages(rides_per_day(trips))


def monthly_averages(per_day: DataFrame) -> DataFrame:
    """``monthly_ride_averages`` from ``rides_per_day``."""
    monthly = per_day.groupBy("year", "month").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.count("day").cast("bigint").alias("active_days"),
    )
    return monthly.withColumn(
        "avg_daily_rides", F.try_divide(F.col("rides").cast("double"), F.col("active_days"))
    )


def season_report(monthly: DataFrame) -> DataFrame:
    """Season score (sum of the months' average daily rides) and its percentage
    of the year's total, from ``monthly_ride_averages``."""
    seasons = (
        monthly.withColumn("season", tp.season_of(F.col("month")))
        .filter(F.col("season").isNotNull())
        .groupBy("year", "season")
        .agg(
            F.sum("avg_daily_rides").alias("season_score"),
            F.count(F.lit(1)).cast("bigint").alias("months"),
        )
    )
    return seasons.withColumn(
        "share_pct", F.lit(100.0) * share_within("season_score", ["year"])
    )


def day_night_totals(trips: DataFrame) -> DataFrame:
    return rides_by(with_day_part(trips).filter(F.col("day_part").isNotNull()), "day_part")


def by_day_part(trips: DataFrame, key: str) -> DataFrame:
    """Rides per day part and ``key`` value, with the share within the day part."""
    counts = rides_by(with_day_part(trips).filter(F.col("day_part").isNotNull()), "day_part", key)
    return counts.select("day_part", key, "rides", share_within("rides", ["day_part"]).alias("share"))


def age_report(trips: DataFrame, code_book: DataFrame) -> DataFrame:
    """Histogram over age codes 0-6, always present (0 when absent), plus any
    other value seen, NULL included; with the code book label."""
    spark = trips.sparkSession
    counts = rides_by(trips, "age")
    codes = spark.range(0, 7).select(F.col("id").cast("int").alias("age"))
    full = codes.join(counts, "age", "full").select(
        "age", F.coalesce(F.col("rides"), F.lit(0)).cast("bigint").alias("rides")
    )
    named = full.join(labels(code_book, "ageRange", "age", "age_label"), "age", "left")
    return named.select("age", "age_label", "rides")


def travel_time_by_day_part(trips: DataFrame) -> DataFrame:
    """Rides, mean and exact median duration per day part.

    Rides are first counted per duration, so the final step gets one row for each
    different duration, whatever the number of rides and tasks.
    """
    parts = rides_by(with_day_part(trips).filter(F.col("day_part").isNotNull()), "day_part", "travel_time")
    t, n = F.col("travel_time"), F.col("rides")
    return parts.groupBy("day_part").agg(
        F.sum(n).alias("rides"),
        F.try_divide(F.sum(t * n).cast("double"), F.sum(F.when(t.isNotNull(), n))).alias("avg_seconds"),
        F.percentile(t, 0.5, n).alias("median_seconds"),
    )


def age_by_user_type(trips: DataFrame) -> DataFrame:
    counts = rides_by(trips, "user_type", "age")
    return counts.select(
        "user_type", "age", "rides", share_within("rides", ["user_type"]).alias("share_of_type")
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Rides per departure hour of day and user type, with the share of the type."""
    hours = trips.withColumn("hour_of_day", tp.hour_number(F.col("hour"))).filter(
        F.col("hour_of_day").isNotNull()
    )
    counts = rides_by(hours, "hour_of_day", "user_type")
    return counts.select(
        "hour_of_day",
        "user_type",
        "rides",
        share_within("rides", ["user_type"]).alias("share_of_type"),
    )


def season_by_user_type(trips: DataFrame) -> DataFrame:
    dated = trips.filter(F.col("year").isNotNull() & F.col("month").isNotNull()).withColumn(
        "season", tp.season_of(F.col("month"))
    )
    counts = rides_by(dated, "year", "season", "user_type")
    return counts.select(
        "year",
        "season",
        "user_type",
        "rides",
        share_within("rides", ["year", "user_type"]).alias("share_of_year"),
    )


def user_type_by_month(trips: DataFrame) -> DataFrame:
    dated = trips.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    counts = rides_by(dated, "year", "month", "user_type")
    return counts.select(
        "year", "month", "user_type", "rides", share_within("rides", ["year", "month"]).alias("share")
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    same = F.col("start_station").isNotNull() & (F.col("start_station") == F.col("end_station"))
    out = trips.groupBy("user_type").agg(
        ride_count(), F.count_if(same).cast("bigint").alias("round_trips")
    )
    return out.withColumn("share", F.col("round_trips") / F.col("rides"))


def travel_time_stats(trips: DataFrame) -> DataFrame:
    """Exact duration quartiles and 90th percentile per user type.

    Rides are first counted per duration, as in ``travel_time_by_day_part``.
    """
    t, n = F.col("travel_time"), F.col("rides")
    out = rides_by(trips, "user_type", "travel_time").groupBy("user_type").agg(
        F.sum(n).alias("rides"),
        F.coalesce(F.sum(F.when(t.isNotNull(), n)), F.lit(0)).alias("timed"),
        F.min(t).alias("min_s"),
        F.percentile(t, [0.25, 0.5, 0.75, 0.9], n).alias("q"),
        F.max(t).alias("max_s"),
    )
    return out.select(
        "user_type",
        "rides",
        "timed",
        "min_s",
        F.col("q")[0].alias("p25_s"),
        F.col("q")[1].alias("median_s"),
        F.col("q")[2].alias("p75_s"),
        F.col("q")[3].alias("p90_s"),
        "max_s",
    )


def rides_per_user_day(trip_log: DataFrame) -> DataFrame:
    """Distribution of distinct rides per rider-day code.

    Rows of one ride id are one ride, also when a later file sends it again. Rows are
    shuffled by rider-day code once, which serves both the removal of repeats and the count.
    """
    coded = trip_log.filter(F.col("user_day_code").isNotNull()).select("user_day_code", "_id")
    per_code = coded.repartition("user_day_code").distinct().groupBy("user_day_code").agg(F.count(F.lit(1)).alias("n"))
    dist = per_code.groupBy("n").agg(F.count(F.lit(1)).alias("user_days"))
    return dist.select(
        F.col("n").cast("bigint").alias("rides_in_day"),
        "user_days",
        (F.col("n") * F.col("user_days")).cast("bigint").alias("rides"),
    )


def zip_code_activity(trips: DataFrame) -> DataFrame:
    """Rides and distinct rider-days per normalised postal code.

    Codes are NFKC-normalised and trimmed in Python, but only once per distinct
    raw code: rides are first reduced to (raw code, rider-day) pairs, whose
    distinct raw codes are normalised, and the
    mapping is joined back through a size-checked broadcast, so a hot code
    (say, the empty one) never piles up in one shuffle partition.
    """
    shared_dir(trips.sparkSession)
    pairs = trips.groupBy("zip_code", "user_day_code").agg(ride_count()).checkpoint()
    codes = pairs.select("zip_code").filter(F.col("zip_code").isNotNull()).distinct()
    mapping = codes.withColumn("zip", nfkc_trim(F.col("zip_code")))
    mapping = mapping.withColumn("zip", F.when(F.length("zip") > 0, F.col("zip"))).checkpoint()
    joined = lookup_join(pairs, mapping, "zip_code", "left")
    return joined.groupBy("zip").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.count_distinct("user_day_code").cast("bigint").alias("user_days"),
    )


def rides_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, rides)`` by departure month; NULL months left out."""
    return monthly_ride_averages(trips).select("year", "month", "rides")


def active_days_by_month(trips: DataFrame) -> DataFrame:
    """``(year, month, active_days)``: days of the month with at least one ride."""
    return monthly_ride_averages(trips).select("year", "month", "active_days")


def age_histogram(trips: DataFrame) -> DataFrame:
    """``(age, rides)`` for exactly the codes 0-6, absent codes counted 0."""
    spark = trips.sparkSession
    codes = spark.range(0, 7).select(F.col("id").cast("int").alias("age"))
    counts = rides_by(trips.filter(F.col("age").between(0, 6)), "age")
    return codes.join(counts, "age", "left").select(
        "age", F.coalesce(F.col("rides"), F.lit(0)).cast("bigint").alias("rides")
    )
