"""Row filters and row-wise enrichments of normalised trips.

All are narrow (no shuffle) and keep repeated rows. Filters on raw columns
are pushed to the scan by Catalyst; filters on sliced departure text are
evaluated right after it, inside the same code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.joins import lookup_join
from cyclewise.operators.usage import labels, with_day_part


def trips_at_time(trips: DataFrame, time: str = "18:00:00") -> DataFrame:
    """Rides whose departure clock text equals ``time`` exactly."""
    return trips.filter(F.col("hour") == time)


def trips_in_month(trips: DataFrame, month: str, year: str | None = None) -> DataFrame:
    """Rides that departed in ``month`` (and ``year`` if given), whatever
    file delivered them."""
    cond = F.col("month") == month
    if year is not None:
        cond = cond & (F.col("year") == year)
    return trips.filter(cond)


def night_trips(trips: DataFrame) -> DataFrame:
    """Rides that departed in hours 0-5 or 19-23."""
    return with_day_part(trips).filter(F.col("day_part") == "night").select(trips.columns)


def day_trips(trips: DataFrame) -> DataFrame:
    """Rides that departed in hours 6-18 (hour 6 and all of hour 18 included)."""
    return with_day_part(trips).filter(F.col("day_part") == "day").select(trips.columns)


def code_labels(trips: DataFrame, code_book: DataFrame) -> DataFrame:
    """Adds ``user_type_label`` and ``age_label`` from the code book; NULL for
    NULL or unknown codes. The code book is joined through the size-checked
    broadcast, as it has one row per code."""
    typed = lookup_join(trips, labels(code_book, "user_type", "user_type", "user_type_label"), "user_type")
    return lookup_join(typed, labels(code_book, "ageRange", "age", "age_label"), "age")


def preview(df: DataFrame, k: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows; ``order_by`` (all columns by default) makes the
    answer repeatable. Plans as a per-task top-k heap."""
    cols = order_by or df.columns
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols]).limit(k)
