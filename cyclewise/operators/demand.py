"""Changes of level in weekly demand."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp

SHORTEST = 4


def stretches(values: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Start and end of the stretches that divide ``values`` at least total cost: squared
    differences from each stretch's mean, plus a price for every cut.

    The price is 3 ln(n) times half the mean squared difference between neighbours. Among equal
    costs, fewest and then earliest cuts win.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)]
    price = 3 * log(n) * float(np.mean(np.diff(values) ** 2)) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    # Costs that differ by rounding only are equal.
    close = 1e-9 * (1 + squares[-1])
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (-price, ())}
    for end in range(shortest, n + 1):
        starts = np.array([s for s in best if s <= end - shortest])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = spread + price + np.array([best[s][0] for s in starts.tolist()])
        ties = starts[total <= total.min() + close].tolist()
        best[end] = float(total.min()), min(((*best[s][1], s) for s in ties), key=lambda cuts: (len(cuts), cuts))
    edges = [*best[n][1], n]
    return list(zip(edges, edges[1:]))


def demand_changepoints(trip_log: DataFrame) -> DataFrame:
    """(station_id, from_week, weeks, avg_rides): stretches of weeks in which a station's
    departures keep one level.

    Weeks from Monday to Sunday count if they lie wholly between the log's first and last
    departure date. Rows of one ride id are one ride a week. Only one number per station and
    week reaches the search, whatever the number of rides.
    """
    text = F.col("unplug_hourTime").getField("$date")
    date = tp.departure_date(tp.year_of(text), tp.month_of(text), tp.day_of(text))
    rides = trip_log.select("_id", F.col("idunplug_station").alias("station_id"), date.alias("date")).filter("date IS NOT NULL")
    # 1970-01-05 was a Monday.
    span = rides.agg(
        F.ceil((F.unix_date(F.min("date")) - 4) / 7).alias("first"), F.floor((F.unix_date(F.max("date")) - 3) / 7).alias("after")
    ).first()
    if span.first is None or span.after <= span.first:
        first, weeks = 0, 0
    else:
        first, weeks = span.first, span.after - span.first
    week = (F.floor((F.unix_date("date") - 4) / 7) - first).cast("int")
    weekly = rides.select("station_id", "_id", week.alias("week")).filter(F.col("station_id").isNotNull() & F.col("week").between(0, weeks - 1))
    counts = weekly.distinct().groupBy("station_id", "week").agg(F.count(F.lit(1)).alias("rides"))

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(weeks)
        series[group["week"].to_numpy()] = group["rides"].to_numpy()
        return pd.DataFrame(
            [(group["station_id"].iloc[0], first + a, b - a, series[a:b].mean()) for a, b in stretches(series)],
            columns=["station_id", "week", "weeks", "avg_rides"],
        )

    found = counts.groupBy("station_id").applyInPandas(cut, "station_id int, week int, weeks long, avg_rides double")
    return found.select("station_id", F.date_from_unix_date((F.col("week") * 7 + 4).cast("int")).alias("from_week"), "weeks", "avg_rides")
