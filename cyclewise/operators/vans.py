"""Nightly transport of bikes from stations that gained some to those that lost some."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.functions.geo import EARTH_RADIUS_KM, parse_degrees
from cyclewise.operators.joins import lookup_join


def distances_km(lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray) -> np.ndarray:
    """Great-circle distance from each point to each other one, all in degrees."""
    a, b, c, d = (np.radians(x) for x in (lat[:, None], lon[:, None], to_lat, to_lon))
    part = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(part)))


def cheapest_moves(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each supplier sends to each receiver so that as much as possible moves at the
    least total cost.

    Each supplier in turn sends along the cheapest path to a receiver with room, which may
    take over what others send now. Prices keep all reduced costs at zero or above, so
    paths are found without negative steps. The work depends on the number of stations,
    hardly on that of bikes.
    """
    if supply.sum() > demand.sum():
        return cheapest_moves(demand, supply, cost.T).T
    sent = np.zeros(cost.shape, np.int64)
    room = demand.copy()
    row_price, price = np.zeros(len(supply)), np.zeros(len(demand))
    for first in range(len(supply)):
        left = int(supply[first])
        while left:
            far = np.full(len(demand), np.inf)
            source = np.zeros(len(demand), np.int64)
            done = np.zeros(len(demand), bool)
            reached = np.full(len(supply), np.inf)
            via = np.full(len(supply), -1)
            reached[first], new, at = 0.0, np.array([first]), 0.0
            while True:
                if len(new):
                    reduced = at + cost[new] - row_price[new, None] - price
                    nearest, least = new[reduced.argmin(0)], reduced.min(0)
                    shorter = (least < far) & ~done
                    far[shorter], source[shorter] = least[shorter], nearest[shorter]
                end = int(np.where(done, np.inf, far).argmin())
                at = float(far[end])
                done[end] = True
                if room[end]:
                    break
                new = np.flatnonzero((sent[:, end] > 0) & np.isinf(reached))
                reached[new], via[new] = at, end
            rows = np.isfinite(reached)
            row_price[rows] += at - reached[rows]
            price[done] -= at - far[done]
            path, column = [], end
            while True:
                row = int(source[column])
                path.append((row, column, int(via[row])))
                if row == first:
                    break
                column = int(via[row])
            amount = min([left, int(room[end]), *(int(sent[row, back]) for row, _, back in path if back >= 0)])
            for row, column, back in path:
                sent[row, column] += amount
                if back >= 0:
                    sent[row, back] -= amount
            room[end] -= amount
            left -= amount
    return sent


def nightly_van_plan(trip_log: DataFrame, current: DataFrame) -> DataFrame:
    """(date, from_station, to_station, bikes): the moves over the least total distance that
    bring bikes from the stations where more rides ended than began on a date to the others.

    Rows of one ride id count once for a station and date. ``current`` has one row per station;
    those without readable coordinates take no part. A task sees one row per station of a date.
    """
    text = F.col("unplug_hourTime").getField("$date")
    date = tp.departure_date(tp.year_of(text), tp.month_of(text), tp.day_of(text))
    ends = F.array(
        F.struct(F.col("idplug_station").alias("station_id"), F.lit(1).alias("change")),
        F.struct(F.col("idunplug_station").alias("station_id"), F.lit(-1).alias("change")),
    )
    moved = trip_log.select("_id", date.alias("date"), F.inline(ends)).filter("date IS NOT NULL AND station_id IS NOT NULL").distinct()
    gains = moved.groupBy("date", "station_id").agg(F.sum("change").alias("gain")).filter("gain <> 0")
    places = current.select(F.col("id").alias("station_id"), parse_degrees(F.col("latitude")).alias("lat"), parse_degrees(F.col("longitude")).alias("lon"))
    known = lookup_join(gains, places.filter("lat IS NOT NULL AND lon IS NOT NULL"), "station_id", "inner")

    def plan(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id")
        over, under = day[day["gain"] > 0], day[day["gain"] < 0]
        between = distances_km(*(side[c].to_numpy() for side in (over, under) for c in ("lat", "lon")))
        sent = cheapest_moves(over["gain"].to_numpy(), -under["gain"].to_numpy(), between)
        a, b = np.nonzero(sent)
        names = [side["station_id"].to_numpy()[k] for side, k in ((over, a), (under, b))]
        return pd.DataFrame({"date": day["date"].iloc[0], "from_station": names[0], "to_station": names[1], "bikes": sent[a, b]})

    # A given number keeps Spark from joining these small but busy partitions into one.
    dealt = known.repartition(2 * known.sparkSession.sparkContext.defaultParallelism, "date")
    return dealt.groupBy("date").applyInPandas(plan, "date date, from_station int, to_station int, bikes long")
