"""Sequences of stations that many rider-days share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir


def frequent_sequences(chains: DataFrame, least: int = 2, one_in: int = 2000, shortest: int = 3) -> DataFrame:
    """(stations, user_days): each sequence of ``shortest`` or more stations that occur in this
    order, others between them or not, in enough of ``chains`` (user_day_code, chain).

    Enough are ``least`` rider-days, and one in ``one_in`` of all. Sequences grow by one station a
    round. A rider-day keeps, for each frequent sequence that it contains, only what follows
    the earliest place where the sequence is complete; each station in there extends it.
    """
    shared_dir(chains.sparkSession)
    known = chains.select("user_day_code", F.filter("chain", lambda s: s.isNotNull()).alias("rest")).checkpoint()
    needed = max(least, -(-known.count() // one_in))
    state = known.select("user_day_code", F.array().cast("array<int>").alias("stations"), "rest")
    result, size = None, 0
    while True:
        size += 1
        # Each station where it comes first in the rest.
        onward = state.select("user_day_code", "stations", "rest", F.posexplode("rest").alias("at", "station"))
        onward = onward.filter(F.array_position("rest", F.col("station")) == F.col("at") + 1).select(
            "user_day_code",
            F.concat("stations", F.array("station")).alias("stations"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        frequent = onward.groupBy("stations").agg(F.count(F.lit(1)).alias("user_days")).filter(F.col("user_days") >= needed).checkpoint()
        if size >= shortest:
            result = frequent if result is None else result.unionByName(frequent)
        if size >= shortest and not frequent.limit(1).count():
            return result
        state = lookup_join(onward.filter(F.size("rest") > 0), frequent.select("stations"), "stations", "left_semi").checkpoint()
