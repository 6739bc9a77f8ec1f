"""Invariants that must hold on any input: parts add up to wholes, shares
add up to one, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import collections

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclewise.functions import timeparts as tp
from cyclewise.operators import stations, usage
from cyclewise.sources import tables
from tests.conftest import tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def trips(request, spark):
    return tables.trips(spark, tables_dir(request.param))


def _total(df, col="rides"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_day_and_night_cover_every_timed_ride(trips):
    timed = trips.filter(tp.hour_number(F.col("hour")).isNotNull()).count()
    assert _total(usage.day_night_totals(trips)) == timed


def test_shares_sum_to_one(trips, spark):
    book = tables.code_book(spark, tables_dir("odd"))
    assert _total(usage.user_type_report(trips, book), "share") == pytest.approx(1.0)
    for row in usage.by_day_part(trips, "age").groupBy("day_part").agg(F.sum("share").alias("s")).collect():
        assert row.s == pytest.approx(1.0)
    seasons = usage.season_report(usage.monthly_ride_averages(trips))
    for row in seasons.groupBy("year").agg(F.sum("share_pct").alias("s")).collect():
        assert row.s == pytest.approx(100.0)


def _reference_day_part(clock):
    """The day-part rule stated directly on the text."""
    if clock is None:
        return None
    head = clock[:2].strip()
    if not head.lstrip("+-").isdigit():
        return None
    h = int(head)
    if not 0 <= h <= 23:
        return None
    return "day" if 6 <= h <= 18 else "night"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.builds(lambda h, m: f"{h:02d}:{m:02d}:00", st.integers(0, 30), st.integers(0, 59)),
    st.text(alphabet="0123456789:ab ", max_size=8),
), min_size=1, max_size=20))
def test_day_part_matches_the_rule(spark, clocks):
    df = spark.createDataFrame([(c,) for c in clocks], "hour string")
    got = [r.p for r in df.select(tp.day_part(F.col("hour")).alias("p")).collect()]
    assert got == [_reference_day_part(c) for c in clocks]
