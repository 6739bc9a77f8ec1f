"""Audit and station-history jobs against their SQL statements."""

from __future__ import annotations

import collections
import tempfile
import unicodedata

import pandas as pd
import pytest

from cyclewise.plans import audits, station_history as sh
from cyclewise.plans import usage_reports as ur
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck, tables_dir

CASES = [
    (audits.trip_quality_audit, audits.TRIP_QUALITY_AUDIT_SQL),
    (audits.late_ride_audit, audits.LATE_RIDE_AUDIT_SQL),
    (audits.duplicate_ride_audit, audits.DUPLICATE_RIDE_AUDIT_SQL),
    (audits.travel_time_outliers, audits.TRAVEL_TIME_OUTLIERS_SQL),
    (audits.snapshot_quality_audit, audits.SNAPSHOT_QUALITY_AUDIT_SQL),
    (sh.station_name_history, sh.STATION_NAME_HISTORY_SQL),
    (sh.station_name_changes, sh.STATION_NAME_CHANGES_SQL),
    (sh.station_fill_stats, sh.STATION_FILL_STATS_SQL),
    (sh.station_hourly_stock, sh.STATION_HOURLY_STOCK_SQL),
    (sh.network_stock_by_snapshot, sh.NETWORK_STOCK_BY_SNAPSHOT_SQL),
    (sh.station_stock_changes, sh.STATION_STOCK_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zip_code_activity_brute_force(spark, folder):
    d = tables_dir(folder)
    log = pd.read_parquet(f"{d}/trip_log.parquet", columns=["zip_code", "user_day_code"])

    def norm(z):
        if z is None:
            return None
        z = unicodedata.normalize("NFKC", z).strip()
        return z or None

    log["zip"] = log["zip_code"].map(norm)
    expected = collections.Counter()
    for z, g in log.groupby("zip", dropna=False):
        key = None if (z is None or (isinstance(z, float) and pd.isna(z))) else z
        expected[repr((key, len(g), int(g["user_day_code"].dropna().nunique())))] += 1
    got = collections.Counter(repr(r) for r in rows_of_spark(ur.zip_code_activity(spark, d)))
    assert got == expected


def test_name_history_merge_continues_and_closes(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="hist-")
    first = sh.station_name_history(spark, d, history_root=root)
    again = sh.station_name_history(spark, d, history_root=root)
    key = lambda df: collections.Counter(repr(r) for r in rows_of_spark(df))
    assert key(first) == key(again)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_history_and_dimension_merge_incrementally(spark, folder):
    from pyspark.sql import functions as F

    from cyclewise.operators import states as st
    from cyclewise.operators import stations

    feed = tables_dir(folder)
    all_states = sh.tables.states(spark, feed)
    key = lambda df: collections.Counter(repr(r) for r in rows_of_spark(df))
    # History: snapshots arrive in time order.
    t = F.substring("snapshot_time", 1, 19)
    times = sorted(r[0] for r in all_states.select(t).distinct().collect())
    mid = times[len(times) // 2]
    merged = st.merge_name_history(st.name_history(all_states.filter(t <= mid)), all_states.filter(t > mid))
    assert key(merged) == key(st.name_history(all_states))
    # Dimension: any arrival order, here by delivery file, late lines included.
    cut = sorted(r[0] for r in all_states.select("source_period").distinct().collect())
    early = all_states.filter(F.col("source_period") <= cut[len(cut) // 2])
    late = all_states.filter(F.col("source_period") > cut[len(cut) // 2])
    cols = ["id", "snapshot_time", "name", "dock_bikes", "pos"]
    dim = stations.merge_current_state(stations.station_current_state(early), late).select(cols)
    assert key(dim) == key(stations.station_current_state(all_states).select(cols))
