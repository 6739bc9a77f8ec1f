"""Station jobs against their SQL statements, on clean and on odd data."""

from __future__ import annotations

import pytest

from cyclewise.plans import station_reports as sr
from tests.compare import assert_same
from tests.conftest import duck, tables_dir

CASES = [
    (sr.start_station_ranking, sr.START_STATION_RANKING_SQL),
    (sr.end_station_ranking, sr.END_STATION_RANKING_SQL),
    (sr.popular_stations_report, sr.POPULAR_STATIONS_REPORT_SQL),
    (sr.top_station_probe, sr.TOP_STATION_PROBE_SQL),
    (sr.top_station_overlap, sr.TOP_STATION_OVERLAP_SQL),
    (sr.station_names_for_ranking, sr.STATION_NAMES_FOR_RANKING_SQL),
    (sr.unknown_station_rides, sr.UNKNOWN_STATION_RIDES_SQL),
    (sr.station_current_state, sr.STATION_CURRENT_STATE_SQL),
    (sr.station_capacity_demand, sr.STATION_CAPACITY_DEMAND_SQL),
    (sr.rides_with_station_names, sr.RIDES_WITH_STATION_NAMES_SQL),
    (sr.ride_distance, sr.RIDE_DISTANCE_SQL),
    (sr.base_usage, sr.BASE_USAGE_SQL),
    (sr.idle_bases, sr.IDLE_BASES_SQL),
    (sr.station_hour_pivot, sr.STATION_HOUR_PIVOT_SQL),
    (sr.busiest_hour_per_station, sr.BUSIEST_HOUR_PER_STATION_SQL),
    (sr.od_flow_matrix, sr.OD_FLOW_MATRIX_SQL),
    (sr.top_routes, sr.TOP_ROUTES_SQL),
    (sr.station_daily_net_flow, sr.STATION_DAILY_NET_FLOW_SQL),
    (sr.top_start_stations_by_month, sr.TOP_START_STATIONS_BY_MONTH_SQL),
    (sr.station_rebalancing_need, sr.STATION_REBALANCING_NEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_upsert_keeps_the_latest_snapshot(spark):
    from cyclewise.operators import stations as st
    from cyclewise.schemas import STATION_STATES

    def state(t, pos, sid, name, docks):
        return (t, "201901", pos, sid, name, "1", "addr", "-0.3", "39.4", 20, 20 - docks, docks, 0, 1, 0)

    # Made-up snapshot rows for the test.
    newer = spark.createDataFrame([state("2019-01-02T10:00:00.000+0100", 0, 7, "New", 5),
                                   state("2019-01-02T10:00:00.000+0100", 3, 8, "Eight", 1)], STATION_STATES)
    older = spark.createDataFrame([state("2019-01-01T10:00:00.000+0100", 0, 7, "Old", 9),
                                   state("2019-01-02T10:00:00Z", 1, 8, "Eight-b", 2)], STATION_STATES)
    stored = st.station_current_state(newer)
    merged = {r.id: (r.name, r.dock_bikes) for r in st.merge_current_state(stored, older).collect()}
    # Station 7: the later time wins; station 8: equal 19-character time, the smaller position wins.
    assert merged == {7: ("New", 5), 8: ("Eight-b", 2)}


def test_new_versions_skip_half_written_folders(spark, tmp_path):
    from cyclewise.storage import latest_version_path, write_new_version

    root = str(tmp_path / "dim")
    first = write_new_version(spark.range(3), root)
    # A version folder a failed run left without its success marker.
    (tmp_path / "dim" / "v=2").mkdir()
    (tmp_path / "dim" / "v=2" / "part-0.parquet").write_bytes(b"partial")
    second = write_new_version(spark.range(5), root)
    assert first.endswith("v=1") and second.endswith("v=3")
    assert (tmp_path / "dim" / "v=2" / "part-0.parquet").exists()
    assert latest_version_path(spark, root) == second
    assert spark.read.parquet(second).count() == 5
