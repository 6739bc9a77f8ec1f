"""Planning jobs against SQL statements and brute-force versions on the small tables."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cyclewise.operators import demand, fleet, vans
from cyclewise.plans import planning
from cyclewise.sources import tables
from tests.compare import assert_same
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(planning.time_to_empty, planning.TIME_TO_EMPTY_SQL), (planning.bike_standing_times, planning.BIKE_STANDING_TIMES_SQL)],
    ids=["time_to_empty", "bike_standing_times"],
)
def test_matches_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def best_cost(values, shortest, price):
    """Least cost of any division, by trying them all."""
    n = len(values)
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                spread = sum(sum((x - Fraction(sum(p), len(p))) ** 2 for x in p) for p in parts)
                found.append((float(spread) + k * price, k, edges))
    return found


@pytest.mark.parametrize("seed", range(12))
def test_stretches_by_brute_force(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(5, 17))
    values = rng.integers(0, 4, n) + 9 * (np.arange(n) >= n // 2) * (seed % 2) if seed else np.zeros(n, int)
    ints = values.tolist()
    price = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(ints, ints[1:])) / (n - 1) / 2
    found = best_cost(ints, 4, price) or [(0.0, 0, [0, n])]
    least = min(cost for cost, *_ in found)
    expected = min((k, edges) for cost, k, edges in found if cost <= least + 1e-7)[1]
    assert demand.stretches(values.astype(float)) == list(zip(expected, expected[1:]))


def test_changepoints_cover_all_weeks(spark):
    d = tables_dir("sf0.01")
    rows = planning.demand_changepoints(spark, d).collect()
    weekly = """SELECT idunplug_station, count(DISTINCT (_id, date_trunc('week', t))) FROM
        (SELECT *, TRY_CAST(substr(unplug_hourTime['$date'], 1, 10) AS DATE) AS t FROM trip_log)
        WHERE t BETWEEN '2018-01-01' AND '2019-12-29' AND idunplug_station IS NOT NULL GROUP BY 1"""
    rides, weeks = Counter(), Counter()
    for r in rows:
        rides[r.station_id] += r.weeks * r.avg_rides
        weeks[r.station_id] += r.weeks
        assert r.from_week.weekday() == 0 and r.weeks >= 4
    assert set(weeks.values()) == {104}
    assert {k: round(v) for k, v in rides.items()} == dict(duck(d).execute(weekly).fetchall())


def subsequences(chain):
    return {tuple(c) for n in range(3, len(chain) + 1) for c in itertools.combinations(chain, n)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_sequences_by_brute_force(spark, folder):
    d = tables_dir(folder)
    chains = [[s for s in r.chain if s is not None] for r in fleet.rider_day_chains(tables.trip_log(spark, d)).collect()]
    counts = Counter(s for chain in chains for s in subsequences(chain))
    needed = max(2, math.ceil(len(chains) / 2000))
    found = [(tuple(r.stations), r.user_days) for r in planning.frequent_station_sequences(spark, d).collect()]
    assert len(found) == len(dict(found)) and dict(found) == {s: n for s, n in counts.items() if n >= needed}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fastest_paths_by_brute_force(spark, folder):
    d = tables_dir(folder)
    rides = duck(d).execute("""SELECT idunplug_station, idplug_station, list(travel_time ORDER BY travel_time) FROM
        (SELECT DISTINCT _id, idunplug_station, idplug_station, travel_time FROM trip_log)
        WHERE idunplug_station <> idplug_station AND travel_time > 0 GROUP BY 1, 2 HAVING count(*) >= 5""").fetchall()
    links = {(a, b): times[(len(times) - 1) // 2] for a, b, times in rides}
    best = {pair: (t, 1) for pair, t in links.items()}
    stations = {s for pair in links for s in pair}
    for via in stations:
        into, out = [p for p in best if p[1] == via], [p for p in best if p[0] == via]
        for (a, _), (_, b) in itertools.product(into, out):
            if a != b:
                way = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                best[a, b] = min(best.get((a, b), way), way)
    found = {(r[0], r[1]): tuple(r)[2:] for r in planning.fastest_station_paths(spark, d).collect()}
    assert found == {pair: (*way, links.get(pair)) for pair, way in best.items()}


def test_moves_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(60):
        supply, need = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        cost = rng.integers(0, 9, (len(supply), len(need))).astype(float)
        sent = vans.cheapest_moves(supply, need, cost)
        assert (sent >= 0).all() and (sent.sum(1) <= supply).all() and (sent.sum(0) <= need).all()
        few, many, cells = (supply, need, cost) if supply.sum() <= need.sum() else (need, supply, cost.T)
        units, places = np.repeat(np.arange(len(few)), few), np.repeat(np.arange(len(many)), many)
        table = {0: 0.0}
        for unit in units:
            onward = defaultdict(lambda: math.inf)
            for used, total in table.items():
                for k, place in enumerate(places):
                    if not used >> k & 1:
                        onward[used | 1 << k] = min(onward[used | 1 << k], total + cells[unit, place])
            table = onward
        assert sent.sum() == len(units) and (sent * cost).sum() == min(table.values())


def test_vans_even_out_each_day(spark):
    d = tables_dir("sf0.01")
    moves = planning.nightly_van_plan(spark, d).collect()
    gain = Counter()
    for date, station, n in duck(d).execute("""SELECT day, s, sum(n)::INT FROM (
        SELECT DISTINCT _id, TRY_CAST(substr(unplug_hourTime['$date'], 1, 10) AS DATE) AS day, unnest([idplug_station, idunplug_station]) AS s,
               unnest([1, -1]) AS n FROM trip_log) WHERE day IS NOT NULL AND s IN (SELECT unnest(stations).id FROM station_feed) GROUP BY ALL""").fetchall():
        gain[date, station] = n
    over, under = Counter(), Counter()
    for (date, _), n in gain.items():
        over[date] += max(n, 0)
        under[date] += max(-n, 0)
    given, got, total = Counter(), Counter(), Counter()
    for r in moves:
        given[r.date, r.from_station] += r.bikes
        got[r.date, r.to_station] += r.bikes
        total[r.date] += r.bikes
    assert all(n <= gain[k] for k, n in given.items()) and all(n <= -gain[k] for k, n in got.items())
    assert all(total[date] == min(over[date], under[date]) for date in over)
