"""Station communities against greedy merging and networks with a known division."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from cyclewise.operators.communities import flow_communities
from cyclewise.plans import planning
from tests.conftest import duck, tables_dir


def modularity(rides, group):
    """``rides`` maps pairs of different stations to their number of rides."""
    m = sum(rides.values())
    inside, strength = Counter(), Counter()
    for (a, b), w in rides.items():
        strength[group[a]] += w
        strength[group[b]] += w
        if group[a] == group[b]:
            inside[group[a]] += w
    return sum(inside[g] / m - (strength[g] / (2 * m)) ** 2 for g in strength)


def greedy_merging(rides):
    """The modularity reached by joining the best two groups again and again."""
    nodes = sorted({s for pair in rides for s in pair})
    share = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in rides.items():
        share[nodes.index(a), nodes.index(b)] = share[nodes.index(b), nodes.index(a)] = w
    share /= share.sum()
    alive = np.ones(len(nodes), bool)
    while True:
        ends = share.sum(1)
        gain = np.where(np.outer(alive, alive) & ~np.eye(len(nodes), dtype=bool), share - np.outer(ends, ends), -1)
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        if gain[i, j] <= 1e-12:
            return float((np.diag(share) - ends**2).sum())
        share[i] += share[j]
        share[:, i] += share[:, j]
        share[j] = share[:, j] = 0
        alive[j] = False


def check(rows, rides, stations):
    """Names and sizes of the groups fit their stations, and so does the modularity."""
    group = {r.station_id: r.community for r in rows}
    members = defaultdict(list)
    for station, name in group.items():
        members[name].append(station)
    assert len(rows) == len(group) and set(group) == stations
    assert all(min(m) == name for name, m in members.items())
    assert all(r.size == len(members[r.community]) for r in rows)
    linked = {s for pair in rides for s in pair}
    assert all(len(members[group[s]]) == 1 for s in stations - linked)
    assert [r.modularity for r in rows] == pytest.approx([modularity(rides, group)] * len(rows), abs=1e-9)
    return group


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_as_good_as_greedy_merging(spark, folder):
    d = tables_dir(folder)
    rows = planning.flow_communities(spark, d).collect()
    log = duck(d).execute("SELECT idunplug_station, idplug_station FROM trip_log").fetchall()
    rides = Counter(tuple(sorted(p)) for p in log if None not in p and p[0] != p[1])
    check(rows, rides, {s for p in log for s in p if s is not None})
    assert rows[0].modularity >= 0.95 * greedy_merging(rides)


def test_finds_separate_districts(spark):
    # Four districts of five stations each, with a single ride from each to the next one.
    inner = [(10 * d + a, 10 * d + b) for d in range(1, 5) for a, b in itertools.permutations(range(5), 2)]
    log = [*inner, (10, 20), (20, 30), (30, 40), (7, 7), (7, 7), (None, 8), (None, None)]
    trips = spark.createDataFrame(log, "start_station int, end_station int")
    group = check(flow_communities(trips).collect(), Counter(tuple(sorted(p)) for p in log[:-4]), {s for p in log for s in p} - {None})
    assert all(group[a] == group[b] for a, b in inner) and len(set(group.values())) == 6


@pytest.mark.parametrize("log", [[], [(3, 3), (None, 4), (3, 3)]])
def test_without_rides_between_stations(spark, log):
    trips = spark.createDataFrame(log, "start_station int, end_station int")
    found = sorted(tuple(r) for r in flow_communities(trips).collect())
    assert found == ([(3, 3, 1, None), (4, 4, 1, None)] if log else [])
