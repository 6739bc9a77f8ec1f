"""Estimates against exact answers, and network algorithms against brute force."""

from __future__ import annotations

import collections
import math

import numpy as np
import pandas as pd
import pytest

from cyclewise.plans import station_reports as sr
from cyclewise.plans import usage_reports as ur
from cyclewise.sources import tables
from tests.conftest import tables_dir


def _trips(folder):
    t = pd.read_parquet(f"{tables_dir(folder)}/trip_log.parquet")
    d = t["unplug_hourTime"].map(lambda s: None if s is None else s.get("$date"))
    t["year"] = d.str[0:4]
    t["month"] = d.str[5:7]
    return t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_user_days_estimate_error(spark, folder):
    t = _trips(folder).dropna(subset=["year", "month", "user_day_code"])
    exact = t.groupby(["year", "month"])["user_day_code"].nunique()
    rides = t.groupby(["year", "month"]).size()
    got = {(r.year, r.month): (r.rides, r.user_days_est) for r in ur.approx_user_days_by_month(spark, tables_dir(folder)).collect()}
    assert set(got) == set(exact.index)
    errs = []
    for k, n in exact.items():
        assert got[k][0] == rides[k]
        errs.append(abs(got[k][1] - n) / n)
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_rank_error(spark, folder):
    t = _trips(folder).dropna(subset=["travel_time"])
    for r in ur.approx_travel_time_quantiles(spark, tables_dir(folder)).collect():
        g = t[t["user_type"].isna()] if r.user_type is None else t[t["user_type"] == r.user_type]
        v = np.sort(g["travel_time"].to_numpy())
        n = len(v)
        assert r.timed == n
        for p, q in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert q in set(v.tolist())
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    t = _trips(folder).dropna(subset=["idunplug_station"])
    n = len(t)
    exact = t.groupby("idunplug_station").size()
    got = {r.station_id: r.rides_est for r in ur.approx_top_start_stations(spark, tables_dir(folder)).collect()}
    for s, c in exact.items():
        if c > 0.01 * n:
            assert int(s) in got
    for s, est in got.items():
        assert exact[s] >= 0.005 * n
        assert abs(est - exact[s]) <= 0.001 * n


def test_sample_is_reproducible_and_bounded(spark):
    d = tables_dir("sf0.01")
    a = ur.ride_sample(spark, d)
    b = ur.ride_sample(spark, d)
    ra, rb = sorted(map(repr, a.collect())), sorted(map(repr, b.collect()))
    assert ra == rb
    n = spark.read.parquet(f"{d}/trip_log.parquet").count()
    mu = 0.01 * n
    assert abs(len(ra) - mu) <= 4 * math.sqrt(mu) + 1
    full = collections.Counter(map(repr, tables.trips(spark, d).collect()))
    assert not (collections.Counter(ra) - full)


def _edges(folder):
    t = pd.read_parquet(f"{tables_dir(folder)}/trip_log.parquet", columns=["idunplug_station", "idplug_station"])
    nodes = sorted(set(t["idunplug_station"].dropna().astype(int)) | set(t["idplug_station"].dropna().astype(int)))
    e = t.dropna()
    e = e[e["idunplug_station"] != e["idplug_station"]]
    w = e.groupby(["idunplug_station", "idplug_station"]).size()
    return nodes, {(int(a), int(b)): int(c) for (a, b), c in w.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pagerank_matches_power_iteration(spark, folder):
    nodes, w = _edges(folder)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] += c
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {x.station_id: x.rank for x in sr.station_flow_rank(spark, tables_dir(folder)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-4 * r[idx[v]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, folder):
    nodes, w = _edges(folder)
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pair = collections.Counter()
    for (a, b), c in w.items():
        pair[(min(a, b), max(a, b))] += c
    for (a, b), c in pair.items():
        if c >= 5:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {x.station_id: (x.component, x.size) for x in sr.station_flow_components(spark, tables_dir(folder)).collect()}
    assert got == expected
