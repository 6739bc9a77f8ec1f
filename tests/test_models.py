"""Model jobs: brute-force forecasts, held-out accuracy, planted outliers and
k-means assignments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from cyclewise.operators import models
from cyclewise.plans import models as jobs
from cyclewise.schemas import TRIPS
from cyclewise.sources import tables
from tests.conftest import tables_dir


def test_forecast_matches_pandas(spark):
    d = tables_dir("odd")
    t = tables.trips(spark, d).toPandas()
    t["date"] = pd.to_datetime(t["year"] + "-" + t["month"] + "-" + t["day"], errors="coerce").dt.date
    t = t.dropna(subset=["start_station", "date"])
    daily = t.groupby(["start_station", "date"]).size()
    first, last = min(t["date"]), max(t["date"])
    expected = {}
    for s in t["start_station"].unique():
        for h in range(1, 8):
            f = last + dt.timedelta(days=h)
            basis = [f - dt.timedelta(days=7 * k) for k in range(1, 5)]
            basis = [b for b in basis if b >= first]
            if basis:
                expected[(int(s), f)] = np.mean([daily.get((s, b), 0) for b in basis])
    got = {(r.station_id, r.date): r.forecast_rides for r in jobs.daily_demand_forecast(spark, d).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_classifier_scores_every_ride_and_beats_chance(spark):
    d = tables_dir("sf0.01")
    trips = tables.trips(spark, d)
    scores, metrics = models.user_type_classifier(trips)
    assert scores.count() == trips.count()
    m = metrics.first()
    assert m.test_rows > 0 and m.train_rows > 0
    assert m.balanced_accuracy > 0.5


def test_outlier_model_flags_planted_ride(spark):
    # Made-up rides for the test: one route and hour with usual durations and one 12-hour ride.
    base = dict(user_day_code="u", idplug_base=1, user_type=1, idunplug_base=2, start_station=5, end_station=6,
                age=0, year="2019", month="03", day="04", hour="08:00:00", zip_code="", source_period="201903")
    rows = [dict(base, ride_id=f"r{i}", travel_time=600 + (i % 7) * 20) for i in range(40)]
    rows.append(dict(base, ride_id="slow", travel_time=43200))
    rows.append(dict(base, ride_id="zero", travel_time=0))
    df = spark.createDataFrame([tuple(r[f.name] for f in TRIPS.fields) for r in rows], TRIPS)
    flags = {r.ride_id: r.is_outlier for r in models.duration_outliers(df).collect()}
    assert flags["slow"] and flags["zero"]
    assert not any(v for k, v in flags.items() if k.startswith("r"))


def test_station_areas_are_nearest_centres(spark):
    d = tables_dir("sf0.01")
    out = jobs.station_location_clusters(spark, d).toPandas()
    assert out["station_id"].is_unique
    centres = out.groupby("area")[["latitude", "longitude"]].mean()
    for _, r in out.iterrows():
        dist = ((centres["latitude"] - r.latitude) ** 2 + (centres["longitude"] - r.longitude) ** 2)
        assert dist.idxmin() == r.area or np.isclose(dist.min(), dist[r.area])
    assert out.groupby("area")["departures"].sum().to_dict() == out.groupby("area")["area_departures"].first().to_dict()
