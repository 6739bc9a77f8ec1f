"""Exact round trips: the stored usage log and snapshot lines written back as
monthly JSON export files and read again with the declared-schema readers
give the same normalised tables."""

from __future__ import annotations

import collections
import json
import math
import os
import tempfile

import numpy as np
import pandas as pd

from cyclewise.schemas import STATION
from cyclewise.sources import tables
from cyclewise.sources.stations import read_station_files, station_states
from cyclewise.sources.trips import trips_from_files
from tests.compare import rows_of_spark
from tests.conftest import tables_dir


INT_KEYS = {f.name for f in STATION.fields if f.dataType.typeName() == "integer"}


def _clean(v, key=None):
    if isinstance(v, dict):
        return {k: _clean(x, k) for k, x in v.items()}
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_clean(x) for x in v]
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and key in INT_KEYS:
        return int(v)
    return v


def _write_exports(folder: str, frame: pd.DataFrame) -> list[str]:
    paths = []
    for name, group in frame.groupby("source_file"):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as fh:
            for rec in group.drop(columns=["source_file"]).to_dict("records"):
                fh.write(json.dumps({k: _clean(v) for k, v in rec.items()}, ensure_ascii=False) + "\n")
        paths.append(path)
    return paths


def _bag(df):
    return collections.Counter(map(repr, rows_of_spark(df)))


def test_usage_files_round_trip(spark):
    d = tables_dir("odd")
    log = pd.read_parquet(os.path.join(d, "trip_log.parquet"))
    for c in ["idplug_base", "user_type", "idunplug_base", "travel_time", "idunplug_station", "ageRange",
              "idplug_station"]:
        log[c] = log[c].astype("Int64").astype(object).where(log[c].notna(), None)
    paths = _write_exports(tempfile.mkdtemp(prefix="exports-"), log)
    assert _bag(trips_from_files(spark, paths)) == _bag(tables.trips(spark, d))


def test_snapshot_files_round_trip(spark):
    d = tables_dir("odd")
    feed = pd.read_parquet(os.path.join(d, "station_feed.parquet"))
    paths = _write_exports(tempfile.mkdtemp(prefix="snapshots-"), feed)
    assert _bag(station_states(read_station_files(spark, paths))) == _bag(tables.states(spark, d))
