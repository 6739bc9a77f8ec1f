"""Connected components, clock hours and samples on rows whose answers are known."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclewise.functions.timeparts import hour_window_start
from cyclewise.operators import components
from cyclewise.plans import usage_reports
from tests.conftest import tables_dir


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._larger_to_least
    monkeypatch.setattr(components, "_larger_to_least", lambda edges: rounds.append(1) or step(edges))
    chain = spark.range(1, 3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    odd = spark.createDataFrame([(9000, 9000), (None, 9001), (9003, 9002), (9003, 9002)], "a long, b long")
    labels = {r.id: r.label for r in components.component_labels(chain.unionByName(odd)).collect()}
    assert labels == {k: 1 for k in range(1, 3001)} | {9000: 9000, 9002: 9002, 9003: 9002}
    assert len(rounds) < 16


def test_clock_hours_are_not_shifted(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([("2018-03-11T02:30:00.000+0100",), ("none",), (None,)], "t string")
        found = [r[0] for r in texts.select(hour_window_start(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2018-03-11 02:00:00", None, None]


def test_sample_does_not_depend_on_file_splits(spark):
    def sampled() -> list:
        return sorted(map(str, usage_reports.ride_sample(spark, tables_dir("sf0.01")).collect()))

    whole, size = sampled(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert sampled() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert 100 < len(whole) < 500
