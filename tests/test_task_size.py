"""What one task holds in memory must not grow with the size of the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclewise.operators import fleet, quality
from cyclewise.plans.imports import file_counts
from cyclewise.schemas import CODE_BOOK, RAW_STATION_FEED, RAW_TRIP_LOG
from cyclewise.sources.trips import read_trips
from cyclewise.storage import child_names, write_new_version
from cyclewise.streaming.jobs import start_trip_ingest


def _log(spark, months: int = 2, rides: int = 40):
    """Rides made up for these tests, with departures in each of the first ``months`` months."""
    row = [None] * len(RAW_TRIP_LOG.fields)
    names = RAW_TRIP_LOG.names
    rows = []
    for k in range(rides):
        own = [*row]
        own[names.index("_id")] = f"ride-{k}"
        own[names.index("unplug_hourTime")] = (f"2019-{k % months + 1:02d}-05T08:00:00.000+0100",)
        own[names.index("source_file")] = "201901_Usage_Fleet.json"
        rows.append(tuple(own))
    return spark.createDataFrame(rows, RAW_TRIP_LOG)


def _files(spark, root: str, month: str) -> list[str]:
    return [n for n in child_names(spark, f"{root}/year=2019/month={month}") if n.startswith("part-")]


def _shuffle_keys(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "hashpartitioning" in line]


def test_counting_imported_rows_shuffles_digests(spark, tmp_path):
    feed, codes = spark.createDataFrame([], RAW_STATION_FEED), spark.createDataFrame([], CODE_BOOK)
    for name, rows in (("trip_log", _log(spark).union(_log(spark))), ("station_feed", feed), ("code_book", codes)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    counts = file_counts(spark, str(tmp_path))
    keys = _shuffle_keys(counts)
    assert keys and not any("user_day_code" in line for line in keys)
    assert [tuple(r) for r in counts.collect()] == [("trip_log", "201901_Usage_Fleet.json", 80, 40)]


def test_audit_shuffles_digests_instead_of_rows(spark):
    audit = quality.trip_quality_audit(_log(spark).union(_log(spark)))
    keys = _shuffle_keys(audit)
    assert keys and not any("user_day_code" in line for line in keys)
    row = audit.first()
    assert (row.rows, row.repeated_rows, row.null_user_type, row.late_rows) == (80, 40, 80, 40)


def test_more_sorted_rows_take_more_tasks(spark):
    few, many = fleet.task_count(spark, 1_000), fleet.task_count(spark, 300_000_000)
    assert few == spark.sparkContext.defaultParallelism
    assert 300_000_000 / many <= fleet.SORTED_ROWS


def test_partitioned_version_is_dealt_out_by_partition(spark, tmp_path):
    rows = spark.range(0, 400, 1, 4).select("id", F.lit("2019").alias("year"), F.format_string("%02d", F.col("id") % 2).alias("month"))
    path = write_new_version(rows, str(tmp_path), partition_by=["year", "month"])
    assert [len(_files(spark, path, m)) for m in ("00", "01")] == [1, 1]
    assert spark.read.parquet(path).count() == 400


def test_rows_of_one_month_from_one_task_are_sorted_in_several(spark, tmp_path):
    rows = spark.range(0, 400, 1, 1).select("id", F.lit("2019").alias("year"), F.lit("05").alias("month"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so few rows would otherwise share a task
    try:
        path = write_new_version(rows, str(tmp_path), partition_by=["year", "month"])
    finally:
        spark.conf.set(coalesce, before)
    assert len(_files(spark, path, "05")) > 1
    assert spark.read.parquet(path).count() == 400


def test_ingested_rides_are_dealt_out_by_month(spark, tmp_path):
    arriving = f"{tmp_path}/arriving"
    _log(spark).repartition(4).write.parquet(arriving)
    stream = spark.readStream.schema(RAW_TRIP_LOG).option("maxFilesPerTrigger", 100).parquet(arriving)
    start_trip_ingest(stream, f"{tmp_path}/out").awaitTermination()
    stored = f"{tmp_path}/out/trips"
    assert read_trips(spark, stored).count() == 40
    batches = len([n for n in child_names(spark, f"{stored}/_spark_metadata") if n.isdigit()])
    assert batches == 1 and [len(_files(spark, stored, m)) for m in ("01", "02")] == [1, 1]
