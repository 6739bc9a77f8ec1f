"""Import of the JSON export files into the tables that the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.functions.digests import row_digest
from cyclewise.schemas import CODE_BOOK
from cyclewise.sources.stations import read_station_files
from cyclewise.sources.trips import read_usage_files
from cyclewise.storage import child_names, exists, latest_version_path, next_version_path, write_marker
from cyclewise.workspace import new_location, table_path

CODES = "code_book.json"


def import_files(spark: SparkSession, usage: list[str], stations: list[str], codes: str, root: str) -> str:
    """Store export files as the next version of a tables folder under ``root``; returns it.

    A malformed line or a missing file fails the import, and its version is never read.
    Rows of files imported earlier are carried over, except of those imported again.
    """
    current, target = latest_version_path(spark, root), next_version_path(spark, root)
    for name, read, paths in (("trip_log", read_usage_files, usage), ("station_feed", read_station_files, stations)):
        if current:
            stored = spark.read.parquet(table_path(current, name))
            kept = stored.filter(~F.col("source_file").isin([p.rsplit("/", 1)[-1] for p in paths]))
            rows = kept.unionByName(read(spark, paths)) if paths else kept
        else:
            rows = read(spark, paths)
        rows.write.option("compression", "zstd").parquet(table_path(target, name))
    labels = spark.read.schema(CODE_BOOK).option("mode", "FAILFAST").json(codes)
    labels.write.parquet(table_path(target, "code_book"))
    write_marker(spark, f"{target}/_SUCCESS")
    return target


def file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, file_name, rows, distinct_rows) of each imported file."""
    parts = []
    for name in ("trip_log", "station_feed", "code_book"):
        rows = spark.read.parquet(table_path(tables_dir, name))
        if "source_file" not in rows.columns:
            rows = rows.withColumn("source_file", F.lit(CODES))
        content = row_digest([c for c in rows.columns if c != "source_file"])
        different = rows.groupBy("source_file", content.alias("content")).agg(F.count(F.lit(1)).alias("n"))
        counted = different.groupBy(F.col("source_file").alias("file_name")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(counted.select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def import_exports(spark: SparkSession, exports_dir: str, root: str | None = None) -> DataFrame:
    """Import all of a folder that holds ``usage/`` and ``stations/`` with the monthly
    files, and ``code_book.json``; returns the rows of each file in the stored tables.

    The tables are in the newest ``v=<n>`` folder under ``root``.
    """
    root = root or new_location(spark, "tables")
    found = {}
    for kind in ("usage", "stations"):
        if not exists(spark, f"{exports_dir}/{kind}"):
            raise FileNotFoundError(f"{exports_dir}/{kind}")
        names = sorted(n for n in child_names(spark, f"{exports_dir}/{kind}") if not n.startswith(("_", ".")))
        found[kind] = [f"{exports_dir}/{kind}/{n}" for n in names]
    return file_counts(spark, import_files(spark, found["usage"], found["stations"], f"{exports_dir}/{CODES}", root))


EXPORTS_IMPORT_SQL = """SELECT 'trip_log' AS table_name, source_file AS file_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM trip_log GROUP BY ALL) GROUP BY source_file
UNION ALL SELECT 'station_feed', source_file, sum(n)::BIGINT, count(*)
FROM (SELECT *, count(*) AS n FROM station_feed GROUP BY ALL) GROUP BY source_file
UNION ALL SELECT 'code_book', 'code_book.json', sum(n)::BIGINT, count(*)
FROM (SELECT *, count(*) AS n FROM code_book GROUP BY ALL)"""
