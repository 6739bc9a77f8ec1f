"""Small helpers for tables that jobs rewrite in place.

Plain Parquet has no MERGE, so an upserted table (a station dimension, a
merged trips table) is written as a new numbered version folder next to the
old ones, ``<root>/v=<n>``, and readers take the highest complete version; a
version counts as complete once Spark's ``_SUCCESS`` marker is in it. Paths
go through Hadoop's FileSystem, so the same code works on local disk, HDFS
or object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Into how many parts the rows of one partition are dealt.
PARTS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (used to record a finished step)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete version numbers under ``root``, ascending."""
    out = []
    for name in child_names(spark, root):
        if name.startswith("v=") and name[2:].isdigit():
            if exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root}/v={v[-1]}" if v else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """The folder after every existing version, complete or not, so that one left
    half-written by a failed run is skipped, never overwritten."""
    taken = [
        int(name[2:]) for name in child_names(spark, root) if name.startswith("v=") and name[2:].isdigit()
    ]
    return f"{root}/v={max(taken) + 1 if taken else 1}"


def deal_out(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``df`` dealt out over tasks by partition, for a partitioned write.

    Each task sorts what it writes. Spark splits a large partition only between the tasks
    that its rows come from, and one of those can read millions of rows of a single month.
    So the rows of a partition are dealt into parts by their hash; small parts share a task.
    """
    part = f"_{uuid.uuid4().hex}"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    return dealt.hint("rebalance", *partition_by, part).drop(part)


def write_new_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    A partitioned table is dealt out by partition first, so a task sorts a few files' worth
    of rows, however much one scan task reads.
    """
    path = next_version_path(df.sparkSession, root)
    if partition_by:
        df = deal_out(df, partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
