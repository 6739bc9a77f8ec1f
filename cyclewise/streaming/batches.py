"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same input. Each batch's outputs are written to a fresh
attempt folder, ``<root>/<output>/batch=<id>/<attempt>``, and only then is a
commit marker ``<root>/_commits/<id>@<attempt>`` created. Readers take one
committed attempt per batch id, so a replay can neither lose rows nor add
them twice, and no folder ever needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.storage import child_names, write_marker

BATCH_COLUMN = "_batch"


def commit_batch(spark: SparkSession, root: str, batch_id: int, outputs: dict[str, DataFrame]) -> None:
    attempt = uuid.uuid4().hex
    for name, df in outputs.items():
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
            f"{root}/{name}/batch={batch_id}/{attempt}"
        )
    write_marker(spark, f"{root}/_commits/{batch_id:012d}@{attempt}")


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> the committed attempt to read (the first by name)."""
    out: dict[int, str] = {}
    for name in sorted(child_names(spark, f"{root}/_commits")):
        if "@" not in name:
            continue
        bid, attempt = name.split("@", 1)
        out.setdefault(int(bid), attempt)
    return out


def read_output(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Every committed batch of one output, with its ``_batch`` id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    paths = [f"{root}/{name}/batch={b}/{a}" for b, a in sorted(committed(spark, root).items())]
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From update-mode outputs, the row of each key from its latest batch."""
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return latest.select(*keys, *[F.col("v").getField(c).alias(c) for c in values])
