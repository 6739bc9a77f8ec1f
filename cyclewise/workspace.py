"""Where jobs keep the tables they write.

Jobs that store a table (the trips table, report tables, stream sinks and
checkpoints) put it under the shared folder that the cluster names in
``spark.checkpoint.dir``. The same folder backs ``DataFrame.checkpoint()``,
which iterative jobs use to cut lineage. When the setting is missing, a local
session gets a fresh folder of its own; a cluster session must be configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The configured shared folder; set one for local sessions that lack it."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    # "local-cluster" has executors of its own and needs a shared folder like any cluster.
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="cyclewise-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
