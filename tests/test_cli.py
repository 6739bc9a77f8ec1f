"""The command line runs a named job and stores its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from cyclewise.cli import main, resolve
from cyclewise.plans import usage_reports
from tests.conftest import tables_dir


def test_resolves_and_writes(spark):
    assert resolve("usage_reports.season_report") is usage_reports.season_report
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "season")
    main(["usage_reports.season_report", tables_dir("odd"), "--out", out, "--format", "csv"], spark=spark)
    written = spark.read.option("header", "true").csv(out)
    assert written.count() == usage_reports.season_report(spark, tables_dir("odd")).count()


def test_resolves_streaming_jobs():
    from cyclewise.streaming import jobs

    assert resolve("streaming.jobs.streaming_rides_by_month") is jobs.streaming_rides_by_month


def test_unknown_job_exits():
    with pytest.raises(SystemExit):
        resolve("usage_reports.no_such_job")
