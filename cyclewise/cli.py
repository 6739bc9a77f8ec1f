"""Run one job from the command line and store or show its result.

    python -m cyclewise usage_reports.season_report /data/bikeshare --out /data/reports/season
    python -m cyclewise streaming.jobs.streaming_trip_ingest /data/bikeshare --show 20

The job is named as ``<module>.<function>`` inside ``cyclewise.plans`` (or a
dotted path inside ``cyclewise``); it receives the session and the tables
folder. The result is written to ``--out`` (which must not exist yet) in the
chosen format, or its first rows are printed. The session it starts runs
without the web UI.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit(f"name the job as <module>.<function>, got {name!r}")
    for prefix in ("cyclewise.plans.", "cyclewise."):
        try:
            return getattr(importlib.import_module(prefix + module), func)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"no job {name!r}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(prog="cyclewise", description="Run a cyclewise job.")
    parser.add_argument("job", help="<module>.<function>, e.g. usage_reports.season_report")
    parser.add_argument("tables_dir", help="folder holding trip_log, station_feed, usage_lines, code_book")
    parser.add_argument("--out", help="where to write the result (must not exist)")
    parser.add_argument("--store", help="where a job that stores tables keeps them")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    session = spark or (
        SparkSession.builder.appName(f"cyclewise {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    result = resolve(args.job)(session, args.tables_dir, *([args.store] if args.store else []))
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return result
