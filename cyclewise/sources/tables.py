"""Stored input tables of a tables folder: one Parquet table per name.

``trip_log`` holds the lines of the monthly usage files as delivered (raw
column names plus ``source_file``); ``station_feed`` the snapshot lines;
``usage_lines`` raw re-delivered text lines; ``code_book`` the meanings of the
coded trip fields. Reads pass the declared schema so no footer inference or
type drift can change the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.schemas import CODE_BOOK, RAW_STATION_FEED, RAW_TRIP_LOG, USAGE_LINES, WEATHER
from cyclewise.sources.stations import station_states
from cyclewise.sources.trips import normalize_trips
from cyclewise.workspace import table_path


def trip_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_TRIP_LOG).parquet(table_path(tables_dir, "trip_log"))


def station_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_STATION_FEED).parquet(table_path(tables_dir, "station_feed"))


def usage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(USAGE_LINES).parquet(table_path(tables_dir, "usage_lines"))


def code_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CODE_BOOK).parquet(table_path(tables_dir, "code_book"))


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(WEATHER).parquet(table_path(tables_dir, "weather"))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised trips over the stored usage log."""
    return normalize_trips(trip_log(spark, tables_dir))


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station states over the stored snapshot lines."""
    return station_states(station_feed(spark, tables_dir))
