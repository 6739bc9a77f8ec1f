"""Jobs that learn from the whole ride history.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.operators import models
from cyclewise.plans.station_reports import current_dimension
from cyclewise.sources import tables


def daily_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Next days' departures per origin station (same-weekday mean of the
    last four weeks)."""
    return models.demand_forecast(tables.trips(spark, tables_dir), horizon=horizon)


def user_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every ride's probability of being an occasional user's ride."""
    scores, _ = models.user_type_classifier(tables.trips(spark, tables_dir))
    return scores


def travel_time_outlier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride with its expected duration for its route and hour, and a flag."""
    return models.duration_outliers(tables.trips(spark, tables_dir))


def station_location_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Stations grouped into areas by coordinates, with usage per area."""
    return models.station_areas(current_dimension(spark, tables_dir), tables.trips(spark, tables_dir), k=k)
