"""Learned views of the ride log: demand forecasts, rider-type scores,
unusual durations and station areas.

Training and scoring are distributed: statistics are grouped aggregates,
and the two fitted models (logistic regression, k-means) are Spark MLlib
estimators trained over the whole table and applied row-wise.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.functions import geo
from cyclewise.functions import timeparts as tp
from cyclewise.operators.calendar import with_date
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir


def daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per origin station and departure date."""
    dated = with_date(trips).filter(F.col("start_station").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy(F.col("start_station").alias("station_id"), "date").agg(
        F.count(F.lit(1)).alias("rides")
    )


def demand_forecast(trips: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Seasonal-naive forecast of each origin station's departures for the
    ``horizon`` days after the last recorded date: the mean of the same
    weekday over the previous ``weeks`` weeks, days without rides counting 0
    (weeks before the first recorded date are left out)."""
    shared_dir(trips.sparkSession)
    daily = daily_departures(trips).checkpoint()
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first = span.select("first").scalar()
    last = span.select("last").scalar()
    stations = daily.select("station_id").distinct()
    grid = (
        stations.select("station_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
        .select("station_id", "h", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"))
        .select(
            "station_id",
            F.date_add(last, F.col("h")).alias("date"),
            F.date_sub(F.date_add(last, F.col("h")), F.col("k") * 7).alias("basis_date"),
        )
        .filter(F.col("basis_date") >= first)
    )
    basis = daily.select("station_id", F.col("date").alias("basis_date"), "rides")
    joined = grid.join(basis, ["station_id", "basis_date"], "left")
    return joined.groupBy("station_id", "date").agg(
        F.avg(F.coalesce(F.col("rides"), F.lit(0))).alias("forecast_rides"),
        F.count(F.lit(1)).cast("int").alias("basis_days"),
    )


def ride_features(trips: DataFrame) -> DataFrame:
    """Numeric ride features shared by the models."""
    h = tp.hour_number(F.col("hour"))
    dated = with_date(trips)
    return dated.select(
        "*",
        F.coalesce(h, F.lit(12)).alias("hour_of_day"),
        F.sin(F.coalesce(h, F.lit(12)) * F.lit(3.141592653589793 / 12)).alias("hour_sin"),
        F.cos(F.coalesce(h, F.lit(12)) * F.lit(3.141592653589793 / 12)).alias("hour_cos"),
        F.coalesce(F.weekday("date"), F.lit(0)).alias("weekday"),
        F.log1p(F.greatest(F.coalesce(F.col("travel_time"), F.lit(0)), F.lit(0))).alias("log_duration"),
        F.coalesce(F.col("age"), F.lit(0)).alias("age_code"),
        (F.col("start_station") == F.col("end_station")).cast("double").alias("round_trip"),
    ).fillna({"round_trip": 0.0})


OCCASIONAL, ANNUAL = 2, 1


def user_type_classifier(trips: DataFrame, seed: int = 11, holdout: float = 0.2, max_iter: int = 25):
    """Logistic regression telling occasional users (type 2) from annual
    members (type 1) by ride features, with classes weighted to balance.

    The labelled feature rows are persisted while the model trains (the
    optimiser passes over them once per iteration) and released afterwards.
    Returns ``(scores, metrics)``: one score row per ride (lazy), and a
    one-row DataFrame with held-out accuracy, balanced accuracy and the size
    of each split.
    """
    spark = trips.sparkSession
    columns = ["ride_id", "user_type", "hour_sin", "hour_cos", "log_duration", "round_trip", "age_code", "weekday"]
    feats = ride_features(trips).select(columns)
    labeled = (
        feats.filter(F.col("user_type").isin(OCCASIONAL, ANNUAL))
        .withColumn("label", (F.col("user_type") == OCCASIONAL).cast("double"))
        .persist()
    )
    try:
        train, test = labeled.randomSplit([1 - holdout, holdout], seed=seed)
        counts = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
        share = min(max(counts.share or 0.0, 1e-6), 1 - 1e-6)
        weighted = train.withColumn(
            "w", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
        )
        encoder = OneHotEncoder(
            inputCols=["age_code", "weekday"], outputCols=["age_vec", "weekday_vec"], handleInvalid="keep"
        )
        assembler = VectorAssembler(
            inputCols=["hour_sin", "hour_cos", "log_duration", "round_trip", "age_vec", "weekday_vec"],
            outputCol="features",
        )
        lr = LogisticRegression(weightCol="w", maxIter=max_iter, regParam=0.01)
        model = Pipeline(stages=[encoder, assembler, lr]).fit(weighted)
        p = vector_to_array(F.col("probability"))[1]
        held = model.transform(test).select("label", (p >= 0.5).cast("double").alias("pred"))
        m = held.agg(
            F.avg((F.col("label") == F.col("pred")).cast("double")).alias("accuracy"),
            F.avg(F.when(F.col("label") == 1, F.col("pred"))).alias("tpr"),
            F.avg(F.when(F.col("label") == 0, 1 - F.col("pred"))).alias("tnr"),
            F.count(F.lit(1)).alias("test_rows"),
        ).first()
    finally:
        labeled.unpersist()
    balanced = None if m.tpr is None or m.tnr is None else (m.tpr + m.tnr) / 2
    metrics = spark.createDataFrame(
        [(m.accuracy, balanced, m.test_rows, counts.n)],
        "accuracy double, balanced_accuracy double, test_rows bigint, train_rows bigint",
    )
    scored = model.transform(feats).select(
        "ride_id",
        "user_type",
        p.alias("p_occasional"),
        F.when(p >= 0.5, F.lit(OCCASIONAL)).otherwise(F.lit(ANNUAL)).alias("predicted_user_type"),
    )
    return scored, metrics


def duration_outliers(trips: DataFrame, min_group: int = 20, z_limit: float = 3.5) -> DataFrame:
    """Rides whose duration is unusual for their route and hour of day.

    The model learns the median and interquartile range (IQR) of log duration
    over positive durations at three levels at once, in one GROUPING SETS
    aggregate: (origin, destination, hour), (origin, destination) and hour.
    A ride uses the most specific level with at least ``min_group`` rides.
    It is flagged when its robust z-score, ``(x - median) / (IQR / 1.349)``,
    exceeds ``z_limit``, or its duration is missing or not positive.
    """
    spark = trips.sparkSession
    shared_dir(spark)
    feats = ride_features(trips).withColumn(
        "x", F.when(F.col("travel_time") > 0, F.log(F.col("travel_time").cast("double")))
    )
    keys = ["start_station", "end_station", "hour_of_day"]
    levels = {"route_hour": keys, "route": ["start_station", "end_station"], "hour": ["hour_of_day"]}
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], 1000)
    stats = (
        feats.filter(F.col("x").isNotNull())
        .groupingSets(list(levels.values()), *keys)
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"), F.grouping_id(*keys).alias("g"))
        .select(
            *keys,
            "g",
            "n",
            F.col("q")[1].alias("med"),
            ((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349)).alias("spread"),
        )
    )
    # One row per group of each level; written once so the size checks and
    # the joins below read it instead of recomputing the quantiles.
    stats = stats.checkpoint(eager=True)
    gid = {"route_hour": 0, "route": 1, "hour": 6}
    scored = feats
    for name, cols in levels.items():
        level = stats.filter(F.col("g") == gid[name]).select(
            *cols,
            F.col("n").alias(f"{name}_n"),
            F.col("med").alias(f"{name}_med"),
            F.col("spread").alias(f"{name}_spread"),
        )
        scored = lookup_join(scored, level, cols, "left")
    specific = [n for n in levels if n != "hour"]
    med = F.coalesce(*[F.when(F.col(f"{n}_n") >= min_group, F.col(f"{n}_med")) for n in specific], F.col("hour_med"))
    spread = F.coalesce(
        *[F.when(F.col(f"{n}_n") >= min_group, F.col(f"{n}_spread")) for n in specific], F.col("hour_spread")
    )
    z = (F.col("x") - med) / F.greatest(spread, F.lit(0.05))
    return scored.select(
        "ride_id",
        "start_station",
        "end_station",
        "hour_of_day",
        "travel_time",
        F.exp(med).alias("expected_seconds"),
        z.alias("robust_z"),
        (F.col("x").isNull() | (F.abs(z) > z_limit)).alias("is_outlier"),
    )


def station_areas(current: DataFrame, trips: DataFrame, k: int = 8, seed: int = 3) -> DataFrame:
    """Cluster stations into ``k`` areas by coordinates (k-means), with each
    station's departures and its area's station count and departures."""
    coords = current.select(
        F.col("id").alias("station_id"),
        geo.parse_degrees(F.col("latitude")).alias("latitude"),
        geo.parse_degrees(F.col("longitude")).alias("longitude"),
    ).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    n = coords.count()
    vec = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(coords)
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=100, tol=1e-9).fit(vec)
    areas = model.transform(vec).select("station_id", F.col("prediction").cast("int").alias("area"), "latitude", "longitude")
    deps = trips.filter(F.col("start_station").isNotNull()).groupBy(
        F.col("start_station").alias("station_id")
    ).agg(F.count(F.lit(1)).alias("departures"))
    per_station = areas.join(deps, "station_id", "left").fillna({"departures": 0})
    per_area = per_station.groupBy("area").agg(
        F.count(F.lit(1)).alias("area_stations"), F.sum("departures").alias("area_departures")
    )
    return per_station.join(per_area, "area").select(
        "station_id", "area", "latitude", "longitude", "departures", "area_stations", "area_departures"
    )
