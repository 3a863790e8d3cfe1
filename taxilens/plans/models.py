"""Learned and graph answers over the trip tables.

Models are Spark ML pipelines trained and scored on executors; the feature
columns are built with Spark expressions.  Train and test split by pickup
month, so the score is on later trips than the training ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.geo import on_earth
from taxilens.functions.time import duration_minutes, hour_start, in_year, iso_weekday
from taxilens.operators.aggregates import count_by
from taxilens.operators.boosting import BoostedTrees
from taxilens.operators.calendar import fill_slots
from taxilens.operators.graph import pagerank
from taxilens.operators.lookups import lookup_join, semi_join_known

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

# Boosting reads all its rows 200 times, at about 30 bytes each; starting a task takes as long as a million of them.
ROWS_PER_TASK = 2_000_000


def zone_flow_pagerank(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every zone in the graph of trips between known zones.

    Edge weights are trip counts, computed with a partial aggregate per
    (pickup, drop-off) pair, so the graph has at most one edge per ordered
    pair of zones whatever the number of trips.
    """
    known = zones.select(F.col(ZONE_ID).alias("id"))
    pairs = count_by(trips.select(PU, DO), [PU, DO], "weight")
    between_known = semi_join_known(semi_join_known(pairs, zones, PU, ZONE_ID), zones, DO, ZONE_ID)
    edges = between_known.select(
        F.col(PU).cast("bigint").alias("src"), F.col(DO).cast("bigint").alias("dst"), "weight"
    )
    ranks = pagerank(known, edges, damping=damping)
    return ranks.select(F.col("id").alias(ZONE_ID), "pagerank")


def pickup_hotspot_clusters(trips: DataFrame, k: int = 40, seed: int = 7) -> DataFrame:
    """Group real pickup positions into ``k`` clusters; each cluster's centre and size.

    Uses Spark ML k-means (k-means|| initialisation), distributed over the
    trips; positions off the earth or at zero are left out.  Longitudes are
    scaled by the cosine of the mean latitude, so that a degree is equally
    long both ways.
    """
    points = trips.where(on_earth(F.col("pickup_latitude"), F.col("pickup_longitude"))).select(
        "pickup_latitude", "pickup_longitude"
    )
    latitude = points.agg(F.avg("pickup_latitude")).first()[0] or 0.0
    points = points.withColumn("eastward", F.col("pickup_longitude") * math.cos(math.radians(latitude)))
    assembler = VectorAssembler(inputCols=["pickup_latitude", "eastward"], outputCol="features")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(
        assembler.transform(points)
    )
    assigned = model.transform(assembler.transform(points))
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.avg("pickup_latitude").alias("center_latitude"),
        F.avg("pickup_longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("trips"),
    )


@dataclass
class Regression:
    """A fitted model with its evaluation on held-out trips."""

    model: PipelineModel
    scores: DataFrame


def _zone_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and drop-off zone attributes as numeric codes."""
    coded = zones.select(
        ZONE_ID,
        F.when(F.col("Borough").isNotNull(), F.pmod(F.xxhash64("Borough"), F.lit(2**40)))
        .otherwise(-1)
        .cast("double")
        .alias("borough_code"),
        (
            F.when(F.col("service_zone") == "Airports", 1.0)
            .when(F.col("service_zone") == "Core Zone", 2.0)
            .when(F.col("service_zone") == "Outer Zone", 3.0)
            .otherwise(0.0)
        ).alias("service_code"),
    )
    with_pu = lookup_join(
        trips, coded, PU, ZONE_ID, {"pu_borough": "borough_code", "pu_service": "service_code"}, "left"
    )
    return lookup_join(
        with_pu, coded, DO, ZONE_ID, {"do_borough": "borough_code", "do_service": "service_code"}, "left"
    )


def _time_features(ts: Column) -> dict[str, Column]:
    return {
        "hour": F.hour(ts).cast("double"),
        "weekday": iso_weekday(ts).cast("double"),
        "month": F.month(ts).cast("double"),
    }


def _even_partitions(data: DataFrame, rows: int) -> DataFrame:
    """``data`` in partitions of at most about ``ROWS_PER_TASK`` rows, as many for each core; small data as it is."""
    if 10 * rows <= ROWS_PER_TASK:
        return data
    cores = data.sparkSession.sparkContext.defaultParallelism
    rounds = math.ceil(rows / ROWS_PER_TASK / cores)
    return data.repartition(rounds * cores)


def _fit_and_score(
    data: DataFrame, label: str, features: list[str], train_months: tuple[int, int], max_iter: int
) -> Regression:
    # Trees take no NULL or NaN feature; a missing value becomes -1, below every real code.
    data = data.na.fill(-1.0, subset=features)
    month = F.month(PICKUP)
    train = data.where(month.between(*train_months))
    test = data.where(~month.between(*train_months))
    # Two numbers about the training rows: their count and mean label.
    train_rows, mean_label = train.agg(F.count(F.lit(1)), F.avg(label)).first()
    # Boosting reads the features several times before it keeps its own copy in memory.
    prepared = _even_partitions(train.select(*features, label), train_rows).persist(StorageLevel.DISK_ONLY)
    try:
        model = Pipeline(stages=[BoostedTrees(features, label, trees=max_iter, depth=5)]).fit(prepared)
    finally:
        prepared.unpersist()
    scored = model.transform(test)
    scores = scored.agg(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean_label), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"),
    )
    return Regression(model, scores)


def tip_training_trips(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Card-paid trips with 0 < fare <= 200 in ``year``."""
    return trips.where(
        (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") <= 200)
        & in_year(F.col(PICKUP), year)
    )


def tip_features(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, list[str]]:
    """All trips with the features of the tip model, and the features' names.

    Features come from the trip and its zones, never from ``tip_amount`` or
    ``total_amount``.
    """
    numeric = [
        "fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "Airport_fee",
    ]
    codes = ["VendorID", "passenger_count", "RatecodeID", PU, DO]
    derived = {
        **_time_features(F.col(PICKUP)),
        "minutes": duration_minutes(F.col(PICKUP), F.col(DROPOFF)),
    }
    data = _zone_features(trips, zones).withColumns(
        {**{c: F.col(c).cast("double") for c in numeric + codes}, **derived}
    )
    features = numeric + codes + list(derived) + ["pu_borough", "pu_service", "do_borough", "do_service"]
    return data, features


def tip_amount_model(trips: DataFrame, zones: DataFrame, max_iter: int = 40) -> Regression:
    """Gradient-boosted trees predicting the tip of card trips; test on months 10 to 12."""
    data, features = tip_features(tip_training_trips(trips), zones)
    return _fit_and_score(data, "tip_amount", features, (1, 9), max_iter)


def duration_training_trips(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Ordinary trips of ``year`` with their duration in minutes."""
    return trips.withColumn("duration_min", duration_minutes(F.col(PICKUP), F.col(DROPOFF))).where(
        in_year(F.col(PICKUP), year)
        & F.col("duration_min").between(1.0, 180.0)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 100)
    )


def duration_features(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, list[str]]:
    """All trips with the features of the duration model (none from the drop-off time), and the features' names."""
    codes = ["VendorID", "RatecodeID", PU, DO, "passenger_count"]
    derived = _time_features(F.col(PICKUP))
    data = _zone_features(trips, zones).withColumns(
        {**{c: F.col(c).cast("double") for c in ["trip_distance", *codes]}, **derived}
    )
    features = ["trip_distance", *codes, *derived, "pu_borough", "pu_service", "do_borough", "do_service"]
    return data, features


def trip_duration_model(trips: DataFrame, zones: DataFrame, max_iter: int = 40) -> Regression:
    """Gradient-boosted trees predicting trip minutes; test on months 10 to 12."""
    data, features = duration_features(duration_training_trips(trips), zones)
    return _fit_and_score(data, "duration_min", features, (1, 9), max_iter)


def hourly_demand_forecast(
    trips: DataFrame, zones: DataFrame, year: int = 2024, month: int = 12, recent_weeks: int = 4
) -> DataFrame:
    """Forecast pickups per borough for every hour of ``month`` from the earlier months.

    Seasonal profile times recent level: the profile is the mean count of
    each (borough, weekday, hour) cell over the months of ``year`` before
    ``month``, zero hours included; the level is how the last
    ``recent_weeks`` weeks before ``month`` compare with that profile.
    Returns the forecast beside the actual count of each hour.

    Everything is aggregated first (one row per borough and hour), so the
    grids and joins below grow with the calendar, not with the trips.
    """

    def ntz(y: int, m: int) -> Column:
        return F.make_timestamp_ntz(F.lit(y), F.lit(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

    start, end = ntz(year, month), ntz(year + month // 12, month % 12 + 1)
    one_hour = F.expr("INTERVAL 1 HOUR")
    located = lookup_join(trips.select(PU, PICKUP), zones, PU, ZONE_ID, {"Borough": "Borough"})
    located = located.where(in_year(F.col(PICKUP), year))
    hourly = count_by(located, ["Borough", hour_start(F.col(PICKUP)).alias("hour_start")], "trips")

    # Every hour of the year up to the end of the forecast month, per borough.
    every_hour = F.sequence(ntz(year, 1), end - one_hour, one_hour)
    filled = fill_slots(hourly, ["Borough"], "hour_start", "trips", every_hour).select(
        "Borough",
        "hour_start",
        iso_weekday(F.col("hour_start")).alias("weekday"),
        F.hour("hour_start").alias("hour"),
        "trips",
    )
    history = filled.where(F.col("hour_start") < start)
    profile = history.groupBy("Borough", "weekday", "hour").agg(F.avg("trips").alias("profile"))

    def with_profile(df: DataFrame, how: str) -> DataFrame:
        cells = profile.select(
            F.col("Borough").alias("__b"), F.col("weekday").alias("__w"), F.col("hour").alias("__hr"), "profile"
        )
        cond = (
            F.col("Borough").eqNullSafe(F.col("__b"))
            & (F.col("weekday") == F.col("__w"))
            & (F.col("hour") == F.col("__hr"))
        )
        return df.join(cells, cond, how).drop("__b", "__w", "__hr")

    recent = history.where(F.col("hour_start") >= start - F.expr(f"INTERVAL {7 * recent_weeks} DAYS"))
    levels = with_profile(recent, "inner").groupBy(F.col("Borough").alias("__b")).agg(
        (F.sum("trips") / F.sum("profile")).alias("level")
    )
    target = with_profile(
        filled.where((F.col("hour_start") >= start) & (F.col("hour_start") < end)), "left"
    )
    forecast = target.join(levels, F.col("Borough").eqNullSafe(F.col("__b")), "left")
    level = F.when(F.col("level").isNull() | F.isnan("level"), F.lit(1.0)).otherwise(F.col("level"))
    return forecast.select(
        "Borough",
        "hour_start",
        (F.coalesce(F.col("profile"), F.lit(0.0)) * level).alias("forecast_trips"),
        F.col("trips").cast("bigint").alias("actual_trips"),
    )


def predict_tip_and_duration(trips: DataFrame, zones: DataFrame, tip_model: str, duration_model: str) -> DataFrame:
    """Add ``predicted_tip`` and ``predicted_duration_min``, from the models that the two training jobs saved.

    Every trip gets both, whatever its year, payment type and missing fields:
    the tip in dollars as if paid by card, the duration also without a drop-off
    time.  The duration's features are among those of the tip, so one set of
    columns serves both models.
    """
    data, features = tip_features(trips, zones)
    scored = data.na.fill(-1.0, subset=features)
    for path, name in ((tip_model, "predicted_tip"), (duration_model, "predicted_duration_min")):
        # Models saved by earlier versions leave a column of feature vectors.
        scored = PipelineModel.load(path).transform(scored).withColumnRenamed("prediction", name).drop("features")
    return scored


def score_trips(model_path: str, trips: DataFrame, zones: DataFrame, target: str) -> DataFrame:
    """Predict ``target`` for every trip with a model saved by the tip or duration job.

    ``target`` is ``tip_amount`` or ``duration_min``.  Trips of any year are
    scored, for the duration also those without a drop-off time; the result
    has the model's feature columns and ``prediction``.
    """
    builders = {"tip_amount": tip_features, "duration_min": duration_features}
    data, features = builders[target](trips, zones)
    return PipelineModel.load(model_path).transform(data.na.fill(-1.0, subset=features))
