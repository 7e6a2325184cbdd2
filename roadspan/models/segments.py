"""Cluster frequent vehicles by trip count, speed and time of day using k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import hour_of_day
from roadspan.operators.pairing import distinct_trips, filter_plausible_trips
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections

NIGHT_END_HOUR = 6

_MAX_STARTS, _MAX_STEPS = 8, 50
# A clustering with a higher fraction of unexplained variance is probably a poor local optimum.
_TARGET_UNEXPLAINED_VARIANCE = 0.45
_VARIANCE_EPSILON = 1e-12

_log = logging.getLogger(__name__)


def build_vehicle_profiles(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Build a driving profile for each plate with at least ``min_trips`` trips."""
    profiles = trips.groupBy("plate").agg(
        F.count("*").alias("trips"),
        F.avg("avg_speed_kmh").alias("mean_kmh"),
        F.avg(F.col("violation").cast("int")).alias("violation_share"),
        F.avg((hour_of_day("ts_ms_a") < NIGHT_END_HOUR).cast("int")).alias(
            "night_share"
        ),
    )
    return profiles.filter(F.col("trips") >= min_trips)


def _feature_columns() -> list[Column]:
    return [
        F.log("trips"),
        F.col("mean_kmh"),
        F.col("violation_share"),
        F.col("night_share"),
    ]


def _fit_best_kmeans(
    points: DataFrame, n_segments: int, total_variance: float
) -> KMeansModel:
    fits = []
    for seed in range(_MAX_STARTS):
        fits.append(
            KMeans(
                k=n_segments,
                seed=seed,
                maxIter=_MAX_STEPS,
                tol=0.01,
                predictionCol="segment",
            ).fit(points)
        )
        if (
            fits[-1].summary.trainingCost
            <= _TARGET_UNEXPLAINED_VARIANCE * total_variance
        ):
            break
    else:
        _log.warning(
            "each of %d starts left over %.0f%% of the variance",
            _MAX_STARTS,
            100 * _TARGET_UNEXPLAINED_VARIANCE,
        )
    best_fit = min(fits, key=lambda fit: fit.summary.trainingCost)
    if best_fit.summary.numIter >= _MAX_STEPS:
        _log.warning("the segments were still moving after %d steps", _MAX_STEPS)
    return best_fit


def segment_vehicles(profiles: DataFrame, n_segments: int = 4) -> DataFrame:
    """Assign a ``segment`` to each vehicle. Materialise ``profiles`` first, as it is scanned several times."""
    stats_expr = F.array(
        *[
            F.struct(F.avg(feature), F.stddev_pop(feature))
            for feature in _feature_columns()
        ]
    )
    n_vehicles, feature_stats = profiles.agg(F.count("*"), stats_expr).first()
    standardised = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(
            _feature_columns(), feature_stats, strict=True
        )
        if n_vehicles and stddev > _VARIANCE_EPSILON
    ]
    if not standardised:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    return (
        _fit_best_kmeans(points, n_segments, n_vehicles * len(standardised))
        .transform(points)
        .drop("features")
    )


def driver_segments(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster frequent vehicles into four segments by trip count, speed, violation rate and night driving."""
    profiles = build_vehicle_profiles(
        filter_plausible_trips(distinct_trips(read_detections(spark, data_dir), rules))
    )
    return segment_vehicles(materialise(profiles, "habits"))
