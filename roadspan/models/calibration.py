"""Estimate the true distance between the radars from logged speeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import HOUR_MS
from roadspan.plans.loggers import clean_speed_logs, join_logs_to_trips
from roadspan.settings import MAX_PLAUSIBLE_KMH, DEFAULT_RULES, Rules
from roadspan.sources.tables import read_detections, read_table

PRECISION = 5e-5


def fit_distance(observations_df: DataFrame) -> DataFrame:
    """Return one row with the distance that minimises the total absolute speed error.

    Each observation (``speed_kmh``, ``travel_ms``) implies a distance, and its speed error is the
    distance error divided by its travel time. The optimum is therefore the median of the implied
    distances, weighted by inverse travel time. It is computed from a log-scale histogram whose
    size depends only on ``PRECISION``.
    """
    implied_km = F.col("speed_kmh") * F.col("travel_ms") / HOUR_MS
    # Decimal sums are order-independent, so an exact tie always resolves to the smaller distance.
    weight = (HOUR_MS / F.col("travel_ms")).cast("decimal(18, 10)")
    histogram_df = observations_df.groupBy(F.floor(F.log(implied_km) / PRECISION)).agg(
        F.min(implied_km).alias("km"),
        F.sum(weight).alias("weight"),
        F.count("*").alias("count"),
    )
    distance_window = Window.orderBy("km")
    total_weight = F.sum("weight").over(
        distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return histogram_df.withColumn(
        "upper_half", 2 * F.sum("weight").over(distance_window) >= total_weight
    ).agg(
        F.zeroifnull(F.sum("count")).alias("observations"),
        F.min(F.when(F.col("upper_half"), F.col("km"))).alias("distance_km"),
    )


def distance_calibration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the distance from vehicle speed logs, to validate the configured value that all fines depend on."""
    min_travel_ms = round(rules.distance_km / MAX_PLAUSIBLE_KMH * HOUR_MS)
    logs_df = clean_speed_logs(read_table(spark, data_dir, "speed_logs"))
    trips_df = join_logs_to_trips(logs_df, read_detections(spark, data_dir), rules)
    return fit_distance(trips_df.filter(F.col("travel_ms") >= min_travel_ms))
