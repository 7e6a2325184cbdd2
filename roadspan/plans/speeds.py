"""Speed and travel time distributions, and congestion detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    hour_of_day,
    iso_weekday,
    slot_start_ms,
)
from roadspan.operators.clipping import clip_outliers
from roadspan.operators.limits import with_posted_limit
from roadspan.operators.pairing import distinct_trips, filter_plausible_trips
from roadspan.operators.quantiles import (
    count_where,
    cumulative_histogram,
    lower_median,
    quantile,
)
from roadspan.operators.runs import sessionize_spans
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.tables import read_detections, read_table

SPEED_BANDS_KMH = range(30, 201, 5)


def build_speed_histogram(trips: DataFrame, bins: range = SPEED_BANDS_KMH) -> DataFrame:
    """Compute the count and share of trips per speed bin, labelled by upper bound. The outer bins are open-ended."""
    rounded_up = F.ceil(F.col("avg_speed_kmh") / bins.step) * bins.step
    speed_bin = F.greatest(F.lit(bins[0]), F.least(rounded_up, F.lit(bins[-1])))
    all_bins = trips.sparkSession.range(bins.start, bins.stop, bins.step, 1).select(
        "id", F.lit(0)
    )
    weighted_bins = trips.select(
        speed_bin.alias("band"), F.lit(1).alias("trips")
    ).union(all_bins)
    return cumulative_histogram(weighted_bins, [], "band", weight="trips").select(
        F.col("band").cast("int").alias("up_to_kmh"),
        F.col("count").alias("trips"),
        F.try_divide("count", "total").alias("share"),
        F.try_divide("running_sum", "total").alias("cumulative_share"),
    )


def _speed_profile(
    trips: DataFrame, keys: list[str], limit_kmh: Column | float
) -> DataFrame:
    violation_count = count_where(F.col("avg_speed_kmh") > limit_kmh)
    return (
        cumulative_histogram(trips, keys, "avg_speed_kmh")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("trips"),
            (violation_count / F.sum("count")).alias("violation_share"),
            *[
                quantile("avg_speed_kmh", percent).alias(f"p{percent}_kmh")
                for percent in (15, 50, 85)
            ],
        )
    )


def percentiles_by_hour_of_week(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact speed percentiles and the share of violations per weekday and hour of entry."""
    keys = {"weekday": iso_weekday("ts_ms_a"), "hour_of_day": hour_of_day("ts_ms_a")}
    return _speed_profile(trips.withColumns(keys), list(keys), rules.limit_kmh)


def percentiles_by_posted_limit(
    trips: DataFrame, limit_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact speed percentiles and the share of trips above the limit, per posted limit."""
    trips_with_limit = with_posted_limit(
        trips, "ts_ms_a", limit_changes, rules.limit_kmh
    )
    return _speed_profile(trips_with_limit, ["limit_kmh"], F.col("limit_kmh"))


def median_travel_series(trips: DataFrame, time_col: str, width_ms: int) -> DataFrame:
    """Compute the trip count (``trips``) and lower median travel time (``median_ms``) per non-empty time slot."""
    slotted = trips.withColumn("slot_ms", slot_start_ms(time_col, width_ms))
    return (
        cumulative_histogram(slotted, ["slot_ms"], "travel_ms")
        .groupBy("slot_ms")
        .agg(
            F.sum("count").alias("trips"), lower_median("travel_ms").alias("median_ms")
        )
    )


def find_congestion_episodes(
    trips: DataFrame, threshold_ms: int = 3 * MINUTE_MS, window_ms: int = 15 * MINUTE_MS
) -> DataFrame:
    """Merge consecutive windows whose median travel time exceeds ``threshold_ms`` into congestion episodes."""
    congested = median_travel_series(trips, "ts_ms_a", window_ms).filter(
        F.col("median_ms") > threshold_ms
    )
    spans = congested.withColumns(
        {"first_ms": F.col("slot_ms"), "last_ms": F.col("slot_ms") + window_ms}
    )
    episodes = sessionize_spans(
        spans,
        [],
        0,
        F.sum("trips").alias("trips"),
        F.max("median_ms").alias("worst_median_ms"),
    )
    return episodes.select(
        F.timestamp_millis("first_ms").alias("episode_start"),
        F.timestamp_millis("last_ms").alias("episode_end"),
        "trips",
        "worst_median_ms",
    )


def clip_hourly_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the hourly mean and standard deviation of travel times after iteratively removing outliers."""
    clipped = clip_outliers(
        trips.withColumn("hour_ms", slot_start_ms("ts_ms_a", HOUR_MS)),
        "hour_ms",
        "travel_ms",
    )
    return clipped.select(
        F.timestamp_millis("hour_ms").alias("hour_start"),
        F.col("count").alias("trips"),
        "kept",
        "rounds",
        F.col("mean").alias("mean_ms"),
        F.col("stddev").alias("stddev_ms"),
    )


def speed_histogram(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the speed distribution in 5 km/h bins."""
    return build_speed_histogram(
        distinct_trips(read_detections(spark, data_dir), rules)
    )


def weekly_speed_percentiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the 15th, 50th and 85th percentile speeds per hour of the week, to set limits and plan patrols."""
    return percentiles_by_hour_of_week(
        filter_plausible_trips(distinct_trips(read_detections(spark, data_dir), rules)),
        rules,
    )


def posted_limit_compliance(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise speeds per posted limit, to assess whether lowering the limit is effective."""
    trips = filter_plausible_trips(
        distinct_trips(read_detections(spark, data_dir), rules)
    )
    return percentiles_by_posted_limit(
        trips, read_table(spark, data_dir, "limit_changes"), rules
    )


def congestion_episodes(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the periods in which the median travel time exceeded three minutes."""
    return find_congestion_episodes(
        distinct_trips(read_detections(spark, data_dir), rules)
    )


def typical_travel_time(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute hourly travel times, excluding outliers caused by stale pairs, stops and cloned plates."""
    return clip_hourly_travel_times(
        distinct_trips(read_detections(spark, data_dir), rules)
    )
