"""Estimates from bounded-size sketches and histograms, which are merged across tasks instead of shuffling raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import week_start, utc_date
from roadspan.operators.pairing import (
    weighted_trips,
    filter_valid_detections,
    filter_valid_timestamps,
)
from roadspan.operators.quantiles import cumulative_histogram, quantile
from roadspan.operators.sketches import sketch_by
from roadspan.settings import ENTRY_RADAR, RADARS, DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise, work_folder, write_new
from roadspan.sources.tables import read_detections

TRAVEL_PERCENTILES = (5, 50, 85, 95, 99)

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_HLL_BITS = 14
# 2**15 entries give a theta intersection a standard error under 0.6% of the union.
_THETA_BITS = 15


def _hashed_plates_by_day(detections: DataFrame) -> DataFrame:
    """Select the day and hashed plate. Plates are hashed because the sketches ignore empty strings."""
    return filter_valid_timestamps(detections).select(
        utc_date("ts_ms").alias("day"), F.xxhash64("plate").alias("plate")
    )


def build_daily_plate_sketches(detections: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the plates for each ``day``."""
    return sketch_by(
        _hashed_plates_by_day(filter_valid_detections(detections)),
        ["day"],
        F.hll_sketch_agg("plate", _HLL_BITS),
        F.hll_union_agg,
    )


def estimate_distinct_plates(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct plate count per day, per week and overall by merging the daily sketches."""
    day = F.col("day")
    periods = F.create_map(
        F.lit("day"), day, F.lit("week"), week_start(day), F.lit("all"), F.lit(None)
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("period", "start"), day, "sketch"
        )
        .groupBy("period", "start")
        .agg(
            F.min(day).alias("first_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("plates"),
        )
        .select(
            "period", F.coalesce("start", "first_day").alias("period_start"), "plates"
        )
    )


def estimate_returning_plates(
    detections: DataFrame, max_days_later: int = 7
) -> DataFrame:
    """For each pair of days, estimate how many plates entered on both by intersecting their theta sketches."""
    plates = _hashed_plates_by_day(filter_valid_detections(detections, ENTRY_RADAR))
    sketch_agg = F.theta_sketch_agg("plate", _THETA_BITS)
    sketches = sketch_by(
        plates,
        ["day"],
        sketch_agg,
        lambda sketch: F.theta_union_agg(sketch, _THETA_BITS),
    )
    daily_sketches = materialise(sketches, "daily_plates")
    later_days = F.sequence(F.date_add("day", 1), F.date_add("day", max_days_later))
    returning_count = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "later_sketch")
    )
    return (
        daily_sketches.withColumn("later_day", F.explode(later_days))
        .join(daily_sketches.toDF("later_day", "later_sketch"), "later_day")
        .select("day", "later_day", returning_count.alias("returning_plates"))
    )


def compute_travel_percentiles(
    trips: DataFrame, percentiles: tuple[int, ...] = TRAVEL_PERCENTILES
) -> DataFrame:
    """Compute daily and overall travel time percentiles, weighting each trip by ``copies``.

    Each day is summarised as an exact travel time histogram, whose size is bounded by the pairing range.
    """
    histogram = trips.groupBy(utc_date("ts_ms_a").alias("day"), "travel_ms").agg(
        F.sum("copies").alias("copies")
    )
    by_scope = histogram.withColumn(
        "scope", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    values = F.array(*[quantile("travel_ms", percent) for percent in percentiles])
    return (
        cumulative_histogram(by_scope, ["scope"], "travel_ms", "copies")
        .groupBy("scope")
        .agg(F.max("total").alias("trips"), values.alias("values"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
                "pct", "travel_ms"
            ),
        )
        .select("scope", "pct", "trips", "travel_ms")
    )


def estimate_frequent_plates(detections: DataFrame, one_in_n: int = 2000) -> DataFrame:
    """Find heavy hitters: all plates above ``1 / one_in_n`` of a radar's rows, and none below half that threshold.

    A frequent-items sketch tracking ``12 * one_in_n`` plates has a deterministic error bound of under a
    quarter of the threshold, so filtering at three quarters of the threshold meets both guarantees.
    """
    capacity = F.lit(12 * one_in_n)
    df = detections.filter(
        F.col("radar_id").isin(*RADARS) & F.col("plate").isNotNull()
    ).select("radar_id", "plate")
    sketch_agg = F.call_function("approx_top_k_accumulate", F.col("plate"), capacity)
    sketches = sketch_by(
        df,
        ["radar_id"],
        sketch_agg,
        lambda sketch: F.call_function("approx_top_k_combine", F.col(sketch), capacity),
    )
    radar_counts = df.groupBy("radar_id").agg(F.count("*").alias("radar_rows"))
    top_plates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in_n)
    )
    return (
        sketches.select("radar_id", F.inline(top_plates).alias("plate", "detections"))
        .join(radar_counts, "radar_id")
        .filter(F.col("detections") * one_in_n >= 0.75 * F.col("radar_rows"))
    )


def approx_distinct_plates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct vehicle counts by day, by week and overall, from persisted daily sketches."""
    daily_sketches = build_daily_plate_sketches(read_detections(spark, data_dir))
    return estimate_distinct_plates(
        write_new(daily_sketches, folder or work_folder(spark, "daily_plate_summaries"))
    )


def approx_returning_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of a day's vehicles return on each of the next seven days."""
    return estimate_returning_plates(read_detections(spark, data_dir))


def approx_travel_time_quantiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate daily and overall travel time percentiles, the standard measure of travel time reliability."""
    return compute_travel_percentiles(
        weighted_trips(read_detections(spark, data_dir), rules)
    )


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent plate values per radar, such as placeholders and stuck readings."""
    return estimate_frequent_plates(read_detections(spark, data_dir))
