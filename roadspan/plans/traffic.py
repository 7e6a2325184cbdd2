"""Traffic volume over time: counts, peaks, anomalies, occupancy and headways.

Rows are pre-aggregated into counts per time slot. Window functions then run over those counts, so
their input size depends on the time range rather than on traffic volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    format_duration,
    hour_of_day,
    hour_start,
    ms_to_timestamp,
    is_weekend,
    slot_start_ms,
    utc_date,
)
from roadspan.operators.ordered import SlicedWindow
from roadspan.operators.pairing import (
    distinct_trips,
    filter_valid_detections,
    filter_valid_timestamps,
)
from roadspan.operators.quantiles import count_where, cumulative_histogram, lower_median
from roadspan.operators.series import (
    count_per_slot,
    fill_missing_slots,
    with_lookback_columns,
)
from roadspan.settings import ENTRY_RADAR, DEFAULT_RULES, TRAFFIC_WINDOW_MS, Rules
from roadspan.sources.tables import read_detections
from roadspan.sources.wire import window_count_json

CLOSE_HEADWAY_MS = 2 * SECOND_MS

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_STDDEV = 1.4826

_QUARTER_MINUTES = 15


def count_windows(
    entry_events: DataFrame, window_ms: int = TRAFFIC_WINDOW_MS
) -> DataFrame:
    """Count the entries of a batch or streaming DataFrame in tumbling windows on ``event_time``."""
    counts = entry_events.groupBy(
        F.window("event_time", format_duration(window_ms))
    ).count()
    return counts.select("window.*", "count").toDF(
        "window_start", "window_end", "vehicles_at_a"
    )


def build_entry_series(detections: DataFrame, width_ms: int) -> DataFrame:
    """Build a gap-filled entry ``count`` per slot for each day with entries, excluding invalid timestamps."""
    slot_counts = count_per_slot(
        filter_valid_timestamps(filter_valid_detections(detections, ENTRY_RADAR)),
        "ts_ms",
        width_ms,
    )
    return fill_missing_slots(slot_counts, width_ms)


def with_moving_sums(series: DataFrame) -> DataFrame:
    """Return each slot's count with a five-minute moving sum and a daily running total."""
    lookback_ms = 5 * MINUTE_MS - 1

    def build_moving_sum(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "last_5_min": F.sum("count").over(
                window_spec.rangeBetween(-lookback_ms, Window.currentRow)
            )
        }

    return with_lookback_columns(series, lookback_ms, build_moving_sum).select(
        F.timestamp_millis("slot_ms").alias("window_start"),
        F.col("count").alias("vehicles_at_a"),
        "last_5_min",
        F.sum("count")
        .over(Window.partitionBy(utc_date("slot_ms")).orderBy("slot_ms"))
        .alias("day_total"),
    )


def find_peak_hours(minute_counts: DataFrame) -> DataFrame:
    """Find each day's busiest 60 minutes and their peak hour factor. The per-minute series must have no gaps."""
    day_window = Window.partitionBy("day").orderBy("slot_ms")
    quarter_counts = [
        F.lead("quarter", i * _QUARTER_MINUTES).over(day_window) for i in range(4)
    ]
    rolling_hours = (
        minute_counts.withColumn("day", utc_date("slot_ms"))
        .withColumn(
            "quarter",
            F.sum("count").over(day_window.rowsBetween(0, _QUARTER_MINUTES - 1)),
        )
        .withColumns(
            {"vehicles": sum(quarter_counts), "fullest": F.greatest(*quarter_counts)}
        )
    )
    ends_same_day = (
        F.col("slot_ms") + HOUR_MS <= slot_start_ms("slot_ms", DAY_MS) + DAY_MS
    )
    peak = F.max(
        F.when(
            ends_same_day,
            F.struct("vehicles", (-F.col("slot_ms")).alias("earliness"), "fullest"),
        )
    )
    return rolling_hours.groupBy("day").agg(
        F.sum("count").alias("day_vehicles"),
        F.timestamp_millis(-peak["earliness"]).alias("peak_start"),
        peak["vehicles"].alias("peak_vehicles"),
        (peak["vehicles"] / (4 * peak["fullest"])).alias("peak_hour_factor"),
    )


def score_hourly_anomalies(
    hourly_counts: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute a robust z-score for each hourly count against the same hour of day and day type (weekday or weekend)."""
    baseline_window = Window.partitionBy("hour_of_day", "weekend")
    deviation = F.col("count") - F.col("usual")
    scored = (
        hourly_counts.withColumns(
            {"hour_of_day": hour_of_day("slot_ms"), "weekend": is_weekend("slot_ms")}
        )
        .withColumn("usual", F.median("count").over(baseline_window))
        .withColumn(
            "score",
            deviation
            / F.greatest(
                MAD_TO_STDDEV * F.median(F.abs(deviation)).over(baseline_window),
                F.lit(1.0),
            ),
        )
    )
    return scored.select(
        F.timestamp_millis("slot_ms").alias("hour_start"),
        F.col("count").alias("vehicles"),
        "usual",
        "score",
        (F.abs("score") > threshold).alias("anomaly"),
    )


def measure_occupancy(trips: DataFrame) -> DataFrame:
    """Compute the peak and mean number of vehicles inside the section per hour.

    Trips are split at hour boundaries, and each segment emits +1 at its start and -1 at its end.
    Each hour's running sum therefore starts from zero and can be computed independently, over at
    most one net delta per millisecond.
    """
    hour = F.col("hour_ms")
    hour_end = F.col("hour_ms") + HOUR_MS
    spanned_hours = F.sequence(
        slot_start_ms("ts_ms_a", HOUR_MS), F.col("ts_ms_b") - 1, F.lit(HOUR_MS)
    )
    delta_events = F.array(
        F.struct(F.greatest("ts_ms_a", hour).alias("ts_ms"), F.lit(1).alias("change")),
        F.struct(
            F.least("ts_ms_b", hour_end).alias("ts_ms"), F.lit(-1).alias("change")
        ),
    )
    running_window = (
        Window.partitionBy(hour)
        .orderBy("ts_ms")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    occupancy = (
        trips.withColumn("hour_ms", F.explode(spanned_hours))
        .select(hour, F.inline(delta_events))
        .groupBy(hour, "ts_ms")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "inside": F.sum("change").over(running_window),
                "left_ms": hour_end - F.col("ts_ms"),
            }
        )
    )
    highest_then_earliest = F.col("inside") * (HOUR_MS + 1) + F.col("left_ms")
    hourly = occupancy.groupBy(hour).agg(
        F.max("inside").alias("peak_vehicles"),
        F.max_by("ts_ms", highest_then_earliest).alias("peak_ts_ms"),
        (F.sum(F.col("change") * F.col("left_ms")) / HOUR_MS).alias("mean_vehicles"),
    )
    return hourly.select(
        F.timestamp_millis(hour).alias("hour_start"), *hourly.columns[1:]
    )


def profile_headways(detections: DataFrame) -> DataFrame:
    """Summarise headways (the time between consecutive vehicles) per radar and hour."""
    valid_detections = filter_valid_timestamps(filter_valid_detections(detections))
    timestamp_counts = valid_detections.groupBy("radar_id", "ts_ms").agg(
        F.count_distinct("plate").alias("vehicles")
    )
    # When vehicles share a timestamp, one gets the gap to the previous timestamp and the rest get zero headway.
    weighted_gaps = F.array(
        F.struct(
            (F.col("ts_ms") - F.col("earlier_max")).alias("headway_ms"),
            F.lit(1).alias("vehicles"),
        ),
        F.struct(
            F.lit(0).alias("headway_ms"), (F.col("vehicles") - 1).alias("vehicles")
        ),
    )
    headways = (
        SlicedWindow(["radar_id"], "ts_ms", 5 * MINUTE_MS)
        .with_earlier_max(timestamp_counts, "ts_ms", ungrouped=valid_detections)
        .select(
            "radar_id", hour_start("ts_ms").alias("hour_start"), F.inline(weighted_gaps)
        )
        .filter(F.col("headway_ms").isNotNull() & (F.col("vehicles") > 0))
    )
    keys = ["radar_id", "hour_start"]
    return (
        cumulative_histogram(headways, keys, "headway_ms", weight="vehicles")
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("headways"),
            count_where(F.col("headway_ms") < CLOSE_HEADWAY_MS).alias(
                "close_followers"
            ),
            lower_median("headway_ms").alias("median_ms"),
            F.max("headway_ms").alias("max_ms"),
        )
    )


def traffic_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 30-second counts at radar A from the archive, each with its JSON message."""
    entry_events = filter_valid_detections(
        read_detections(spark, data_dir), ENTRY_RADAR
    ).withColumn("event_time", ms_to_timestamp("ts_ms"))
    return count_windows(entry_events).withColumn("msg_value", window_count_json())


def traffic_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 30-second series at radar A with a moving sum and a daily running total."""
    return with_moving_sums(
        build_entry_series(read_detections(spark, data_dir), TRAFFIC_WINDOW_MS)
    )


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest 60 minutes at radar A, for capacity planning."""
    return find_peak_hours(
        build_entry_series(read_detections(spark, data_dir), MINUTE_MS)
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours with unusual traffic at radar A: closures, surges and counting faults."""
    return score_hourly_anomalies(
        build_entry_series(read_detections(spark, data_dir), HOUR_MS)
    )


def section_occupancy(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure hourly section occupancy, counting only vehicles with a matched entry and exit."""
    return measure_occupancy(distinct_trips(read_detections(spark, data_dir), rules))


def headway_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the gaps between successive vehicles at each radar, and count close followers."""
    return profile_headways(read_detections(spark, data_dir))
