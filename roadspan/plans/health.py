"""Radar and broker health checks: outages, data quality, clock skew, late data and message loss."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    hour_start,
    slot_index,
)
from roadspan.functions.plates import is_unread, is_well_formed
from roadspan.functions.speed import speed_kmh, travel_time_ms
from roadspan.operators.ordered import SlicedWindow
from roadspan.operators.pairing import (
    DETECTION_KEY,
    filter_valid_detections,
    filter_valid_timestamps,
)
from roadspan.operators.quantiles import (
    count_where,
    cumulative_histogram,
    lower_median,
    quantile,
)
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    LIVE,
    RADARS,
    DEFAULT_RULES,
    Rules,
)
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections, read_table

TOLERANCES_S = (10, 60, 300, 900, 1800, 3600)

_OFFSETS_PER_SLICE = 2**18
_MIN_CLOCK_ROWS = 20
_MAX_JITTER_MS = SECOND_MS
_MAX_PROMPT_DELAY_MS = MINUTE_MS
_RADAR_HOUR_KEY = ["radar", "hour_start"]


def find_outages(detections: DataFrame, max_gap_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Find each radar's gaps longer than ``max_gap_ms`` and count the other radar's detections during them.

    Such a gap cannot fit inside a time slot of ``max_gap_ms``, so only the first and last timestamp of
    each slot need to be sorted.
    """
    valid_detections = filter_valid_timestamps(detections).filter(
        F.col("radar_id").isin(*RADARS)
    )
    slots = valid_detections.groupBy("radar_id", slot_index("ts_ms", max_gap_ms)).agg(
        F.min("ts_ms").alias("to_ts_ms"), F.max("ts_ms").alias("last_ms")
    )
    prev_last_ms = F.lag("last_ms").over(
        Window.partitionBy("radar_id").orderBy("to_ts_ms")
    )
    start = F.col("from_ts_ms")
    end = F.col("to_ts_ms")
    gaps = slots.select("radar_id", prev_last_ms.alias("from_ts_ms"), "to_ts_ms")
    outages = materialise(gaps.filter(end - start > max_gap_ms), "outages")

    other_radar = F.when(F.col("radar_id") == ENTRY_RADAR, EXIT_RADAR).otherwise(
        ENTRY_RADAR
    )
    other_detections = valid_detections.select(
        other_radar.alias("radar_id"),
        slot_index("ts_ms", HOUR_MS).alias("hour"),
        "ts_ms",
    )
    outage_hours = outages.withColumn(
        "hour",
        F.explode(F.sequence(slot_index(start, HOUR_MS), slot_index(end, HOUR_MS))),
    )
    during_outage = other_detections.join(outage_hours, ["radar_id", "hour"]).filter(
        F.col("ts_ms").between(start + 1, end - 1)
    )
    return (
        during_outage.unionByName(outages, allowMissingColumns=True)
        .groupBy(*outages.columns)
        .agg(F.count("ts_ms").alias("other_radar_rows"))
    )


def _with_delay(detections: DataFrame) -> DataFrame:
    received_ms = F.unix_millis("received_at")
    return detections.withColumns(
        {
            "radar": F.when(
                F.col("radar_id").isin(*RADARS), F.col("radar_id")
            ).otherwise("other"),
            "hour_start": hour_start(received_ms),
            "delay_ms": received_ms - F.col("ts_ms"),
        }
    )


def _median_delays(detections: DataFrame) -> DataFrame:
    delays = _with_delay(detections).filter(F.col("ts_ms").isNotNull())
    histogram = cumulative_histogram(
        delays, _RADAR_HOUR_KEY, "delay_ms", slice_width=MINUTE_MS
    )
    return histogram.groupBy(*_RADAR_HOUR_KEY).agg(
        lower_median("delay_ms").alias("median_delay_ms")
    )


def compute_hourly_quality(
    detections: DataFrame, late_threshold_ms: int = LIVE.trip_lateness_ms
) -> DataFrame:
    """Compute data quality issue counts and the median delay per radar and arrival hour."""
    plate = F.col("plate")
    issue_counts = (
        _with_delay(detections)
        .groupBy(*_RADAR_HOUR_KEY, *DETECTION_KEY)
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("delay_ms") > late_threshold_ms).alias("late"),
        )
        .groupBy(*_RADAR_HOUR_KEY)
        .agg(
            F.sum("count").alias("detections"),
            count_where(is_unread(plate)).alias("unread"),
            count_where(~is_unread(plate) & ~is_well_formed(plate)).alias("malformed"),
            count_where(F.col("ts_ms").isNull()).alias("no_time"),
            F.sum(F.col("count") - 1).alias("resent"),
            F.sum("late").alias("late"),
        )
    )
    return issue_counts.join(_median_delays(detections), _RADAR_HOUR_KEY, "left")


def _baseline_delays(detections: DataFrame) -> DataFrame:
    """Return the baseline (p10) delay per radar and event-time hour, or null if there is no stable baseline.

    A backlog adds queueing time, which is either variable or long, whereas a clock offset
    shifts all rows equally.
    """
    delays = _with_delay(
        filter_valid_timestamps(detections).filter(F.col("radar_id").isin(*RADARS))
    )
    by_event_hour = delays.withColumn("hour_start", hour_start("ts_ms"))
    p10 = quantile("delay_ms", 10)
    p20 = quantile("delay_ms", 20)
    is_stable = (p20 - p10 <= _MAX_JITTER_MS) & (p10 <= _MAX_PROMPT_DELAY_MS)
    baseline = F.when(is_stable & (F.max("total") >= _MIN_CLOCK_ROWS), p10).alias(
        "delay_ms"
    )
    return (
        cumulative_histogram(
            by_event_hour, _RADAR_HOUR_KEY, "delay_ms", slice_width=MINUTE_MS
        )
        .groupBy(*_RADAR_HOUR_KEY)
        .agg(baseline)
    )


def estimate_clock_skew(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate how far radar B's clock was ahead of radar A's per hour, and the effect on measured speed.

    Both radars use the same network, so a difference in their baseline delays indicates clock skew. The skew is
    null for hours in which either radar has too few rows, or a delay that a backlog could also explain.
    ``limit_reads_kmh`` is the speed that would be measured for a vehicle driving exactly at the limit.
    """
    delays = (
        _baseline_delays(detections)
        .groupBy("hour_start")
        .pivot("radar", list(RADARS))
        .max("delay_ms")
    )
    measured_ms = travel_time_ms(F.lit(rules.limit_kmh), rules.distance_km) + F.col(
        "skew_ms"
    )
    return (
        delays.toDF("hour_start", "delay_a_ms", "delay_b_ms")
        .withColumn("skew_ms", F.col("delay_a_ms") - F.col("delay_b_ms"))
        .withColumn(
            "limit_reads_kmh",
            F.when(measured_ms > 0, speed_kmh(measured_ms, rules.distance_km)),
        )
    )


def _count_by_lag(
    events: DataFrame, bucket_fn: Callable[[Column], Column]
) -> DataFrame:
    """Count events (``radar_id``, ``arrival_us``, ``ts_ms``) by lag bucket. ``bucket_fn`` must be non-decreasing.

    Lag is measured against the high-water mark, the maximum event time over earlier arrivals. If the oldest and
    newest events of an arrival timestamp share a bucket, all of its events do. Only timestamps that span several
    buckets are joined back to their events, so even a large burst is never sorted in a single task.
    """
    arrivals = events.groupBy("arrival_us", "radar_id").agg(
        F.min("ts_ms").alias("oldest_ms"),
        F.max("ts_ms").alias("ts_ms"),
        F.count("*").alias("count"),
    )
    high_water_mark = F.col("earlier_max")
    max_bucket = bucket_fn(high_water_mark - F.col("oldest_ms"))
    min_bucket = bucket_fn(high_water_mark - F.col("ts_ms"))
    multi_bucket_cols = [
        F.when(max_bucket != min_bucket, F.col(name)).alias(name)
        for name in ("arrival_us", "earlier_max")
    ]
    bucket_counts = materialise(
        SlicedWindow(["radar_id"], "arrival_us", MINUTE_MS * 1_000)
        .with_earlier_max(arrivals, "ts_ms", ungrouped=events)
        .groupBy("radar_id", min_bucket.alias("grade"), *multi_bucket_cols)
        .agg(F.sum("count").alias("count")),
        "graded_arrivals",
    )
    single_bucket = bucket_counts.filter(F.col("arrival_us").isNull()).select(
        "radar_id", "grade", "count"
    )
    multi_bucket = events.join(bucket_counts, ["arrival_us", "radar_id"])
    return single_bucket.union(
        multi_bucket.select(
            "radar_id", bucket_fn(high_water_mark - F.col("ts_ms")), F.lit(1)
        )
    )


def compute_watermark_loss(
    detections: DataFrame,
    tolerances_s: Sequence[int] = TOLERANCES_S,
    max_lead_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count the detections per radar that a watermark would have dropped at each lateness tolerance.

    A row's lag is the latest event time previously received from its radar minus its own event time. Rows whose
    event time is more than ``max_lead_ms`` ahead of their arrival time are excluded.
    """

    def max_tolerance_reached(lag_ms: Column) -> Column:
        return F.greatest(
            F.lit(-1),
            *[
                F.when(lag_ms >= seconds * SECOND_MS, seconds)
                for seconds in tolerances_s
            ],
        )

    valid_detections = filter_valid_detections(detections).filter(
        F.col("ts_ms") <= F.unix_millis("received_at") + max_lead_ms
    )
    events = valid_detections.select(
        "radar_id", F.unix_micros("received_at").alias("arrival_us"), "ts_ms"
    )
    return (
        _count_by_lag(events, max_tolerance_reached)
        .withColumn("tolerance_s", F.explode(F.lit(list(tolerances_s))))
        .groupBy("radar_id", "tolerance_s")
        .agg(
            F.sum("count").alias("detections"),
            count_where(F.col("grade") >= F.col("tolerance_s")).alias("lost"),
        )
        .withColumn("lost_share", F.col("lost") / F.col("detections"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges in each topic partition, with the broker timestamps before and after each."""
    partition_cols = ["topic", "msg_partition"]
    offsets = messages.select(*partition_cols, "msg_offset", "broker_ts")
    offset = F.col("msg_offset")
    prev_offset = F.col("prev_msg_offset")
    return (
        SlicedWindow(partition_cols, "msg_offset", _OFFSETS_PER_SLICE)
        .with_previous(offsets)
        .filter(offset - prev_offset > 1)
        .select(
            *partition_cols,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("prev_broker_ts").alias("before_ts"),
            F.col("broker_ts").alias("after_ts"),
        )
    )


def radar_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find radar outages and report whether the other radar detected traffic during them."""
    return find_outages(read_detections(spark, data_dir))


def radar_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unread and malformed plates, resends and delays per radar and hour."""
    return compute_hourly_quality(read_detections(spark, data_dir))


def radar_clock_skew(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the hourly clock skew between the two radars, since it affects every speed measurement."""
    return estimate_clock_skew(read_detections(spark, data_dir), rules)


def lateness_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many detections would be dropped at each lateness tolerance."""
    return compute_watermark_loss(read_detections(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use offset gaps to detect messages lost by the broker, which the streaming job silently skips."""
    radar_gaps, result_gaps = (
        find_offset_gaps(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("source"), "*"
        )
        for name in ("radar_messages", "result_messages")
    )
    return radar_gaps.unionByName(result_gaps)
