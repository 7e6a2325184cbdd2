"""Maintenance of the published feeds: backfills, compaction and audits."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import MINUTE_MS, hour_start
from roadspan.operators.pairing import TRIP_KEY, build_raw_trips, with_trip_metrics
from roadspan.operators.quantiles import cumulative_histogram, quantile
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.store import PartitionedTable
from roadspan.sources.tables import read_detections, read_table
from roadspan.sources.wire import (
    ALL_VEHICLES,
    TRAFFIC_STATS,
    TRIP_TOPICS,
    VIOLATIONS,
    decode,
    encode_trips,
)


def rebuild_trip_feeds(
    detections: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill trip messages from the archive, overwriting one partition per topic.

    A topic with no new messages is not overwritten and may retain stale data. Each message is therefore
    tagged with a ``backfill`` ID, and messages from earlier runs are filtered out of the result.
    """
    backfill_id = uuid.uuid4().hex
    table = PartitionedTable(
        path,
        "msg_key string, msg_value string, backfill string, topic string",
        ("topic",),
    )
    table.replace(
        encode_trips(build_raw_trips(detections, rules)).withColumn(
            "backfill", F.lit(backfill_id)
        ),
        regroup=False,
    )
    current_run = table.read(detections.sparkSession).filter(
        F.col("backfill") == backfill_id
    )
    return current_run.select("topic", "msg_key", "msg_value")


def compact_window_counts(messages: DataFrame) -> DataFrame:
    """Compact the traffic update log to one row per window, keeping the count from the latest message."""
    window_cols = ["window_start", "window_end"]
    updates = decode(messages, TRAFFIC_STATS).dropna(
        subset=[*window_cols, "vehicles_at_a"]
    )
    return updates.groupBy(*window_cols).agg(
        F.max_by("vehicles_at_a", F.struct("broker_ts", "msg_id")).alias(
            "vehicles_at_a"
        ),
        F.max("vehicles_at_a").alias("max_vehicles"),
        F.count("*").alias("updates"),
        F.max("broker_ts").alias("updated_at"),
    )


def reconcile_trip_feeds(messages: DataFrame) -> DataFrame:
    """Return the violations that do not appear exactly once in each trip feed, classified by ``finding``."""
    is_violation_msg = F.col("topic") == VIOLATIONS
    counts = (
        decode(messages, *TRIP_TOPICS, fields=[*TRIP_KEY, "violation"])
        .dropna(subset=TRIP_KEY)
        .filter(is_violation_msg | F.col("violation"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.count_if(~is_violation_msg).alias("in_all_vehicles"),
            F.count_if(is_violation_msg).alias("in_violations"),
        )
    )
    vehicle_count = F.col("in_all_vehicles")
    violation_count = F.col("in_violations")
    finding = (
        F.when(violation_count == 0, f"missing_in_{VIOLATIONS}")
        .when(vehicle_count == 0, f"missing_in_{ALL_VEHICLES}")
        .otherwise("repeated")
    )
    return counts.filter((vehicle_count != 1) | (violation_count != 1)).withColumn(
        "finding", finding
    )


def audit_published_fines(
    messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the trip messages whose speed or fine is missing or inconsistent with their entry and exit times."""
    published = (
        decode(messages, *TRIP_TOPICS, fields=[*TRIP_KEY, "avg_speed_kmh", "fine_eur"])
        .filter(F.try_subtract("ts_ms_b", "ts_ms_a") > 0)
        .withColumnsRenamed(
            {"avg_speed_kmh": "published_kmh", "fine_eur": "published_eur"}
        )
    )
    comparison = with_trip_metrics(published, rules).select(
        *["msg_id", "topic", "plate", "published_kmh", "published_eur"],
        F.col("avg_speed_kmh").alias("correct_kmh"),
        F.col("fine_eur").alias("correct_eur"),
        F.try_subtract("published_eur", "fine_eur").alias("overcharge_eur"),
    )
    return comparison.filter(
        ~F.equal_null("published_kmh", "correct_kmh")
        | ~F.equal_null("published_eur", "correct_eur")
    )


def measure_publication_delay(messages: DataFrame) -> DataFrame:
    """Measure the latency from a vehicle's exit to its trip's first message, per topic and publication hour."""
    first_published = (
        decode(messages, *TRIP_TOPICS, fields=TRIP_KEY)
        .dropna(subset=TRIP_KEY)
        .groupBy("topic", *TRIP_KEY)
        .agg(F.unix_millis(F.min("broker_ts")).alias("published_ms"))
    )
    group_cols = ["topic", "hour_start"]
    delays = first_published.withColumns(
        {
            "hour_start": hour_start("published_ms"),
            "delay_ms": F.col("published_ms") - F.col("ts_ms_b"),
        }
    )
    return (
        cumulative_histogram(delays, group_cols, "delay_ms", slice_width=MINUTE_MS)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("trips"),
            *[
                quantile("delay_ms", percent).alias(f"p{percent}_ms")
                for percent in (50, 95)
            ],
            F.max("delay_ms").alias("max_ms"),
        )
    )


def trip_messages_backfill(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Backfill both trip feeds from the archive in the exact wire format their consumers expect."""
    return rebuild_trip_feeds(
        read_detections(spark, data_dir),
        folder or work_folder(spark, "trip_feeds"),
        rules,
    )


def traffic_stats_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the traffic update log into a table with one current row per window."""
    compacted = compact_window_counts(read_table(spark, data_dir, "result_messages"))
    return write_new(compacted, folder or work_folder(spark, "window_counts"))


def violation_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile violations between the two trip feeds."""
    return reconcile_trip_feeds(read_table(spark, data_dir, "result_messages"))


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly trip publication latency to detect lag in the streaming job."""
    return measure_publication_delay(read_table(spark, data_dir, "result_messages"))


def published_fine_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the published trips with an incorrect speed or fine."""
    return audit_published_fines(read_table(spark, data_dir, "result_messages"), rules)
