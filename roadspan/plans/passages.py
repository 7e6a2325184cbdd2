"""Detection-level analysis: unmatched, superseded and duplicate detections, and the latest entry per plate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import SECOND_MS
from roadspan.operators.neighbours import find_unpaired_detections, with_neighbours
from roadspan.operators.pairing import (
    entries,
    exits,
    pair,
    collapse_duplicate_detections,
    with_trip_metrics,
)
from roadspan.operators.runs import sessionize_events
from roadspan.settings import EXIT_RADAR, DEFAULT_RULES, Rules
from roadspan.sources.tables import read_detections

DOUBLE_TRIGGER_MS = 2 * SECOND_MS


def classify_unmatched_detections(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unmatched detections with their ``status`` as of the archive's latest ``received_at``."""
    age_ms = detections.agg(F.unix_millis(F.max("received_at"))).scalar() - F.col(
        "ts_ms"
    )
    status = (
        F.when(F.col("radar_id") == EXIT_RADAR, "no_entry")
        .when(age_ms < 0, "future")
        .when(age_ms < rules.max_travel_ms, "in_flight")
        .otherwise("no_exit")
    )
    return find_unpaired_detections(detections, rules.max_travel_ms).withColumn(
        "status", status
    )


def get_latest_passages(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each plate's entry count, its latest entry and the first matching exit, if any."""
    latest_entries = (
        entries(detections)
        .distinct()
        .groupBy("plate")
        .agg(F.count("*").alias("entries"), F.max("ts_ms_a").alias("ts_ms_a"))
    )
    # Use an inner join and a union, because Spark cannot split a skewed key on the nullable side of an outer join.
    matched = pair(latest_entries, exits(detections), rules).select(
        *latest_entries.columns, "ts_ms_b"
    )
    first_exit = (
        matched.unionByName(latest_entries, allowMissingColumns=True)
        .groupBy(*latest_entries.columns)
        .agg(F.min("ts_ms_b").alias("ts_ms_b"))
    )
    return with_trip_metrics(first_exit, rules).select(
        *first_exit.columns, "avg_speed_kmh"
    )


def find_superseded_entries(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find entries followed by another entry of the same plate within the pairing range, with no exit in between."""
    superseded = with_neighbours(detections, rules.max_travel_ms).filter(
        "next_is_entry"
    )
    return superseded.select("plate", "ts_ms", "next_ts_ms")


def deduplicate_passages(
    detections: DataFrame, gap_ms: int = DOUBLE_TRIGGER_MS
) -> DataFrame:
    """Sessionize detections by plate and radar with a maximum gap of ``gap_ms``, returning one row per session."""
    sessions = sessionize_events(
        collapse_duplicate_detections(detections),
        ["plate", "radar_id"],
        "ts_ms",
        gap_ms,
    )
    return sessions.withColumnsRenamed(
        {"first_ms": "ts_ms", "last_ms": "last_ts_ms", "count": "triggers"}
    )


def unmatched_detections(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List vehicles still in the section, entries without an exit and exits without an entry."""
    return classify_unmatched_detections(read_detections(spark, data_dir), rules)


def latest_entry_per_plate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show where each plate was last seen: its latest entry and the exit that followed."""
    return get_latest_passages(read_detections(spark, data_dir), rules)


def superseded_entries(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find entries superseded by the same plate's next entry. These cause spuriously slow trips."""
    return find_superseded_entries(read_detections(spark, data_dir), rules)


def collapse_double_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and double-triggered detections so that no vehicle is counted twice."""
    return deduplicate_passages(read_detections(spark, data_dir))
