"""Validate radar detections against passages recorded by on-board vehicle loggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import SECOND_MS, slot_index, utc_date
from roadspan.functions.speed import travel_time_ms
from roadspan.operators.band_join import Band, band_join
from roadspan.operators.pairing import entries, exits, pair, filter_valid_detections
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    MAX_PLAUSIBLE_KMH,
    DEFAULT_RULES,
    Rules,
)
from roadspan.sources.tables import read_detections, read_table
from roadspan.sources.wire import encode_detections

# Lower speeds are logger error codes, or passages too long to be paired.
MIN_LOGGED_KMH = 6.0
LOGGER_CLOCK_TOLERANCE_MS = 5 * SECOND_MS
CAPTURE_TOLERANCE_MS = 10 * SECOND_MS

_LOG_KEY = ["plate", "logged_ms", "speed_kmh"]


def clean_speed_logs(speed_logs: DataFrame) -> DataFrame:
    """Drop logs with nulls or implausible speeds and return distinct ``plate``, ``logged_ms``, ``speed_kmh`` rows."""
    valid_logs = speed_logs.dropna().filter(
        F.col("speed_kmh").between(MIN_LOGGED_KMH, MAX_PLAUSIBLE_KMH)
    )
    return (
        valid_logs.withColumnRenamed("ts_ms_a", "logged_ms")
        .select(*_LOG_KEY)
        .distinct()
    )


def join_logs_to_trips(
    logs: DataFrame, detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each log to the distinct trips of its plate that start within the logger clock tolerance.

    Entries are joined to the logs before pairing, so only the matching trips are built.
    """
    tolerance_band = Band.around(LOGGER_CLOCK_TOLERANCE_MS)
    logged_entries = band_join(
        entries(detections), logs, ["plate"], ("ts_ms_a", "logged_ms"), tolerance_band
    ).distinct()
    trips = pair(logged_entries, exits(detections), rules)
    return trips.select(
        *_LOG_KEY, "ts_ms_a", "ts_ms_b", "travel_ms", "avg_speed_kmh"
    ).distinct()


def audit_speeds(
    logs: DataFrame, detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each log's speed and violation verdict with those of the radar trip nearest in time."""
    nearest_sort_key = F.struct(
        F.abs(F.col("ts_ms_a") - F.col("logged_ms")), "ts_ms_a", "ts_ms_b"
    )
    nearest_trips = (
        join_logs_to_trips(logs, detections, rules)
        .groupBy(*_LOG_KEY)
        .agg(F.min_by("avg_speed_kmh", nearest_sort_key).alias("radar_kmh"))
    )
    radar_kmh = F.col("radar_kmh")
    logged_kmh = F.col("speed_kmh")
    is_radar_violation = radar_kmh > rules.limit_kmh
    is_logged_violation = logged_kmh > rules.limit_kmh
    verdict = (
        F.when(radar_kmh.isNull(), "untimed")
        .when(is_radar_violation == is_logged_violation, "agree")
        .when(is_radar_violation, "false_alarm")
        .otherwise("missed")
    )
    audited = logs.join(nearest_trips, _LOG_KEY, "left").withColumnRenamed(
        "logged_ms", "ts_ms_a"
    )
    return audited.withColumns(
        {"error_kmh": radar_kmh - logged_kmh, "verdict": verdict}
    )


def expected_detections(logs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode each logged passage into its expected entry and exit detections (``radar_id``, ``ts_ms``)."""
    entry_ms = F.col("logged_ms")
    exit_ms = entry_ms + travel_time_ms(F.col("speed_kmh"), rules.distance_km)
    ts_by_radar = F.create_map(F.lit(ENTRY_RADAR), entry_ms, F.lit(EXIT_RADAR), exit_ms)
    return logs.select("*", F.explode(ts_by_radar).alias("radar_id", "ts_ms"))


def compute_capture_rates(
    expected: DataFrame, detections: DataFrame, tolerance_ms: int = CAPTURE_TOLERANCE_MS
) -> DataFrame:
    """Compute the share of expected detections with an actual one within ``tolerance_ms``, per radar and day.

    Slots are as wide as the tolerance interval, so each interval covers the end of one slot and the
    start of the next. Checking each slot's min and max timestamp is therefore enough, and each probe
    joins to at most one row, even for a hot key.
    """
    width_ms = 2 * tolerance_ms
    earliest = F.col("ts_ms") - tolerance_ms
    latest = F.col("ts_ms") + tolerance_ms
    slot_key = ["slot", "plate", "radar_id"]
    slot_bounds = (
        filter_valid_detections(detections)
        .withColumn("slot", slot_index("ts_ms", width_ms))
        .groupBy(*slot_key)
        .agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    )
    probes = expected.withColumn(
        "slot",
        F.explode(
            F.array(slot_index(earliest, width_ms), slot_index(latest, width_ms))
        ),
    )
    matches = probes.join(slot_bounds, slot_key).filter(
        (F.col("last_ms") >= earliest) & (F.col("first_ms") <= latest)
    )
    captured = (
        matches.select(*expected.columns).distinct().withColumn("hit", F.lit(True))
    )
    return (
        expected.withColumn("hit", F.lit(False))
        .unionByName(captured)
        .groupBy("radar_id", utc_date("ts_ms").alias("day"))
        .agg(
            F.count_if(~F.col("hit")).alias("expected"),
            F.count_if("hit").alias("captured"),
        )
        .withColumn("capture_rate", F.col("captured") / F.col("expected"))
    )


def speed_accuracy_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare radar and logged speeds for each passage and flag incorrect violation verdicts."""
    logs = clean_speed_logs(read_table(spark, data_dir, "speed_logs"))
    return audit_speeds(logs, read_detections(spark, data_dir), rules)


def radar_capture_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how often each radar detected a vehicle that is known to have passed it."""
    logs = clean_speed_logs(read_table(spark, data_dir, "speed_logs"))
    return compute_capture_rates(
        expected_detections(logs, rules), read_detections(spark, data_dir)
    )


def logged_passage_messages(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Encode logged passages as radar messages with known speeds, for acceptance testing a new deployment."""
    logs = clean_speed_logs(read_table(spark, data_dir, "speed_logs"))
    return encode_detections(expected_detections(logs, rules))
