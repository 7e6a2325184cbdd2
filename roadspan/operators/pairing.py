"""Pair detections into trips.

A trip is any entry (a detection at radar A) and exit (at radar B) of the same plate, where the exit
follows the entry within the pairing range. All such pairs count, not just the nearest.
Plates and radar ids are compared by exact string match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.functions.clock import is_within_clock_tolerance, format_utc
from roadspan.functions.speed import excess_kmh, fine_eur, speed_kmh
from roadspan.operators.band_join import Band, band_join
from roadspan.operators.copies import collapse_duplicates
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    MAX_PLAUSIBLE_KMH,
    RADARS,
    DEFAULT_RULES,
    Rules,
)

DETECTION_KEY = ["plate", "radar_id", "ts_ms"]
TRIP_KEY = ["plate", "ts_ms_a", "ts_ms_b"]


def filter_valid_detections(detections: DataFrame, *radars: str) -> DataFrame:
    """Keep detections with a non-null plate and timestamp from the given radars (both by default)."""
    has_required_fields = F.col("plate").isNotNull() & F.col("ts_ms").isNotNull()
    return detections.filter(
        has_required_fields & F.col("radar_id").isin(*(radars or RADARS))
    )


def filter_valid_timestamps(detections: DataFrame) -> DataFrame:
    """Keep detections whose event time is within the clock tolerance of their arrival time."""
    return detections.filter(is_within_clock_tolerance("ts_ms", "received_at"))


def deduplicate_detections(detections: DataFrame) -> DataFrame:
    """Return the distinct plate, radar and timestamp combinations of the valid detections."""
    return filter_valid_detections(detections).select(*DETECTION_KEY).distinct()


def collapse_duplicate_detections(detections: DataFrame) -> DataFrame:
    """Collapse each valid detection key to at most a few rows, whose ``copies`` sum to the original row count."""
    return collapse_duplicates(
        filter_valid_detections(detections).select(*DETECTION_KEY)
    )


def entries(detections: DataFrame, *extra: str) -> DataFrame:
    """Select radar A's side of the join: ``plate``, ``ts_ms_a`` and the extra columns with the suffix ``_a``."""
    suffixed_cols = [F.col(name).alias(f"{name}_a") for name in ("ts_ms", *extra)]
    return filter_valid_detections(detections, ENTRY_RADAR).select(
        "plate", *suffixed_cols
    )


def exits(detections: DataFrame, *extra: str) -> DataFrame:
    """Select radar B's side of the join: ``plate``, ``ts_ms_b`` and the extra columns with the suffix ``_b``."""
    suffixed_cols = [F.col(name).alias(f"{name}_b") for name in ("ts_ms", *extra)]
    return filter_valid_detections(detections, EXIT_RADAR).select(
        "plate", *suffixed_cols
    )


def pairing_band(rules: Rules) -> Band:
    """Return the range of travel times that qualify as a trip."""
    return Band(1, rules.max_travel_ms)


def with_trip_metrics(pairs: DataFrame, rules: Rules) -> DataFrame:
    """Add travel time, speed, violation flag, excess speed, fine and formatted entry time to entry-exit pairs."""
    avg_speed = F.col("avg_speed_kmh")
    return (
        pairs.withColumn("travel_ms", F.col("ts_ms_b") - F.col("ts_ms_a"))
        .withColumn("avg_speed_kmh", speed_kmh(F.col("travel_ms"), rules.distance_km))
        .withColumns(
            {
                "violation": avg_speed > rules.limit_kmh,
                "excess_kmh": excess_kmh(avg_speed, rules.limit_kmh),
            }
        )
        .withColumns(
            {
                "fine_eur": fine_eur(F.col("excess_kmh"), rules.fine_steps),
                "detected_at": format_utc("ts_ms_a"),
            }
        )
    )


def pair(
    entry_detections: DataFrame,
    exit_detections: DataFrame,
    rules: Rules,
    distinct: bool = False,
) -> DataFrame:
    """Join entries to their exits and compute the metrics for each trip."""
    pairs = band_join(
        entry_detections,
        exit_detections,
        ["plate"],
        ("ts_ms_a", "ts_ms_b"),
        pairing_band(rules),
        distinct,
    )
    return with_trip_metrics(pairs, rules)


def build_raw_trips(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per entry-exit pair, as the live job publishes them: resent detections duplicate a trip."""
    return pair(entries(detections), exits(detections), rules)


def weighted_trips(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the trips of ``build_raw_trips`` for aggregation, weighted by ``copies`` instead of repeated."""
    collapsed = collapse_duplicate_detections(detections)
    trips = pair(entries(collapsed, "copies"), exits(collapsed, "copies"), rules)
    return trips.withColumn("copies", F.col("copies_a") * F.col("copies_b")).drop(
        "copies_a", "copies_b"
    )


def distinct_trips(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return deduplicated trips, regardless of how often their detections were sent."""
    collapsed = collapse_duplicate_detections(detections)
    return pair(entries(collapsed), exits(collapsed), rules, distinct=True)


def distinct_violations(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated speeding trips, narrowing the join range to skip slower trips."""
    return distinct_trips(detections, rules.speeding_only()).filter("violation")


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips whose average speed is plausible for a single vehicle."""
    return trips.filter(F.col("avg_speed_kmh") <= MAX_PLAUSIBLE_KMH)
