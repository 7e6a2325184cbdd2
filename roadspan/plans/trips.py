"""Build trips from archived detections, using all-pairs matching or one of three stricter pairing strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.plates import is_normalisable, normalise_plate
from roadspan.operators.copies import collapse_duplicates
from roadspan.operators.neighbours import with_neighbours
from roadspan.operators.pairing import (
    DETECTION_KEY,
    TRIP_KEY,
    build_raw_trips,
    entries,
    exits,
    pair,
    with_trip_metrics,
)
from roadspan.operators.queueing import pair_fifo
from roadspan.settings import RADARS, DEFAULT_RULES, Rules
from roadspan.sources.scratch import work_folder
from roadspan.sources.tables import read_detections
from roadspan.sources.wire import ALL_VEHICLES, LAYOUTS, VIOLATIONS


def pair_nearest(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return trips with no other detection of the same plate, at either radar, between entry and exit."""
    adjacent = with_neighbours(detections, rules.max_travel_ms).filter(
        ~F.col("next_is_entry")
    )
    pairs = adjacent.select(
        "plate", F.col("ts_ms").alias("ts_ms_a"), F.col("next_ts_ms").alias("ts_ms_b")
    )
    return with_trip_metrics(pairs, rules)


def find_invalid_plate_detections(detections: DataFrame) -> DataFrame:
    """Return detections whose plate cannot be normalised to the standard format."""
    return detections.filter(~is_normalisable(F.col("plate")))


def pair_normalised(detections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build distinct trips after normalising plates and radar ids.

    A trip is flagged ``recovered`` if its source rows would not have paired without normalisation.
    """
    plate, radar = F.col("plate"), F.col("radar_id")
    readings = collapse_duplicates(
        detections.select(*DETECTION_KEY).dropna()
    ).withColumns(
        {
            "radar_id": F.upper(F.trim(radar)),
            "as_read": F.when(radar.isin(*RADARS), plate),
        }
    )
    join_sides = [
        select_side(readings, "as_read")
        .filter(is_normalisable(plate))
        .withColumn("plate", normalise_plate(plate))
        for select_side in (entries, exits)
    ]
    is_recovered = F.count_if(F.col("as_read_a") == F.col("as_read_b")) == 0
    return with_trip_metrics(
        pair(*join_sides, rules)
        .groupBy(*TRIP_KEY)
        .agg(is_recovered.alias("recovered")),
        rules,
    )


def trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build all trips from the archive with their speed, violation flag, excess speed and fine."""
    return build_raw_trips(read_detections(spark, data_dir), rules).select(
        *LAYOUTS[ALL_VEHICLES]
    )


def violations(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the archive's speeding trips in the schema of the violations feed."""
    speeding = build_raw_trips(
        read_detections(spark, data_dir), rules.speeding_only()
    ).filter("violation")
    return speeding.select(*LAYOUTS[VIOLATIONS])


def nearest_pair_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build trips from adjacent detections only, so that a second passage is not paired with a stale entry."""
    paired = pair_nearest(read_detections(spark, data_dir), rules)
    return paired.select(*TRIP_KEY, "avg_speed_kmh", "violation", "fine_eur")


def first_in_first_out_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each exit with its plate's oldest unmatched entry (FIFO), which favours the motorist."""
    pairs = pair_fifo(read_detections(spark, data_dir), rules.max_travel_ms)
    return with_trip_metrics(pairs, rules).select(*TRIP_KEY, "avg_speed_kmh")


def cleaned_plate_trips(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Pair on normalised plates, quarantine rows with invalid plates as Parquet, and flag recovered trips."""
    detections = read_detections(spark, data_dir)
    find_invalid_plate_detections(detections).write.parquet(
        folder or work_folder(spark, "invalid_plates")
    )
    return pair_normalised(detections, rules).select(
        *TRIP_KEY, "avg_speed_kmh", "recovered"
    )
