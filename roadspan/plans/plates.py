"""Plate analysis: usage profiles and detection of misread or cloned plates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import utc_date
from roadspan.functions.plates import (
    PLATE_LENGTH,
    differ_in_one_character,
    one_character_masks,
)
from roadspan.operators.band_join import band_join
from roadspan.operators.components import connected_components
from roadspan.operators.neighbours import find_unpaired_detections
from roadspan.operators.pairing import (
    deduplicate_detections,
    distinct_trips,
    entries,
    exits,
    pairing_band,
)
from roadspan.settings import MAX_PLAUSIBLE_KMH, DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections


def profile_plates(trips: DataFrame) -> DataFrame:
    """Aggregate trip and violation counts, active days, speeds and fines per plate."""
    return trips.groupBy("plate").agg(
        F.count("*").alias("trips"),
        F.count_if("violation").alias("violations"),
        F.sum("fine_eur").alias("total_eur"),
        F.count_distinct(utc_date("ts_ms_a")).alias("active_days"),
        F.min("ts_ms_a").alias("first_ts_ms"),
        F.max("ts_ms_a").alias("last_ts_ms"),
        F.avg("avg_speed_kmh").alias("mean_kmh"),
        F.max("avg_speed_kmh").alias("max_kmh"),
    )


def find_suspected_clones(trips: DataFrame, min_days: int = 2) -> DataFrame:
    """Find plates with implausible speeds on at least ``min_days`` days, each with its fastest trip as an example."""
    is_implausible = F.col("avg_speed_kmh") > MAX_PLAUSIBLE_KMH
    # A suspect's fastest trip is always implausible, so plausible trips are pre-aggregated to one count per plate.
    grouping_cols = [
        F.when(is_implausible, F.col(name)).alias(name)
        for name in ("travel_ms", "ts_ms_a")
    ]
    trip_counts = trips.groupBy("plate", *grouping_cols).count()
    fastest = F.min(
        F.when(F.col("travel_ms").isNotNull(), F.struct("travel_ms", "ts_ms_a"))
    )
    plate_stats = trip_counts.groupBy("plate").agg(
        F.sum("count").alias("trips"),
        F.count("travel_ms").alias("impossible_trips"),
        F.count_distinct(utc_date("ts_ms_a")).alias("impossible_days"),
        fastest["travel_ms"].alias("min_travel_ms"),
        fastest["ts_ms_a"].alias("example_ts_ms_a"),
    )
    return plate_stats.filter(F.col("impossible_days") >= min_days)


def find_misread_candidates(
    detections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join unmatched entries and exits within the pairing range whose full-length plates differ in one character.

    Each detection gets three blocking keys, each masking a third of the plate's positions. An equi-join
    on these keys finds every candidate once, and compares only plates that agree in six characters.
    """
    full_length = detections.filter(F.length("plate") == PLATE_LENGTH)
    unmatched = materialise(
        find_unpaired_detections(full_length, rules.max_travel_ms), "leftovers"
    )

    def explode_masks(df: DataFrame, plate_alias: str) -> DataFrame:
        return df.withColumn(
            "mask", F.explode(one_character_masks(F.col("plate")))
        ).withColumnRenamed("plate", plate_alias)

    join_sides = explode_masks(entries(unmatched), "plate_a"), explode_masks(
        exits(unmatched), "plate_b"
    )
    candidates = band_join(
        *join_sides, ["mask"], ("ts_ms_a", "ts_ms_b"), pairing_band(rules)
    ).drop("mask")
    return candidates.filter(
        differ_in_one_character(F.col("plate_a"), F.col("plate_b"))
    )


def annotate_candidates(candidates: DataFrame) -> DataFrame:
    """Add the travel time and a ``sole`` flag, true when neither detection has another candidate match."""
    entry_matches = F.count("*").over(Window.partitionBy("plate_a", "ts_ms_a"))
    exit_matches = F.count("*").over(Window.partitionBy("plate_b", "ts_ms_b"))
    travel_ms = F.col("ts_ms_b") - F.col("ts_ms_a")
    return candidates.withColumns(
        {"travel_ms": travel_ms, "sole": (entry_matches == 1) & (exit_matches == 1)}
    )


def cluster_variants(candidates: DataFrame, detections: DataFrame) -> DataFrame:
    """Cluster plates linked by misread candidates, and label each cluster with its most frequently detected plate."""
    members = connected_components(candidates, "plate_a", "plate_b").withColumnRenamed(
        "node", "plate"
    )
    detection_counts = (
        deduplicate_detections(detections.join(members, "plate", "left_semi"))
        .groupBy("plate")
        .count()
    )
    clusters = (
        members.join(detection_counts, "plate")
        .groupBy("component")
        .agg(
            F.min_by("plate", F.struct(-F.col("count"), "plate")).alias("main_plate"),
            F.count("*").alias("cluster_size"),
        )
    )
    return members.join(clusters, "component").drop("component")


def plate_profiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each vehicle's section usage, speeds and fines."""
    return profile_plates(distinct_trips(read_detections(spark, data_dir), rules))


def cloned_plate_suspects(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find plates that appear to be used by two vehicles, which makes their fines unreliable."""
    return find_suspected_clones(
        distinct_trips(read_detections(spark, data_dir), rules)
    )


def misread_plate_recovery(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find candidate trips that were missed because one radar misread a single character."""
    return annotate_candidates(
        find_misread_candidates(read_detections(spark, data_dir), rules)
    )


def plate_variant_clusters(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster the different readings of each physical plate and select the one most likely to be correct."""
    detections = read_detections(spark, data_dir)
    return cluster_variants(find_misread_candidates(detections, rules), detections)
