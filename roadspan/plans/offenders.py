"""Offender analysis: top speeders, repeat offenders, reoffence cohorts and racing groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    WEEK_MS,
    week_start,
    slot_index,
    utc_date,
)
from roadspan.functions.plates import UNREAD_PLATE
from roadspan.operators.components import connected_components
from roadspan.operators.ordered import SlicedWindow
from roadspan.operators.pairing import (
    TRIP_KEY,
    weighted_trips,
    distinct_violations,
    filter_plausible_trips,
)
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections

SIDE_BY_SIDE_MS = 2 * SECOND_MS


def find_repeat_offenders(
    violations: DataFrame, min_offences: int = 3, period_ms: int = WEEK_MS
) -> DataFrame:
    """Find plates that reach ``min_offences`` within any rolling period, and when they first did.

    An offence is a distinct plate and entry time. It emits +1 at entry and -1 after ``period_ms``,
    so the rolling count is a running sum of these deltas, computed in time slices.
    """
    entry_ms = F.col("ts_ms_a")
    delta_events = F.array(
        F.struct(
            entry_ms.alias("ts_ms"), F.lit(1).alias("rise"), F.lit(0).alias("fall")
        ),
        F.struct(
            (entry_ms + period_ms).alias("ts_ms"),
            F.lit(0).alias("rise"),
            F.lit(1).alias("fall"),
        ),
    )
    deltas = (
        materialise(violations.select("plate", entry_ms), "offences")
        .select("plate", F.inline(delta_events))
        .groupBy("plate", "ts_ms")
        .agg(
            F.max("rise").alias("rise"), (F.max("rise") - F.max("fall")).alias("change")
        )
    )
    rolling_counts = (
        SlicedWindow(["plate"], "ts_ms", HOUR_MS)
        .with_running_sum(deltas, "change")
        .filter(F.col("rise") == 1)
    )
    plate_stats = rolling_counts.groupBy("plate").agg(
        F.count("*").alias("offences"),
        F.max("running_sum").alias("max_tally"),
        F.min(F.when(F.col("running_sum") >= min_offences, F.col("ts_ms"))).alias(
            "flagged_ts_ms"
        ),
    )
    return plate_stats.filter(F.col("max_tally") >= min_offences)


def rank_speeders(violations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` plates per day, ranked by their fastest violation with ties broken by earliest entry."""
    fastest = F.max(F.struct("avg_speed_kmh", (-F.col("ts_ms_a")).alias("earliness")))
    daily_fastest = violations.groupBy("plate", utc_date("ts_ms_a").alias("day")).agg(
        (-fastest["earliness"]).alias("ts_ms_a"),
        fastest["avg_speed_kmh"].alias("avg_speed_kmh"),
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("avg_speed_kmh"), "ts_ms_a", "plate")
    )
    ranked = daily_fastest.select(
        "day", rank.alias("place"), "plate", "ts_ms_a", "avg_speed_kmh"
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Group plates into cohorts by week of first violation, and count active and offending plates per week."""
    plate_weeks = trips.groupBy(
        "plate", week_start(utc_date("ts_ms_a")).alias("week")
    ).agg(F.bool_or("violation").alias("offended"))
    first_offence_week = F.min(F.when(F.col("offended"), F.col("week"))).over(
        Window.partitionBy("plate")
    )
    counts = (
        plate_weeks.withColumn("cohort_week", first_offence_week)
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(
            F.count("*").alias("active_plates"),
            F.count_if("offended").alias("offending_plates"),
        )
    )
    # Every plate is active in its cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_plates").over(Window.partitionBy("cohort_week"))
    return counts.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_plates"),
        "active_plates",
        "offending_plates",
    )


def joint_runs(violations: DataFrame, tolerance_ms: int = SIDE_BY_SIDE_MS) -> DataFrame:
    """Find pairs of violations by different plates that both entered and exited within ``tolerance_ms`` of each other.

    Violations are binned on a grid of entry and exit time. The earlier one probes only the four cells
    that can contain a follower, so the self-join cost stays roughly proportional to the number of runs.
    """
    entry_ms = F.col("ts_ms_a")
    exit_ms = F.col("ts_ms_b")
    trip = F.struct("ts_ms_a", "plate", "ts_ms_b", "avg_speed_kmh")
    exit_width_ms = 2 * tolerance_ms
    entry_slot = slot_index(entry_ms, tolerance_ms)
    exit_slot = slot_index(exit_ms - tolerance_ms, exit_width_ms)
    candidate_cells = F.array(
        *[F.xxhash64(entry_slot + i, exit_slot + j) for i in (0, 1) for j in (0, 1)]
    )
    leaders = violations.select(
        trip.alias("leader"), F.explode(candidate_cells).alias("square")
    )
    followers = violations.select(
        trip.alias("follower"),
        F.xxhash64(entry_slot, slot_index(exit_ms, exit_width_ms)).alias("square"),
    )
    leader = F.col("leader")
    follower = F.col("follower")
    is_joint_run = (
        (leader < follower)
        & (leader["plate"] != follower["plate"])
        & (follower["ts_ms_a"] - leader["ts_ms_a"] <= tolerance_ms)
        & (F.abs(follower["ts_ms_b"] - leader["ts_ms_b"]) <= tolerance_ms)
    )
    return (
        leaders.join(followers, "square")
        .filter(is_joint_run)
        .select(
            F.least(leader["plate"], follower["plate"]).alias("plate_1"),
            F.greatest(leader["plate"], follower["plate"]).alias("plate_2"),
            utc_date(leader["ts_ms_a"]).alias("day"),
            F.greatest(leader["avg_speed_kmh"], follower["avg_speed_kmh"]).alias(
                "max_kmh"
            ),
        )
    )


def find_racing_pairs(violations: DataFrame, min_days: int = 2) -> DataFrame:
    """Find plate pairs with joint runs on at least ``min_days`` days, excluding unread plates.

    Plates whose violations span too few days are filtered out before the self-join, so a burst of
    one-off speeders produces no runs.
    """
    readable = violations.filter(F.col("plate") != UNREAD_PLATE).select(
        *TRIP_KEY, "avg_speed_kmh"
    )
    identified = materialise(readable, "violations")
    days_spanned = (
        F.datediff(
            utc_date(F.max("ts_ms_a")), utc_date(F.min("ts_ms_a") - SIDE_BY_SIDE_MS)
        )
        + 1
    )
    candidate_plates = (
        identified.groupBy("plate")
        .agg(days_spanned.alias("days"))
        .filter(F.col("days") >= min_days)
    )
    pairs = (
        joint_runs(identified.join(candidate_plates, "plate", "left_semi"))
        .groupBy("plate_1", "plate_2")
        .agg(
            F.count("*").alias("joint_runs"),
            F.count_distinct("day").alias("run_days"),
            F.max("max_kmh").alias("max_kmh"),
        )
    )
    return pairs.filter(F.col("run_days") >= min_days)


def group_racers(pairs: DataFrame) -> DataFrame:
    """Assign each plate in a racing pair to its connected component, labelled by the smallest plate."""
    edges = materialise(pairs.select("plate_1", "plate_2"), "racing_pairs")
    members = connected_components(edges, "plate_1", "plate_2").toDF(
        "plate", "group_plate"
    )
    group_sizes = members.groupBy("group_plate").agg(F.count("*").alias("group_size"))
    endpoints = edges.select(F.explode(F.array("plate_1", "plate_2")).alias("plate"))
    partner_counts = endpoints.groupBy("plate").agg(F.count("*").alias("partners"))
    enriched = members.join(partner_counts, "plate").join(group_sizes, "group_plate")
    return enriched.select("plate", "group_plate", "group_size", "partners")


def repeat_offenders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the vehicles with three or more offences within seven days."""
    return find_repeat_offenders(
        distinct_violations(read_detections(spark, data_dir), rules)
    )


def daily_top_speeders(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each day's ten fastest offenders, excluding implausible speeds."""
    return rank_speeders(
        filter_plausible_trips(
            distinct_violations(read_detections(spark, data_dir), rules)
        )
    )


def reoffence_cohorts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track weekly cohorts of first-time offenders to measure reoffending."""
    return compute_cohort_retention(
        weighted_trips(read_detections(spark, data_dir), rules)
    )


def racing_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the pairs of vehicles that speed side by side on several days."""
    return find_racing_pairs(
        distinct_violations(read_detections(spark, data_dir), rules)
    )


def racing_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge racing pairs into groups, including members that are only transitively connected."""
    return group_racers(racing_pairs(spark, data_dir, rules))
