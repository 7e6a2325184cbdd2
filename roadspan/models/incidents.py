"""Detect incidents and classify them as accidents, jams, lowered limits or radar faults.

Each 15-minute window has four signals: inflow, outflow, travel time and match rate (the fraction
of entries matched to an exit). Their time-of-day baselines, variances and correlations are
estimated from the archive itself. A window far from this distribution is an anomaly, and the
direction of the deviation determines the cause.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    hour_of_day,
    is_weekend,
    slot_start_ms,
)
from roadspan.functions.plates import is_unread
from roadspan.functions.speed import travel_time_ms
from roadspan.operators.limits import with_posted_limit
from roadspan.operators.neighbours import with_neighbours
from roadspan.operators.pairing import filter_valid_timestamps
from roadspan.operators.quantiles import count_where
from roadspan.operators.runs import sessionize_spans
from roadspan.operators.series import fill_missing_slots
from roadspan.plans.traffic import MAD_TO_STDDEV
from roadspan.settings import ENTRY_RADAR, DEFAULT_RULES, Rules
from roadspan.sources.scratch import materialise
from roadspan.sources.tables import read_detections, read_table

WINDOW_MS = 15 * MINUTE_MS

# Normal traffic exceeds this Mahalanobis distance in about 1 in 200,000 windows.
ANOMALY_THRESHOLD = 5.5
# Traffic is slow above this multiple of the baseline travel time, or of the travel time at a lowered limit.
SLOW_FACTOR = 1.35
# A slowdown is a rush-hour jam if it starts when baseline demand is at least this fraction of its peak.
RUSH_HOUR_RATIO = 0.5
# A flow or match rate below this fraction of its expected value counts as collapsed.
COLLAPSE_RATIO = 0.5

# Minimum scale for each signal, to avoid false positives when traffic has very low variance.
_MIN_SCALE = {"inflow": 0.5, "outflow": 0.5, "delay": 0.04, "matching": 0.04}
# At this many vehicles per window, sampling noise and true variation are roughly equal.
_MIN_RELIABLE_VEHICLES = 20
_MAX_INLIER_SCORE = 4.0
_MIN_TIMED_ENTRIES = 2


def compute_window_metrics(
    detections: DataFrame, limit_changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a gap-filled series of entries, exits, timed entries, travel time and minimum limit for readable plates."""
    readable = filter_valid_timestamps(detections).filter(~is_unread(F.col("plate")))
    is_entry = F.col("radar_id") == ENTRY_RADAR
    # Truncate travel times to seconds so each window's histogram stays small regardless of row count.
    travel_ms = F.when(is_entry, slot_start_ms("partner_gap_ms", SECOND_MS))
    metrics = (
        with_posted_limit(
            with_neighbours(readable, rules.max_travel_ms),
            "ts_ms",
            limit_changes,
            rules.limit_kmh,
        )
        .groupBy(
            slot_start_ms("ts_ms", WINDOW_MS).alias("slot_ms"),
            "radar_id",
            travel_ms.alias("travel_ms"),
        )
        .agg(F.count("*").alias("count"), F.min("limit_kmh").alias("limit_kmh"))
        .groupBy("slot_ms")
        .agg(
            count_where(is_entry).alias("entries"),
            count_where(~is_entry).alias("exits"),
            count_where(F.col("travel_ms").isNotNull()).alias("timed"),
            F.percentile("travel_ms", 0.5, F.col("count"))
            .cast("bigint")
            .alias("travel_ms"),
            F.min("limit_kmh").alias("limit_kmh"),
        )
    )
    return fill_missing_slots(metrics, WINDOW_MS).withColumns(
        {
            "travel_ms": F.nullifzero("travel_ms"),
            "limit_kmh": F.nullifzero("limit_kmh"),
            "match_rate": F.try_divide("timed", "entries"),
        }
    )


def with_deviations(metrics: DataFrame) -> DataFrame:
    """Add each metric's time-of-day baseline and the four signals that measure deviation from it.

    Counts are square-root transformed and rates are down-weighted in low-volume windows, so each
    signal has roughly the same variance by day and by night.
    """
    weekend = is_weekend("slot_ms")
    slot_window = Window.partitionBy(weekend, F.col("slot_ms") % DAY_MS)
    hour_window = Window.partitionBy(weekend, hour_of_day("slot_ms"))
    specs = {
        "entries": slot_window,
        "exits": slot_window,
        "travel_ms": hour_window,
        "match_rate": hour_window,
    }

    def flow_deviation(name: str) -> Column:
        baseline = F.col(f"usual_{name}")
        return (F.sqrt(name) - F.sqrt(baseline)) / F.sqrt(
            1 + baseline / _MIN_RELIABLE_VEHICLES**2
        )

    def reliability(count_col: str) -> Column:
        return F.sqrt(F.col(count_col) / (F.col(count_col) + _MIN_RELIABLE_VEHICLES))

    return metrics.withColumns(
        {f"usual_{name}": F.median(name).over(spec) for name, spec in specs.items()}
    ).select(
        "*",
        flow_deviation("entries").alias("inflow"),
        flow_deviation("exits").alias("outflow"),
        F.zeroifnull(
            F.log(F.col("travel_ms") / F.col("usual_travel_ms")) * reliability("timed")
        ).alias("delay"),
        F.zeroifnull(
            (F.col("match_rate") - F.col("usual_match_rate")) * reliability("entries")
        ).alias("matching"),
    )


def fit_mahalanobis_distance(deviations: DataFrame) -> Column:
    """Return each window's Mahalanobis distance from the baseline, using the covariance of inlier windows."""
    mads = deviations.agg(
        *[F.zeroifnull(F.median(F.abs(name))) for name in _MIN_SCALE]
    ).first()
    scores = [
        F.col(name) / max(MAD_TO_STDDEV * mad, min_scale)
        for (name, min_scale), mad in zip(_MIN_SCALE.items(), mads, strict=True)
    ]
    inliers = deviations.filter(F.greatest(*map(F.abs, scores)) < _MAX_INLIER_SCORE)
    moments = inliers.agg(
        F.array(*[F.zeroifnull(F.avg(x * y)) for x in scores for y in scores])
    ).first()[0]
    covariance = np.reshape(moments, (len(scores), -1))
    np.fill_diagonal(covariance, np.maximum(covariance.diagonal(), 1.0) * 1.01)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    return F.sqrt(
        sum(
            sum(w * score for w, score in zip(row, scores, strict=True) if w) ** 2
            for row in whitening
        )
    )


def _has_low_match_rate() -> Column:
    return F.col("match_rate") < COLLAPSE_RATIO * F.col("usual_match_rate")


def _classify_symptom(rules: Rules) -> Column:
    travel_ms = F.col("travel_ms")
    entries = F.col("entries")
    exits = F.col("exits")
    has_enough_samples = F.col("timed") >= _MIN_TIMED_ENTRIES
    matches_lowered_limit = (F.col("limit_kmh") < rules.limit_kmh) & travel_ms.between(
        F.col("usual_travel_ms"),
        SLOW_FACTOR * travel_time_ms(F.col("limit_kmh"), rules.distance_km),
    )
    is_slow = has_enough_samples & (travel_ms > SLOW_FACTOR * F.col("usual_travel_ms"))
    has_low_outflow = exits < COLLAPSE_RATIO * F.least(entries, F.col("usual_exits"))
    # Check radar faults first. During a radar B outage, entries only match when the vehicle passes again
    # after recovery, which inflates their travel times. In a real slowdown most entries still match an exit.
    return (
        F.when(
            entries < COLLAPSE_RATIO * F.least(exits, F.col("usual_entries")),
            "radar_a_fault",
        )
        .when(has_low_outflow & _has_low_match_rate(), "radar_b_fault")
        .when(is_slow & ~matches_lowered_limit, "slowdown")
        .when(has_low_outflow, "radar_b_fault")
        .when(has_enough_samples & matches_lowered_limit, "lowered_limit")
        .when(
            F.least(F.abs("inflow"), F.abs("outflow"))
            > _MAX_INLIER_SCORE * _MIN_SCALE["inflow"],
            "unusual_flow",
        )
    )


def find_incidents(metrics: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per run of consecutive anomalous windows with the same ``cause``.

    The causes are ``accident``, ``rush_hour_jam``, ``lowered_limit``, ``radar_a_fault``,
    ``radar_b_fault`` and ``unusual_flow``. A slowdown not explained by a lowered limit is classified
    as an accident if it starts outside rush hour or its match rate collapses.
    """
    deviations = materialise(with_deviations(metrics), "traffic_deviations")
    peak_demand = deviations.agg(F.max("usual_entries")).scalar()
    anomalies = deviations.withColumns(
        {
            "distance": fit_mahalanobis_distance(deviations),
            "symptom": _classify_symptom(rules),
            "in_rush": F.col("usual_entries") >= RUSH_HOUR_RATIO * peak_demand,
            "first_ms": F.col("slot_ms"),
            "last_ms": F.col("slot_ms") + WINDOW_MS,
        }
    ).filter((F.col("distance") > ANOMALY_THRESHOLD) & F.col("symptom").isNotNull())
    episodes = sessionize_spans(
        anomalies,
        ["symptom"],
        0,
        F.min_by("in_rush", "slot_ms").alias("began_in_rush"),
        F.bool_or(_has_low_match_rate()).alias("blocked"),
        F.sum("entries").alias("vehicles"),
        F.max(F.when(~F.col("symptom").startswith("radar"), F.col("travel_ms"))).alias(
            "worst_travel_ms"
        ),
        F.min("match_rate").alias("lowest_match_rate"),
        F.max("distance").alias("score"),
    )
    cause = (
        F.when(F.col("symptom") != "slowdown", F.col("symptom"))
        .when(F.col("began_in_rush") & ~F.col("blocked"), "rush_hour_jam")
        .otherwise("accident")
    )
    return episodes.select(
        F.timestamp_millis("first_ms").alias("episode_start"),
        F.timestamp_millis("last_ms").alias("episode_end"),
        cause.alias("cause"),
        *["vehicles", "worst_travel_ms", "lowest_match_rate", "score"],
    )


def incident_detection(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect incidents in the archive and classify them as accidents, jams, lowered limits or radar faults."""
    metrics = compute_window_metrics(
        read_detections(spark, data_dir),
        read_table(spark, data_dir, "limit_changes"),
        rules,
    )
    return find_incidents(metrics, rules)
