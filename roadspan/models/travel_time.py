"""Predict the travel time for the next five minutes, as displayed on road signs.

The prediction is a weighted average of the historical median for that hour and the latest
observation. The weight is fitted separately for each context: congestion seen in two windows across
many vehicles tends to persist, whereas a single slow vehicle at night is noise. The weights minimise
the absolute error over the training period.
"""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from roadspan.functions.clock import HOUR_MS, MINUTE_MS, epoch_ms, hour_of_day
from roadspan.models.evaluation import (
    TRAINING_END,
    compare_to_baseline,
    write_quality_report,
)
from roadspan.operators.pairing import distinct_trips
from roadspan.operators.series import with_lookback_columns
from roadspan.plans.speeds import median_travel_series
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.tables import read_detections

WINDOW_MS = 5 * MINUTE_MS

_LOOKBACK_MS = 30 * MINUTE_MS
_DEVIATION_THRESHOLD = 0.2
_WEIGHT_GRID = [step / 20 for step in range(21)]
_CONTEXT_COLUMNS = ["evidence", "last_unusual", "earlier_unusual"]


def _lag_features(in_order: WindowSpec) -> dict[str, Column]:
    def lag_within_lookback(name: str, offset: int) -> Column:
        age_ms = F.col("slot_ms") - F.lag("slot_ms", offset).over(in_order)
        return F.when(age_ms <= _LOOKBACK_MS, F.lag(name, offset).over(in_order))

    return {
        "last_ms": lag_within_lookback("median_ms", 1),
        "last_trips": lag_within_lookback("trips", 1),
        "earlier_ms": lag_within_lookback("median_ms", 2),
    }


def _with_context(windows: DataFrame) -> DataFrame:
    def is_anomalous(name: str) -> Column:
        return F.coalesce(
            F.abs(F.col(name) / F.col("usual_ms") - 1) > _DEVIATION_THRESHOLD,
            F.lit(False),
        )

    trip_count_bucket = F.floor(F.log2(F.zeroifnull("last_trips") + 1))
    values = [
        F.least(trip_count_bucket, F.lit(3)),
        is_anomalous("last_ms"),
        is_anomalous("earlier_ms"),
    ]
    return windows.withColumns(dict(zip(_CONTEXT_COLUMNS, values, strict=True)))


def _blend_prediction(weight: Column) -> Column:
    return F.col("usual_ms") + weight * F.zeroifnull(
        F.col("last_ms") - F.col("usual_ms")
    )


def _fit_weights(history: DataFrame) -> DataFrame:
    return (
        history.withColumn("weight", F.explode(F.lit(_WEIGHT_GRID)))
        .groupBy(*_CONTEXT_COLUMNS, "weight")
        .agg(
            F.sum(
                F.abs(F.col("median_ms") - _blend_prediction(F.col("weight"))).cast(
                    "long"
                )
            ).alias("error_ms")
        )
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(F.min(F.struct("error_ms", "weight"))["weight"].alias("weight"))
    )


def predict_travel_times(
    windows: DataFrame, start_ms: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``actual_ms``, ``predicted_ms`` and a ``constant_ms`` baseline for each window from ``start_ms`` on.

    ``windows`` holds median travel times bucketed by exit time, so each prediction uses only trips
    that ended before its window started.
    """
    is_history = F.col("slot_ms") + WINDOW_MS <= start_ms
    history = windows.filter(is_history)
    hour = hour_of_day("slot_ms").alias("hour_of_day")
    travel_at_limit_ms = rules.distance_km / rules.limit_kmh * HOUR_MS
    baseline = history.agg(
        F.coalesce(F.median("median_ms"), F.lit(travel_at_limit_ms))
    ).scalar()
    features = _with_context(
        with_lookback_columns(windows, _LOOKBACK_MS, _lag_features)
        .select("*", hour, baseline.alias("constant_ms"))
        .join(
            history.groupBy(hour).agg(F.median("median_ms").alias("usual_ms")),
            "hour_of_day",
            "left",
        )
        .withColumn("usual_ms", F.coalesce("usual_ms", "constant_ms"))
    )
    return (
        features.filter(F.col("slot_ms") >= start_ms)
        .join(_fit_weights(features.filter(is_history)), _CONTEXT_COLUMNS, "left")
        .select(
            F.timestamp_millis("slot_ms").alias("window_start"),
            F.col("median_ms").alias("actual_ms"),
            _blend_prediction(F.coalesce("weight", F.lit(0.5))).alias("predicted_ms"),
            "constant_ms",
        )
    )


def travel_time_prediction(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    training_end: str = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Predict the travel time for each five-minute window and report the error against a constant baseline."""
    folder = folder or work_folder(spark, "travel_time_prediction")
    trips = distinct_trips(read_detections(spark, data_dir), rules)
    windows = write_new(
        median_travel_series(trips, "ts_ms_b", WINDOW_MS), f"{folder}/windows"
    )
    predictions = write_new(
        predict_travel_times(windows, epoch_ms(training_end), rules),
        f"{folder}/predictions",
    )
    write_quality_report(
        compare_to_baseline(predictions, "actual_ms", "predicted_ms", "constant_ms"),
        f"{folder}/quality",
    )
    return predictions.drop("constant_ms")
