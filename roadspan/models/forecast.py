"""Forecast hourly traffic at radar A.

The model multiplies a daily profile (one for workdays, one for weekends) by a day-of-week level.
Both are medians over all past weeks, which makes them robust to outages, closures and events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    HOUR_MS,
    WEEK_MS,
    epoch_ms,
    hour_of_day,
    is_weekend,
    iso_weekday,
    utc_date,
)
from roadspan.models.evaluation import (
    TRAINING_END,
    compare_to_baseline,
    write_quality_report,
)
from roadspan.plans.traffic import build_entry_series
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.tables import read_detections

BASELINE_MS = 3 * WEEK_MS

_HOUR_OF_WEEK_COLUMNS = ["weekday", "hour_of_day"]


def _with_hour_of_week(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"weekday": iso_weekday("slot_ms"), "hour_of_day": hour_of_day("slot_ms")}
    )


def fit_weekly_profile(history: DataFrame) -> DataFrame:
    """Compute the ``forecast`` for each hour of the week from an hourly series with no gaps."""
    profile_window = Window.partitionBy("weekend", "hour_of_day")
    profiled = (
        _with_hour_of_week(history)
        .withColumn("weekend", is_weekend("slot_ms"))
        .withColumn("profile", F.median("count").over(profile_window))
    )
    levels = (
        profiled.groupBy("weekday", utc_date("slot_ms"))
        .agg(F.try_divide(F.sum("count"), F.sum("profile")).alias("level"))
        .groupBy("weekday")
        .agg(F.median("level").alias("level"))
    )
    weekdays = F.when(F.col("weekend"), F.lit([6, 7])).otherwise(F.lit([1, 2, 3, 4, 5]))
    week = (
        profiled.select("weekend", "hour_of_day", "profile")
        .distinct()
        .withColumn("weekday", F.explode(weekdays))
    )
    forecast = F.col("profile") * F.coalesce("level", F.lit(1.0))
    return week.join(levels, "weekday", "left").select(
        *_HOUR_OF_WEEK_COLUMNS, forecast.alias("forecast")
    )


def forecast_week(counts: DataFrame, start_ms: int) -> DataFrame:
    """Return hourly ``actual``, ``forecast`` and ``constant`` baseline counts for the week starting at ``start_ms``."""
    history = counts.filter(F.col("slot_ms") <= start_ms - HOUR_MS)
    recent_history = history.filter(F.col("slot_ms") >= start_ms - BASELINE_MS)
    baseline = recent_history.agg(
        F.zeroifnull(F.sum("count")) / (BASELINE_MS // HOUR_MS)
    ).scalar()
    horizon = _with_hour_of_week(
        counts.sparkSession.range(start_ms, start_ms + WEEK_MS, HOUR_MS, 1).toDF(
            "slot_ms"
        )
    )
    return (
        horizon.join(counts, "slot_ms", "left")
        .join(fit_weekly_profile(history), _HOUR_OF_WEEK_COLUMNS, "left")
        .withColumn("constant", baseline)
        .select(
            F.timestamp_millis("slot_ms").alias("hour_start"),
            F.zeroifnull("count").alias("actual"),
            F.coalesce("forecast", "constant").alias("forecast"),
            "constant",
        )
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    training_end: str = TRAINING_END,
    folder: str | None = None,
) -> DataFrame:
    """Forecast one week of hourly traffic and report the error against a constant baseline."""
    folder = folder or work_folder(spark, "traffic_forecast")
    counts = write_new(
        build_entry_series(read_detections(spark, data_dir), HOUR_MS),
        f"{folder}/hourly_counts",
    )
    forecast = write_new(
        forecast_week(counts, epoch_ms(training_end)), f"{folder}/forecast"
    )
    write_quality_report(
        compare_to_baseline(forecast, "actual", "forecast", "constant"),
        f"{folder}/quality",
    )
    return forecast.drop("constant")
