"""Evaluate models on a time-based holdout set and report their metrics."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Default train/test cutoff: models train on data before this time and are evaluated on the rest.
TRAINING_END = "2025-03-24 00:00:00"

_log = logging.getLogger(__name__)


def compare_to_baseline(
    df: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> DataFrame:
    """Return one row with the mean absolute errors of the model and a constant baseline, and their ratio."""
    model_mae, baseline_mae = (
        F.avg(F.abs(F.col(actual_col) - F.col(name)))
        for name in (predicted_col, baseline_col)
    )
    return df.agg(
        F.count("*").alias("cases"),
        model_mae.alias("model_error"),
        baseline_mae.alias("constant_error"),
        F.try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )


def write_quality_report(report: DataFrame, path: str) -> Row:
    """Write a one-row quality report as JSON, then log and return its metrics."""
    report.write.json(path, ignoreNullFields=False)
    metrics = report.sparkSession.read.schema(report.schema).json(path).first()
    _log.info("model quality %s, stored in %s", metrics.asDict(), path)
    return metrics
