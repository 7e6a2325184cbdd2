"""Exact quantiles from histograms, so that only distinct values are sorted and none are collected."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.operators.ordered import SlicedWindow


def cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
    slice_width: int | None = None,
) -> DataFrame:
    """Return one row per key and value with its ``count``, the ``running_sum`` of counts and the key's ``total``.

    Values must not be null. Without ``slice_width``, one task sorts all distinct values of a key,
    which suits a small bounded range such as speeds or travel times. Set it for any other range.
    """
    count_expr = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*keys, value_col).agg(count_expr.alias("count"))
    if slice_width is not None:
        return SlicedWindow(keys, value_col, slice_width).with_running_sum(
            counts, "count"
        )
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "running_sum": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value whose cumulative percentage reaches ``percent``."""
    return F.min(
        F.when(F.col("running_sum") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def lower_median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its median, taking the lower middle value for an even count."""
    return quantile(value_col, 50)


def count_where(condition: Column, weight: str = "count") -> Column:
    """Count the original rows that meet a condition by summing the weights of pre-aggregated rows."""
    return F.sum(F.when(condition, F.col(weight)).otherwise(0))
