"""Iterative outlier removal (sigma clipping), run to convergence in exact arithmetic."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGMA_THRESHOLD = 3


def _clip_histogram(histogram: pa.Table) -> pa.Table:
    """Sigma-clip one group. Inliers are a contiguous range of the sorted values, so prefix sums give their moments."""
    bins = histogram.sort_by("value")
    values = bins["value"].to_numpy()
    # Use Python integers to avoid overflow, and rounding errors for values exactly on a bound.
    exact_values = values.astype(object)
    counts = bins["count"].to_numpy().astype(object)
    weighted = counts * exact_values
    prefix_sums = np.insert(
        np.cumsum([counts, weighted, weighted * exact_values], axis=1), 0, 0, axis=1
    )

    start, stop, iterations = 0, len(values), 0
    while True:
        count, total, sum_squares = prefix_sums[:, stop] - prefix_sums[:, start]
        scaled_variance = count * sum_squares - total * total
        scaled_threshold = math.isqrt(_SIGMA_THRESHOLD**2 * scaled_variance)
        lower = -((scaled_threshold - total) // count)
        upper = (total + scaled_threshold) // count
        inlier_range = max(start, values.searchsorted(lower)), min(
            stop, values.searchsorted(upper, "right")
        )
        if inlier_range == (start, stop):
            break
        (start, stop), iterations = inlier_range, iterations + 1
    stats = {
        "key": bins["key"][0].as_py(),
        "count": prefix_sums[0, -1],
        "kept": count,
        "rounds": np.int32(iterations),
    }
    return pa.Table.from_pylist(
        [stats | {"mean": total / count, "stddev": math.sqrt(scaled_variance) / count}]
    )


def clip_outliers(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """For each key, iteratively remove values more than three standard deviations from the mean until convergence.

    Returns the key, the initial ``count``, the number of values ``kept``, the number of ``rounds`` that
    removed outliers, and the ``mean`` and population ``stddev`` of the remaining values. Both columns
    must be integers. Spark aggregates each key into a histogram that a task holds in memory, so the
    values should come from a bounded range, such as travel times.
    """
    histograms = df.groupBy(
        F.col(key_col).alias("key"), F.col(value_col).alias("value")
    ).count()
    schema = (
        "key bigint, count bigint, kept bigint, rounds int, mean double, stddev double"
    )
    return (
        histograms.groupBy("key")
        .applyInArrow(_clip_histogram, schema)
        .withColumnRenamed("key", key_col)
    )
