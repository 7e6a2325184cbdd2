"""Build sketches: mergeable summaries of bounded size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAN_IN = 512


def sketch_by(
    df: DataFrame,
    keys: Sequence[str],
    build_expr: Column,
    merge_func: Callable[[str], Column],
) -> DataFrame:
    """Return one ``sketch`` per key, built by the aggregate ``build_expr`` and merged by ``merge_func``.

    Every input task builds a partial sketch. These are merged in a two-level tree aggregation, because
    with few keys and very many tasks a single task would otherwise have to merge them all.
    """
    bucketed = df.withColumn("_branch", F.floor(F.spark_partition_id() / _FAN_IN))
    partial_sketches = bucketed.groupBy(*keys, "_branch").agg(
        build_expr.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(merge_func("sketch").alias("sketch"))
