"""Spark session setup with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Disable the Spark UI unless explicitly enabled.
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("roadspan").config(
        map={**_SPARK_CONF, **(extra_conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring them on exit. Queries started in the block keep their own copy."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
