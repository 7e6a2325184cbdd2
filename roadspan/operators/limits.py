"""Look up the speed limit in effect at a given time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS, epoch_ms, slot_index

# Timestamps outside this range are clamped to the first or last day, which bounds the lookup table's size.
_FIRST_DAY = 0
_LAST_DAY = epoch_ms("2101-01-01") // DAY_MS
_MAX_TIMESTAMP_MS = 2**62


def _day(ts_ms: Column) -> Column:
    return F.least(
        F.greatest(slot_index(ts_ms, DAY_MS), F.lit(_FIRST_DAY)), F.lit(_LAST_DAY)
    )


def with_posted_limit(
    df: DataFrame, time_col: str, limit_changes: DataFrame, default_kmh: float
) -> DataFrame:
    """Add ``limit_kmh`` from the latest change at or before each row's timestamp, falling back to the default.

    Changes with a null limit are ignored, and timestamp ties are broken by the highest ``change_id``.
    This as-of lookup runs as an equi-join: the small, manually maintained change table is exploded to
    one row per period and day, so each input row is compared only with the few periods of its own day.
    """
    # Round the change's timestamp up to a whole millisecond.
    from_ms = F.unix_millis(F.col("valid_from") + F.expr("INTERVAL '0.000999' SECOND"))
    until_ms = F.lead(from_ms, default=_MAX_TIMESTAMP_MS).over(
        Window.orderBy("valid_from", "change_id")
    )
    periods = (
        limit_changes.filter(F.col("limit_kmh").isNotNull())
        .select("limit_kmh", from_ms.alias("_from"), (until_ms - 1).alias("_through"))
        .filter(F.col("_from") <= F.col("_through"))
        .withColumn(
            "_day", F.explode(F.sequence(_day(F.col("_from")), _day(F.col("_through"))))
        )
    )
    in_period = (_day(F.col(time_col)) == F.col("_day")) & F.col(time_col).between(
        F.col("_from"), F.col("_through")
    )
    limit = F.coalesce("limit_kmh", F.lit(float(default_kmh)))
    return df.join(periods, in_period, "left").select(
        *df.columns, limit.alias("limit_kmh")
    )
