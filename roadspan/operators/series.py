"""Regular time series with one row per fixed-width slot, keyed by its start time ``slot_ms``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS, slot_index, slot_start_ms


def count_per_slot(df: DataFrame, time_col: str, width_ms: int) -> DataFrame:
    """Return the row ``count`` for each non-empty slot."""
    return df.groupBy(slot_start_ms(time_col, width_ms).alias("slot_ms")).count()


def fill_missing_slots(counts: DataFrame, width_ms: int) -> DataFrame:
    """Zero-fill the missing slots of every day present in a series of counts."""
    slot = F.col("slot_ms")
    day_start_ms = slot_start_ms(slot, DAY_MS)
    day_window = Window.partitionBy(day_start_ms).orderBy(slot)
    fill_ranges = counts.withColumns(
        {
            "_from": F.when(
                F.lag(slot).over(day_window).isNull(), day_start_ms
            ).otherwise(slot),
            "_until": F.coalesce(F.lead(slot).over(day_window), day_start_ms + DAY_MS),
        }
    )
    exploded = fill_ranges.withColumn(
        "_slot", F.explode(F.sequence("_from", F.col("_until") - 1, F.lit(width_ms)))
    )
    measure_cols = [name for name in counts.columns if name != "slot_ms"]
    filled_cols = [
        F.when(F.col("_slot") == slot, F.col(name)).otherwise(0).alias(name)
        for name in measure_cols
    ]
    return exploded.select(F.col("_slot").alias("slot_ms"), *filled_cols)


def with_lookback_columns(
    series: DataFrame,
    lookback_ms: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback_ms``, including across midnight.

    ``build_columns`` receives a window ordered by ``slot_ms``. Days are processed in parallel,
    each with a copy of the previous day's trailing rows.
    """
    source_day = slot_index("slot_ms", DAY_MS)
    replicated = series.withColumn(
        "_day",
        F.explode(
            F.sequence(source_day, slot_index(F.col("slot_ms") + lookback_ms, DAY_MS))
        ),
    )
    windowed = replicated.withColumns(
        build_columns(Window.partitionBy("_day").orderBy("slot_ms"))
    )
    return windowed.filter(F.col("_day") == source_day).drop("_day")
