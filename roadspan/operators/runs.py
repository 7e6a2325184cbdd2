"""Gap-based sessionization of events and time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import slot_index, slot_start_ms
from roadspan.operators.band_join import cell_id
from roadspan.sources.scratch import materialise

_GAPS_PER_SLICE = 500


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, *agg_exprs: Column
) -> DataFrame:
    """Merge a key's disjoint spans (``first_ms``, ``last_ms``) that are at most ``gap_ms`` apart into sessions.

    ``agg_exprs`` are evaluated per session. One task sorts all spans of a key, so this is intended for
    summaries with a bounded number of rows per day; use ``sessionize_events`` for individual events.
    """
    window = Window.partitionBy(*keys).orderBy("first_ms")
    continues_session = F.col("first_ms") - F.lag("last_ms").over(window) <= gap_ms
    flagged = spans.withColumn(
        "_run", F.when(continues_session, None).otherwise(F.col("first_ms"))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn("_run", F.max("_run").over(running_window))
        .groupBy(*keys, "_run")
        .agg(F.max("last_ms").alias("last_ms"), *agg_exprs)
        .withColumnRenamed("_run", "first_ms")
    )


def sessionize_events(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int
) -> DataFrame:
    """Return one row (``first_ms``, ``last_ms``, ``count``) per session of a key's events at most ``gap_ms`` apart.

    Expects the output of ``collapse_duplicates``. Most rows are single-event sessions, identified by
    checking their neighbours within a time slice. The rest are pre-aggregated into buckets of width
    ``gap_ms``, which cannot contain a session boundary and are bounded in number per key and day.
    The buckets are then merged, so a session may be of any length.
    """
    ts_ms = F.col(time_col)
    width_ms = _GAPS_PER_SLICE * gap_ms
    slice_window = Window.partitionBy(
        cell_id(keys, slot_index(ts_ms, width_ms)), *keys
    ).orderBy(ts_ms)
    prev_ms = F.coalesce(
        F.lag(ts_ms).over(slice_window), slot_start_ms(ts_ms, width_ms)
    )
    next_ms = F.coalesce(
        F.lead(ts_ms).over(slice_window), slot_start_ms(ts_ms, width_ms) + width_ms
    )
    flagged = materialise(
        events.withColumn(
            "alone", (ts_ms - prev_ms > gap_ms) & (next_ms - ts_ms > gap_ms)
        ),
        "bursts",
    )

    buckets = (
        flagged.filter(~F.col("alone"))
        .groupBy(*keys, slot_index(ts_ms, gap_ms))
        .agg(
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            F.sum("copies").alias("count"),
        )
    )
    sessions = sessionize_spans(buckets, keys, gap_ms, F.sum("count").alias("count"))
    return sessions.union(flagged.filter("alone").select(*keys, ts_ms, ts_ms, "copies"))
