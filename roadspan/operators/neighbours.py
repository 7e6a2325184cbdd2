"""Find the previous and next detections of the same plate for each detection.

Checks such as "was there an exit in time?" need only the nearest detections, so they use window
functions instead of a join that produces every pair. Most plates are shuffled once, into time blocks
of a few hours. For skewed plates, detections are first aggregated into slices of a few seconds. One
window runs over the boundary events of these slices, and a second one runs within each slice that
has multiple detections. As a result, even a plate detected in every millisecond of an hour puts only
a few thousand rows into any window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadspan.functions.clock import SECOND_MS, slot_index
from roadspan.operators.band_join import cell_id
from roadspan.operators.pairing import DETECTION_KEY, filter_valid_detections
from roadspan.session import shuffle_partitions
from roadspan.settings import ENTRY_RADAR, EXIT_RADAR, RADARS

_RANGES_PER_TIME_BLOCK = 16
# Skew is detected per hash bucket of plates, which bounds the collected list regardless of archive size.
_NUM_PLATE_BUCKETS = 4_096
_NEIGHBOUR_COLUMNS = ["entry_before", "exit_after", "next"]


def _encode_event() -> Column:
    """Encode timestamp and radar as one integer that sorts an exit before an entry in the same millisecond."""
    return F.shiftleft("ts_ms", 1) + (F.col("radar_id") == ENTRY_RADAR).cast("int")


def _event_time(event: Column | str) -> Column:
    return F.shiftright(event, 1)


def _is_entry(event: Column | str) -> Column:
    return F.bit_get(event, F.lit(0)) == 1


def _plate_bucket() -> Column:
    return F.pmod(F.xxhash64("plate"), F.lit(_NUM_PLATE_BUCKETS))


def _with_boundary_events(events: DataFrame) -> DataFrame:
    """Copy each row's single event, ``first``, to ``first_exit`` or ``last_entry`` according to its type."""
    event = F.col("first")
    is_entry = _is_entry("first")
    return events.withColumns(
        {"first_exit": F.when(~is_entry, event), "last_entry": F.when(is_entry, event)}
    )


def _neighbour_expressions(window: WindowSpec) -> dict[str, Column]:
    """Build the neighbour window expressions for rows with ``first``, ``first_exit`` and ``last_entry``."""
    exprs = [
        F.expr("lag(last_entry) IGNORE NULLS"),
        F.expr("lead(first_exit) IGNORE NULLS"),
        F.lead("first"),
    ]
    return {
        name: expr.over(window)
        for name, expr in zip(_NEIGHBOUR_COLUMNS, exprs, strict=True)
    }


def _assign_time_blocks(df: DataFrame, overlap_slices: int) -> DataFrame:
    """Replicate each row to every time block (``stretch``) within ``overlap_slices``; ``is_own`` flags the original."""
    slices_per_block = _RANGES_PER_TIME_BLOCK * overlap_slices
    slice_index = F.col("slice")
    block_ids = F.sequence(
        slot_index(slice_index - overlap_slices, slices_per_block),
        slot_index(slice_index + overlap_slices, slices_per_block),
    )
    replicated = df.withColumn("stretch", F.explode(block_ids))
    return replicated.withColumn(
        "is_own", F.col("stretch") == slot_index(slice_index, slices_per_block)
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into the session's full number of shuffle partitions.

    Spark would otherwise coalesce them by compressed size, which is a poor estimate of sort memory for these rows.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _partition_by_time_block(df: DataFrame, overlap_slices: int) -> DataFrame:
    """Repartition by time block and plate. ``cell`` only speeds up the sort, so it is added after the shuffle."""
    partitioned = _repartition_by_keys(
        _assign_time_blocks(df, overlap_slices), "stretch", "plate"
    )
    return partitioned.withColumn("cell", cell_id(["plate"], F.col("stretch")))


def _neighbours_within_blocks(partitioned: DataFrame, *order_cols: str) -> DataFrame:
    """Add neighbour columns to the output of ``_partition_by_time_block`` and drop the replicated rows."""
    window = Window.partitionBy("cell", "stretch", "plate").orderBy(*order_cols)
    return partitioned.withColumns(_neighbour_expressions(window)).filter("is_own")


def _find_skewed_buckets(
    events: DataFrame, overlap_slices: int, max_rows: int
) -> list[int]:
    """Return the plate buckets that have more than ``max_rows`` rows in any time block."""
    counts = (
        _assign_time_blocks(events, overlap_slices)
        .groupBy("stretch", _plate_bucket().alias("group"))
        .count()
    )
    return [
        row.group
        for row in counts.filter(F.col("count") > max_rows)
        .select("group")
        .distinct()
        .collect()
    ]


def _neighbours_across_slices(slices: DataFrame, overlap_slices: int) -> DataFrame:
    """Find each slice's neighbours in other slices, using time blocks that overlap by ``overlap_slices``."""
    boundaries = slices.select(
        "plate",
        "slice",
        (F.size("events") == 1).alias("is_lone"),
        F.array_min("events").alias("first"),
        F.array_min(F.filter("events", lambda event: ~_is_entry(event))).alias(
            "first_exit"
        ),
        F.array_max(F.filter("events", _is_entry)).alias("last_entry"),
    )
    return _neighbours_within_blocks(
        _partition_by_time_block(boundaries, overlap_slices), "slice", "first"
    )


def _neighbours_within_slices(slices: DataFrame) -> DataFrame:
    """Find each event's neighbours within its slice, falling back to the cross-slice neighbours."""
    events = _with_boundary_events(
        slices.select(
            "plate", "slice", F.explode("events").alias("first"), *_NEIGHBOUR_COLUMNS
        )
    )
    slice_exprs = _neighbour_expressions(
        Window.partitionBy("slice", "plate").orderBy("first")
    )
    return events.select(
        "plate",
        "first",
        *[F.coalesce(expr, name).alias(name) for name, expr in slice_exprs.items()],
    )


def _find_neighbours_direct(events: DataFrame, overlap_slices: int) -> DataFrame:
    """Deduplicate events and find their neighbours in one shuffle. Duplicates sort together and the last is kept."""
    neighbours = _neighbours_within_blocks(
        _with_boundary_events(_partition_by_time_block(events, overlap_slices)), "first"
    )
    return neighbours.filter(~F.col("first").eqNullSafe(F.col("next"))).select(
        "plate", "first", *_NEIGHBOUR_COLUMNS
    )


def _find_neighbours_sliced(events: DataFrame, overlap_slices: int) -> DataFrame:
    """Deduplicate events and find their neighbours, pre-aggregating by slice to handle skewed plates."""
    slice_key = ["slice", "plate"]
    # Spark would infer this filter on only one side of the join, which would prevent shuffle reuse.
    slices = (
        events.filter(F.col("slice").isNotNull())
        .groupBy(*slice_key)
        .agg(F.collect_set("first").alias("events"))
    )
    slice_neighbours = _neighbours_across_slices(slices, overlap_slices)
    multi_event_slices = slices.filter(F.size("events") > 1).join(
        _repartition_by_keys(slice_neighbours.filter(~F.col("is_lone")), *slice_key),
        slice_key,
    )
    return (
        slice_neighbours.filter("is_lone")
        .select("plate", "first", *_NEIGHBOUR_COLUMNS)
        .unionByName(_neighbours_within_slices(multi_event_slices))
    )


def with_neighbours(
    detections: DataFrame, max_gap_ms: int, slice_ms: int = 5 * SECOND_MS
) -> DataFrame:
    """Return distinct detections with their same-plate neighbours, null if more than ``max_gap_ms`` away.

    ``partner_gap_ms`` is the time from an entry to the first exit after it, or to an exit from the
    last entry before it. For entries, ``next_is_entry`` and ``next_ts_ms`` describe the next
    detection, with an exit ordered before an entry in the same millisecond.

    Calling this triggers a Spark action: rows are counted once to find skewed time blocks, meaning
    those with more rows than a full slice can hold.
    """
    overlap_slices = max_gap_ms // slice_ms + 1
    encoded = filter_valid_detections(detections).select(
        "plate",
        slot_index("ts_ms", slice_ms).alias("slice"),
        _encode_event().alias("first"),
    )
    if skewed_buckets := _find_skewed_buckets(
        encoded, overlap_slices, max_rows=len(RADARS) * slice_ms
    ):
        is_skewed = _plate_bucket().isin(skewed_buckets)
        events = _find_neighbours_direct(encoded.filter(~is_skewed), overlap_slices)
        events = events.unionByName(
            _find_neighbours_sliced(encoded.filter(is_skewed), overlap_slices)
        )
    else:
        events = _find_neighbours_direct(encoded, overlap_slices)

    ts_ms = _event_time("first")
    is_entry = _is_entry("first")
    gap_ms = F.when(is_entry, _event_time("exit_after") - ts_ms).otherwise(
        ts_ms - _event_time("entry_before")
    )
    next_in_range = is_entry & (_event_time("next") - ts_ms <= max_gap_ms)
    return events.select(
        "plate",
        F.when(is_entry, ENTRY_RADAR).otherwise(EXIT_RADAR).alias("radar_id"),
        ts_ms.alias("ts_ms"),
        F.when(gap_ms <= max_gap_ms, gap_ms).alias("partner_gap_ms"),
        F.when(next_in_range, _is_entry("next")).alias("next_is_entry"),
        F.when(next_in_range, _event_time("next")).alias("next_ts_ms"),
    )


def find_unpaired_detections(detections: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return the distinct detections that are not part of any trip."""
    return (
        with_neighbours(detections, max_gap_ms)
        .filter(F.col("partner_gap_ms").isNull())
        .select(*DETECTION_KEY)
    )
