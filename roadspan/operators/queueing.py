"""First-in-first-out (FIFO) pairing as a parallel prefix scan.

Each exit is matched to its plate's oldest pending entry, so one match can affect all later ones.
The work can still be parallelised. Entries leave the queue in order, so its state is a single
number, the dequeued count ``gone``, which an exit updates to ``clamp(gone + 1, low, high)``.
The composition of two such clamps is also a clamp. The pairing therefore takes three steps:

1. Split each plate's history into slices, and reduce each slice to one clamp that maps the dequeued
   count of its incoming carryover entries to that of its outgoing carryover entries.
2. Scan each plate's clamps, one row per slice, to resolve every carryover.
3. Pair all slices independently, each with the carryover entries that are still pending.

A slice holds at most two detections per millisecond, so no task sees a hot plate's whole history.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadspan.functions.clock import slot_index
from roadspan.operators.band_join import cell_id
from roadspan.operators.pairing import deduplicate_detections
from roadspan.settings import ENTRY_RADAR
from roadspan.sources.scratch import materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANGES_PER_SLICE = 8
_CELL_KEY = ["plate", "slice"]


def _clamp_scan(shift: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Solve ``x[i] = clip(x[i - 1] + shift[i], low[i], high[i])``, given ``low[0] == high[0]``.

    Each pass composes every unresolved clamp with the one ``stride`` positions before it, then doubles the stride.
    """
    shift = shift.copy()
    low = low.copy()
    high = high.copy()
    unresolved = np.flatnonzero(low < high)
    stride = 1
    while unresolved.size:
        predecessors = unresolved - stride
        bounds = np.stack([low[predecessors], high[predecessors]]) + shift[unresolved]
        low[unresolved], high[unresolved] = np.clip(
            bounds, low[unresolved], high[unresolved]
        )
        shift[unresolved] += shift[predecessors]
        unresolved = unresolved[low[unresolved] < high[unresolved]]
        stride *= 2
    return low


class _CellQueues:
    """FIFO queues for a sorted block of complete cells, where a cell is one plate and slice.

    The cells are concatenated on one time axis, too far apart to pair, so that they can be treated
    as a single queue. A cell's own rows lie at or after its origin, and its incoming carryover
    entries lie before it. For each exit, ``arrived`` counts the preceding entries and ``expired``
    counts those that are too old to match it.
    """

    def __init__(self, block: pa.Table, range_ms: int) -> None:
        plates = block["plate"]
        slices = block["slice"].to_numpy()
        is_new_cell = (slices[1:] != slices[:-1]) | pc.not_equal(
            plates[1:], plates[:-1]
        ).to_numpy()
        self.cell_rows = np.flatnonzero(np.r_[True, is_new_cell])
        self.width_ms = _RANGES_PER_SLICE * range_ms
        row_origins = np.r_[0, np.cumsum(is_new_cell)] * (self.width_ms + 2 * range_ms)
        self.origins = row_origins[self.cell_rows]

        rebased_ms = row_origins + block["ts_ms"].to_numpy() - slices * self.width_ms
        is_entry = block["is_entry"].to_numpy()
        self.entry_rows = np.flatnonzero(is_entry)
        self.exit_rows = np.flatnonzero(~is_entry)
        self.entries, self.exits = (
            rebased_ms[self.entry_rows],
            rebased_ms[self.exit_rows],
        )
        self.exit_origins = row_origins[self.exit_rows]
        self.expired = np.searchsorted(self.entries, self.exits - range_ms)
        self.arrived = np.searchsorted(self.entries, self.exits)

    def gone_after_exits(self, skip_counts: np.ndarray) -> np.ndarray:
        """Return the dequeued count before the first exit and after each, given how many entries each must skip."""
        low = np.minimum(skip_counts + 1, self.arrived)
        return _clamp_scan(
            np.ones(low.size + 1, np.int64), np.r_[0, low], np.r_[0, self.arrived]
        )


def _compute_carryover_clamps(block: pa.Table, range_ms: int) -> pa.Table:
    """Step 1: compute each cell's clamp, bounded by its results with none and all of the incoming carryover dequeued."""
    queues = _CellQueues(block, range_ms)
    cell_ends = queues.origins + queues.width_ms
    first_entry = np.searchsorted(queues.entries, queues.origins - range_ms)
    carry_out_start = np.searchsorted(queues.entries, cell_ends - range_ms)
    exits_start, exits_end = np.searchsorted(queues.exits, [queues.origins, cell_ends])
    carry_in_end = np.searchsorted(queues.entries, queues.exit_origins)

    def count_dequeued_carry_out(skip_counts: np.ndarray) -> np.ndarray:
        return np.maximum(
            queues.gone_after_exits(skip_counts)[exits_end] - carry_out_start, 0
        )

    clamps = {
        "plate": block["plate"].take(queues.cell_rows),
        "slice": block["slice"].to_numpy()[queues.cell_rows] + 1,
        "shift": (exits_end - exits_start) - (carry_out_start - first_entry),
        "low": count_dequeued_carry_out(queues.expired),
        "high": count_dequeued_carry_out(np.maximum(queues.expired, carry_in_end)),
    }
    return pa.table(clamps).filter(
        np.searchsorted(queues.entries, cell_ends) > carry_out_start
    )


def _resolve_carryovers(block: pa.Table) -> pa.Table:
    """Step 2: scan the clamps to get the dequeued count of each carryover.

    A cell with no incoming carryover has a constant clamp, so state does not leak between chains or plates.
    """
    dequeued_counts = _clamp_scan(
        *(block[name].to_numpy() for name in ("shift", "low", "high"))
    )
    return pa.table(
        {"plate": block["plate"], "slice": block["slice"], "gone": dequeued_counts}
    )


def _pair_cells(block: pa.Table, range_ms: int) -> pa.Table:
    """Step 3: match each exit to the oldest preceding entry that is neither dequeued nor expired, if any."""
    queues = _CellQueues(block, range_ms)
    oldest_pending = np.maximum(
        queues.gone_after_exits(queues.expired)[:-1], queues.expired
    )
    is_matched = oldest_pending < queues.arrived
    entries = block.take(queues.entry_rows[oldest_pending[is_matched]])
    exits = block.take(queues.exit_rows[is_matched])
    return pa.table(
        {
            "plate": exits["plate"],
            "ts_ms_a": entries["ts_ms"],
            "ts_ms_b": exits["ts_ms"],
        }
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``_group`` so that no group is split across two blocks."""
    buffered = []
    for batch in batches:
        groups = batch["_group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        if last_group_start:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _map_groups(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a kernel to many sorted groups at a time; most have two rows, too few to justify a call per group."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_group(batches):
            yield from kernel(block).to_batches()

    partitioned = df.withColumn("_group", F.xxhash64(*keys)).repartition("_group")
    return partitioned.sortWithinPartitions("_group", *keys, order_col).mapInArrow(
        process_partition, schema
    )


def pair_fifo(detections: DataFrame, range_ms: int) -> DataFrame:
    """Pair distinct detections one-to-one in FIFO order, returning ``plate``, ``ts_ms_a`` and ``ts_ms_b``."""
    width_ms = _RANGES_PER_SLICE * range_ms
    is_entry = (F.col("radar_id") == ENTRY_RADAR).alias("is_entry")
    events = deduplicate_detections(detections).select(
        "plate", slot_index("ts_ms", width_ms).alias("slice"), "ts_ms", is_entry
    )
    is_carryover = F.col("is_entry") & (
        slot_index(F.col("ts_ms") + range_ms, width_ms) > F.col("slice")
    )
    carry_out = materialise(events.filter(is_carryover), "handed_on")
    carry_in = carry_out.withColumn("slice", F.col("slice") + 1)

    cell = cell_id(["plate"], F.col("slice"))
    carry_out_cells = carry_out.select(cell.alias("handing_on")).distinct()
    clamps = _map_groups(
        events.unionByName(carry_in).join(
            carry_out_cells, cell == F.col("handing_on"), "left_semi"
        ),
        _CELL_KEY,
        "ts_ms",
        partial(_compute_carryover_clamps, range_ms=range_ms),
        "plate string, slice bigint, shift bigint, low bigint, high bigint",
    )
    dequeued_counts = _map_groups(
        clamps,
        ["plate"],
        "slice",
        _resolve_carryovers,
        "plate string, slice bigint, gone bigint",
    )
    pending_entries = (
        carry_in.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*_CELL_KEY).orderBy("ts_ms")),
        )
        .join(dequeued_counts, _CELL_KEY)
        .filter(F.col("place") > F.col("gone"))
        .select(*events.columns)
    )
    return _map_groups(
        events.unionByName(pending_entries),
        _CELL_KEY,
        "ts_ms",
        partial(_pair_cells, range_ms=range_ms),
        "plate string, ts_ms_a bigint, ts_ms_b bigint",
    )
