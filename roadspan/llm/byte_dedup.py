"""Exact byte-level substring deduplication, using one run-length index per corpus shard.

Shards are partitioned by content so they can be processed independently. A window's anchor (minimizer) is its
fixed-length substring with the minimum hash, and a segment is a run of windows that share an anchor. Identical
windows have the same anchor, so they land in the same index. Segments whose anchor occurs only once are skipped,
and duplicate segments are indexed once. Hot anchors with too many distinct segments are split by hashing whole
windows instead.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    slice_bytes,
    rolling_hash,
    rolling_min,
)
from roadspan.llm.passages import (
    POSITION_COLUMNS,
    SPAN_SCHEMA,
    remove_spans,
    map_duplicate_candidates,
    materialise_passages,
    materialise_in_chunks,
    total_size,
    documents_to_passages,
)
from roadspan.llm.run_index import RunLengthIndex
from roadspan.sources.scratch import materialise

_SEGMENT_SCHEMA = (
    "id long, variant long, offset long, text binary, anchor long, periodic boolean"
)
_MAX_SEGMENT_WINDOWS = 256
_HASH_BATCH_SIZE = 1 << 15


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the new anchors, and the positions where one recurs."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    recurrences = [np.zeros(0, np.int64)]
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        hashes = rolling_hash(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window].astype(
                np.uint64
            ),
            anchor_bytes,
        )
        min_hashes = rolling_min(hashes, window - anchor_bytes + 1)
        run_starts = find_run_offsets(min_hashes)[int(batch_start > 0) : -1]
        changes.append(batch_start + run_starts)
        anchors.append(min_hashes[run_starts])
        recurrences.append(
            batch_start
            + np.flatnonzero(hashes[: len(min_hashes) - 1] == min_hashes[1:])
        )
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(recurrences)


class _SegmentScan:
    """Splits a chunk's passages into segments. A segment whose anchor recurs in it is periodic and may self-match."""

    def __init__(self, chunk: pa.RecordBatch, window: int, anchor_bytes: int) -> None:
        self._chunk = chunk
        self._data, self._bounds = flatten_bytes(chunk["text"])
        changes, anchors, recurrences = _find_anchor_changes(
            self._data, window, anchor_bytes
        )
        boundaries = np.sort(np.concatenate((changes, self._bounds)))
        passage_ends = self._bounds[
            np.searchsorted(self._bounds[:-1], boundaries[:-1], side="right")
        ]
        stops = np.minimum(boundaries[1:], passage_ends - window + 1)
        n_parts = -(-np.maximum(stops - boundaries[:-1], 0) // _MAX_SEGMENT_WINDOWS)
        self._starts = np.repeat(
            boundaries[:-1], n_parts
        ) + _MAX_SEGMENT_WINDOWS * concat_ranges(np.zeros_like(stops), n_parts)
        stops = np.minimum(
            np.repeat(stops, n_parts), self._starts + _MAX_SEGMENT_WINDOWS
        )
        self._ends = stops + window - 1
        self._periodic = np.searchsorted(recurrences, self._starts) < np.searchsorted(
            recurrences, stops
        )
        # The minimum of many hashes has few high bits set, so byte-swap anchors to avoid skew across buckets.
        self._anchors = anchors[
            np.searchsorted(changes, self._starts, side="right") - 1
        ].byteswap()
        self.hashes = np.concatenate((self._anchors, self._anchors[self._periodic]))

    def rows(self, selected: np.ndarray) -> pa.Table:
        selected = np.flatnonzero(selected[: len(self._anchors)])
        starts = self._starts[selected]
        passage_indices = np.searchsorted(self._bounds, starts, side="right") - 1
        columns = {
            name: self._chunk[name].to_numpy()[passage_indices]
            for name in POSITION_COLUMNS
        }
        columns["offset"] += starts - self._bounds[passage_indices]
        columns["text"] = slice_bytes(self._data, starts, self._ends[selected])
        return pa.table(
            {
                **columns,
                "anchor": self._anchors[selected].view(np.int64),
                "periodic": self._periodic[selected],
            }
        )


def _find_shard_duplicates(segments: pa.Table, window: int) -> pa.Table:
    """Index a shard's distinct segments and return the spans that also occur at an earlier position."""
    _, anchor_indices, anchor_counts = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_candidate = (anchor_counts[anchor_indices] > 1) | segments["periodic"].to_numpy()
    segments = segments.filter(is_candidate).sort_by(
        [(name, "ascending") for name in POSITION_COLUMNS]
    )
    index = RunLengthIndex(*flatten_bytes(segments["text"].combine_chunks()))
    duplicate_positions = index.later_occurrences(window)
    run_offsets = find_run_offsets(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    run_starts = duplicate_positions[run_offsets[:-1]]
    segment_indices = np.searchsorted(index.bounds, run_starts, side="right") - 1
    ids, variants, offsets = (
        segments[name].to_numpy()[segment_indices] for name in POSITION_COLUMNS
    )
    starts = offsets + run_starts - index.bounds[segment_indices]
    return pa.table(
        {
            "id": ids,
            "variant": variants,
            "start": starts,
            "end": starts + np.diff(run_offsets) + window - 1,
        }
    )


def _find_duplicate_spans(segments: DataFrame, window: int, n_shards: int) -> DataFrame:
    shards = segments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _find_shard_duplicates(shard, window), SPAN_SCHEMA
    )


def _deduplicate_segments(
    passages: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each segment with a repeated anchor, and the spans of its duplicates."""
    scan = partial(_SegmentScan, window=window, anchor_bytes=anchor_bytes)
    bytes_per_segment = (window - anchor_bytes) // 2 + 1
    segments = materialise_passages(
        map_duplicate_candidates(
            passages, scan, _SegmentScan.rows, _SEGMENT_SCHEMA, bytes_per_segment
        )
    )
    first_occurrences = segments.groupBy("anchor", "text").agg(
        F.min(F.struct(*POSITION_COLUMNS, "periodic")).alias("first")
    )
    distinct_segments = materialise_passages(
        first_occurrences.select("anchor", "text", "first.*")
    )
    duplicates = segments.join(distinct_segments, POSITION_COLUMNS, "left_anti")
    end = F.col("offset") + F.col("size")
    return distinct_segments, duplicates.select(
        "id", "variant", F.col("offset").alias("start"), end.alias("end")
    )


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also starts earlier in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept``
    bytes, which may contain partial characters. Matches are byte-exact on the original input and never cross
    documents. ``shard_bytes`` limits per-task memory and does not affect the result. Null text is treated as
    empty, and texts are never truncated. Null ids, duplicate ids and duplicate rows are ordered as described in
    ``corpus``, so copies of the same row do not match each other. Other columns are ignored.
    """
    segments, duplicate_spans = _deduplicate_segments(
        documents_to_passages(docs), window, anchor_bytes=max(window // 3 - 1, 1)
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    hot_anchors = materialise(
        anchor_sizes.filter(F.col("size") > shard_bytes // 2).select("anchor"),
        "crowded",
    )
    non_skewed_segments = segments.join(hot_anchors, "anchor", "left_anti")
    span_dfs = [
        duplicate_spans,
        _find_duplicate_spans(
            non_skewed_segments, window, total_size(segments) // shard_bytes + 1
        ),
    ]
    if not hot_anchors.isEmpty():
        skewed_passages = materialise_in_chunks(
            segments.join(hot_anchors, "anchor", "left_semi")
        )
        segments, duplicate_spans = _deduplicate_segments(
            skewed_passages, window, anchor_bytes=window
        )
        span_dfs += [
            duplicate_spans,
            _find_duplicate_spans(
                segments, window, total_size(segments) // shard_bytes + 1
            ),
        ]
    deduplicated_docs = remove_spans(docs, reduce(DataFrame.unionByName, span_dfs), len)
    return deduplicated_docs.select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        "spans",
        "kept",
    )
