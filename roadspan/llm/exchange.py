"""Distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Units, numbered from 0, are reassigned to the class that maximises the corpus likelihood under a class bigram
model. Neighbour counts stay distributed, grouped into blocks of units. Only the class assignments and the
class bigram counts are collected to the driver. Class 0 is reserved for unit 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import to_binary_array, find_run_offsets
from roadspan.llm.tasks import Batches, map_batches, split_batches
from roadspan.sources.scratch import materialise

_BLOCK_UNITS = 32
_ROUNDS_PER_SWEEP = 4
_BATCH_BYTES = 8 << 20
_TOKENS_PER_SALT = 1 << 33
_BLOCK_SCHEMA = "block int, cells binary, counts binary"


@dataclass(frozen=True)
class _BlockLayout:
    """Round-robin assignment of units to blocks. Each block holds its units' left and right neighbour counts."""

    n_units: int

    @property
    def n_blocks(self) -> int:
        return -(-self.n_units // _BLOCK_UNITS)

    @property
    def n_cells(self) -> int:
        return _BLOCK_UNITS * 2 * self.n_units

    def pack(self, sequence: np.ndarray) -> pa.RecordBatch:
        """Count neighbours in a sequence ending in unit 0, which wraps around to precede the first unit."""
        slots, blocks = np.divmod(sequence, self.n_blocks)
        row_offsets = blocks * self.n_cells + slots * 2 * self.n_units
        keys = np.concatenate(
            (
                row_offsets + np.roll(sequence, -1),
                row_offsets + self.n_units + np.roll(sequence, 1),
            )
        )
        keys.sort()
        run_offsets = find_run_offsets(keys)
        blocks, cells = np.divmod(keys[run_offsets[:-1]], self.n_cells)
        block_offsets = find_run_offsets(blocks)
        return _pack_blocks(
            blocks[block_offsets[:-1]], cells, np.diff(run_offsets), block_offsets
        )


def _pack_blocks(
    block_ids: np.ndarray, cells: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    packed = {
        "cells": to_binary_array(cells.astype(np.uint32), offsets),
        "counts": to_binary_array(counts, offsets),
    }
    return pa.record_batch({"block": block_ids.astype(np.int32), **packed})


def _unpack_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, cells, counts in zip(
            batch["block"], batch["cells"], batch["counts"]
        ):
            yield block.as_py(), np.frombuffer(cells.as_py(), np.uint32), np.frombuffer(
                counts.as_py(), np.int64
            )


def _count_neighbours(
    texts: DataFrame,
    to_units: Callable[[pa.Array], np.ndarray],
    layout: _BlockLayout,
    n_tokens: int,
) -> DataFrame:
    def count_per_chunk(batches: Batches) -> Batches:
        return (
            layout.pack(to_units(chunk["text"]))
            for chunk in split_batches(batches, _BATCH_BYTES)
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(layout.n_cells, np.int64)
        for block, cells, counts in _unpack_blocks(batches):
            totals[cells] += counts
        cells = np.flatnonzero(totals)
        yield _pack_blocks(
            np.array([block]), cells, totals[cells], np.array([0, len(cells)])
        )

    # Use a salted two-stage aggregation so that a larger corpus produces more tasks rather than longer ones.
    salt = F.pmod(F.hash("cells"), F.lit(n_tokens // _TOKENS_PER_SALT + 1))
    partial_counts = map_batches(texts, count_per_chunk, _BLOCK_SCHEMA).withColumn(
        "salt", salt
    )
    salted_counts = partial_counts.groupBy("block", "salt").applyInArrow(
        merge_counts, _BLOCK_SCHEMA
    )
    return materialise(
        salted_counts.groupBy("block").applyInArrow(merge_counts, _BLOCK_SCHEMA),
        "neighbours",
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _log_likelihood(bigram_counts: np.ndarray) -> float:
    """Compute the part of the log-likelihood that depends on the class assignments."""
    return _x_log_x(bigram_counts).sum() - 2 * _x_log_x(bigram_counts.sum(axis=1)).sum()


def find_best_class(
    bigram_counts: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return a unit's best class given its per-class neighbour counts, which include ``self_count`` self-transitions."""
    next_counts = next_counts.copy()
    prev_counts = prev_counts.copy()
    remaining = bigram_counts.copy()
    next_counts[current_class] -= self_count
    prev_counts[current_class] -= self_count
    remaining[current_class, :] -= next_counts
    remaining[:, current_class] -= prev_counts
    remaining[current_class, current_class] -= self_count
    baseline = _x_log_x(remaining)
    class_sizes = remaining.sum(axis=1) + prev_counts
    gains = (
        _x_log_x(remaining + next_counts)
        - baseline
        + _x_log_x(remaining.T + prev_counts)
        - baseline.T
    )
    np.fill_diagonal(
        gains,
        _x_log_x(remaining.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal(),
    )
    total_gains = gains.sum(axis=1) - 2 * (
        _x_log_x(class_sizes + next_counts.sum() + self_count) - _x_log_x(class_sizes)
    )
    return 1 + int(np.argmax(total_gains[1:]))


def find_most_likely_classes(
    bigram_counts: np.ndarray, next_counts: np.ndarray, prev_counts: np.ndarray
) -> np.ndarray:
    """Return the best class per row of neighbour counts, assuming the words are too rare to affect bigram counts much."""
    expected_counts = (
        np.outer(bigram_counts.sum(axis=1), bigram_counts.sum(axis=0))
        / bigram_counts.sum()
    )
    pmi = np.log((bigram_counts + 1) / (expected_counts + 1))
    return 1 + np.argmax((next_counts @ pmi.T + prev_counts @ pmi)[:, 1:], axis=1)


@dataclass(frozen=True)
class _Clustering:
    layout: _BlockLayout
    classes: np.ndarray
    n_classes: int

    def _contexts(
        self, batches: Batches
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
        """Yield each observed unit with its per-class successor and predecessor counts and its self-transition count."""
        for block, cells, counts in _unpack_blocks(batches):
            rows, neighbours = np.divmod(cells, self.layout.n_units)
            size = _BLOCK_UNITS * 2 * self.n_classes
            class_counts = np.bincount(
                rows * self.n_classes + self.classes[neighbours], counts, size
            )
            for slot, (next_counts, prev_counts) in enumerate(
                class_counts.reshape(_BLOCK_UNITS, 2, self.n_classes)
            ):
                if next_counts.any():
                    unit = slot * self.layout.n_blocks + block
                    self_cell = np.uint32(slot * 2 * self.layout.n_units + unit)
                    position = cells.searchsorted(self_cell)
                    yield unit, next_counts, prev_counts, (
                        counts[position] if cells[position] == self_cell else 0
                    )

    def count_pairs(self, blocks: DataFrame) -> np.ndarray:
        def count_bigrams(batches: Batches) -> Batches:
            bigram_counts = np.zeros((self.n_classes, self.n_classes))
            for unit, next_counts, _, _ in self._contexts(batches):
                bigram_counts[self.classes[unit]] += next_counts
            yield pa.record_batch({"pairs": [bigram_counts.ravel()]})

        partial_counts = (
            map_batches(blocks, count_bigrams, "pairs array<double>")
            .toArrow()["pairs"]
            .combine_chunks()
        )
        return (
            partial_counts.flatten()
            .to_numpy()
            .reshape(-1, self.n_classes, self.n_classes)
            .sum(axis=0)
        )

    def exchange(self, blocks: DataFrame, bigram_counts: np.ndarray) -> "_Clustering":
        def assign_classes(batches: Batches) -> Batches:
            assignments = {
                unit: find_best_class(bigram_counts, self.classes[unit], *context)
                for unit, *context in self._contexts(batches)
            }
            yield pa.record_batch(
                {
                    "unit": np.fromiter(assignments, np.int64),
                    "to": np.fromiter(assignments.values(), np.int64),
                }
            )

        moves = map_batches(blocks, assign_classes, "unit long, to long").toArrow()
        classes = self.classes.copy()
        classes[moves["unit"].to_numpy()] = moves["to"].to_numpy()
        return _Clustering(self.layout, classes, self.n_classes)


def cluster_units(
    texts: DataFrame,
    to_units: Callable[[pa.Array], np.ndarray],
    unit_counts: np.ndarray,
    n_classes: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts.

    ``to_units`` encodes texts as a single sequence, with unit 0 after each text.
    Each round reassigns a quarter of the units, each assuming the others are fixed. This can reduce the
    likelihood, so the best assignment seen is returned.
    """
    layout = _BlockLayout(len(unit_counts))
    blocks = _count_neighbours(texts, to_units, layout, int(unit_counts.sum()))
    classes = np.zeros(layout.n_units, np.int64)
    classes[1 + np.argsort(-unit_counts[1:], kind="stable")] = 1 + np.arange(
        layout.n_units - 1
    ) % (n_classes - 1)
    best = current = _Clustering(layout, classes, n_classes)
    best_bigram_counts = bigram_counts = current.count_pairs(blocks)
    for step in range(sweeps * _ROUNDS_PER_SWEEP):
        current = current.exchange(
            blocks.filter(
                F.col("block") % _ROUNDS_PER_SWEEP == step % _ROUNDS_PER_SWEEP
            ),
            bigram_counts,
        )
        bigram_counts = current.count_pairs(blocks)
        if _log_likelihood(bigram_counts) > _log_likelihood(best_bigram_counts):
            best, best_bigram_counts = current, bigram_counts
    return best.classes, best_bigram_counts
