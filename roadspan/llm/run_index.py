"""A run-length index (r-index) over a collection of byte strings (Gagie, Navarro and Prezza, 2020).

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at
the end of each run. Both shrink as the input becomes more repetitive. Matching statistics are streamed right
to left, following Boucher et al. (2021): a match is extended within a run and recomputed only at a run's start.
"""

import numpy as np

from roadspan.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)

_NUM_TERMINATORS = 256


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Terminators are unique, so the longest string bounds the iteration count."""
    ranks, prefix_length = symbols.copy(), 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        if len(offsets) > len(keys):
            return order
        ranks[order], prefix_length = offsets_to_row_indices(offsets), 2 * prefix_length


class RunLengthIndex:
    """An index over concatenated strings. Positions include one terminator after each string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        string_ids = np.arange(len(offsets))
        self.bounds = offsets + string_ids
        self._text = np.insert(
            data.astype(np.int64), offsets[1:], _NUM_TERMINATORS + string_ids[:-1]
        )
        suffix_array = _build_suffix_array(self._text)
        bwt = self._text[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        self._run_starts = run_offsets[:-1]
        self.n_runs = len(self._run_starts)
        symbol_order = np.argsort(bwt[self._run_starts], kind="stable")
        # Per run: the LF mapping of its first row, and the suffix array sample of the preceding run in LF order.
        self._landings, self._samples_above = np.empty((2, self.n_runs), np.int64)
        self._landings[symbol_order] = lengths_to_offsets(
            np.diff(run_offsets)[symbol_order]
        )[:-1]
        self._samples_above[symbol_order] = np.roll(
            suffix_array[run_offsets[1:] - 1][symbol_order], 1
        )
        self._terminator_rows = np.arange(len(data), len(suffix_array))
        self._above_terminators = suffix_array[self._terminator_rows - 1]

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for length in range(max_length):
            active = active[
                self._text[left[active] + length] == self._text[right[active] + length]
            ]
            if not len(active):
                break
            lengths[active] += 1
        return lengths

    def matching_statistics(self, max_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each suffix's longest match among lexicographically smaller suffixes.

        Lengths are capped at ``max_length``. All strings are processed in lockstep, from terminator to first byte.
        """
        all_lengths, all_match_positions = np.zeros((2, len(self._text)), np.int64)
        starts = self.bounds[:-1]
        positions = self.bounds[1:] - 1
        rows = self._terminator_rows
        match_positions = self._above_terminators
        lengths = np.zeros_like(positions)
        while (active := positions > starts).any():
            starts = starts[active]
            rows = rows[active]
            positions = positions[active] - 1
            lengths = np.minimum(lengths[active] + 1, max_length)
            match_positions = match_positions[active] - 1
            run_ids = np.searchsorted(self._run_starts, rows, side="right") - 1
            offsets_in_run = rows - self._run_starts[run_ids]
            at_run_start = np.flatnonzero(offsets_in_run == 0)
            match_positions[at_run_start] = (
                self._samples_above[run_ids[at_run_start]] - 1
            ) % len(self._text)
            lengths[at_run_start] = self._common_lengths(
                positions[at_run_start], match_positions[at_run_start], max_length
            )
            all_lengths[positions], all_match_positions[positions], rows = (
                lengths,
                match_positions,
                self._landings[run_ids] + offsets_in_run,
            )
        return all_lengths, all_match_positions

    def later_occurrences(self, length: int) -> np.ndarray:
        """Return the start positions of ``length``-byte substrings that also occur at an earlier position."""
        lengths, match_positions = self.matching_statistics(length)
        positions = np.arange(len(lengths))
        # Full-length matches link all occurrences of a substring. Find each chain's root by pointer jumping.
        roots = np.where(lengths == length, match_positions, positions)
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        first_positions = positions.copy()
        np.minimum.at(first_positions, roots, positions)
        return np.flatnonzero(first_positions[roots] < positions)
