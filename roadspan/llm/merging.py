"""Apply byte-pair encoding (BPE) merges."""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from roadspan.llm.arrays import find_run_offsets

_NO_MERGE = np.iinfo(np.int64).max


def merge_symbols(
    symbols: list[str], ranks: Mapping[tuple[str, str], float]
) -> list[str]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, until no ranked pair remains.

    Uses a heap over a linked list to keep the running time near linear in the word length.
    """
    get_rank, size = ranks.get, len(symbols)
    heap = [
        (rank, pos, pair)
        for pos, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    if not heap:
        return symbols
    heapq.heapify(heap)
    # The trailing empty string is a sentinel: it follows the last symbol and, via index -1, precedes the first.
    symbols, prev_pos, next_pos = (
        [*symbols, ""],
        list(range(-1, size)),
        list(range(1, size + 1)),
    )
    while heap:
        _, pos, (left, right) = heapq.heappop(heap)
        right_pos = next_pos[pos]
        if symbols[pos] != left or symbols[right_pos] != right:
            continue
        symbols[pos], symbols[right_pos] = (merged := left + right), ""
        next_pos[pos] = successor = next_pos[right_pos]
        prev_pos[successor] = pos
        if (rank := get_rank(pair := (symbols[prev_pos[pos]], merged))) is not None:
            heapq.heappush(heap, (rank, prev_pos[pos], pair))
        if (rank := get_rank(pair := (merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, pos, pair))
    return list(filter(None, symbols))


class MergeTable:
    """Vectorised equivalent of ``merge_symbols`` for batches of short words, operating on symbol ids."""

    def __init__(self, merges: np.ndarray) -> None:
        """Build the table from (left id, right id, merged id) rows, where the row index is the merge rank."""
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pairs)
        self._pairs, self._joined = pairs[self._ranks], merges[self._ranks, 2]

    def merge(
        self, ids: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged symbol ids and their word ids.

        ``word_ids`` must be sorted in ascending order. Each pass applies one merge to every unfinished word.
        """
        ids, keep_mask, active = (
            ids.copy(),
            np.ones(len(ids), bool),
            np.arange(len(ids)),
        )
        while len(active):
            offsets = find_run_offsets(word_ids[active])
            pairs = ids[active] << 32 | np.roll(ids[active], -1)
            pair_idx = np.searchsorted(self._pairs, pairs, side="right") - 1
            candidates = np.where(
                self._pairs[pair_idx] == pairs,
                self._ranks[pair_idx] << 32 | np.arange(len(pairs)),
                _NO_MERGE,
            )
            candidates[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(candidates, offsets[:-1])
            positions = best[best != _NO_MERGE] % (1 << 32)
            ids[active[positions]], keep_mask[active[positions + 1]] = (
                self._joined[pair_idx[positions]],
                False,
            )
            active = active[
                keep_mask[active] & np.repeat(best != _NO_MERGE, np.diff(offsets))
            ]
        return ids[keep_mask], word_ids[keep_mask]
