"""Remove duplicate word sequences by iteratively doubling the window length.

A window can be a duplicate only if the half-length windows inside it are too. Each level therefore keeps only
the passages covered by duplicate windows, and the next level scans those with windows twice as long. Only the
first level scans the full corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspan.llm.arrays import (
    flatten_bytes,
    offsets_to_row_indices,
    find_run_offsets,
    slice_bytes,
    rolling_hash,
    window_starts,
)
from roadspan.llm.passages import (
    PASSAGE_SCHEMA,
    SPAN_SCHEMA,
    remove_spans,
    map_later_occurrences,
    map_duplicate_candidates,
    materialise_passages,
    documents_to_passages,
)
from roadspan.llm.words import split_words

_BYTES_PER_WORD = 6


class _WindowScan:
    """All sliding windows of ``length`` words over the passages of a chunk."""

    def __init__(self, chunk: pa.RecordBatch, length: int) -> None:
        words = split_words(chunk["text"])
        self._chunk, self._length = chunk, length
        self._data, self._text_bounds = flatten_bytes(chunk["text"])
        self._first_words = window_starts(words.bounds, length)
        self._passages = offsets_to_row_indices(words.bounds)[self._first_words]
        self._starts, self._ends = (
            words.starts[self._first_words],
            words.ends[self._first_words + length - 1],
        )
        word_hashes, self._word_checks = words.hashes()
        self.hashes = rolling_hash(word_hashes, length)[self._first_words]

    def checks(self) -> np.ndarray:
        return rolling_hash(self._word_checks, self._length)[self._first_words]

    def places(self, windows: np.ndarray | slice = np.s_[:]) -> dict[str, np.ndarray]:
        passages = self._passages[windows]
        locations = {
            name: self._chunk[name].to_numpy()[passages]
            for name in ("chunk", "id", "variant", "offset")
        }
        locations["offset"] += self._starts[windows] - self._text_bounds[passages]
        return locations

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of consecutive selected windows within a passage."""
        offsets = find_run_offsets(mask, self._passages)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        return first_idx[mask[first_idx]], last_idx[mask[first_idx]]

    def stretches(self, mask: np.ndarray, min_words: int) -> pa.Table:
        first_idx, last_idx = self._runs(mask)
        is_long_enough = last_idx - first_idx + self._length >= min_words
        first_idx = first_idx[is_long_enough]
        last_idx = last_idx[is_long_enough]
        return pa.table(
            {
                **self.places(first_idx),
                "text": slice_bytes(
                    self._data, self._starts[first_idx], self._ends[last_idx]
                ),
            }
        )

    def spans(self, mask: np.ndarray) -> pa.Table:
        first_idx, last_idx = self._runs(mask)
        locations = self.places(first_idx)
        ends = locations["offset"] + self._ends[last_idx] - self._starts[first_idx]
        return pa.table(
            {
                "id": locations["id"],
                "variant": locations["variant"],
                "start": locations["offset"],
                "end": ends,
            }
        )


def iter_doubling_levels(
    docs: DataFrame, length: int, min_words: int = 1
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its candidate duplicate passages, doubling until no candidates remain.

    Candidates are materialised passages of at least ``min_words`` words. They cover every duplicate, with rare
    false positives.
    """
    candidates = documents_to_passages(docs)
    while True:
        scan = partial(_WindowScan, length=length)
        extract_passages = partial(_WindowScan.stretches, min_words=min_words)
        candidates = materialise_passages(
            map_duplicate_candidates(
                candidates, scan, extract_passages, PASSAGE_SCHEMA, _BYTES_PER_WORD
            )
        )
        yield length, candidates
        if candidates.isEmpty():
            return
        length *= 2


def remove_repeated_words(
    docs: DataFrame, window: int = 20, first_length: int = 5
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Each output row has ``doc_id``, ``n_words``, ``n_removed``, the removed byte ``spans``, and the remaining ``text``
    with its whitespace preserved. Windows are taken from the original input and compared by 128-bit hashes.
    Doubling stops at ``window``, since longer duplicates cover no additional words. Null and blank texts have no
    words, and long texts are not truncated. Null ids, shared ids and duplicate rows are ordered as described in
    ``corpus``, so identical rows are not deduplicated against each other. Other columns are ignored.
    """
    for length, candidates in iter_doubling_levels(
        docs, min(first_length, window), min_words=window
    ):
        if 2 * length >= window:
            break
    spans = map_later_occurrences(
        candidates,
        partial(_WindowScan, length=window),
        _WindowScan.spans,
        SPAN_SCHEMA,
        _BYTES_PER_WORD,
    )
    return remove_spans(docs, spans, lambda text: len(text.split())).select(
        "doc_id",
        F.col("size").alias("n_words"),
        F.col("removed").alias("n_removed"),
        "spans",
        F.col("kept").cast("string").alias("text"),
    )
