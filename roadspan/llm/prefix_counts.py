"""Exact token counts for every prefix of a text under a SentencePiece BPE model.

A token sequence is the encoding of its text if and only if every adjacent pair, re-encoded in isolation,
yields the same two tokens. The encoding of a prefix is therefore that of a shorter prefix plus one token: the
only one that ends there and is compatible with the shorter prefix's last token. A single left-to-right pass
gives the count at every character, so token budget queries do not need to re-encode the text.

Each transition depends only on the frontier: the few shorter prefixes followed by a partially matched token.
Frontiers repeat often, so their transitions are cached, and the pass is vectorised across words.
"""

import sys
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from roadspan.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
)
from roadspan.llm.corpus import text_or_empty
from roadspan.llm.merging import merge_symbols
from roadspan.llm.tasks import Batches, map_batches, split_batches

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_REMEMBERED = 600_000
_CHARACTER_BITS = 21
# Below this many active words, a scalar loop is faster than the vectorised path.
_MIN_VECTORISED_WORDS = 64

# One entry per candidate prefix: (text after it, its last token, its token count minus that of the full prefix).
Frontier = tuple[tuple[str, str, int], ...]
_INITIAL_FRONTIER: Frontier = (("", "", 0),)


class _PrefixCounter:
    """Per-word prefix token counter. A word includes its leading spaces, and no token crosses a word boundary."""

    def __init__(self, model_file: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_file)
        token_ids = range(model.get_piece_size())
        regular_ids = (
            i
            for i in token_ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        )
        self._scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        probe = "  A\N{LATIN SMALL LIGATURE FI}\n "
        preserves_text = model.normalize(probe).replace(_SPACE_MARK, " ") == " " + probe
        spans_words = any(" " in token.lstrip(" ") for token in self._scores)
        if not preserves_text or spans_words or not any(map(model.is_byte, token_ids)):
            raise ValueError(
                "the model must split at spaces, fall back on bytes and not normalize"
            )
        self._ranks = {
            (token[:i], token[i:]): -score
            for token, score in self._scores.items()
            for i in range(1, len(token))
        }
        self._beginnings = {prefix for prefix, _ in self._ranks}
        self._may_follow = lru_cache(_MAX_REMEMBERED // 3)(self._stay_apart)
        self._frontiers: list[Frontier] = []
        self._numbers: dict[Frontier, int] = {}
        # Transition cache: (frontier id, code point) -> (count delta, next frontier id), each packed into one int.
        self._moves: dict[int, int] = {}

    def _stay_apart(self, first: str, second: str) -> bool:
        return merge_symbols([*first, *second], self._ranks) == (
            [first, second] if first else [second]
        )

    def _extend(self, frontier: Frontier, character: str) -> tuple[Frontier, int]:
        """Return the next frontier and the token count delta. Unknown characters count as one token per byte."""
        extended = [
            (sys.intern(suffix + character), last_token, count)
            for suffix, last_token, count in frontier
        ]
        token, delta = character, len(character.encode())
        for suffix, last_token, count in extended:
            if suffix in self._scores and self._may_follow(last_token, suffix):
                token, delta = suffix, count + 1
                break
        active = [
            (suffix, last_token, count - delta)
            for suffix, last_token, count in extended
            if suffix in self._beginnings
        ]
        return (*active, ("", token, 0)), delta

    def _number(self, frontier: Frontier) -> int:
        frontier_id = self._numbers.setdefault(frontier, len(self._frontiers))
        if frontier_id == len(self._frontiers):
            self._frontiers.append(frontier)
        return frontier_id

    def _forget_all_but(self, numbers: list[int]) -> list[int]:
        frontiers = [self._frontiers[frontier_id] for frontier_id in numbers]
        self._frontiers, self._numbers, self._moves = [], {}, {}
        return list(map(self._number, frontiers))

    def _move(self, key: int) -> int:
        if (transition := self._moves.get(key)) is None:
            frontier_id, code_point = divmod(key, 1 << _CHARACTER_BITS)
            frontier, delta = self._extend(
                self._frontiers[frontier_id], chr(code_point)
            )
            transition = self._moves[key] = delta << 32 | self._number(frontier)
        return transition

    def steps(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token count delta for each character of each word, as packed 32-bit integers."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        deltas = np.empty_like(code_points)
        positions = offsets[:-1]
        ends = offsets[1:]
        frontier_ids = np.full(len(words), self._number(_INITIAL_FRONTIER))
        while len(positions):
            if len(self._moves) > _MAX_REMEMBERED:
                frontier_ids = np.array(self._forget_all_but(frontier_ids.tolist()))
            if len(positions) >= _MIN_VECTORISED_WORDS:
                keys, inverse = np.unique(
                    frontier_ids << _CHARACTER_BITS | code_points[positions],
                    return_inverse=True,
                )
                transitions = np.fromiter(map(self._move, keys.tolist()), np.int64)
                deltas[positions], frontier_ids = np.divmod(
                    transitions[inverse], 1 << 32
                )
                positions = positions + 1
            else:
                frontier_id = int(frontier_ids[0])
                stop = min(ends[0], positions[0] + _MAX_REMEMBERED // 10)
                for position, code_point in enumerate(
                    code_points[positions[0] : stop].tolist(), positions[0]
                ):
                    deltas[position], frontier_id = divmod(
                        self._move(frontier_id << _CHARACTER_BITS | code_point), 1 << 32
                    )
                positions = np.r_[stop, positions[1:]]
                frontier_ids = np.r_[frontier_id, frontier_ids[1:]]
            active = positions < ends
            positions = positions[active]
            ends = ends[active]
            frontier_ids = frontier_ids[active]
        return to_binary_array(deltas, offsets)


@lru_cache(maxsize=1)
def _load_prefix_counter(model_file: bytes) -> _PrefixCounter:
    return _PrefixCounter(model_file)


def _count_prefixes(texts: pa.StringArray, counter: _PrefixCounter) -> pa.ListArray:
    # SentencePiece prepends a space to every text. That slot stores the count for the empty prefix.
    padded = pc.binary_join_element_wise(
        "", pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " "), " "
    )
    data, offsets = flatten_bytes(padded)
    is_space = data == ord(" ")
    is_boundary = np.r_[True, is_space[1:] & ~is_space[:-1], True]
    is_boundary[offsets] = True
    words = to_binary_array(data, np.flatnonzero(is_boundary)).dictionary_encode()
    deltas = counter.steps(words.dictionary.cast(pa.string()))
    counts = np.cumsum(
        flatten_bytes(deltas.take(words.indices))[0].view(np.int32), dtype=np.int32
    )
    lengths = pc.utf8_length(padded).to_numpy()
    offsets = lengths_to_offsets(lengths)
    counts[offsets[1] :] -= np.repeat(counts[offsets[1:-1] - 1], lengths[1:])
    counts[offsets[:-1]] = 0
    return to_list_array(counts, offsets)


def prefix_token_counts(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``prefix_tokens``, whose element n counts the tokens of the first n characters.

    BOS and EOS tokens are not counted. Null text is treated as empty and yields ``[0]``, and invalid UTF-8
    bytes become replacement characters. Runtime is linear in text or word length. Rows are processed
    independently, so null ids and duplicate rows are preserved. Other columns are ignored.
    """
    model_file = Path(model_path).read_bytes()

    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield batch.append_column(
                "prefix_tokens",
                _count_prefixes(batch["text"], _load_prefix_counter(model_file)),
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts_df, count_partition, "doc_id long, text string, prefix_tokens array<int>"
    )


def token_count() -> Column:
    """Return the token count of the full text, using ``prefix_tokens``."""
    return F.element_at("prefix_tokens", -1).cast("long")


def max_prefix_length(budget: int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, using ``prefix_tokens``.

    Token counts are not monotonic in prefix length, so this may lie beyond where the budget is first exceeded.
    """
    valid_lengths = F.transform(
        "prefix_tokens", lambda n_tokens, length: F.when(n_tokens <= budget, length)
    )
    return F.when(token_count() <= budget, F.size("prefix_tokens") - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncated_text(budget: int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return F.left("text", max_prefix_length(budget))
