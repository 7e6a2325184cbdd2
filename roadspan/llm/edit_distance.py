"""Banded bit-parallel edit distance as a column expression (Myers, 1999; Hyyrö, 2003).

Deltas between adjacent cells in a diagonal band of the distance matrix are encoded as two bit vectors. Each
character of one string advances the whole band with a few bitwise operations.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadspan.llm.corpus import let

MAX_EDITS = 30


def _common_affix_length(
    source: Column,
    target: Column,
    limit: Column,
    get_affix: Callable[[Column, Column], Column],
) -> Column:
    """Find the length of the common prefix or suffix of two strings, up to ``limit``, by binary search."""

    def extend(length: Column, step: Column) -> Column:
        candidate = length + step
        return F.when(
            (candidate <= limit)
            & (get_affix(source, candidate) == get_affix(target, candidate)),
            candidate,
        ).otherwise(length)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), extend
    )


def _banded_edit_distance(
    source_chars: Column, target_chars: Column, max_edits: int
) -> Column:
    """Return the edit distance of two character arrays if within ``max_edits``, otherwise some value above that limit."""
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    upper_band_mask = (1 << max_edits) - 1
    length_diff = F.size(source_chars) - F.size(target_chars)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column, column: Column
    ) -> Column:
        bit_vectors = [
            vertical_pos.cast("long").alias("rising"),
            vertical_neg.cast("long").alias("falling"),
        ]
        return F.struct(
            *bit_vectors, distance.alias("distance"), column.alias("column")
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance(state: Column, target_char: Column) -> Column:
        vertical_pos = state["rising"]
        vertical_neg = state["falling"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            shifted_zero = F.shiftright(diagonal_zero, 1)
            distance = (
                state["distance"]
                + 1
                - F.bit_get(diagonal_zero, max_edits + length_diff)
            )
            next_vertical_pos = diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                bitwise_nor(shifted_zero, horizontal_pos)
            )
            return make_state(
                next_vertical_pos,
                shifted_zero.bitwiseAND(horizontal_pos),
                distance,
                state["column"] + 1,
            )

        band_chars = (
            F.get(source_chars, state["column"] + (bit - max_edits))
            for bit in range(width)
        )
        match_mask = sum(
            F.when(char == target_char, 1 << bit).otherwise(0).cast("long")
            for bit, char in enumerate(band_chars)
        )
        return F.when(state["distance"] > max_edits, state).otherwise(
            let(let(match_mask, compute_diagonal_zero), next_state)
        )

    initial_state = make_state(
        F.lit(band_mask ^ upper_band_mask),
        F.lit(upper_band_mask),
        F.abs(length_diff),
        F.lit(0),
    )
    return F.aggregate(target_chars, initial_state, advance)["distance"]


def within_edit_distance(source: Column, target: Column, max_edits: int) -> Column:
    """Check whether the character-level Levenshtein distance between two strings is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band of one machine word allows 0 to {MAX_EDITS} edits")
    min_length = F.least(F.length(source), F.length(target))

    def trim_and_split(text: Column, prefix_len: Column, suffix_len: Column) -> Column:
        return F.array_remove(
            F.split(
                F.substring(
                    text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                ),
                "",
            ),
            "",
        )

    def trimmed_distance(prefix_len: Column, suffix_len: Column) -> Column:
        trimmed = F.array(
            trim_and_split(source, prefix_len, suffix_len),
            trim_and_split(target, prefix_len, suffix_len),
        )
        return let(
            trimmed, lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
        )

    def distance_after_prefix(prefix_len: Column) -> Column:
        common_suffix_len = _common_affix_length(
            source, target, min_length - prefix_len, F.right
        )
        return let(
            common_suffix_len,
            lambda suffix_len: trimmed_distance(prefix_len, suffix_len),
        )

    return (
        let(
            _common_affix_length(source, target, min_length, F.left),
            distance_after_prefix,
        )
        <= max_edits
    )
