"""Band join: match rows with equal keys whose time difference falls within a given range.

An equi-join on the key alone would compare all pairs of rows for a key across the whole history in
a single task. Instead, time is bucketed into slices a few bands wide and the join key is a *cell*,
one per key and slice. The cost scales with the number of matches, a hot key is spread across its
slices, and adaptive query execution splits any cell that is still too large.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspan.functions.clock import slot_index

# Wider slices replicate fewer rows across boundaries; narrower ones compare fewer non-matching rows.
_BANDS_PER_SLICE = 4


@dataclass(frozen=True)
class Band:
    """Inclusive bounds on the right timestamp minus the left timestamp."""

    lower_ms: int
    upper_ms: int

    @classmethod
    def around(cls, tolerance_ms: int) -> "Band":
        """Create a symmetric band that matches timestamps at most ``tolerance_ms`` apart."""
        return cls(-tolerance_ms, tolerance_ms)

    def holds(self, left_ms: Column, right_ms: Column) -> Column:
        """Return whether the difference between two timestamps is within the band."""
        return (right_ms - left_ms).between(self.lower_ms, self.upper_ms)

    def slice_of(self, left_ms: Column) -> Column:
        """Return the index of the slice that contains a left row."""
        return slot_index(
            left_ms, _BANDS_PER_SLICE * (self.upper_ms - self.lower_ms + 1)
        )

    def slices_reached_by(self, right_ms: Column) -> Column:
        """Return an array of the one or two slices that may contain matches for a right row."""
        return F.sequence(
            self.slice_of(right_ms - self.upper_ms),
            self.slice_of(right_ms - self.lower_ms),
        )


def cell_id(keys: Sequence[str], slice_index: Column) -> Column:
    """Hash a key and slice index into one 64-bit ID, which Spark sorts much faster than strings.

    Slices of the same key never collide. Different keys can, so the keys must still be compared.
    """
    return F.xxhash64(*keys).bitwiseXOR(slice_index)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    band: Band,
    distinct: bool = False,
) -> DataFrame:
    """Join rows with equal non-null ``keys`` whose ``time_cols`` (left, right) fall within the band.

    Each match is emitted once, since a left row belongs to exactly one cell. ``distinct`` deduplicates
    matches in a separate shuffle, because Spark won't split a skewed cell if a later step needs it in one partition.
    Apart from the keys, the two sides must not share a column name.
    """
    left_ms, right_ms = (F.col(name) for name in time_cols)
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    left_cells = left.withColumn("_cell", cell_id(keys, band.slice_of(left_ms)))
    right_cells = (
        right.withColumn("_cell", F.explode(band.slices_reached_by(right_ms)))
        .withColumn("_cell", cell_id(keys, F.col("_cell")))
        .withColumnsRenamed({"_cell": "_right_cell", **right_key_aliases})
    )
    # Compare the keys with a range predicate to keep them out of the equi-join key. That leaves a single
    # 64-bit integer, which Spark can radix sort much faster than it sorts strings.
    key_conditions = [
        F.col(key).between(F.col(alias), F.col(alias))
        for key, alias in right_key_aliases.items()
    ]
    condition = [
        F.col("_cell") == F.col("_right_cell"),
        band.holds(left_ms, right_ms),
        *key_conditions,
    ]
    matches = left_cells.join(right_cells, condition).drop(
        "_cell", "_right_cell", *right_key_aliases.values()
    )
    return matches.distinct() if distinct else matches
