"""Window functions over keys too large for one task, such as a whole radar or broker partition.

The order column is bucketed into slices. The window runs within each slice, and a second window over
one summary row per slice propagates values across slice boundaries. The order column must be numeric
and unique within a key, so a slice never holds more rows than its width. Keys must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadspan.functions.clock import slot_index


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-resistant equivalent of ``Window.partitionBy(*keys).orderBy(order)``."""

    keys: Sequence[str]
    order: str
    slice_width: int

    def with_previous(self, df: DataFrame) -> DataFrame:
        """Add ``prev_NAME`` for every non-key column: its value in the key's previous row, or null."""
        value_cols = [name for name in df.columns if name not in self.keys]
        lag_exprs = [
            F.lag(name).over(self._rows_of_slice).alias(f"prev_{name}")
            for name in value_cols
        ]
        sliced = self._sliced(df)
        non_first_rows = sliced.select(*df.columns, *lag_exprs).filter(
            F.col(f"prev_{self.order}").isNotNull()
        )

        boundaries = sliced.groupBy("_slice", *self.keys).agg(
            *[
                F.min_by(name, self.order).alias(f"_first_{name}")
                for name in value_cols
            ],
            *[F.max_by(name, self.order).alias(f"_last_{name}") for name in value_cols],
        )
        first_rows = boundaries.select(
            *self.keys,
            *[F.col(f"_first_{name}").alias(name) for name in value_cols],
            *[
                F.lag(f"_last_{name}").over(self._slices_of_key).alias(f"prev_{name}")
                for name in value_cols
            ],
        )
        return non_first_rows.unionByName(first_rows)

    def with_running_sum(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add the ``running_sum`` of ``value_col``, including the current row, and its ``total`` per key."""
        preceding_sum = F.zeroifnull("_earlier_slices") + F.zeroifnull("_earlier_rows")
        return self._scan(df, df, value_col, F.sum).select(
            *df.columns,
            (preceding_sum + F.col(value_col)).alias("running_sum"),
            F.col("_whole_key").alias("total"),
        )

    def with_earlier_max(
        self, df: DataFrame, value_col: str, ungrouped: DataFrame | None = None
    ) -> DataFrame:
        """Add ``earlier_max``, the maximum of ``value_col`` over the key's preceding rows, null for its first row.

        If ``df`` was aggregated to make the order column unique, pass the original rows as
        ``ungrouped`` so that the slice summaries do not repeat that aggregation.
        """
        return self._scan(
            df, df if ungrouped is None else ungrouped, value_col, F.max
        ).select(
            *df.columns,
            F.greatest("_earlier_slices", "_earlier_rows").alias("earlier_max"),
        )

    @property
    def _rows_of_slice(self) -> WindowSpec:
        # The slice comes first because Spark sorts fastest with a high-cardinality leading column.
        return Window.partitionBy("_slice", *self.keys).orderBy(self.order)

    @property
    def _slices_of_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", slot_index(self.order, self.slice_width))

    def _scan(
        self,
        df: DataFrame,
        summary_source: DataFrame,
        value_col: str,
        agg_func: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate ``value_col`` over the slice's preceding rows, the key's preceding slices and the whole key."""
        preceding_frame = (Window.unboundedPreceding, -1)
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        summaries = (
            self._sliced(summary_source)
            .groupBy("_slice", *self.keys)
            .agg(agg_func(value_col).alias(value_col))
        )
        cross_slice_aggs = summaries.select(
            "_slice",
            *self.keys,
            agg_func(value_col)
            .over(self._slices_of_key.rowsBetween(*preceding_frame))
            .alias("_earlier_slices"),
            agg_func(value_col)
            .over(self._slices_of_key.rowsBetween(*full_frame))
            .alias("_whole_key"),
        )
        preceding_agg = agg_func(value_col).over(
            self._rows_of_slice.rowsBetween(*preceding_frame)
        )
        return (
            self._sliced(df)
            .withColumn("_earlier_rows", preceding_agg)
            .join(cross_slice_aggs, ["_slice", *self.keys])
        )
