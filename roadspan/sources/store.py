"""Result tables stored as plain partitioned Parquet, with idempotent writes."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.sources.files import HadoopPath, ManagedFolder

_READY, _APPLIED = "READY", "APPLIED"

_log = logging.getLogger(__name__)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost partitions can be recomputed."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()


def plate_bucket(num_buckets: int) -> Column:
    """Return the hash bucket used to partition a table keyed by plate."""
    return F.pmod(F.xxhash64("plate"), F.lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table. ``schema`` includes the partition columns."""

    path: str
    schema: str
    partition_by: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, empty before the first write. Partitions with a pending rewrite come from the journal."""
        if not HadoopPath(spark, self.path).exists():
            return self._no_rows(spark)
        df = spark.read.schema(self.schema).parquet(self.path)
        for entry_path in self._pending_entries(spark):
            journal_df = self._rows_in(spark, entry_path)
            df = df.filter(~self._is_in(self.partitions_of(journal_df))).unionByName(
                journal_df
            )
        return df

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct top-level partition values. These are days or buckets, so the list is small."""
        return [
            value for (value,) in rows.select(self.partition_by[0]).distinct().collect()
        ]

    def read_partitions(self, spark: SparkSession, partitions: list) -> DataFrame:
        """Read the given top-level partitions, pruning all others."""
        return self.read(spark).filter(self._is_in(partitions))

    def replace(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``regroup`` rebalances the rows into evenly sized files, splitting large partitions across
        tasks. It can be disabled when all rows go to a few partitions.
        """
        if regroup:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.partitionBy(*self.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge changes into the table, rewriting only the affected partitions.

        ``merge_fn`` reduces the union of existing rows and changes to the rows to keep, and must give
        the same result when a change is delivered twice.
        """
        self._rewrite(
            changes, lambda existing_df: merge_fn(existing_df.unionByName(changes))
        )

    def upsert(self, rows: DataFrame, key_cols: list[str]) -> None:
        """Insert rows, replacing existing rows with the same key. ``rows`` must be unique on ``key_cols``."""
        self._rewrite(
            rows,
            lambda existing_df: existing_df.join(
                rows, key_cols, "left_anti"
            ).unionByName(rows),
        )

    def _rewrite(
        self, changes: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with the result of applying ``update_fn`` to their existing rows.

        Partition overwrite is not atomic, so the new data is first written to a journal, which
        the next write uses to complete an interrupted rewrite.
        """
        spark = changes.sparkSession
        self._complete_interrupted_rewrite(spark)
        if not any(
            name.startswith(f"{self.partition_by[0]}=")
            for name in HadoopPath(spark, self.path).names()
        ):
            self.replace(update_fn(self._no_rows(spark)))
            return
        with cached(changes):
            affected_partitions = self.partitions_of(changes)
            if not affected_partitions:
                return
            entry = ManagedFolder(spark, self._journal)
            update_fn(self.read_partitions(spark, affected_partitions)).write.parquet(
                f"{entry.path}/rows"
            )
        HadoopPath(spark, f"{entry.path}/{_READY}").touch()
        self.replace(self._rows_in(spark, entry.path))
        entry.remove(first=_READY)

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimiser can eliminate, unlike one from ``createDataFrame``."""
        return (
            spark.range(1)
            .select(F.inline(F.lit(None).cast(f"array<struct<{self.schema}>>")))
            .limit(0)
        )

    @property
    def _journal(self) -> str:
        return f"{self.path}/_journal"

    def _is_in(self, partitions: list) -> Column:
        matches_non_null = F.col(self.partition_by[0]).isin(
            [value for value in partitions if value is not None]
        )
        return F.when(
            F.col(self.partition_by[0]).isNull(), None in partitions
        ).otherwise(matches_non_null)

    def _pending_entries(self, spark: SparkSession) -> Iterator[str]:
        for name in HadoopPath(spark, self._journal).names():
            markers = HadoopPath(spark, f"{self._journal}/{name}").names()
            if _READY in markers and _APPLIED not in markers:
                yield f"{self._journal}/{name}"

    def _rows_in(self, spark: SparkSession, entry_path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{entry_path}/rows")

    def _complete_interrupted_rewrite(self, spark: SparkSession) -> None:
        for entry_path in self._pending_entries(spark):
            self.replace(self._rows_in(spark, entry_path))
            HadoopPath(spark, f"{entry_path}/{_APPLIED}").touch()
            _log.info(
                "completed an earlier run's write; %s is no longer needed", entry_path
            )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch. A retried batch overwrites its own partition."""

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def table(self) -> PartitionedTable:
        """The underlying table, with ``batch_id`` as an additional partition column."""
        return PartitionedTable(
            self.path,
            f"{self.schema}, batch_id bigint",
            (*self.partition_by, "batch_id"),
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, so at-least-once ``foreachBatch`` calls produce exactly-once output."""
        self.table.replace(rows.withColumn("batch_id", F.lit(batch_id)), regroup=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self.table.read(spark)

    def last_batch_id(self, spark: SparkSession) -> int:
        """Return the ID of the latest non-empty batch, or -1 if there is none, using only directory listings."""
        folders = [self.path]
        for column in (*self.partition_by, "batch_id"):
            children = [
                (folder, name)
                for folder in folders
                for name in HadoopPath(spark, folder).names()
            ]
            folders = [
                f"{folder}/{name}"
                for folder, name in children
                if name.startswith(f"{column}=")
            ]
        return max((int(folder.rpartition("=")[2]) for folder in folders), default=-1)


class ChangeLog(BatchLog):
    """An append-only log of changes, written by a stream and compacted into a base table later.

    The cost of a batch therefore depends on its own size, not the table's. Readers combine the table with the
    pending changes (merge-on-read). Applying a change must be idempotent.
    """

    def pending(self, spark: SparkSession) -> DataFrame:
        """Return the changes that are not yet marked as compacted."""
        last_compacted_id = max(
            map(int, HadoopPath(spark, f"{self.path}/_folded").names()), default=-1
        )
        return (
            self.read(spark)
            .filter(F.col("batch_id") > last_compacted_id)
            .drop("batch_id")
        )

    def fold(self, spark: SparkSession, write_fn: Callable[[DataFrame], None]) -> None:
        """Pass pending changes to ``write_fn`` and mark them as compacted. Safe while the stream is running."""
        latest_batch_id = self.last_batch_id(spark)
        write_fn(self.pending(spark))
        HadoopPath(spark, f"{self.path}/_folded/{latest_batch_id}").touch()
