"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadspan.llm.arrays import find_run_offsets
from roadspan.sources.scratch import write_shared_file

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20
_MAX_BUFFERED_KEYS = 400_000


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("roadspan"), "roadspan"):
            archive.writestr(name, source)
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "roadspan.zip", buffer.getvalue())
    )


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and their allocators would retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library first and releasing memory after each partition."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with the same label."""
    for start, end in pairwise(find_run_offsets(labels)):
        yield batch.slice(start, end - start)


def split_batches(batches: Batches, max_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each has at most ``max_bytes`` of ``text``, not counting its first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        yield from split_by_label(batch, np.cumsum(sizes) // max_bytes)


def _sum_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    key_col, *count_cols = batches[0].schema.names
    sums = (
        pa.Table.from_batches(batches)
        .group_by(key_col, use_threads=False)
        .aggregate([(name, "sum") for name in count_cols])
    )
    return (
        sums.rename_columns({f"{name}_sum": name for name in count_cols})
        .select([key_col, *count_cols])
        .to_batches()
    )


def combine_counts(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Pre-aggregate counts by the first column before a shuffle. Memory is bounded, so output keys may repeat."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * _MAX_BUFFERED_KEYS:
            buffer = _sum_counts(buffer)
            release_memory()
            if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS:
                yield from buffer
                buffer = []
    if buffer:
        yield from _sum_counts(buffer)
