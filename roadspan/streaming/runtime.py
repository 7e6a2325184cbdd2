"""Start and monitor streaming queries."""

import threading
import zlib
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import format_duration
from roadspan.session import session_options
from roadspan.settings import StreamSettings
from roadspan.sources.files import HadoopPath

BatchWriter = Callable[[DataFrame, int], None]

_CONF_PREFIX = "spark.sql.streaming"
_PACKAGE = "org.apache.spark.sql.execution.streaming"

_COMMON_OPTIONS = {
    # Session windows are keyed by radar, so merge them before the shuffle or two tasks receive all rows.
    f"{_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
_ROCKSDB_STATE_OPTIONS = {
    f"{_CONF_PREFIX}.stateStore.providerClass": f"{_PACKAGE}.state.RocksDBStateStoreProvider",
    # Tracking the state row count would add a read to every write.
    f"{_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store in every partition preallocates megabytes of disk, even when nearly empty.
    f"{_CONF_PREFIX}.stateStore.rocksdb.allowFAllocate": "false",
}
# By default the previous batch's state also stays on the heap, even after the query terminates.
_HEAP_STATE_OPTIONS = {f"{_CONF_PREFIX}.maxBatchesToRetainInMemory": "1"}
# On a mounted file system Hadoop already writes checksums, and the default checkpoint file manager
# spawns a process for every rename unless the native libraries are installed.
_MOUNTED_CHECKPOINT_OPTIONS = {
    f"{_CONF_PREFIX}.checkpointFileManagerClass": f"{_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    f"{_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2

_query_start_lock = threading.Lock()


def _query_options(
    spark: SparkSession, checkpoint: str, settings: StreamSettings
) -> dict[str, str]:
    """Build the session options for a query. Defaults do not override options set by the user."""
    defaults = _COMMON_OPTIONS | (
        _ROCKSDB_STATE_OPTIONS if settings.state_on_disk else _HEAP_STATE_OPTIONS
    )
    if HadoopPath(spark, checkpoint).is_mounted():
        defaults |= _MOUNTED_CHECKPOINT_OPTIONS
    options = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if settings.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    return options


def pin_to_checkpoint(
    spark: SparkSession, checkpoint: str, **key_settings: object
) -> None:
    """Record a fingerprint of the settings that determine the state keys, and raise if it differs on restart.

    Spark itself would resume without an error and silently fail to match the existing state.
    """
    folder = f"{checkpoint}/keyed_by"
    fingerprint = f"{zlib.crc32(repr(key_settings).encode()):08x}"
    if HadoopPath(spark, folder).names() not in ([], [fingerprint]):
        raise ValueError(
            f"the checkpoint {checkpoint} was started with other values of {', '.join(key_settings)}"
        )
    HadoopPath(spark, f"{folder}/{fingerprint}").touch()


def start_query(
    df: DataFrame,
    sink: str | BatchWriter,
    checkpoint: str,
    settings: StreamSettings,
    trigger_interval_ms: int,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes to a Parquet folder or a batch writer, or resume it from its checkpoint."""
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": format_duration(trigger_interval_ms)}
    )
    writer = df.writeStream.queryName(checkpoint).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.outputMode(output_mode).trigger(**trigger)
    writer = (
        writer.format("parquet").option("path", sink)
        if isinstance(sink, str)
        else writer.foreachBatch(sink)
    )
    spark = df.sparkSession
    with _query_start_lock, session_options(
        spark, _query_options(spark, checkpoint, settings)
    ):
        return writer.start()


def start_all(*starters: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start several queries. If one fails to start, stop those already running."""
    queries = []
    with ExitStack() as on_failure:
        for start in starters:
            queries.append(start())
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error immediately."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
