"""Work folders and intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from roadspan.session import session_options
from roadspan.sources.files import HadoopPath, ManagedFolder

_log = logging.getLogger(__name__)


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="roadspan-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root().name


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique working directory path on storage that survives executor loss."""
    path = f"{_shared_root(spark)}/roadspan/{label}-{uuid.uuid4().hex}"
    _log.info("keeping %s in %s", label, path)
    return path


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _temp_folder(spark: SparkSession) -> str:
    folder = ManagedFolder(spark, f"{_shared_root(spark)}/roadspan/intermediate")
    folder.remove_at_exit()
    return folder.path


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, using a table that is deleted on application exit.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    Spark also gets accurate size statistics, so it broadcasts the table in a join only if it is small.
    """
    spark = df.sparkSession
    path = f"{_temp_folder(spark)}/{label}"
    with session_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a uniquely named file to shared storage and return its path. It is deleted on application exit."""
    path = f"{_temp_folder(spark)}/{uuid.uuid4().hex}-{name}"
    HadoopPath(spark, path).write_bytes(content)
    return path
