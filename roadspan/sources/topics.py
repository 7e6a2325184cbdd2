"""Message topics backed by Kafka or by Parquet files. Jobs use either backend through the same four methods.

Reads and subscriptions return the columns of ``MESSAGE_SCHEMA``. Publishers supply ``topic``, ``msg_key``
and ``msg_value``, so a single write can target multiple topics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyspark
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.sources.files import HadoopPath
from roadspan.sources.store import BatchLog
from roadspan.sources.tables import MESSAGE_SCHEMA

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

_PARTITION_BITS = 16
# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to ``MESSAGE_SCHEMA``. ``msg_id`` is unique within a topic and increases with the offset."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the columns expected by the Kafka sink."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Topics accessed through Spark's Kafka connector. ``options`` are passed to the connector unchanged.

    Publishing is at-least-once: a batch that is retried after a failure is sent again.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, topics: Sequence[str], starting_offsets: str
    ) -> dict[str, str]:
        """Return the Kafka source options. Offsets no longer on the broker are skipped without failing the query."""
        subscription = {
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
        }
        return {**subscription, **self.writer_options()}

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics as a batch."""
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**self.reader_options(topics, "earliest"))
            .load()
        )

    def subscribe(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Stream the topics from the earliest offsets."""
        return self._stream(spark, topics, "earliest")

    def subscribe_to_new(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        """Stream the topics, skipping messages that predate the checkpoint's first run."""
        return self._stream(spark, topics, "latest")

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch of messages to Kafka."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _stream(
        self, spark: SparkSession, topics: Sequence[str], starting_offsets: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(topics, starting_offsets)
        )
        return from_kafka_records(reader.load())


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files: messages recorded from a broker, or output from a job run without one.

    Publishing is exactly-once, into ``feed=TOPIC/batch_id=N``. Batch IDs come from the
    checkpoint, so a job with a new checkpoint also needs a new output directory. A file that
    goes missing during a streaming read causes an error unless ``skip_lost_files`` is set.
    """

    path: str
    skip_lost_files: bool = False

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics as a batch."""
        messages = spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return messages.filter(F.col("topic").isin(*topics))

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream the topics (all by default) from the earliest message."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": self.skip_lost_files,
        }
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        # Use a glob pattern so the path can be either a single file or a directory.
        messages = reader.parquet(f"{parent}{separator}{{{name}}}")
        return (
            messages
            if topics is None
            else messages.filter(F.col("topic").isin(*topics))
        )

    def subscribe_to_new(
        self, spark: SparkSession, topics: Sequence[str], checkpoint: str
    ) -> DataFrame:
        """Stream the topics, skipping messages that predate the checkpoint's first run."""
        offset_log = BatchLog(
            f"{checkpoint}/start_offsets",
            "topic string, msg_partition int, newest_offset bigint",
        )
        marker = HadoopPath(spark, f"{offset_log.path}/_NOTED")
        if not marker.exists():
            if HadoopPath(spark, self.path).exists():
                max_offset = F.max("msg_offset").alias("newest_offset")
                offset_log.append(
                    self.read(spark, topics)
                    .groupBy("topic", "msg_partition")
                    .agg(max_offset),
                    0,
                )
            marker.touch()
        messages = self.subscribe(spark, topics)
        is_new = F.col("newest_offset").isNull() | (
            F.col("msg_offset") > F.col("newest_offset")
        )
        joined_df = messages.join(
            offset_log.read(spark), ["topic", "msg_partition"], "left"
        )
        return joined_df.filter(is_new).select(*messages.columns)

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Write messages with their arrival time, partition and offset. ``batch_id`` defaults to the next ID."""
        if batch_id is None:
            batch_id = self._log.last_batch_id(messages.sparkSession) + 1
        row_index = F.monotonically_increasing_id() % 2**_ROW_BITS
        with_metadata_df = messages.select(
            "topic",
            F.spark_partition_id().alias("msg_partition"),
            (row_index + (batch_id << _ROW_BITS)).alias("msg_offset"),
            F.current_timestamp().alias("broker_ts"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
        )
        with_id_df = with_metadata_df.withColumn(
            "msg_id", F.xxhash64("topic", "msg_partition", "msg_offset")
        )
        self._log.append(with_id_df.withColumn("feed", F.col("topic")), batch_id)

    def published(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read the messages written to these topics by ``publish``, including their ``batch_id``."""
        return self._log.read(spark).filter(F.col("feed").isin(*topics)).drop("feed")

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.path, f"{MESSAGE_SCHEMA}, feed string", ("feed",))


Topics = KafkaTopics | FolderTopics
