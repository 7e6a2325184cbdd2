"""Streaming jobs that feed the dashboard: one typed table per result topic, and an hourly status table."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import hour_start, utc_date
from roadspan.plans.dashboard import (
    BUFFER_MESSAGES,
    LIST_ROWS,
    counter_aggregates,
    kpi_columns,
    get_latest_messages,
    build_panels,
    status_flags,
)
from roadspan.settings import LIVE, DEFAULT_RULES, Rules, StreamSettings
from roadspan.sources.store import BatchLog, PartitionedTable, cached
from roadspan.sources.tables import MESSAGE_SCHEMA
from roadspan.sources.wire import (
    LAYOUTS,
    RESULT_TOPICS,
    decode,
    fields_of,
    schema_of,
    with_fields,
)
from roadspan.streaming.replay import Replay
from roadspan.streaming.runtime import start_query, await_queries

REFRESH_PAUSE_S = 2.0

_LIST_NAMES = dict(
    zip(RESULT_TOPICS, ("vehicle_ids", "violation_ids", "window_ids"), strict=True)
)
_ENVELOPE = ["msg_id", "topic", "broker_ts"]
_ENVELOPE_SCHEMA = "msg_id bigint, topic string, broker_ts timestamp"
_MAX_COUNTERS = ("max_speed", "last_update")


@dataclass(frozen=True)
class DashboardTables:
    """One typed table per result topic, plus a dead-letter table for messages that could not be decoded."""

    path: str

    def of_topic(self, topic: str) -> BatchLog:
        """Return the table for a topic."""
        return BatchLog(
            f"{self.path}/{topic}", f"{_ENVELOPE_SCHEMA}, {schema_of(LAYOUTS[topic])}"
        )

    @property
    def undecodable(self) -> BatchLog:
        """The dead-letter table for messages that are not JSON objects, including their raw bytes."""
        return BatchLog(
            f"{self.path}/undecodable", f"{_ENVELOPE_SCHEMA}, msg_value binary"
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Return the union of the three topic tables. Columns missing from a topic's schema are null."""
        topic_dfs = [self.of_topic(topic).read(spark) for topic in RESULT_TOPICS]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), topic_dfs
        )

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch of result messages once and append each message to its table."""
        result_messages = messages.filter(F.col("topic").isin(*RESULT_TOPICS))
        parsed_df = with_fields(
            result_messages.select(*_ENVELOPE, "msg_value"), fields_of(*RESULT_TOPICS)
        )
        with cached(
            parsed_df.withColumn(
                "msg_value", F.when(~F.col("is_object"), F.col("msg_value"))
            )
        ) as batch_df:
            for topic in RESULT_TOPICS:
                topic_df = batch_df.filter(
                    F.col("is_object") & (F.col("topic") == topic)
                )
                self.of_topic(topic).append(
                    topic_df.select(*_ENVELOPE, *LAYOUTS[topic]), batch_id
                )
            self.undecodable.append(
                batch_df.filter(~F.col("is_object")).select(*_ENVELOPE, "msg_value"),
                batch_id,
            )


def start_dashboard_tables(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Start a query that writes result messages to the ``DashboardTables`` at ``path``."""
    return start_query(
        messages,
        DashboardTables(path).apply_batch,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
    )


def _merge_counters(df: DataFrame) -> DataFrame:
    aggregates = {
        name: F.max(name) if name in _MAX_COUNTERS else F.zeroifnull(F.sum(name))
        for name in df.columns
    }
    return df.agg(*[expr.alias(name) for name, expr in aggregates.items()])


@dataclass(frozen=True)
class LivePanels:
    """Bounded state for all dashboard panels: running counters and the latest messages.

    Each batch merges its messages with the previous batch's state, alternating between two slots (double
    buffering). Batches and refreshes therefore never rescan history, and a retried batch does not double-count.
    """

    path: str

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Update the counters and latest messages from a micro-batch of result messages."""
        spark = messages.sparkSession
        slot = F.lit(batch_id % 2)
        previous_slots = [(batch_id - 1) % 2]
        with cached(messages):
            candidates_df = (
                self._newest.read_partitions(spark, previous_slots)
                .drop("slot")
                .unionByName(messages)
            )
            latest_dfs = [
                df.select(*candidates_df.columns)
                for df in get_latest_messages(
                    candidates_df, RESULT_TOPICS, BUFFER_MESSAGES
                )
            ]
            self._newest.replace(
                reduce(DataFrame.union, latest_dfs).withColumn("slot", slot)
            )

            aggregates = [
                expr.alias(name)
                for name, expr in {
                    "messages": F.count("*"),
                    **counter_aggregates(),
                }.items()
            ]
            counters_df = decode(
                messages, *RESULT_TOPICS, fields=["avg_speed_kmh"]
            ).agg(*aggregates)
            combined_df = (
                self._counters.read_partitions(spark, previous_slots)
                .select(*counters_df.columns)
                .union(counters_df)
            )
            metadata_cols = {"batch": F.lit(batch_id).cast("bigint"), "slot": slot}
            self._counters.replace(
                _merge_counters(combined_df).withColumns(metadata_cols)
            )

    def refreshes(
        self,
        subscribe: Callable[[], DataFrame],
        checkpoint: str,
        pause_s: float = REFRESH_PAUSE_S,
    ) -> Iterator[Exception | None]:
        """Poll the stream and refresh the panels indefinitely, yielding each refresh's error, or None on success.

        A failed refresh leaves the panels unchanged, and the next one catches up.
        """
        while True:
            try:
                await_queries(
                    [
                        start_live_panels(
                            subscribe(),
                            self.path,
                            checkpoint,
                            StreamSettings(drain=True),
                        )
                    ]
                )
            except (PySparkException, Py4JJavaError, OSError) as error:
                yield error
            else:
                yield None
            time.sleep(pause_s)

    def read(
        self, spark: SparkSession, rules: Rules = DEFAULT_RULES
    ) -> dict[str, DataFrame]:
        """Return the panels as of the last completed batch."""
        counters_df, latest_df = self._last_complete(spark)
        return build_panels(
            counters_df.select(*kpi_columns(counters_df)), latest_df, rules
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the count of processed ``messages``, the KPIs, and the message IDs in each list."""
        counters_df, latest_df = self._last_complete(spark)
        sorted_ids = F.sort_array(
            F.collect_list(F.struct("broker_ts", "msg_id")), asc=False
        )["msg_id"]
        ids = F.array_join(F.slice(sorted_ids, 1, LIST_ROWS).cast("array<string>"), ",")
        id_lists = {
            name: latest_df.filter(F.col("topic") == topic).agg(ids).scalar()
            for topic, name in _LIST_NAMES.items()
        }
        return (
            counters_df.select("messages", *kpi_columns(counters_df))
            .drop("last_update")
            .withColumns(id_lists)
        )

    def _last_complete(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        last_slot = self._counters.read(spark).agg(F.max_by("slot", "batch")).first()[0]
        counters_df, latest_df = (
            table.read_partitions(spark, [last_slot])
            for table in (self._counters, self._newest)
        )
        return _merge_counters(counters_df.drop("batch", "slot")), latest_df

    @property
    def _counters(self) -> PartitionedTable:
        sum_columns = "messages bigint, total bigint, violations bigint, speeds bigint, summed_speed double"
        schema = f"{sum_columns}, max_speed double, last_update timestamp, batch bigint, slot int"
        return PartitionedTable(f"{self.path}/counters", schema, ("slot",))

    @property
    def _newest(self) -> PartitionedTable:
        return PartitionedTable(
            f"{self.path}/newest", f"{MESSAGE_SCHEMA}, slot int", ("slot",)
        )


def start_live_panels(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Start a query that updates the ``LivePanels`` at ``path`` from a stream of result messages."""
    return start_query(
        messages,
        LivePanels(path).apply_batch,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
    )


def status_table(path: str) -> PartitionedTable:
    """Return the table of counters and warning flags per arrival hour."""
    counter_columns = (
        "hour_start timestamp, total bigint, violations bigint, feed_status string"
    )
    flag_columns = "violations_red boolean, compliance_red boolean, avg_red boolean, max_red boolean"
    return PartitionedTable(
        path, f"{counter_columns}, {flag_columns}, day date", ("day",)
    )


def start_status_table(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that upserts hourly aggregates into the status table.

    State is only one row per hour, so no watermark is needed and late messages are never dropped.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        status_table(path).upsert(batch_df, ["hour_start"])

    hourly_status_df = (
        decode(messages, *RESULT_TOPICS, fields=["avg_speed_kmh"])
        .groupBy(hour_start(F.unix_millis("broker_ts")).alias("hour_start"))
        .agg(*kpi_columns())
        .select("hour_start", "total", "violations", *status_flags(rules))
        .withColumn("day", utc_date(F.unix_millis("hour_start")))
    )
    return start_query(
        hourly_status_df,
        upsert_batch,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
        "update",
    )


def dashboard_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the three result topics from the beginning into typed tables and return all their rows."""
    replay = Replay(spark, data_dir, "result_messages", "dashboard_tables", folder)
    await_queries(
        [
            start_dashboard_tables(
                replay.messages, replay.output, replay.checkpoint, replay.settings
            )
        ]
    )
    return DashboardTables(replay.output).read_all(spark).drop("broker_ts", "batch_id")


def stream_dashboard_status(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Replay the result topics and return the dashboard's hourly counters and warning flags."""
    replay = Replay(spark, data_dir, "result_messages", "dashboard_status", folder)
    await_queries(
        [
            start_status_table(
                replay.messages,
                replay.output,
                replay.checkpoint,
                replay.settings,
                rules,
            )
        ]
    )
    return status_table(replay.output).read(spark).drop("day")
