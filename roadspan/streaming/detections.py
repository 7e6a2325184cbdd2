"""The detection stream shared by all radar jobs, and the jobs that do not require pairing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import (
    MINUTE_MS,
    is_within_clock_tolerance,
    format_duration,
)
from roadspan.operators.pairing import DETECTION_KEY, filter_valid_detections
from roadspan.settings import LIVE, StreamSettings
from roadspan.sources.store import BatchLog
from roadspan.sources.wire import decode_detections, schema_of
from roadspan.streaming.replay import Replay
from roadspan.streaming.runtime import start_query, await_queries

SILENCE_MS = 5 * MINUTE_MS


def _radar_prefilter(radar_id: str) -> Column:
    """Return a cheap pre-decoding filter: the message must contain the radar ID or an escape that could encode it."""
    text = F.col("msg_value").cast("string")
    return text.contains(f'"{radar_id}"') | text.contains("\\")


def decode_timed_detections(
    messages: DataFrame, radar_id: str | None = None
) -> DataFrame:
    """Decode detections that have a plate, radar ID and event time, optionally for a single radar.

    Malformed messages are dropped and never fail the query.
    """
    radar_filter = (
        F.col("radar_id") == radar_id if radar_id else F.col("radar_id").isNotNull()
    )
    candidates_df = (
        messages.filter(_radar_prefilter(radar_id)) if radar_id else messages
    )
    detections = decode_detections(candidates_df).filter(
        radar_filter & F.col("event_time").isNotNull()
    )
    # The watermark starts at the epoch, so a timestamp of 0 would be treated as late from the first
    # batch. Clamping to one microsecond avoids this without affecting millisecond comparisons.
    event_time = F.greatest("event_time", F.timestamp_micros(F.lit(1)))
    return detections.select(
        "msg_id", "broker_ts", *DETECTION_KEY, event_time.alias("event_time")
    )


def watermarked_detections(
    messages: DataFrame, settings: StreamSettings, radar_id: str | None = None
) -> DataFrame:
    """Apply ``decode_timed_detections`` and add a watermark using the allowed lateness for trips."""
    return decode_timed_detections(messages, radar_id).withWatermark(
        "event_time", format_duration(settings.trip_lateness_ms)
    )


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], settings: StreamSettings
) -> DataFrame:
    """Keep the first row per key and event time. Requires a ``msg_id`` column and a watermark on ``event_time``.

    Rows are deduplicated within ``flood_salts`` salt buckets first and then on the unsalted key, so a radar
    that repeats one message indefinitely cannot overload a single task with a hot key.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64("msg_id"), F.lit(settings.flood_salts))
    )
    return (
        salted_df.dropDuplicates([*key_cols, "event_time", "salt"])
        .drop("salt")
        .dropDuplicates([*key_cols, "event_time"])
    )


def deduplicated_table(path: str) -> BatchLog:
    """Return the table of deduplicated detections."""
    return BatchLog(path, schema_of(DETECTION_KEY))


def start_deduplication(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Start a query that appends each detection once. Keys stay in state until the watermark passes them."""
    deduplicated_df = deduplicate_stream(
        watermarked_detections(messages, settings), DETECTION_KEY, settings
    ).select(*DETECTION_KEY)
    return start_query(
        deduplicated_df,
        deduplicated_table(path).append,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
    )


def start_activity_spells(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    silence_ms: int = SILENCE_MS,
) -> StreamingQuery:
    """Start a query that appends each radar's finalised activity sessions, with ``silence_ms`` as the session gap."""
    sessions_df = (
        filter_valid_detections(decode_timed_detections(messages))
        .filter(is_within_clock_tolerance("ts_ms", "broker_ts"))
        .select("radar_id", "ts_ms", "event_time")
        .withWatermark("event_time", format_duration(settings.trip_lateness_ms))
        .groupBy(
            "radar_id", F.session_window("event_time", format_duration(silence_ms))
        )
        .agg(
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
            F.count("*").alias("messages"),
        )
        .drop("session_window")
    )
    return start_query(
        sessions_df, path, checkpoint, settings, settings.stats_cadence_ms
    )


def stream_dedupe_detections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the radar stream and return its detections without the duplicates caused by resends."""
    replay = Replay(spark, data_dir, "radar_messages", "deduplicated", folder)
    await_queries(
        [
            start_deduplication(
                replay.messages, replay.output, replay.checkpoint, replay.settings
            )
        ]
    )
    return deduplicated_table(replay.output).read(spark).drop("batch_id")


def stream_radar_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each radar's activity sessions, since an idle radar stalls pairing."""
    replay = Replay(spark, data_dir, "radar_messages", "radar_activity", folder)
    await_queries(
        [
            start_activity_spells(
                replay.messages, replay.output, replay.checkpoint, replay.settings
            )
        ]
    )
    schema = "radar_id string, first_ts_ms bigint, last_ts_ms bigint, messages bigint"
    return spark.read.schema(schema).parquet(replay.output)
