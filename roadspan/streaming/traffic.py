"""Count the radar stream's entries in short event-time windows.

A window is re-emitted whenever its count changes. It accepts late detections until the watermark
passes its end, at which point its state is evicted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import format_duration, utc_date
from roadspan.plans.traffic import count_windows
from roadspan.settings import ENTRY_RADAR, LIVE, StreamSettings
from roadspan.sources.scratch import write_new
from roadspan.sources.store import PartitionedTable
from roadspan.sources.topics import FolderTopics, Topics
from roadspan.sources.wire import TRAFFIC_STATS, decode, encode_window_counts
from roadspan.streaming.detections import decode_timed_detections
from roadspan.streaming.replay import DELIVERY_STARTS, Replay, StagedReplay
from roadspan.streaming.runtime import pin_to_checkpoint, start_query, await_queries


def count_entries(
    messages: DataFrame, checkpoint: str, settings: StreamSettings
) -> DataFrame:
    """Return the running entry count per window, and pin the window size to the checkpoint."""
    pin_to_checkpoint(messages.sparkSession, checkpoint, window_ms=settings.window_ms)
    entry_stream = decode_timed_detections(messages, ENTRY_RADAR).select("event_time")
    return count_windows(
        entry_stream.withWatermark(
            "event_time", format_duration(settings.stats_lateness_ms)
        ),
        settings.window_ms,
    )


def start_traffic_feed(
    messages: DataFrame,
    output: Topics,
    checkpoint: str,
    settings: StreamSettings = LIVE,
) -> StreamingQuery:
    """Publish every updated window count to ``traffic_stats``."""
    updates = encode_window_counts(count_entries(messages, checkpoint, settings))
    return start_query(
        updates,
        output.publish,
        checkpoint,
        settings,
        settings.stats_cadence_ms,
        "update",
    )


def window_count_table(path: str) -> PartitionedTable:
    """Return the table of current counts, partitioned by day so that an update rewrites at most one day."""
    return PartitionedTable(
        path, "window_start timestamp, vehicles_at_a bigint, day date", ("day",)
    )


def start_traffic_table(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Upsert the latest count for each window into a table."""

    def get_max_counts(df: DataFrame) -> DataFrame:
        """Return each window's maximum count. Counts only increase, so it is the latest and retries are idempotent."""
        return df.groupBy("window_start", "day").agg(
            F.max("vehicles_at_a").alias("vehicles_at_a")
        )

    def upsert(changes: DataFrame, _batch_id: int) -> None:
        window_count_table(path).merge(changes, get_max_counts)

    day = utc_date(F.unix_millis("window_start")).alias("day")
    counts = count_entries(messages, checkpoint, settings).select(
        "window_start", "vehicles_at_a", day
    )
    return start_query(
        counts, upsert, checkpoint, settings, settings.stats_cadence_ms, "update"
    )


def last_published_counts(spark: SparkSession, output: FolderTopics) -> DataFrame:
    """Return the latest published count for each window in a ``traffic_stats`` folder."""
    updates = decode(output.published(spark, [TRAFFIC_STATS]), TRAFFIC_STATS)
    latest_count = F.max_by("vehicles_at_a", "batch_id").alias("vehicles_at_a")
    return updates.groupBy("window_start", "window_end").agg(latest_count)


def stream_traffic_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish 30-second counts from the radar stream, and return the latest decoded message per window."""
    replay = Replay(spark, data_dir, "radar_messages", TRAFFIC_STATS, folder)
    output = FolderTopics(replay.output)
    await_queries(
        [
            start_traffic_feed(
                replay.messages, output, replay.checkpoint, replay.settings
            )
        ]
    )
    return last_published_counts(spark, output)


def stream_stats_update_log(
    spark: SparkSession, data_dir: str, split_times: Sequence[str] = DELIVERY_STARTS
) -> DataFrame:
    """Publish the counts of a stream that arrives in several deliveries, and return every update."""
    replay = StagedReplay(
        spark, data_dir, "radar_messages", "count_updates", split_times
    )
    output = FolderTopics(replay.output)
    replay.run_through(
        partial(start_traffic_feed, replay.messages, output, replay.checkpoint)
    )
    return decode(output.published(spark, [TRAFFIC_STATS]), TRAFFIC_STATS).select(
        replay.delivery_no().alias("delivery_no"),
        F.concat("window_start", F.lit("Z")).cast("timestamp").alias("window_start"),
        "vehicles_at_a",
    )


def stream_stats_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2025-04-01 08:00:15"
) -> DataFrame:
    """Stop and resume the traffic query, and return each window's count before the stop and its final count."""
    replay = StagedReplay(
        spark, data_dir, "radar_messages", "restarted_counts", [stop_at]
    )
    start_job = partial(
        start_traffic_table, replay.messages, replay.output, replay.checkpoint
    )
    table = window_count_table(replay.output)
    replay.run_next(start_job)
    counts_before_stop = table.read(spark).select(
        "window_start", F.col("vehicles_at_a").alias("before_stop")
    )
    snapshot = write_new(counts_before_stop, f"{replay.folder}/at_stop")
    replay.run_next(start_job)
    return (
        table.read(spark)
        .drop("day")
        .join(snapshot, "window_start", "left")
        .fillna(0, "before_stop")
    )
