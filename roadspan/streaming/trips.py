"""Join entry and exit streams to produce the trip feeds, missed-exit alerts and live section speed.

Each radar has a watermark, and the minimum of the two governs late data and state eviction.
While one radar is idle nothing is dropped, and the other radar's detections accumulate in state.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import MINUTE_MS, format_duration
from roadspan.operators.pairing import TRIP_KEY, pairing_band, with_trip_metrics
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    LIVE,
    DEFAULT_RULES,
    Rules,
    StreamSettings,
)
from roadspan.sources.store import BatchLog
from roadspan.sources.topics import FolderTopics, Topics
from roadspan.sources.wire import (
    ALL_VEHICLES,
    LAYOUTS,
    TRIP_TOPICS,
    VIOLATIONS,
    decode,
    encode_trips,
)
from roadspan.streaming.detections import watermarked_detections
from roadspan.streaming.floods import resolve_hot_keys, state_cells
from roadspan.streaming.replay import DELIVERY_STARTS, Replay, StagedReplay
from roadspan.streaming.runtime import pin_to_checkpoint, start_query, await_queries

SPEED_WINDOW_MS = 5 * MINUTE_MS
SPEED_STEP_MS = MINUTE_MS


def pair_detections(
    entry_stream: DataFrame,
    exit_stream: DataFrame,
    checkpoint: str,
    settings: StreamSettings,
    rules: Rules,
    how: str = "inner",
) -> DataFrame:
    """Join watermarked entry and exit streams and compute trip metrics, for the query using ``checkpoint``.

    State is keyed by plate and time slice, so a backlog does not accumulate under one key. With
    ``how="left"``, an entry is also emitted once for each of its ``cells_a`` state cells that has no
    matching exit, after the watermark rules out a match.
    """
    band = pairing_band(rules)
    num_salts = settings.flood_salts
    pin_to_checkpoint(
        entry_stream.sparkSession,
        checkpoint,
        max_travel_ms=band.upper_ms,
        flood_salts=num_salts,
    )
    hot_keys = resolve_hot_keys(entry_stream.sparkSession, checkpoint, settings)
    ts_ms = F.col("ts_ms")

    def prepare_join_side(
        detections: DataFrame, radar: str, suffix: str, slices: Column
    ) -> DataFrame:
        cells = state_cells(F.col("slice"), radar, hot_keys, num_salts)
        sliced = detections.withColumn("slice", F.explode(slices))
        cell_columns = F.size(cells).alias("cells"), F.explode(cells).alias("cell")
        keyed = sliced.select("plate", "msg_id", ts_ms, "event_time", *cell_columns)
        return keyed.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in keyed.columns}
        )

    keyed_entries = prepare_join_side(
        entry_stream, ENTRY_RADAR, "a", F.array(band.slice_of(ts_ms))
    )
    keyed_exits = prepare_join_side(
        exit_stream, EXIT_RADAR, "b", band.slices_reached_by(ts_ms)
    )
    # Spark derives each side's state retention from the two event-time bounds.
    entry_time = F.col("event_time_a")
    exit_time = F.col("event_time_b")
    join_condition = [
        F.col("plate_a") == F.col("plate_b"),
        F.col("cell_a") == F.col("cell_b"),
        exit_time > entry_time,
        exit_time <= entry_time + F.expr(f"INTERVAL {format_duration(band.upper_ms)}"),
    ]
    joined = keyed_entries.join(keyed_exits, join_condition, how).withColumnRenamed(
        "plate_a", "plate"
    )
    pairs = joined.select(*TRIP_KEY, "msg_id_a", "cells_a", "event_time_b")
    return with_trip_metrics(pairs, rules)


def pair_stream(
    messages: DataFrame,
    checkpoint: str,
    settings: StreamSettings,
    rules: Rules,
    how: str = "inner",
) -> DataFrame:
    """Apply ``pair_detections`` to a stream without deduplicating it, so resent messages produce duplicate trips."""
    sides = [
        watermarked_detections(messages, settings, radar)
        for radar in (ENTRY_RADAR, EXIT_RADAR)
    ]
    return pair_detections(*sides, checkpoint, settings, rules, how)


def start_trip_feeds(
    messages: DataFrame,
    output: Topics,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
    topics: Sequence[str] = TRIP_TOPICS,
) -> StreamingQuery:
    """Publish trips to ``all_vehicles``, speeding trips to ``violations``, or both.

    Both feeds come from one join and one write, so they share state and stay consistent.
    """
    trips = pair_stream(
        messages,
        checkpoint,
        settings,
        rules if ALL_VEHICLES in topics else rules.speeding_only(),
    )
    return start_query(
        encode_trips(trips, topics),
        output.publish,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
    )


def missed_exit_table(path: str) -> BatchLog:
    """Return the table of entries with no matching exit."""
    return BatchLog(path, "msg_id bigint, plate string, ts_ms bigint")


def start_missed_exit_alerts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each unmatched entry to a table once the watermark rules out a matching exit.

    If a plate is a hot key at radar B, its entry is replicated to several cells, all evicted in the same batch.
    """

    def append_missed_exits(batch_df: DataFrame, batch_id: int) -> None:
        by_entry = batch_df.groupBy(
            F.col("msg_id_a").alias("msg_id"), "plate", F.col("ts_ms_a").alias("ts_ms")
        )
        missed_exits = by_entry.agg(
            (F.count("*") >= F.max("cells_a")).alias("everywhere")
        ).filter("everywhere")
        missed_exit_table(path).append(missed_exits.drop("everywhere"), batch_id)

    unmatched_entries = pair_stream(
        messages, checkpoint, settings, rules, "left"
    ).filter(F.col("ts_ms_b").isNull())
    return start_query(
        unmatched_entries,
        append_missed_exits,
        checkpoint,
        settings,
        settings.trip_cadence_ms,
    )


def start_section_speed(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append the trip count, violation count and mean speed for each finalised sliding window over exit time."""
    window_stats = (
        pair_stream(messages, checkpoint, settings, rules)
        .groupBy(
            F.window(
                "event_time_b",
                format_duration(SPEED_WINDOW_MS),
                format_duration(SPEED_STEP_MS),
            )
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if("violation").alias("violations"),
            F.avg("avg_speed_kmh").alias("mean_speed_kmh"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "trips",
            "violations",
            "mean_speed_kmh",
        )
    )
    return start_query(
        window_stats, path, checkpoint, settings, settings.stats_cadence_ms
    )


def _read_published(
    replay: Replay, topic: str, fields: Iterable[str] | None = None
) -> DataFrame:
    messages = FolderTopics(replay.output).published(replay.spark, [topic])
    return decode(messages, topic, fields=fields).withColumn(
        "msg_key", F.col("msg_key").cast("string")
    )


def _replay_feed(
    spark: SparkSession, data_dir: str, topic: str, rules: Rules, folder: str | None
) -> DataFrame:
    replay = Replay(spark, data_dir, "radar_messages", topic, folder).for_pairing(rules)
    output = FolderTopics(replay.output)
    await_queries(
        [
            start_trip_feeds(
                replay.messages,
                output,
                replay.checkpoint,
                replay.settings,
                rules,
                [topic],
            )
        ]
    )
    return _read_published(replay, topic).select("msg_key", *LAYOUTS[topic])


def stream_all_vehicles(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Publish all matched trips from the radar stream, and return the decoded messages."""
    return _replay_feed(spark, data_dir, ALL_VEHICLES, rules, folder)


def stream_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Publish speeding trips from the radar stream, and return the decoded messages."""
    return _replay_feed(spark, data_dir, VIOLATIONS, rules, folder)


def stream_trips_late_data(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    split_times: Sequence[str] = DELIVERY_STARTS,
) -> DataFrame:
    """Pair detections that arrive in several deliveries, dropping those more than 15 minutes late."""
    replay = StagedReplay(
        spark, data_dir, "radar_messages", "late_trips", split_times
    ).for_pairing(rules)
    output = FolderTopics(replay.output)
    replay.run_through(
        partial(
            start_trip_feeds,
            replay.messages,
            output,
            replay.checkpoint,
            rules=rules,
            topics=[ALL_VEHICLES],
        )
    )
    fields = [*TRIP_KEY, "avg_speed_kmh"]
    return _read_published(replay, ALL_VEHICLES, fields).select(
        *fields, replay.delivery_no().alias("delivery_no")
    )


def stream_trips_restart(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    stop_at: str = "2025-04-03 08:00:15",
) -> DataFrame:
    """Stop both trip feeds and resume them from the checkpoint without losing in-flight vehicles."""
    replay = StagedReplay(
        spark, data_dir, "radar_messages", "restarted_trips", [stop_at]
    ).for_pairing(rules)
    start_job = partial(
        start_trip_feeds,
        replay.messages,
        FolderTopics(replay.output),
        replay.checkpoint,
        rules=rules,
    )
    replay.run_next(start_job)
    replay.run_next(start_job)
    fields = [*TRIP_KEY, "avg_speed_kmh", "violation"]
    return _read_published(replay, ALL_VEHICLES, fields).select(
        *fields, replay.delivery_no().alias("run_no")
    )


def stream_missed_exits(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Alert on entries with no matching exit within the maximum travel time."""
    replay = Replay(
        spark, data_dir, "radar_messages", "missed_exits", folder
    ).for_pairing(rules)
    await_queries(
        [
            start_missed_exit_alerts(
                replay.messages,
                replay.output,
                replay.checkpoint,
                replay.settings,
                rules,
            )
        ]
    )
    return missed_exit_table(replay.output).read(spark).drop("batch_id")


def stream_sliding_speed(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Publish the mean section speed over a five-minute window that slides every minute."""
    replay = Replay(
        spark, data_dir, "radar_messages", "section_speed", folder
    ).for_pairing(rules)
    await_queries(
        [
            start_section_speed(
                replay.messages,
                replay.output,
                replay.checkpoint,
                replay.settings,
                rules,
            )
        ]
    )
    schema = (
        "window_start timestamp, trips bigint, violations bigint, mean_speed_kmh double"
    )
    return spark.read.schema(schema).parquet(replay.output)
