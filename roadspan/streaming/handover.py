"""Bootstrap the streaming pairing job from the archive after its checkpoint was lost or discarded.

Archived trips are treated as already published, and the topic may overlap the archive. The job therefore
publishes a trip, once, only if at least one of its detections is not archived. The archive is read once, for
the few detections that the stream can still duplicate or pair with, and is not rescanned per micro-batch.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import slot_index
from roadspan.operators.pairing import (
    DETECTION_KEY,
    TRIP_KEY,
    deduplicate_detections,
    entries,
    exits,
    pair,
    filter_valid_detections,
)
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    LIVE,
    DEFAULT_RULES,
    Rules,
    StreamSettings,
)
from roadspan.sources.files import HadoopPath
from roadspan.sources.store import BatchLog
from roadspan.sources.tables import read_detections, read_table
from roadspan.sources.topics import FolderTopics, Topics
from roadspan.sources.wire import ALL_VEHICLES, decode, encode_trips, schema_of
from roadspan.streaming.detections import (
    decode_timed_detections,
    watermarked_detections,
    deduplicate_stream,
)
from roadspan.streaming.replay import Replay
from roadspan.streaming.runtime import start_query, await_queries
from roadspan.streaming.trips import pair_detections


def select_bootstrap_detections(
    archive: DataFrame, backlog: DataFrame, settings: StreamSettings, rules: Rules
) -> DataFrame:
    """Select archived detections close in time to a backlog message, or recent enough to match a future one."""
    pending = filter_valid_detections(decode_timed_detections(backlog))
    slot = slot_index("ts_ms", rules.max_travel_ms)
    join_keys = pending.select(
        "plate", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot")
    ).distinct()
    near_backlog = (
        archive.withColumn("slot", slot)
        .join(join_keys, ["plate", "slot"], "left_semi")
        .drop("slot")
    )
    slowest_radar_ms = (
        pending.groupBy("radar_id")
        .agg(F.max("ts_ms").alias("newest"))
        .agg(F.min("newest"))
        .scalar()
    )
    archive_end_ms = archive.agg(F.unix_millis(F.max("received_at"))).scalar()
    cutoff_ms = (
        F.least(slowest_radar_ms, archive_end_ms)
        - settings.trip_lateness_ms
        - rules.max_travel_ms
    )
    return deduplicate_detections(
        near_backlog.unionByName(archive.filter(F.col("ts_ms") >= cutoff_ms))
    )


def bootstrap_from_archive(
    archive: DataFrame,
    backlog: DataFrame,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the archived detections the job needs, saved with the checkpoint so restarts read the same snapshot."""
    spark = archive.sparkSession
    snapshot = BatchLog(f"{checkpoint}/archived", schema_of(DETECTION_KEY))
    completion_marker = HadoopPath(spark, f"{snapshot.path}/_COMPLETE")
    if not completion_marker.exists():
        snapshot.append(
            select_bootstrap_detections(archive, backlog, settings, rules), 0
        )
        completion_marker.touch()
    return snapshot.read(spark).drop("batch_id")


def start_trip_feeds_after(
    archived: DataFrame,
    messages: DataFrame,
    output: Topics,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish both trip feeds, including trips with one ``archived`` detection but excluding fully archived ones."""
    entry_stream, exit_stream = (
        watermarked_detections(messages, settings, radar).join(
            archived, DETECTION_KEY, "left_anti"
        )
        for radar in (ENTRY_RADAR, EXIT_RADAR)
    )
    deduplicated_streams = [
        deduplicate_stream(side, DETECTION_KEY, settings)
        for side in (entry_stream, exit_stream)
    ]
    stream_static_pairs = [
        pair(
            entry_stream.withColumnRenamed("ts_ms", "ts_ms_a"), exits(archived), rules
        ),
        pair(
            entries(archived), exit_stream.withColumnRenamed("ts_ms", "ts_ms_b"), rules
        ),
    ]
    trips = [
        deduplicate_stream(pairs, TRIP_KEY, settings) for pairs in stream_static_pairs
    ]
    trips.append(pair_detections(*deduplicated_streams, checkpoint, settings, rules))
    feeds = reduce(DataFrame.union, map(encode_trips, trips))
    return start_query(
        feeds, output.publish, checkpoint, settings, settings.trip_cadence_ms
    )


def archive_to_stream_handover(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Cut over from the archive to the stream without losing in-flight vehicles or issuing duplicate fines."""
    replay = Replay(spark, data_dir, "radar_messages", "handover", folder).for_pairing(
        rules
    )
    job_args = (replay.checkpoint, replay.settings, rules)
    output = FolderTopics(replay.output)
    archived = bootstrap_from_archive(
        read_detections(spark, data_dir),
        read_table(spark, data_dir, "radar_messages"),
        *job_args,
    )
    await_queries(
        [start_trip_feeds_after(archived, replay.messages, output, *job_args)]
    )
    fields = [*TRIP_KEY, "avg_speed_kmh", "violation", "fine_eur"]
    flagged = archived.withColumn("archived", F.lit(True))
    return (
        decode(output.published(spark, [ALL_VEHICLES]), ALL_VEHICLES, fields=fields)
        .join(entries(flagged, "archived"), ["plate", "ts_ms_a"], "left")
        .join(exits(flagged, "archived"), ["plate", "ts_ms_b"], "left")
        .select(
            *fields,
            F.coalesce("archived_a", "archived_b", F.lit(False)).alias("bridged"),
        )
    )
