"""Ingestion of raw radar messages: decoding, validation and quarantine of invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import is_within_clock_tolerance
from roadspan.operators.pairing import DETECTION_KEY
from roadspan.settings import RADARS
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.store import cached
from roadspan.sources.tables import read_table
from roadspan.sources.wire import decode_detections, with_detection_fields


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Decode radar messages and add the first failed check as ``reason``, which is null for valid messages."""
    reason = (
        F.when(F.col("value_bytes") == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("plate").isNull(), "no_plate")
        .when(
            F.col("radar_id").isNull() | ~F.col("radar_id").isin(*RADARS), "bad_radar"
        )
        .when(F.col("ts_ms").isNull(), "no_time")
        .when(~is_within_clock_tolerance("ts_ms", "broker_ts"), "bad_clock")
    )
    messages_with_size = messages.withColumn(
        "value_bytes", F.zeroifnull(F.octet_length("msg_value"))
    )
    return with_detection_fields(messages_with_size).withColumn("reason", reason)


def validate_and_quarantine(
    messages: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Split messages into new accepted and quarantine tables, and return the quarantined records.

    Valid messages are written as typed detections. Rejected messages keep their raw payload so they can
    be repaired and replayed.
    """
    is_rejected = F.col("reason").isNotNull()
    raw_payload = F.when(is_rejected, F.col("msg_value")).alias("msg_value")
    report_cols = ["msg_id", "reason", "broker_ts", "value_bytes"]
    with cached(
        with_rejection_reason(messages).select(
            *report_cols, *DETECTION_KEY, raw_payload
        )
    ) as validated:
        accepted = validated.filter(~is_rejected).select(
            "msg_id", *DETECTION_KEY, F.col("broker_ts").alias("received_at")
        )
        write_new(accepted, accepted_path)
        return write_new(
            validated.filter(is_rejected).select(*report_cols, "msg_value"),
            quarantine_path,
        )


def parse_radar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw radar topic into typed detections, using the decoder shared by all radar jobs."""
    decoded = decode_detections(read_table(spark, data_dir, "radar_messages"))
    return decoded.select("msg_id", *DETECTION_KEY, "event_time")


def radar_message_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine, with a rejection reason, every radar message that the streaming job would drop or mishandle."""
    folder = folder or work_folder(spark, "intake")
    messages = read_table(spark, data_dir, "radar_messages")
    return validate_and_quarantine(
        messages, f"{folder}/accepted", f"{folder}/quarantine"
    ).drop("msg_value")
