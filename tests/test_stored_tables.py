"""Tests for batch job output: storage layout, idempotent reruns and recovery from interrupted runs."""

import csv
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS
from roadspan.operators.pairing import DETECTION_KEY
from roadspan.plans.archive import (
    DeduplicatedArchive,
    ViolationHistory,
    write_by_radar_and_day,
)
from roadspan.plans.dashboard import export_violations
from roadspan.plans.feeds import rebuild_trip_feeds
from roadspan.plans.intake import radar_message_quarantine
from roadspan.plans.trips import cleaned_plate_trips
from roadspan.sources.scratch import materialise
from roadspan.sources.store import PartitionedTable
from roadspan.sources.tables import read_table
from roadspan.sources.wire import VIOLATIONS
from tests.awkward import EDGE_CASE_PLATES
from tests.building import (
    MIDNIGHT,
    detection_value,
    detections_frame,
    messages_frame,
    passage,
    result_value,
    rows_of,
    write_tables,
)


def list_parquet_files(folder):
    return set(folder.rglob("*.parquet"))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_rewriting_a_day_overwrites_only_its_partition(spark, tmp_path):
    sunday = [("S", "A", MIDNIGHT - 1), ("N", "B", None)]
    monday = [("M", "A", MIDNIGHT)] * 2
    write_by_radar_and_day(
        detections_frame(spark, [*sunday, ("old", "A", MIDNIGHT)]), str(tmp_path)
    )
    table = write_by_radar_and_day(detections_frame(spark, monday), str(tmp_path))
    assert rows_of(table.read(spark), *DETECTION_KEY) == Counter(sunday + monday)
    partition_df = spark.read.parquet(str(tmp_path / "radar_id=A" / "day=2025-03-23"))
    assert set(partition_df.columns) == {"plate", "ts_ms", "event_time", "received_at"}


@pytest.fixture
def archive(spark, tmp_path):
    rows = [
        ("old", "A", MIDNIGHT - DAY_MS),
        ("both", "A", MIDNIGHT + 9),
        ("kept", "B", MIDNIGHT),
        (None, None, None),
    ]
    seeded_archive = DeduplicatedArchive(str(tmp_path))
    seeded_archive.add_detections(detections_frame(spark, rows * 2))
    return seeded_archive


@pytest.fixture
def news(spark):
    values = [
        detection_value("both", "A", MIDNIGHT + 9),
        detection_value("new", "C", MIDNIGHT),
    ]
    return messages_frame(spark, values * 2)


def assert_merged(spark, archive):
    stored = archive.read(spark).withColumn("received_at", F.unix_millis("received_at"))
    assert rows_of(stored, "plate", "received_at", "origin") == {
        ("old", MIDNIGHT - DAY_MS, "archive"): 1,
        ("both", MIDNIGHT, "both"): 1,
        ("kept", MIDNIGHT, "archive"): 1,
        ("new", MIDNIGHT + 1, "topic"): 1,
        (None, 0, "archive"): 1,
    }


def test_merge_is_idempotent_and_leaves_other_partitions_untouched(
    spark, archive, news, tmp_path
):
    sunday_files = list_parquet_files(tmp_path / "day=2025-03-23")
    for _ in range(2):
        archive.add_messages(news)
        assert_merged(spark, archive)
    assert sunday_files
    assert list_parquet_files(tmp_path / "day=2025-03-23") == sunday_files


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    spark, archive, news, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        for file in list_parquet_files(tmp_path / "day=2025-03-24"):
            file.unlink()
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(PartitionedTable, "replace", delete_partition_and_fail)
        archive.add_messages(news)
    assert_merged(spark, archive)
    archive.add_messages(news)
    assert_merged(spark, archive)


def test_incremental_load_adds_only_new_violations_and_is_idempotent(spark, tmp_path):
    early_trip = passage("early", MIDNIGHT - 5 * DAY_MS, 60_000)
    split_entry, split_exit = passage("across", MIDNIGHT - 1, 60_000)
    late_entry, on_time_exit = passage("late", MIDNIGHT - 3 * DAY_MS - 1, 60_000)
    history = ViolationHistory(str(tmp_path))
    history.add_load(
        detections_frame(spark, [*early_trip, split_entry, on_time_exit]), 1
    )
    first_load_files = list_parquet_files(tmp_path)
    for _ in range(2):
        history.add_load(
            detections_frame(spark, [*early_trip, split_exit, split_exit, late_entry]),
            2,
        )
        assert rows_of(history.read(spark), "plate", "load_no") == {
            ("early", 1): 1,
            ("across", 2): 1,
            ("late", 2): 1,
        }
    assert first_load_files < list_parquet_files(tmp_path)


def test_feed_rebuild_is_idempotent(spark, tmp_path):
    detections = detections_frame(
        spark, passage("fast", MIDNIGHT, 60_000) + passage("slow", MIDNIGHT, 200_000)
    )
    for _ in range(2):
        feeds = rebuild_trip_feeds(detections, str(tmp_path))
    assert rows_of(feeds, "topic") == {("all_vehicles",): 2, ("violations",): 1}
    assert {file.parent.name for file in list_parquet_files(tmp_path)} == {
        "topic=all_vehicles",
        "topic=violations",
    }


def test_feed_rebuild_drops_stale_rows_of_empty_topic(spark, tmp_path):
    for travel_ms in (60_000, 200_000):
        feeds = rebuild_trip_feeds(
            detections_frame(spark, passage("x", MIDNIGHT, travel_ms)), str(tmp_path)
        )
    assert rows_of(feeds, "topic") == {("all_vehicles",): 1}


def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, awkward_dir, tmp_path
):
    radar_message_quarantine(spark, awkward_dir, folder=str(tmp_path))
    accepted, rejected = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    messages = read_table(spark, awkward_dir, "radar_messages")
    assert rows_of(accepted, "msg_id") + rows_of(rejected, "msg_id") == rows_of(
        messages, "msg_id"
    )
    assert rows_of(rejected, "msg_id", "msg_value") <= rows_of(
        messages, "msg_id", "msg_value"
    )
    assert len(rows_of(rejected, "reason")) == 6


def test_rows_with_invalid_plates_are_quarantined(spark, tmp_path):
    rows = [(plate, "A", MIDNIGHT, MIDNIGHT) for plate in ("ab 123 cd", "NOREAD", None)]
    cleaned_plate_trips(
        spark,
        write_tables(tmp_path / "data", detections=rows),
        folder=str(tmp_path / "invalid"),
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "invalid")), "plate") == {
        ("NOREAD",): 1,
        (None,): 1,
    }


def test_export_writes_standard_csv(spark, tmp_path):
    plates = [*EDGE_CASE_PLATES, '"', "two\r\nlines", "carriage\rreturn", "\ttab"]
    values = [
        result_value(plate=plate, avg_speed_kmh=120.5, fine_eur=68) for plate in plates
    ]
    exported_df = export_violations(
        messages_frame(spark, [*values, b"{}"], VIOLATIONS), str(tmp_path)
    )
    assert rows_of(exported_df, "plate") == Counter(
        (plate or None,) for plate in [*plates, None]
    )

    (export_dir,) = tmp_path.iterdir()
    assert re.fullmatch(r"violations_\d{8}_\d{6}", export_dir.name)
    records = []
    for file in export_dir.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert (
            ",".join(header)
            == "Plate,Speed (km/h),Excess (km/h),Fine (EUR),Detected at"
        )
        records += data_rows
    assert sorted(records) == sorted(
        [[""] * 5, *([plate or "", "120.5", "", "68", ""] for plate in plates)]
    )
