"""Micro-batch tests for the streaming jobs: late data, state, restarts, batch replay and failures."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from roadspan.functions.clock import HOUR_MS, MINUTE_MS, SECOND_MS
from roadspan.plans.dashboard import compute_overall_kpis, build_panels
from roadspan.settings import LIVE, Rules
from roadspan.sources.topics import FolderTopics
from roadspan.sources.wire import (
    ALL_VEHICLES,
    RADAR_EVENTS,
    TRAFFIC_STATS,
    TRIP_TOPICS,
    VIOLATIONS,
    decode,
)
from roadspan.streaming.dashboard import (
    DashboardTables,
    LivePanels,
    start_dashboard_tables,
    start_live_panels,
    start_status_table,
    status_table,
)
from roadspan.streaming.detections import deduplicated_table, start_deduplication
from roadspan.streaming.enforcement import start_enforcement
from roadspan.streaming.floods import resolve_hot_keys
from roadspan.streaming.handover import start_trip_feeds_after, bootstrap_from_archive
from roadspan.streaming.runtime import start_query, await_queries
from roadspan.streaming.traffic import (
    start_traffic_feed,
    start_traffic_table,
    window_count_table,
)
from roadspan.streaming.trips import (
    missed_exit_table,
    start_missed_exit_alerts,
    start_trip_feeds,
    stream_all_vehicles,
)
from roadspan.streaming.vehicles import (
    FineLedger,
    LastSeenTable,
    start_ledger,
    start_whereabouts,
)
from tests.building import (
    MIDNIGHT,
    StreamFixture,
    detections_frame,
    passage,
    result_value,
    rows_of,
)

DRAIN_SETTINGS = replace(LIVE, drain=True, state_partitions=2)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


def timestamp_at(minutes=0, seconds=0):
    return MIDNIGHT + minutes * MINUTE_MS + seconds * SECOND_MS


def run(start_job, inbox, output=None, settings=DRAIN_SETTINGS, **options):
    """Start a job from its checkpoint, process all available input, and return the terminated query."""
    query = start_job(
        inbox.messages, output or inbox.output, inbox.checkpoint, settings, **options
    )
    await_queries([query])
    return query


def count_state_rows(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


def uncommit_last_input_batch(inbox, query):
    """Roll back the checkpoint to simulate a crash between writing and committing the last non-empty batch."""
    last_batch_id = max(
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    )
    for log_dir, first_deleted_id in (
        ("commits", last_batch_id),
        ("offsets", last_batch_id + 1),
    ):
        for batch_id in range(first_deleted_id, query.lastProgress.batchId + 1):
            for name in (str(batch_id), f".{batch_id}.crc"):
                Path(inbox.checkpoint, log_dir, name).unlink(missing_ok=True)


def test_trip_join_drops_detections_at_watermark_and_keeps_later_ones(spark, inbox):
    output = FolderTopics(inbox.output)
    inbox.send(*passage("same instant", timestamp_at(30), 0))
    run(start_trip_feeds, inbox, output)
    inbox.send(
        *passage("too late", timestamp_at(15), 120_000),
        *passage("in time", timestamp_at(15) + 1, 120_000),
    )
    run(start_trip_feeds, inbox, output)
    assert rows_of(output.read(spark, TRIP_TOPICS), "topic", "msg_key") == {
        (ALL_VEHICLES, b"in time"): 1
    }


def test_watermark_does_not_advance_while_one_radar_is_idle(spark, inbox):
    output = FolderTopics(inbox.output)
    inbox.send(
        ("waiting", "A", timestamp_at(0)), ("much later", "A", timestamp_at(600))
    )
    run(start_trip_feeds, inbox, output)
    inbox.send(("waiting", "B", timestamp_at(2)))
    run(start_trip_feeds, inbox, output)
    assert rows_of(output.read(spark, TRIP_TOPICS), "msg_key") == {(b"waiting",): 1}


@pytest.mark.parametrize("state_on_disk", [True, False])
def test_trip_feeds_publish_exactly_once_across_restarts_and_batch_replay(
    spark, inbox, state_on_disk
):
    output = FolderTopics(inbox.output)
    settings = replace(DRAIN_SETTINGS, state_on_disk=state_on_disk)
    inbox.send(
        *passage("before", timestamp_at(-5), 120_000),
        ("under way", "A", timestamp_at(-1)),
        *[("NOREAD", "A", timestamp_at(-1))] * 40,
    )
    run(start_trip_feeds, inbox, output, settings)
    inbox.send(
        ("under way", "B", timestamp_at(0)),
        ("NOREAD", "B", timestamp_at(1)),
        *passage("hours later", timestamp_at(200), 0),
    )
    second_query = run(start_trip_feeds, inbox, output, settings)
    assert count_state_rows(second_query) == 2

    uncommit_last_input_batch(inbox, second_query)
    replay_query = run(start_trip_feeds, inbox, output, settings)
    idle_query = run(start_trip_feeds, inbox, output, settings)
    self_join_input_rows = 2 * 4
    input_row_counts = [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in (second_query, replay_query, idle_query)
    ]
    assert input_row_counts == [self_join_input_rows, self_join_input_rows, 0]
    assert rows_of(output.read(spark, TRIP_TOPICS), "topic", "msg_key") == {
        (ALL_VEHICLES, b"before"): 1,
        (ALL_VEHICLES, b"under way"): 1,
        (VIOLATIONS, b"under way"): 1,
        (ALL_VEHICLES, b"NOREAD"): 40,
    }


def count_state_partitions(spark, checkpoint, join_side):
    state_df = (
        spark.read.format("statestore").option("joinSide", join_side).load(checkpoint)
    )
    return state_df.select("partition_id").distinct().count()


def test_job_started_with_one_message_salts_later_hot_keys_at_either_radar(
    spark, inbox, tmp_path
):
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    data_dir.mkdir()
    (data_dir / "radar_messages.parquet").symlink_to(inbox.source.path)
    inbox.send(("x", "A", timestamp_at(0)))
    stream_all_vehicles(spark, str(data_dir), folder=str(job_dir))
    skewed_detections = [
        ("stuck at A", "A", timestamp_at(-1)),
        ("stuck at B", "B", timestamp_at(1)),
    ] * 10_000
    inbox.send(
        *skewed_detections,
        ("stuck at A", "B", timestamp_at(1)),
        ("stuck at B", "A", timestamp_at(-1)),
        ("x", "B", timestamp_at(1)),
    )
    trip_counts_df = (
        stream_all_vehicles(spark, str(data_dir), folder=str(job_dir))
        .groupBy("plate")
        .count()
    )
    assert dict(trip_counts_df.collect()) == {
        "stuck at A": 10_000,
        "stuck at B": 10_000,
        "x": 1,
    }
    hot_keys = resolve_hot_keys(spark, f"{job_dir}/checkpoint", LIVE)
    assert {hot_key.plate: hot_key.radar for hot_key in hot_keys} == {
        "NOREAD": "A",
        "stuck at A": "A",
        "stuck at B": "B",
    }
    assert (
        min(
            count_state_partitions(spark, f"{job_dir}/checkpoint", side)
            for side in ("left", "right")
        )
        >= 7
    )
    assert "RocksDB" in (job_dir / "checkpoint" / "offsets" / "0").read_text()


@pytest.mark.parametrize("radar", ["A", "B"])
def test_hot_key_added_on_restart_preserves_buffered_detections(spark, inbox, radar):
    output = FolderTopics(inbox.output)
    inbox.send(("x", "A", timestamp_at(0)), ("x", "B", timestamp_at(300)))
    run(start_trip_feeds, inbox, output)
    inbox.send(
        ("x", "B", timestamp_at(2)),
        ("x", "A", timestamp_at(298)),
        *[("x", "A", timestamp_at(900))] * 50,
    )
    run(
        start_trip_feeds, inbox, output, replace(DRAIN_SETTINGS, floods=(("x", radar),))
    )
    inbox.send(("x", "B", timestamp_at(902)))
    run(start_trip_feeds, inbox, output)
    trips_df = decode(output.read(spark, [ALL_VEHICLES]), ALL_VEHICLES)
    assert rows_of(trips_df, "ts_ms_a") == {
        (timestamp_at(0),): 1,
        (timestamp_at(298),): 1,
        (timestamp_at(900),): 50,
    }
    assert count_state_partitions(spark, inbox.checkpoint, "left") == 2


def test_job_bootstrapped_from_archive_publishes_each_new_trip_once(spark, inbox):
    published = passage("published", timestamp_at(-9), 60_000)
    in_flight = [("inside", "A", timestamp_at(-1)), ("slow", "A", timestamp_at(-1))]
    other_detections = [
        ("long ago", "B", timestamp_at(-5_000)),
        ("irrelevant", "A", timestamp_at(-5_000)),
        *passage("next year", timestamp_at(500_000), 1),
    ]
    archive_df = detections_frame(spark, published + in_flight + other_detections)
    output = FolderTopics(inbox.output)

    def run_and_collect_trips(*detections):
        if detections:
            inbox.send(*detections)
        bootstrap_df = bootstrap_from_archive(
            archive_df, inbox.source.read(spark, [RADAR_EVENTS]), inbox.checkpoint
        )
        assert ("irrelevant",) not in rows_of(bootstrap_df, "plate")
        run(partial(start_trip_feeds_after, bootstrap_df), inbox, output)
        return rows_of(output.read(spark, [ALL_VEHICLES]), "msg_key")

    backlog = [
        *published,
        ("inside", "B", timestamp_at(0)),
        ("long ago", "A", timestamp_at(-5_002)),
        *passage("new", timestamp_at(0), 120_000),
    ]
    expected_first_run = {(b"inside",): 1, (b"long ago",): 1, (b"new",): 1}
    assert run_and_collect_trips(*backlog * 2) == expected_first_run
    assert (
        run_and_collect_trips(*backlog, ("slow", "B", timestamp_at(9)))
        == run_and_collect_trips()
        == {**expected_first_run, (b"slow",): 1}
    )
    assert rows_of(output.read(spark, [VIOLATIONS]), "msg_key") == {(b"inside",): 1}


def test_restart_rejects_settings_incompatible_with_checkpoint_state(inbox):
    output = FolderTopics(inbox.output)
    run(start_trip_feeds, inbox, output)
    run(start_trip_feeds, inbox, output, rules=Rules(limit_kmh=90.0))
    with pytest.raises(ValueError, match="max_travel_ms"):
        run(start_trip_feeds, inbox, output, rules=Rules(max_travel_ms=HOUR_MS))
    with pytest.raises(ValueError, match="flood_salts"):
        run(start_trip_feeds, inbox, output, replace(DRAIN_SETTINGS, flood_salts=4))


def test_window_accepts_late_entries_until_watermark_passes_window_end(spark, inbox):
    output = FolderTopics(inbox.output)
    inbox.send(
        ("x", "A", timestamp_at(seconds=250)),
        ("x", "A", timestamp_at(seconds=320)),
        ("x", "B", timestamp_at(seconds=900)),
    )
    run(start_traffic_feed, inbox, output)
    inbox.send(
        ("in time", "A", timestamp_at(seconds=240)),
        ("too late", "A", timestamp_at(seconds=239)),
        ("no time", "A", None),
    )
    run(start_traffic_feed, inbox, output)
    inbox.send(("x", "A", timestamp_at(60)))
    assert count_state_rows(run(start_traffic_feed, inbox, output)) == 1
    updates_df = decode(output.read(spark, [TRAFFIC_STATS]), TRAFFIC_STATS)
    assert rows_of(updates_df, "msg_key", "window_start", "vehicles_at_a") == {
        (None, "2025-03-24 00:04:00", 1): 1,
        (None, "2025-03-24 00:04:00", 2): 1,
        (None, "2025-03-24 00:05:00", 1): 1,
        (None, "2025-03-24 01:00:00", 1): 1,
    }


def test_traffic_table_is_idempotent_on_batch_replay(spark, inbox):
    inbox.send(("x", "A", timestamp_at(0) - 1), ("x", "A", timestamp_at(0)))
    run(start_traffic_table, inbox)
    inbox.send(("y", "A", timestamp_at(0)), ("y", "A", timestamp_at(1)))
    uncommit_last_input_batch(inbox, run(start_traffic_table, inbox))
    run(start_traffic_table, inbox)
    window_counts_df = (
        window_count_table(inbox.output)
        .read(spark)
        .withColumn("start_ms", F.unix_millis("window_start"))
    )
    assert rows_of(window_counts_df, "start_ms", "vehicles_at_a") == {
        (timestamp_at(seconds=-30), 1): 1,
        (timestamp_at(0), 2): 1,
        (timestamp_at(1), 1): 1,
    }


def test_deduplication_removes_duplicates_across_restarts_and_evicts_expired_state(
    spark, inbox
):
    inbox.send(*[("x", "A", timestamp_at(0))] * 2)
    run(start_deduplication, inbox)
    inbox.send(
        ("x", "A", timestamp_at(0)),
        ("x", "A", timestamp_at(0) + 1),
        ("x", "C", timestamp_at(16)),
    )
    uncommit_last_input_batch(inbox, run(start_deduplication, inbox))
    assert count_state_rows(run(start_deduplication, inbox)) == 1
    deduplicated_df = deduplicated_table(inbox.output).read(spark)
    assert rows_of(deduplicated_df, "ts_ms") == {
        (timestamp_at(0),): 1,
        (timestamp_at(0) + 1,): 1,
        (timestamp_at(16),): 1,
    }


def test_missed_exit_is_reported_once_after_watermark_passes_max_travel_time(
    spark, inbox
):
    def run_and_collect_alerts(*detections):
        inbox.send(*detections)
        run(start_missed_exit_alerts, inbox)
        return rows_of(missed_exit_table(inbox.output).read(spark), "plate")

    assert (
        run_and_collect_alerts(
            ("gone", "A", timestamp_at(0)),
            ("slow", "A", timestamp_at(0) + 1),
            *passage("clock", timestamp_at(45), 0),
        )
        == {}
    )
    assert run_and_collect_alerts(
        ("slow", "B", timestamp_at(30) + 1), *passage("clock", timestamp_at(46), 0)
    ) == {("gone",): 1}
    assert run_and_collect_alerts(*passage("clock", timestamp_at(47), 0)) == {
        ("gone",): 1
    }


def test_skewed_exits_are_salted_without_changing_alerts(spark, inbox):
    skewed_exits = [("stuck", "B", timestamp_at(minute)) for minute in (10, 200)] * 100
    inbox.send(
        ("stuck", "A", timestamp_at(0)),
        *[("stuck", "A", timestamp_at(10))] * 2,
        *skewed_exits,
        ("clock", "A", timestamp_at(200)),
    )
    run(
        start_missed_exit_alerts,
        inbox,
        settings=replace(DRAIN_SETTINGS, floods=(("stuck", "B"),), state_partitions=4),
    )
    assert rows_of(missed_exit_table(inbox.output).read(spark), "plate", "ts_ms") == {
        ("stuck", timestamp_at(10)): 2
    }
    assert count_state_partitions(spark, inbox.checkpoint, "right") == 4


def test_duplicate_is_dropped_when_processing_time_moves_backwards(spark, inbox):
    inbox.send(("x", "A", timestamp_at(0)))
    run(start_deduplication, inbox)
    inbox.send(("x", "A", timestamp_at(0)))
    uncommit_last_input_batch(inbox, run(start_deduplication, inbox))
    offset_file = max(Path(inbox.checkpoint, "offsets").glob("[0-9]"))
    offset_file.write_text(
        re.sub(
            r'"batchTimestampMs":\d+',
            '"batchTimestampMs":1000',
            offset_file.read_text(),
        )
    )
    offset_file.with_name(f".{offset_file.name}.crc").unlink(missing_ok=True)
    run(start_deduplication, inbox)
    assert deduplicated_table(inbox.output).read(spark).count() == 1


def test_missing_source_file_fails_query_unless_skipping_is_enabled(spark, inbox):
    def delete_source_files_and_collect(batch_df, _batch_id):
        for file in Path(inbox.source.path).iterdir():
            file.unlink()
        batch_df.collect()

    def run_query(skip_lost_files):
        inbox.send(("x", "A", timestamp_at(0)))
        messages_df = FolderTopics(inbox.source.path, skip_lost_files).subscribe(spark)
        await_queries(
            [
                start_query(
                    messages_df,
                    delete_source_files_and_collect,
                    f"{inbox.checkpoint}-{skip_lost_files}",
                    DRAIN_SETTINGS,
                    0,
                )
            ]
        )

    run_query(skip_lost_files=True)
    with pytest.raises(StreamingQueryException, match="FILE_NOT_EXIST"):
        run_query(skip_lost_files=False)


def test_late_message_does_not_overwrite_newer_detection(spark, inbox):
    inbox.send(
        ("inside", "A", timestamp_at(90)),
        ("leaving", "A", timestamp_at(80)),
        ("lost", "A", timestamp_at(70)),
    )
    run(start_whereabouts, inbox)
    LastSeenTable(inbox.output).compact(spark)
    inbox.send(
        *passage("inside", timestamp_at(0), 60_000), ("leaving", "B", timestamp_at(100))
    )
    run(start_whereabouts, inbox)
    assert rows_of(LastSeenTable(inbox.output).read(spark)) == {
        ("inside", timestamp_at(90), timestamp_at(1), "in_flight"): 1,
        ("leaving", timestamp_at(80), timestamp_at(100), "left"): 1,
        ("lost", timestamp_at(70), None, "overdue"): 1,
    }


def violation(plate, entry_ts_ms, fine_eur):
    return result_value(
        plate=plate,
        ts_ms_a=entry_ts_ms,
        ts_ms_b=entry_ts_ms + MINUTE_MS,
        fine_eur=fine_eur,
    )


def test_ledger_upserts_amended_fines_without_double_counting(spark, inbox):
    ledger = FineLedger(inbox.output)
    inbox.send_values(
        [
            violation("x", timestamp_at(-9), 1500),
            violation("x", timestamp_at(0), 68),
            violation("y", timestamp_at(0), 90),
        ],
        VIOLATIONS,
    )
    run(start_ledger, inbox)
    ledger.compact(spark)
    inbox.send_values(
        [
            violation("x", timestamp_at(-9), 135),
            violation("z", timestamp_at(5), 68),
            violation("z", timestamp_at(5), 68),
        ],
        VIOLATIONS,
    )
    uncommit_last_input_batch(inbox, run(start_ledger, inbox))
    run(start_ledger, inbox)
    expected = {
        ("x", 2, 203, 135, timestamp_at(1)): 1,
        ("y", 1, 90, 90, timestamp_at(1)): 1,
        ("z", 1, 68, 68, timestamp_at(6)): 1,
    }
    assert rows_of(ledger.read(spark)) == expected
    ledger.compact(spark)
    assert rows_of(ledger.read(spark)) == expected
    assert (
        rows_of(spark.read.parquet(f"{inbox.output}/totals").drop("bucket")) == expected
    )


@pytest.mark.parametrize(
    ("start", "kind"), [(start_ledger, FineLedger), (start_whereabouts, LastSeenTable)]
)
def test_batch_does_not_read_or_rewrite_existing_files(spark, inbox, start, kind):
    def ingest(plates):
        fields = {
            "radar_id": "A",
            "ts_ms": timestamp_at(0),
            "ts_ms_a": timestamp_at(0),
            "ts_ms_b": timestamp_at(1),
            "fine_eur": 68,
        }
        inbox.send_values(
            [result_value(plate=str(plate), **fields) for plate in plates], VIOLATIONS
        )
        run(start, inbox)

    ingest(range(200))
    kind(inbox.output).compact(spark)
    existing_files = {
        file: file.read_bytes() for file in Path(inbox.output).rglob("*.parquet")
    }
    for file in existing_files:
        file.write_bytes(b"made unreadable for the test")
    ingest([0, 200])
    new_files = set(Path(inbox.output).rglob("*.parquet")) - existing_files.keys()
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 2
    for file, content in existing_files.items():
        file.write_bytes(content)
    assert kind(inbox.output).read(spark).count() == 201


def test_live_panels_match_batch_results(spark, inbox):
    live_panels = LivePanels(inbox.output)
    assert rows_of(live_panels.read(spark)["Session"], "feed_status") == {
        ("WAITING",): 1
    }
    inbox.send_values(
        [result_value(plate=str(n), avg_speed_kmh=n % 7 * 20.0) for n in range(600)],
        ALL_VEHICLES,
    )
    run(start_live_panels, inbox)
    for topic in (VIOLATIONS, ALL_VEHICLES):
        inbox.send_values(
            [result_value(plate="new", avg_speed_kmh=150.0), b"not JSON"], topic
        )
        last_query = run(start_live_panels, inbox)
    uncommit_last_input_batch(inbox, last_query)
    run(start_live_panels, inbox)
    messages_df = inbox.source.read(spark, TRIP_TOPICS)
    expected = build_panels(compute_overall_kpis(messages_df), messages_df)
    assert list(map(rows_of, live_panels.read(spark).values())) == list(
        map(rows_of, expected.values())
    )


def test_dashboard_tables_quarantine_malformed_messages_and_are_idempotent(
    spark, inbox
):
    inbox.send_values([violation("x", timestamp_at(0), 68), b"not JSON"], VIOLATIONS)
    uncommit_last_input_batch(inbox, run(start_dashboard_tables, inbox))
    run(start_dashboard_tables, inbox)
    tables = DashboardTables(inbox.output)
    assert rows_of(tables.read_all(spark), "topic", "fine_eur") == {(VIOLATIONS, 68): 1}
    assert "violation" not in tables.of_topic(VIOLATIONS).read(spark).columns
    assert rows_of(tables.undecodable.read(spark), "msg_value") == {(b"not JSON",): 1}


def test_status_counters_persist_across_restarts(spark, inbox):
    def run_and_collect_status():
        run(start_status_table, inbox)
        return rows_of(
            status_table(inbox.output).read(spark),
            "total",
            "violations",
            "feed_status",
            "compliance_red",
        )

    inbox.send_values([b"{}"], VIOLATIONS)
    assert run_and_collect_status() == {(0, 1, "WAITING", True): 1}
    inbox.send_values([result_value(avg_speed_kmh=100.0)] * 10, ALL_VEHICLES)
    assert run_and_collect_status() == {(10, 1, "LIVE", False): 1}


def test_new_subscriber_skips_backlog_but_reads_messages_sent_during_downtime(
    spark, inbox
):
    for plate in ("backlog", "while down"):
        inbox.send((plate, "A", timestamp_at(0)))
        inbox.messages = inbox.source.subscribe_to_new(
            spark, [RADAR_EVENTS], inbox.checkpoint
        )
        run(start_deduplication, inbox)
    assert rows_of(deduplicated_table(inbox.output).read(spark), "plate") == {
        ("while down",): 1
    }


def test_sink_failure_stops_all_queries(spark, inbox):
    class FailingTrafficStatsSink(FolderTopics):
        def publish(self, messages_df, batch_id):
            if (TRAFFIC_STATS,) in rows_of(messages_df, "topic"):
                raise OSError("no room for counts")

    inbox.send(("x", "A", timestamp_at(0)))
    original_conf = spark.conf.getAll
    long_running_settings = replace(DRAIN_SETTINGS, drain=False)
    with pytest.raises(StreamingQueryException, match="no room for counts"):
        await_queries(
            start_enforcement(
                inbox.messages,
                FailingTrafficStatsSink(inbox.output),
                inbox.checkpoint,
                long_running_settings,
            )
        )
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_enforcement_queries_use_5_and_15_second_triggers(inbox):
    queries = start_enforcement(
        inbox.messages, FolderTopics(inbox.output), inbox.checkpoint
    )
    trigger_intervals_ms = [
        query._jsq.streamingQuery().trigger().intervalMs() for query in queries
    ]
    for query in queries:
        query.stop()
    assert trigger_intervals_ms == [5_000, 15_000]
