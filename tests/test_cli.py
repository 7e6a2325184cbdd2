"""Test the CLI commands, from sending radar messages to displaying the dashboard."""

from pathlib import Path
from unittest.mock import Mock

import pyspark
import pytest

from roadspan.catalog import JOBS
from roadspan.cli import main
from roadspan.sources.tables import table_path
from roadspan.sources.topics import FolderTopics
from roadspan.sources.wire import (
    ALL_VEHICLES,
    RESULT_TOPICS,
    TRAFFIC_STATS,
    VIOLATIONS,
    decode,
)
from roadspan.streaming.vehicles import FineLedger
from tests.building import (
    MIDNIGHT,
    StreamFixture,
    passage,
    result_value,
    rows_of,
    write_tables,
)


def run_cli(command):
    main(command.split())


def test_processes_speed_logs_end_to_end(spark, tmp_path, capsys):
    logs = [
        ("AB-001-CD", MIDNIGHT, 85.0),
        ("AB-002-CD", MIDNIGHT + 40_000, 105.5),
        ("AB-003-CD", MIDNIGHT, 6553.5),
    ]
    data_dir = write_tables(tmp_path / "data", speed_logs=logs)
    radar_dir = tmp_path / "radar"
    results_dir = tmp_path / "results"
    drain_options = f"--drain --state-partitions 2 --checkpoint {tmp_path}/checkpoint"
    run_cli(f"send --data {data_dir} --output {radar_dir}")
    for _ in range(2):
        run_cli(
            f"enforce --input {radar_dir} --output {results_dir} --limit-kmh 90 --window-ms 60000 {drain_options}"
        )
    published_df = decode(
        FolderTopics(str(results_dir)).read(spark, RESULT_TOPICS), *RESULT_TOPICS
    )
    assert rows_of(
        published_df, "topic", "plate", "avg_speed_kmh", "vehicles_at_a"
    ) == {
        (ALL_VEHICLES, "AB-001-CD", 85.0, None): 1,
        (ALL_VEHICLES, "AB-002-CD", 105.5, None): 1,
        (VIOLATIONS, "AB-002-CD", 105.5, None): 1,
        (TRAFFIC_STATS, None, None, 2): 1,
    }

    run_cli(
        f"follow ledger --input {results_dir} --output {tmp_path}/ledger {drain_options}-of-ledger"
    )
    run_cli(f"compact ledger --output {tmp_path}/ledger")
    assert rows_of(
        FineLedger(f"{tmp_path}/ledger").read(spark), "plate", "total_eur"
    ) == {("AB-002-CD", 68): 1}

    run_cli(f"dashboard --input {results_dir} --export {tmp_path}/export")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("LIVE", "Fine (EUR)", "AB-002-CD", "Exported 1 violations")
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("detections", "radar_messages"),
        ("radar-activity", "radar_messages"),
        ("missed-exits", "radar_messages"),
        ("section-speed", "radar_messages"),
        ("traffic-counts", "radar_messages"),
        ("whereabouts", "radar_messages"),
        ("offender-alerts", "radar_messages"),
        ("dashboard-tables", "result_messages"),
        ("dashboard-status", "result_messages"),
    ],
)
def test_follow_writes_rows_for_each_streaming_table(
    spark, awkward_dir, tmp_path, name, table
):
    path_options = f"--input {table_path(awkward_dir, table)} --output {tmp_path}/table --checkpoint {tmp_path}/checkpoint"
    run_cli(
        f"follow {name} {path_options} --data {awkward_dir} --drain --state-partitions 1"
    )
    assert (
        spark.read.parquet(
            *map(str, (tmp_path / "table").rglob("part-*.parquet"))
        ).count()
        > 0
    )


def test_dashboard_refreshes_until_interrupted(spark, empty_dir, capsys, monkeypatch):
    sleep = Mock(side_effect=[None, KeyboardInterrupt])
    monkeypatch.setattr("roadspan.streaming.dashboard.time", Mock(sleep=sleep))
    with pytest.raises(KeyboardInterrupt):
        run_cli(f"dashboard --input {table_path(empty_dir, 'result_messages')} --every")
    sleep.assert_called_with(2)
    assert capsys.readouterr().out.count("WAITING") == 2


def test_dashboard_recovers_from_read_failure(spark, tmp_path, capsys, monkeypatch):
    stream = StreamFixture(spark, tmp_path)
    stream.send_values([result_value(plate="AB-123-CD")], ALL_VEHICLES)
    (file,) = Path(stream.source.path).iterdir()
    original_bytes = file.read_bytes()
    # Corrupt the file to force a read failure, then restore it during the first sleep.
    file.write_bytes(bytes(len(original_bytes)))

    def restore_file_or_interrupt(_seconds):
        if file.read_bytes() == original_bytes:
            raise KeyboardInterrupt
        file.write_bytes(original_bytes)

    monkeypatch.setattr(
        "roadspan.streaming.dashboard.time", Mock(sleep=restore_file_or_interrupt)
    )
    with pytest.raises(KeyboardInterrupt):
        run_cli(f"dashboard --input {stream.source.path} --every 1")
    error_message, failed_output, recovered_output = capsys.readouterr().out.split(
        "Section of"
    )
    assert "could not be read" in error_message
    assert "WAITING" in failed_output
    assert recovered_output.count("AB-123-CD") == 1


def test_kafka_option_loads_connector_matching_spark_version(monkeypatch):
    build_session = Mock(side_effect=KeyboardInterrupt)
    monkeypatch.setattr("roadspan.cli.build_session", build_session)
    with pytest.raises(KeyboardInterrupt):
        run_cli("enforce --kafka broker.example:9092 --checkpoint progress")
    connector = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"
    build_session.assert_called_once_with(None, {"spark.jars.packages": connector})


def test_run_applies_rule_overrides_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        detections=[(*row, MIDNIGHT) for row in passage("x", MIDNIGHT, 120_000)],
    )
    run_cli(f"run trips --data {data_dir} --distance-km 5 --output {tmp_path}/trips")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/trips"), "avg_speed_kmh", "fine_eur"
    ) == {(150.0, 135): 1}


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("enforce --input radar --checkpoint progress", "--kafka"),
        ("run radar_outages --data tables --limit-kmh 90", "does not depend"),
        ("run trips --data tables --set folder=kept", "no parameter folder"),
        ("run trips --data tables --distance-km 0", "distance_km must be"),
    ],
)
def test_rejects_invalid_options(line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run_cli(line)


def test_lists_every_job_with_description(capsys):
    run_cli("jobs")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
