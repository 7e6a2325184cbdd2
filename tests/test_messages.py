"""Tests for message decoding and encoding, and for folder and Kafka topics. Corrupted messages are synthetic."""

import json
import random
from collections import Counter

import pytest

from roadspan.operators.pairing import DETECTION_KEY, build_raw_trips
from roadspan.plans.intake import radar_message_quarantine
from roadspan.sources.tables import MESSAGE_SCHEMA, read_table
from roadspan.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from roadspan.sources.wire import (
    ALL_VEHICLES,
    RADAR_EVENTS,
    VIOLATIONS,
    decode,
    decode_detections,
    encode_detections,
    encode_trips,
)
from tests.awkward import CORRUPTED_VALUES, EDGE_CASE_PLATES
from tests.building import (
    MIDNIGHT,
    detection_value,
    detections_frame,
    frame,
    make_message,
    messages_frame,
    passage,
    rows_of,
    write_tables,
)


def parse_strict(value):
    try:
        fields = json.loads((value or b"").decode())
    except ValueError:
        return None
    if not isinstance(fields, dict) or fields.get("plate") is None:
        return None
    ts_ms = fields.get("ts_ms")
    return (
        str(fields["plate"]),
        fields.get("radar_id"),
        ts_ms if isinstance(ts_ms, int) else None,
    )


def test_decoding_matches_strict_json_parser_on_mutated_messages(spark):
    rng = random.Random(1)
    values = [
        *CORRUPTED_VALUES,
        *(detection_value(plate, "B", MIDNIGHT) for plate in EDGE_CASE_PLATES),
    ]
    for _ in range(4_000):
        value = bytearray(
            detection_value(
                rng.choice(["AB-123-CD", "NOREAD", ""]), rng.choice("AB"), MIDNIGHT
            )
        )
        pos = rng.randrange(len(value) + 1)
        value[pos : pos + rng.randrange(2)] = rng.choices(
            b'"\\{}[],: \n0A-.e\xc3', k=rng.randrange(2)
        )
        values.append(bytes(value))
    expected = {
        (msg_id, *fields)
        for msg_id, value in enumerate(values)
        if (fields := parse_strict(value))
    }
    assert (
        set(
            rows_of(
                decode_detections(messages_frame(spark, values)),
                "msg_id",
                *DETECTION_KEY,
            )
        )
        == expected
    )


@pytest.mark.parametrize("topic", [RADAR_EVENTS, VIOLATIONS])
def test_rejects_json_object_with_surrounding_text(spark, tmp_path, topic):
    templates = [
        b'%s],"x":[1',
        b'%s],"complete":true} junk',
        b'],"objects":[%s',
        b"%s]",
        b'%s,{"_seal":0}]',
        b"%s,{}",
    ]
    templates += [b"null,%s", b"1,%s", b"[%s]", b"%s,", b" %s "]
    messages = [
        make_message(n, text % detection_value("x", "A", MIDNIGHT), topic)
        for n, text in enumerate(templates)
    ]
    data_dir = write_tables(tmp_path, radar_messages=messages)
    assert rows_of(
        decode(read_table(spark, data_dir, "radar_messages"), topic), "msg_id"
    ) == {(len(templates) - 1,): 1}
    assert rows_of(radar_message_quarantine(spark, data_dir), "reason") == {
        ("not_object",): len(templates) - 1
    }


def test_malformed_field_does_not_affect_other_fields(spark):
    values = [
        b'{"avg_speed_kmh":"n/a","plate":"AB-123-CD","fine_eur":68}',
        b'{"avg_speed_kmh":"NaN","plate":"AB-123-CD","fine_eur":68}',
        b'{"fine_eur":"68","avg_speed_kmh":120,"plate":"AB-123-CD"}',
        b'{"fine_eur":99999999999,"avg_speed_kmh":120,"plate":"AB-123-CD"}',
        b"{}",
        b'{"plate":"AB-123-CD","fine_eur":68',
    ]
    decoded = decode(messages_frame(spark, values, VIOLATIONS), VIOLATIONS)
    assert rows_of(decoded, "plate", "avg_speed_kmh", "fine_eur") == {
        ("AB-123-CD", None, 68): 2,
        ("AB-123-CD", 120.0, None): 2,
        (None, None, None): 1,
    }


def test_encoded_trips_match_expected_bytes(spark):
    detections = detections_frame(
        spark, passage('É"1', MIDNIGHT + 120, 72_000) + passage("2", MIDNIGHT, 120_000)
    )
    violation_prefix = '{"plate":"É\\"1","ts_ms_a":1742774400120,"ts_ms_b":1742774472120,"avg_speed_kmh":150.0,'
    violation_suffix = (
        '"excess_kmh":40.0,"fine_eur":135,"detected_at":"2025-03-24 00:00:00.12"}'
    )
    compliant_payload = (
        '{"plate":"2","ts_ms_a":1742774400000,"ts_ms_b":1742774520000,"avg_speed_kmh":90.0,'
        '"violation":false,"excess_kmh":0.0,"fine_eur":0,"detected_at":"2025-03-24 00:00:00"}'
    )
    assert rows_of(encode_trips(build_raw_trips(detections))) == {
        (
            ALL_VEHICLES,
            'É"1',
            f'{violation_prefix}"violation":true,{violation_suffix}',
        ): 1,
        (VIOLATIONS, 'É"1', violation_prefix + violation_suffix): 1,
        (ALL_VEHICLES, "2", compliant_payload): 1,
    }


def test_folder_topic_publish_is_idempotent_per_batch(spark, tmp_path):
    rows = [
        (plate, "A", MIDNIGHT) for plate in EDGE_CASE_PLATES if plate is not None
    ] * 2
    topics = FolderTopics(str(tmp_path))
    for batch_id in (0, 1, 1):
        topics.publish(encode_detections(detections_frame(spark, rows)), batch_id)
    messages = topics.read(spark, [RADAR_EVENTS])
    assert rows_of(decode_detections(messages), *DETECTION_KEY) == Counter(rows * 2)
    assert max(rows_of(messages, "msg_id").values()) == 1
    assert topics.read(spark, [VIOLATIONS]).isEmpty()


def test_publish_without_batch_id_uses_next_id(spark, tmp_path):
    topics = FolderTopics(str(tmp_path))
    for plate in ("first", "second"):
        topics.publish(
            encode_detections(detections_frame(spark, [(plate, "A", MIDNIGHT)]))
        )
    published = decode_detections(topics.published(spark, [RADAR_EVENTS]))
    assert rows_of(published, "plate", "batch_id") == {
        ("first", 0): 1,
        ("second", 1): 1,
    }


def test_kafka_records_round_trip(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    partition_offsets = [(0, 2**40), (1, 2**40), (0, 2**40 + 1)]
    records = frame(
        spark,
        [(b"key", b"value", VIOLATIONS, *pair, MIDNIGHT) for pair in partition_offsets],
        schema,
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == frame(spark, [], MESSAGE_SCHEMA).dtypes
    ids = [row.msg_id for row in messages.collect()]
    assert ids == sorted(set(ids))
    assert rows_of(to_kafka_records(messages), "topic", "key", "value") == {
        (VIOLATIONS, b"key", b"value"): 3
    }


def test_kafka_reader_options_tolerate_data_loss():
    topics = KafkaTopics("broker.example:9092", {"maxOffsetsPerTrigger": "1000"})
    assert topics.reader_options([ALL_VEHICLES, VIOLATIONS], "latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "all_vehicles,violations",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }
