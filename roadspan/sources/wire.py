"""Schemas, decoders and encoders for the JSON messages on the four topics.

All transformations work on both batch and streaming DataFrames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspan.functions.clock import ms_to_timestamp, format_utc

RADAR_EVENTS = "radar_events"
ALL_VEHICLES = "all_vehicles"
VIOLATIONS = "violations"
TRAFFIC_STATS = "traffic_stats"
TRIP_TOPICS = (ALL_VEHICLES, VIOLATIONS)
RESULT_TOPICS = (*TRIP_TOPICS, TRAFFIC_STATS)

# Field names and types for each topic's messages, in serialisation order.
_TRIP_LAYOUT = {
    "plate": "string",
    "ts_ms_a": "bigint",
    "ts_ms_b": "bigint",
    "avg_speed_kmh": "double",
    "violation": "boolean",
    "excess_kmh": "double",
    "fine_eur": "int",
    "detected_at": "string",
}
LAYOUTS = {
    RADAR_EVENTS: {"plate": "string", "radar_id": "string", "ts_ms": "bigint"},
    ALL_VEHICLES: _TRIP_LAYOUT,
    VIOLATIONS: {
        name: dtype for name, dtype in _TRIP_LAYOUT.items() if name != "violation"
    },
    TRAFFIC_STATS: {
        "window_start": "string",
        "window_end": "string",
        "vehicles_at_a": "bigint",
    },
}
_FIELD_TYPES = {
    name: dtype for layout in LAYOUTS.values() for name, dtype in layout.items()
}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the exact format emitted by the radars. Only the plate varies in length.
_CANONICAL_DETECTION_PATTERN = (
    r'\A\{"plate": "[-0-9A-Z]*", "radar_id": "[AB]", "ts_ms": [1-9][0-9]{12}\}\z'
)


def fields_of(*topics: str) -> list[str]:
    """Return the distinct field names across these topics' schemas."""
    return list(dict.fromkeys(name for topic in topics for name in LAYOUTS[topic]))


def schema_of(fields: Iterable[str]) -> str:
    """Return a DDL schema string for the given message fields."""
    return ", ".join(f"{name} {_FIELD_TYPES[name]}" for name in fields)


def _seal() -> Column:
    """Return the message's own hash, a sentinel value that the message cannot feasibly contain."""
    return F.xxhash64("msg_value")


def _parse(fields: Iterable[str]) -> Column:
    """Parse ``msg_value`` into an array of objects, ending in the ``_seal`` sentinel if there is no trailing garbage.

    Spark's parser stops after the first value and ignores the rest, so the sentinel forces it to read everything.
    It can also accept malformed strings, so anything but printable ASCII without escapes gets extra validation.
    """
    text = F.col("msg_value").cast("string")
    is_plain_ascii = text.rlike(r"\A[ -~]*\z") & ~text.contains("\\")
    can_parse = is_plain_ascii | (
        F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull()
    )
    wrapped = F.concat(
        F.lit("["),
        F.when(can_parse, text),
        F.lit(',{"_seal":'),
        _seal().cast("string"),
        F.lit("}]"),
    )
    return F.from_json(
        wrapped, f"array<struct<{schema_of(fields)}, _seal bigint>>", _STANDARD_JSON
    )


def _parse_detection() -> Column:
    """Parse a detection like ``_parse``, with a substring fast path for messages in the canonical format.

    The fast path covers nearly all messages and takes less than half the time.
    """
    value = F.col("msg_value")
    prefix = '{"plate": "'
    suffix = '", "radar_id": "R", "ts_ms": TTTTTTTTTTTTT}'

    def extract(placeholder: str) -> Column:
        return F.substring(
            value, suffix.index(placeholder) - len(suffix), suffix.count(placeholder)
        ).cast("string")

    plate = F.substring(
        value, len(prefix) + 1, F.octet_length(value) - len(prefix + suffix)
    ).cast("string")
    fields = (
        plate.alias("plate"),
        extract("R").alias("radar_id"),
        extract("T").cast("bigint").alias("ts_ms"),
    )
    fast_path = F.array_repeat(F.struct(*fields, _seal().alias("_seal")), 2)
    return F.when(
        value.cast("string").rlike(_CANONICAL_DETECTION_PATTERN), fast_path
    ).otherwise(_parse(LAYOUTS[RADAR_EVENTS]))


def _unpack(messages: DataFrame, parsed_array: Column) -> DataFrame:
    is_single_object = (F.size("frame") == 2) & (F.get("frame", 1)["_seal"] == _seal())
    # The generator blocks predicate pushdown, so downstream filters cannot duplicate the parsing work.
    payload = F.explode_outer(F.when(is_single_object, F.slice("frame", 1, 1)))
    parsed_df = messages.withColumn("frame", parsed_array).withColumn(
        "payload", payload
    )
    return parsed_df.select(
        *messages.columns, F.col("payload").isNotNull().alias("is_object"), "payload.*"
    ).drop("_seal")


def with_fields(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Parse the given fields from ``msg_value`` into columns and add an ``is_object`` flag.

    ``is_object`` is true if the value is exactly one UTF-8 JSON object; otherwise all fields are
    null. A field that is missing or has the wrong type is null and does not affect the others.
    """
    return _unpack(messages, _parse(fields))


def with_detection_fields(messages: DataFrame) -> DataFrame:
    """Parse the radar topic's fields into columns, with the same semantics as ``with_fields``."""
    return _unpack(messages, _parse_detection())


def decode(
    messages: DataFrame, *topics: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Decode these topics' messages into additional columns, dropping any that are not JSON objects.

    ``fields`` defaults to all fields in the topics' schemas. Selecting fewer reduces parsing time.
    """
    topic_messages = messages.filter(F.col("topic").isin(*topics))
    return (
        with_fields(topic_messages, fields or fields_of(*topics))
        .filter("is_object")
        .drop("is_object")
    )


def decode_detections(messages: DataFrame) -> DataFrame:
    """Decode radar messages into ``plate``, ``radar_id``, ``ts_ms`` and ``event_time``, dropping null plates."""
    detections = with_detection_fields(messages).filter(F.col("plate").isNotNull())
    return detections.withColumn("event_time", ms_to_timestamp("ts_ms")).drop(
        "is_object"
    )


def _json_value(topic: str, **overrides: Column) -> Column:
    return F.to_json(
        F.struct(
            *[overrides.get(name, F.col(name)).alias(name) for name in LAYOUTS[topic]]
        )
    )


def _keyless_messages(df: DataFrame, topic: str, value: Column) -> DataFrame:
    null_key = F.lit(None).cast("string")
    return df.select(
        F.lit(topic).alias("topic"), null_key.alias("msg_key"), value.alias("msg_value")
    )


def encode_detections(detections: DataFrame) -> DataFrame:
    """Encode detections as radar messages with ``topic``, ``msg_key`` and ``msg_value`` columns."""
    return _keyless_messages(detections, RADAR_EVENTS, _json_value(RADAR_EVENTS))


def encode_trips(trips: DataFrame, topics: Sequence[str] = TRIP_TOPICS) -> DataFrame:
    """Encode trips as messages keyed by plate: all go to ``all_vehicles``, speeding ones also to ``violations``."""
    compliant_topics = F.lit([topic for topic in topics if topic != VIOLATIONS]).cast(
        "array<string>"
    )
    routed_df = trips.withColumn(
        "topic",
        F.explode(
            F.when(F.col("violation"), F.lit(list(topics))).otherwise(compliant_topics)
        ),
    )
    value = F.when(F.col("topic") == VIOLATIONS, _json_value(VIOLATIONS)).otherwise(
        _json_value(ALL_VEHICLES)
    )
    return routed_df.select(
        "topic", F.col("plate").alias("msg_key"), value.alias("msg_value")
    )


def window_count_json() -> Column:
    """Serialise a row's ``window_start`` and ``window_end`` timestamps and its vehicle count as JSON."""
    bounds = {
        name: format_utc(F.unix_millis(name)) for name in ("window_start", "window_end")
    }
    return _json_value(TRAFFIC_STATS, **bounds)


def encode_window_counts(counts: DataFrame) -> DataFrame:
    """Encode per-window counts as ``traffic_stats`` messages."""
    return _keyless_messages(counts, TRAFFIC_STATS, window_count_json())
