"""Edge-case and malformed input tables. All plates and corrupted messages are synthetic."""

import random

from roadspan.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS, epoch_ms
from roadspan.sources.wire import ALL_VEHICLES, RADAR_EVENTS, TRAFFIC_STATS, VIOLATIONS
from roadspan.streaming.replay import DELIVERY_STARTS
from tests.building import MIDNIGHT, detection_value, passage, result_value

RANGE_MS = 30 * MINUTE_MS
LATENESS_MS = 15 * MINUTE_MS

# Values on both sides of the pairing range, the speed limit, each fine tier and the maximum plausible speed.
TRAVEL_TIMES_MS = (
    *(
        0,
        1,
        43_100,
        43_200,
        67_400,
        67_500,
        71_900,
        72_000,
        77_050,
        77_143,
        83_000,
        83_077,
    ),
    *(98_137, 98_138, 120_000, 180_000, 180_001, 192_000, RANGE_MS, RANGE_MS + 1),
)
EDGE_CASE_PLATES = (
    *(
        None,
        "",
        " ",
        "NOREAD",
        "ab-100-cd",
        " AB-100-CD ",
        "AB100CD",
        "AB\N{EN DASH}100\N{EN DASH}CD",
        "AB-100-CD\n",
    ),
    *('A,"B"', "ÉB-100-CD", "A\\B", "#1", "null", "X" * 4000),
)
INVALID_RADAR_IDS = (None, "", "a", "b", " A", "B ", "C")
CORRUPTED_VALUES = (
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"12",
    b"radar restarting",
    b"\xff\xfe\x00",
    b'{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": 17434',
    b'{"plate": "AB-100-CD", "radar_id": "A"',
    b'[{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": 1743400000000}]',
    b'{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": 1743400000000} trailing',
    b'{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": 1743400000000},{"plate": "AB-101-CD"}',
    b"{'plate': 'AB-100-CD', 'radar_id': 'A', 'ts_ms': 1743400000000}",
    b'{"Plate": "AB-100-CD", "radar_id": "A", "ts_ms": 1743400000000}',
    b'{"plate": 5, "radar_id": "A", "ts_ms": 1743400000000}',
    b'{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": "1743400000000"}',
    b'{"plate": "AB-100-CD", "radar_id": "A", "ts_ms": 1743400000000.5}',
    b'{"ts_ms": {"plate": "inner"}, "plate": "AB-100-CD", "radar_id": "B"}',
    b'{"extra": {"plate": "inner"}, "radar_id": "A", "ts_ms": 1743400000000}',
    b'{\n "ts_ms": 1743400090000,\n "extra": [1, {}],\n "radar_id": "\\u0042",\n "plate": "5"\n}\n',
)


def _generate_traffic(rng, first_day_ms, days):
    """Generate passages at boundary speeds, plus high-frequency plates with overlapping candidate pairs."""
    rows = []
    for plate in (*(f"AB-{100 + i}-CD" for i in range(12)), *EDGE_CASE_PLATES):
        for _ in range(8):
            entry_ms = (
                first_day_ms
                + rng.randrange(days) * DAY_MS
                + rng.randrange(-4, 5) * LATENESS_MS
            )
            rows += passage(
                plate,
                entry_ms + rng.choice((-1, 0, 1, 120, 2_000, 4_001)),
                rng.choice(TRAVEL_TIMES_MS),
            )
    for plate in ("NOREAD", "TX-001-TX"):
        event_ms = first_day_ms + (days - 1) * DAY_MS - 5 * HOUR_MS
        for _ in range(90):
            event_ms += rng.choice(
                (0, 2, 2_000, 2_001, 60_000, 90_000, 300_000, 300_001, RANGE_MS)
            )
            rows.append((plate, rng.choice("AB"), event_ms))
    rows += [
        ("AB-100-CD", radar, first_day_ms + 50_000 * i)
        for i, radar in enumerate(INVALID_RADAR_IDS)
    ]
    rows += [("AB-101-CD", radar, None) for radar in "AB"] + [(None, None, None)]
    return rows + rng.choices(rows, k=60)


def _with_arrival_times(rng, rows, default_event_ms):
    """Append arrival times: near-immediate, batched on the hour, or at a tolerance boundary."""
    delays = (
        -60_001,
        -60_000,
        10_000,
        900_000,
        900_001,
        48 * HOUR_MS,
        48 * HOUR_MS + 1,
    )

    def sample_arrival_ms(event_ms):
        return rng.choice(
            [event_ms + 150] * 4
            + [event_ms - event_ms % HOUR_MS + HOUR_MS, event_ms + rng.choice(delays)]
        )

    return [(*row, sample_arrival_ms(row[2] or default_event_ms)) for row in rows]


def _clock_skew_rows(arrival_ms):
    rows = [
        *passage("CL-000-CK", 0, 90_000),
        *passage("CL-001-CK", arrival_ms // 1000, 95),
    ]
    return [(*row, arrival_ms) for row in rows]


def _detections(rng):
    rows = _generate_traffic(rng, MIDNIGHT - 9 * DAY_MS, 10)
    for day_ms in (MIDNIGHT - 2 * DAY_MS, MIDNIGHT):
        for position, offset in enumerate((-3_000, -1_000, 1_000, 3_000, 5_001, 5_002)):
            rows += passage(f"RA-{900 - position}-CE", day_ms + offset, 70_000)
    rows += passage("RA-001-CE", MIDNIGHT + 500, 60_000) + passage(
        "RA-002-CE", MIDNIGHT - 500, 61_000
    )
    rows += [("RA-002-CE", "A", MIDNIGHT + 700)]
    readings = [
        "MU-008-DD",
        "MU-00B-DD",
        "MU-O0B-DD",
        "MV-O0B-DD",
        "MV-O0B-D\N{AUTOMOBILE}",
        "MV-O0B-D\uff24",
    ]
    for step, (plate_a, plate_b) in enumerate(
        zip(readings, readings[1:], strict=False)
    ):
        entry_ms = MIDNIGHT + (step - 2) * 2 * HOUR_MS - 1
        rows += [
            (plate_a, "A", entry_ms),
            (plate_a, "A", entry_ms - step % 2),
            (plate_b, "B", entry_ms + RANGE_MS - step // 2),
        ]
    rows += [("ST-111-CK", "A", MIDNIGHT + 2_000 * i) for i in range(-20, 20)]
    for plate, span in (("RE-001-PT", WEEK_MS), ("RE-002-PT", WEEK_MS - 1)):
        rows += [
            row
            for age in (span, DAY_MS, 0)
            for row in passage(plate, MIDNIGHT + HOUR_MS - age, 80_000)
        ]
    rows += passage("CO-002-PY", MIDNIGHT - DAY_MS, 9_000) + passage(
        "CO-002-PY", MIDNIGHT, 9_000
    )

    end = MIDNIGHT + 4 * DAY_MS
    trailing_rows = [
        (f"EN-{i}00-DD", "A", end - age, end)
        for i, age in enumerate((-1, 0, RANGE_MS - 1, RANGE_MS))
    ]
    week_old_rows = [
        ("OL-000-DD", "A", end - age, end - age) for age in (WEEK_MS, WEEK_MS + 1)
    ]
    future_rows = [
        (*row, MIDNIGHT)
        for row in passage("CL-002-CK", MIDNIGHT + 365 * DAY_MS, 90_000)
    ]
    return (
        _with_arrival_times(rng, rows, MIDNIGHT)
        + _clock_skew_rows(MIDNIGHT)
        + trailing_rows
        + week_old_rows
        + future_rows
    )


def _log(rng, entries):
    """Shuffle (topic, arrival, value) entries and assign IDs, partitions and 64-bit offsets with gaps."""
    rng.shuffle(entries)
    offsets, rows = {}, []
    for msg_id, (topic, arrival_ms, value) in enumerate(entries):
        topic_partition = (topic, rng.randrange(2))
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**40 - 30
        ) + rng.choice([1] * 40 + [2, 2**20])
        rows.append(
            (
                msg_id,
                *topic_partition,
                offsets[topic_partition],
                arrival_ms,
                None,
                value,
            )
        )
    return rows


def _radar_messages(rng):
    start = epoch_ms("2025-03-31 08:00:00")
    rows = (
        _with_arrival_times(rng, _generate_traffic(rng, start, 5), start)
        + _clock_skew_rows(start)
        + _clock_skew_rows(start + 4 * DAY_MS)
    )
    for batch_index, batch_start_ms in enumerate(map(epoch_ms, DELIVERY_STARTS)):
        max_event_ms = batch_start_ms + 75_000
        rows += [
            (f"NE-{batch_index}00-WW", radar, max_event_ms, batch_start_ms - 1)
            for radar in "AB"
        ]
        for age in (LATENESS_MS, LATENESS_MS - 1, MINUTE_MS + 1, MINUTE_MS):
            rows += [
                (*row, batch_start_ms)
                for row in passage(f"L{batch_index}-{age}", max_event_ms - age, 95_000)
            ]
            entry_row, exit_row = passage(
                f"W{batch_index}-{age}", max_event_ms - age - RANGE_MS, RANGE_MS
            )
            rows += [(*entry_row, batch_start_ms - 1), (*exit_row, batch_start_ms)]
    end = start + 7 * DAY_MS
    rows += [("EN-000-DD", radar, end, end) for radar in "AB"]
    cutoff_ms = end - RANGE_MS - LATENESS_MS
    rows += [(f"MI-{i}00-SS", "A", cutoff_ms - i, end) for i in (0, 1)]
    rows += [
        (*row, end)
        for i in (1, MINUTE_MS + 1)
        for row in passage(f"SL-{i}", cutoff_ms - i - 90_000, 90_000)
    ]
    rows += [
        (f"SP-{i}00-LL", radar, end - 20 * MINUTE_MS + i, end)
        for i, radar in enumerate("AB")
    ]
    well_formed = [
        (RADAR_EVENTS, arrival_ms, detection_value(*detection))
        for *detection, arrival_ms in rows
    ]
    return _log(
        rng, well_formed + [(RADAR_EVENTS, start, value) for value in CORRUPTED_VALUES]
    )


def _result_messages(rng):
    entries = []

    def publish(topic, arrival_ms, fields):
        if rng.random() < 0.2:
            name = rng.choice(list(fields))
            fields = {**fields, name: rng.choice((None, 0, "n/a", ""))}
        entries.append(
            (topic, arrival_ms - arrival_ms % MINUTE_MS, result_value(**fields))
        )

    for _ in range(560):
        entry_ms = MIDNIGHT + rng.randrange(-3 * HOUR_MS, 3 * HOUR_MS)
        travel_ms = rng.choice(TRAVEL_TIMES_MS)
        kmh = round(3 * HOUR_MS / max(travel_ms, 1), 1)
        trip = {
            "plate": rng.choice(EDGE_CASE_PLATES),
            "ts_ms_a": entry_ms,
            "ts_ms_b": entry_ms + travel_ms,
            "avg_speed_kmh": kmh,
            "excess_kmh": max(round(kmh - 110, 1), 0.0),
            "detected_at": "2025-03-24 00:00:00.12",
        }
        for topic, extra_fields in (
            (ALL_VEHICLES, {"violation": kmh > 110}),
            (VIOLATIONS, {}),
        ):
            for replay in range(
                rng.choice((0, 1, 1, 1, 2)) if extra_fields or kmh > 110 else 0
            ):
                fields = {**trip, **extra_fields, "fine_eur": rng.choice((0, 68, 1500))}
                publish(
                    topic,
                    entry_ms + travel_ms + replay * rng.choice((0, HOUR_MS)),
                    fields,
                )
    for minute in rng.choices(range(10, 30), k=80):
        bounds = {
            "window_start": f"2025-03-24 05:{minute}:00",
            "window_end": f"2025-03-24 05:{minute}:30",
        }
        arrival_ms = MIDNIGHT + 5 * HOUR_MS + rng.randrange(5) * MINUTE_MS
        publish(
            TRAFFIC_STATS, arrival_ms, {**bounds, "vehicles_at_a": rng.randrange(9)}
        )
    topics = (ALL_VEHICLES, VIOLATIONS, TRAFFIC_STATS, "Violations")
    corrupted = [
        (topic, MIDNIGHT + DAY_MS, value)
        for topic in topics
        for value in CORRUPTED_VALUES[:14]
    ]
    return _log(rng, entries + corrupted)


def _speed_logs(rng, detections):
    entry_rows = [row for row in detections if row[1] == "A" and row[2]]
    offsets = (0, 0, 1_000, 5_000, -5_000, 5_001, 10_000, -10_000, -10_001)
    speeds = (
        None,
        -1.0,
        0.0,
        5.9,
        6.0,
        90.0,
        110.0,
        110.1,
        130.0,
        150.0,
        250.0,
        6553.5,
    )
    logs = [
        (row[0], row[2] + rng.choice(offsets), rng.choice(speeds))
        for row in rng.choices(entry_rows, k=400)
    ]
    return [*logs, *logs[:20], ("AB-100-CD", None, 100.0)]


def generate_edge_case_tables(seed=7):
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    detections = _detections(rng)
    return {
        "detections": detections,
        "radar_messages": _radar_messages(rng),
        "result_messages": _result_messages(rng),
        "speed_logs": _speed_logs(rng, detections),
        "limit_changes": [
            (5, MIDNIGHT - 6 * DAY_MS, 90.0, "works"),
            (4, MIDNIGHT - 6 * DAY_MS, 50.0, "entered by mistake"),
            (6, MIDNIGHT - 5 * DAY_MS, None, None),
            (1, MIDNIGHT - 3 * DAY_MS + 1, 130.0, "trial"),
            (2, MIDNIGHT - DAY_MS, 110.0, "trial over"),
            (3, MIDNIGHT, 56.3, "smog"),
        ],
        "rule_sets": [
            (1, "in force", 3.0, 110.0, RANGE_MS),
            (2, "long", 5.0, 90.0, 2 * RANGE_MS),
            (3, "short", 2.875, 110.0, 72_000),
            (4, "draft", 3.0, None, RANGE_MS),
            (5, None, 3.0, 110.0, 0),
        ],
        "fine_tiers": [
            (1, 0.0, 68),
            (1, 20.0, 90),
            (1, 20.0, 95),
            (1, 30.0, None),
            (1, None, 9),
            (2, 40.0, 400),
        ]
        * 2,
    }
