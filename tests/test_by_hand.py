"""Check job boundary conditions on small inputs against hand-calculated results.

Over 3 km, a travel time of 60 s is 180 km/h, 90 s is 120 km/h, 100 s is 108 km/h and 120 s is 90 km/h.
"""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from roadspan.catalog import JOBS
from roadspan.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, WEEK_MS
from roadspan.sources.wire import ALL_VEHICLES
from tests.building import (
    MIDNIGHT,
    detection_value,
    make_message,
    passage,
    result_value,
    rows_of,
    write_tables,
)

T = MIDNIGHT
ONE_HOUR_LIMIT_CHANGES = [
    (1, T, 70.0, None),
    (2, T, 90.0, None),
    (3, T + 1, None, None),
    (4, T + HOUR_MS, 110.0, None),
]


def assert_result(
    spark, folder, job_name, expected, detections=(), streamed=(), **tables
):
    """Run a job and check its rows, with timestamps as epoch milliseconds. Detection arrival time defaults to event time."""
    detection_rows = [(*row, row[2])[:4] for row in detections]
    messages = [
        make_message(offset, detection_value(*row))
        for offset, row in enumerate(streamed)
    ]
    result_df = JOBS[job_name](
        spark,
        write_tables(
            folder, detections=detection_rows, radar_messages=messages, **tables
        ),
    )
    epoch_ms_df = result_df.withColumns(
        {
            name: F.unix_millis(name)
            for name, dtype in result_df.dtypes
            if dtype == "timestamp"
        }
    )
    assert rows_of(epoch_ms_df) == Counter(expected)


def test_distinguishes_clock_skew_from_backlog(spark, tmp_path):
    def make_hourly_detections(hour, delay_b_fn, n_rows=60):
        timestamps = [
            T + hour * HOUR_MS + minute * MINUTE_MS for minute in range(n_rows)
        ]
        radar_b_rows = [
            ("x", "B", ts_ms, ts_ms + delay_b_fn(minute))
            for minute, ts_ms in enumerate(timestamps)
        ]
        return [("x", "A", ts_ms, ts_ms + 200) for ts_ms in timestamps] + radar_b_rows

    clock_ahead = make_hourly_detections(0, lambda _: 200 - 10 * SECOND_MS)
    backlog_45_minutes = make_hourly_detections(
        1, lambda minute: 200 + max(45 - minute, 0) * MINUTE_MS
    )
    backlog_full_hour = make_hourly_detections(
        2, lambda minute: (60 - minute) * MINUTE_MS
    )
    constant_delay = make_hourly_detections(3, lambda _: 45 * MINUTE_MS)
    too_few_samples = make_hourly_detections(4, lambda _: 9_000, n_rows=19)
    expected = [
        (T, 200, -9_800, 10_000, 99.8),
        (T + HOUR_MS, 200, 200, 0, 110.0),
        (T + 2 * HOUR_MS, 200, None, None, None),
        (T + 3 * HOUR_MS, 200, None, None, None),
        (T + 4 * HOUR_MS, None, None, None, None),
    ]
    detections = (
        clock_ahead
        + backlog_45_minutes
        + backlog_full_hour
        + constant_delay
        + too_few_samples
    )
    assert_result(spark, tmp_path, "radar_clock_skew", expected, detections)


def test_no_fine_notice_when_event_time_is_after_arrival_time(spark, tmp_path):
    detections = [*passage("AA-111-AA", T, 90_000), ("AA-111-AA", "A", T + 2_000)]
    detections += [
        ("BB-222-BB", "A", T, T - 1),
        ("BB-222-BB", "A", T, T + 500),
        ("BB-222-BB", "B", T + 90_000),
    ]
    detections += [("CC-333-CC", "A", T), ("CC-333-CC", "B", T + 90_000, T + 80_000)]
    expected = [("AA-111-AA", T, T + 90_000, 120.0, 110.0, 10.0, 68)]
    assert_result(spark, tmp_path, "fine_notices", expected, detections)


def test_publication_delay_uses_first_message_per_trip(spark, tmp_path):
    plate_delays = [
        ("x", 1_000),
        ("y", 5_000),
        ("z", HOUR_MS - 1),
        ("x", HOUR_MS),
        ("late", HOUR_MS),
    ]
    messages = [
        make_message(
            offset,
            result_value(plate=plate, ts_ms_a=T - 90_000, ts_ms_b=T),
            ALL_VEHICLES,
            T + delay,
        )
        for offset, (plate, delay) in enumerate(plate_delays)
    ]
    expected = [
        (ALL_VEHICLES, T, 3, 5_000, HOUR_MS - 1, HOUR_MS - 1),
        (ALL_VEHICLES, T + HOUR_MS, 1, *[HOUR_MS] * 3),
    ]
    assert_result(
        spark, tmp_path, "publication_delay", expected, result_messages=messages
    )


def test_applies_speed_limit_as_of_entry_time(spark, tmp_path):
    detections = (
        passage("before", T - 1, 100_000)
        + passage("from", T, 100_000)
        + passage("exact", T + 5, 120_000)
    )
    detections += passage("last", T + HOUR_MS - 1, 90_000) + passage(
        "after", T + HOUR_MS, 100_000
    )
    tables = {"detections": detections, "limit_changes": ONE_HOUR_LIMIT_CHANGES}
    expected_violations = [
        ("from", T, T + 100_000, 108.0, 90.0, 18.0, 68),
        ("last", T + HOUR_MS - 1, T + HOUR_MS + 89_999, 120.0, 90.0, 30.0, 90),
    ]
    assert_result(
        spark, tmp_path, "variable_limit_violations", expected_violations, **tables
    )
    expected_compliance = [
        (90.0, 3, 2 / 3, 90.0, 108.0, 120.0),
        (110.0, 2, 0.0, 108.0, 108.0, 108.0),
    ]
    assert_result(
        spark, tmp_path, "posted_limit_compliance", expected_compliance, **tables
    )


def test_fine_is_ambiguous_when_multiple_matches_are_in_range(spark, tmp_path):
    detections = [
        row
        for plate in ("in range", "beyond", "twice")
        for row in passage(plate, T, 60_000) * 2
    ]
    detections += [
        ("in range", "B", T + 1_800_000),
        ("beyond", "B", T + 1_800_001),
        ("twice", "A", T - 30_000),
    ]
    expected = [
        ("in range", T, T + 60_000, 180.0, 2, 1, 6.0, True),
        ("twice", T, T + 60_000, 180.0, 1, 2, 120.0, False),
        ("twice", T - 30_000, T + 60_000, 120.0, 1, 2, 120.0, False),
    ]
    assert_result(spark, tmp_path, "ambiguous_fines", expected, detections)


def test_travel_range_speed_limit_and_fine_tiers_apply_per_rule_set(spark, tmp_path):
    detections = passage("x", T, 60_000) + [("x", "A", T)] + passage("y", T, 90_000)
    rule_sets = [
        (1, "a", 3.0, 100.0, 90_000),
        (2, "b", 3.0, 100.0, 89_999),
        (3, "c", 2.0, 120.0, 90_000),
    ]
    tiers = [(1, 0.0, 10), (1, 20.0, 50), (1, 20.0, 70), (1, 30.0, None)]
    expected = [(1, 3, 3, 2, 150), (2, 2, 2, 1, 0), (3, 3, 0, 0, 0)]
    tables = {
        "rule_sets": [*rule_sets, (4, "draft", None, 90.0, 1)],
        "fine_tiers": tiers,
    }
    assert_result(spark, tmp_path, "rule_set_what_if", expected, detections, **tables)


def test_repeat_offender_requires_three_offences_in_under_seven_days(spark, tmp_path):
    offsets_by_plate = {
        "within": (0, DAY_MS, WEEK_MS - 1, 3 * WEEK_MS),
        "exactly": (0, DAY_MS, WEEK_MS),
    }
    detections = [
        row
        for plate in offsets_by_plate
        for offset_ms in offsets_by_plate[plate]
        for row in passage(plate, T + offset_ms, 90_000)
    ]
    assert_result(
        spark,
        tmp_path,
        "repeat_offenders",
        [("within", 4, 3, T + WEEK_MS - 1)],
        detections,
    )


def test_cohort_is_entry_week_of_first_violation(spark, tmp_path):
    detections = passage("sunday", T - 1, 90_000) + passage(
        "sunday", T + DAY_MS, 120_000
    )
    detections += passage("monday", T - DAY_MS, 120_000) + passage("monday", T, 90_000)
    detections += (
        passage("monday", T + 2 * WEEK_MS, 90_000)
        + passage("once", T, 90_000)
        + passage("never", T, 120_000)
    )
    first_week = date(2025, 3, 17)
    second_week = date(2025, 3, 24)
    expected = [
        (first_week, 0, 1, 1, 1),
        (first_week, 1, 1, 1, 0),
        (second_week, 0, 2, 2, 2),
        (second_week, 2, 2, 1, 1),
    ]
    assert_result(spark, tmp_path, "reoffence_cohorts", expected, detections)


def test_recovers_only_single_character_misreads_of_unmatched_plates(spark, tmp_path):
    detections = [
        ("AA-111-AA", "A", T),
        ("AA-111-AÉ", "B", T + 1_800_000),
        ("AA-171-AA", "B", T + 1_800_001),
    ]
    detections += [
        ("BB-222-BB", "A", T),
        ("8B-222-BB", "B", T + 1),
        ("B8-222-BB", "B", T + 2),
    ]
    detections += [
        ("88-222-BB", "B", T + 3),
        *passage("CC-333-CC", T, 90_000),
        ("CC-333-CG", "B", T + 90_000),
    ]
    expected = [
        ("AA-111-AA", T, "AA-111-AÉ", T + 1_800_000, 1_800_000, True),
        ("BB-222-BB", T, "8B-222-BB", T + 1, 1, False),
        ("BB-222-BB", T, "B8-222-BB", T + 2, 2, False),
    ]
    assert_result(spark, tmp_path, "misread_plate_recovery", expected, detections)


def test_row_counts_as_dropped_when_lag_reaches_lateness_tolerance(spark, tmp_path):
    simultaneous_arrivals = [("x", "A", T, T), ("x", "A", T - DAY_MS, T)]
    out_of_order_rows = [
        ("x", "A", T - 60_000, T + 1),
        ("x", "A", T - 9_999, T + 2),
        ("far ahead", "A", T + 60_001, T),
    ]
    dropped_by_tolerance = {10: 1, 60: 1, 300: 0, 900: 0, 1800: 0, 3600: 0}
    expected = [
        ("A", tolerance, 4, n_dropped, n_dropped / 4)
        for tolerance, n_dropped in dropped_by_tolerance.items()
    ]
    assert_result(
        spark,
        tmp_path,
        "lateness_loss_curve",
        expected,
        simultaneous_arrivals + out_of_order_rows,
    )


def test_occupancy_interval_excludes_exit_time(spark, tmp_path):
    detections = passage("x", T - 90_000, 180_000) + passage("y", T + 90_000, 180_000)
    detections += passage("z", T + 180_000, 90_000)
    expected = [(T - HOUR_MS, 1, T - 90_000, 0.025), (T, 2, T + 180_000, 0.1)]
    assert_result(spark, tmp_path, "section_occupancy", expected, detections)


def test_peak_hour_is_earliest_on_ties_and_does_not_cross_midnight(spark, tmp_path):
    detections = [
        ("x", "A", T + minute * MINUTE_MS) for minute in (-1, 0, 480, 480, 539, 540)
    ]
    expected = [
        (date(2025, 3, 23), 1, T - HOUR_MS, 1, 0.25),
        (date(2025, 3, 24), 5, T + 8 * HOUR_MS, 3, 0.375),
    ]
    assert_result(spark, tmp_path, "daily_peak_hour", expected, detections)


def test_speed_window_is_finalised_more_than_45_minutes_after_window_end(
    spark, tmp_path
):
    streamed = passage("x", T - 90_000, 90_000) + passage("y", T - 120_001, 120_000)
    streamed += passage("clock", T + 47 * MINUTE_MS, 0)
    expected = [(T - 5 * MINUTE_MS, 1, 0, 90.0), (T - 4 * MINUTE_MS, 2, 1, 105.0)]
    assert_result(spark, tmp_path, "stream_sliding_speed", expected, streamed=streamed)


def test_session_splits_on_gap_over_five_minutes_and_closes_after_twenty(
    spark, tmp_path
):
    streamed = [
        ("x", "A", T + offset_ms) for offset_ms in (0, 0, 300_000, 600_001, 1_800_001)
    ] + [("x", "B", T + 600_002)]
    expected = [("A", T, T + 300_000, 3), ("A", T + 600_001, T + 600_001, 1)]
    assert_result(spark, tmp_path, "stream_radar_activity", expected, streamed=streamed)
