"""Compare the sliced operators with brute-force implementations, using rows concentrated at slice boundaries."""

import math
import random
from collections import Counter, defaultdict, deque
from fractions import Fraction
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from roadspan.functions.clock import HOUR_MS
from roadspan.operators.band_join import Band, band_join
from roadspan.operators.clipping import clip_outliers
from roadspan.operators.components import connected_components
from roadspan.operators.copies import collapse_duplicates
from roadspan.operators.neighbours import with_neighbours
from roadspan.operators.ordered import SlicedWindow
from roadspan.operators.pairing import (
    DETECTION_KEY,
    TRIP_KEY,
    weighted_trips,
    distinct_trips,
)
from roadspan.operators.quantiles import cumulative_histogram, quantile
from roadspan.operators.queueing import pair_fifo
from roadspan.operators.runs import sessionize_events
from roadspan.plans.plates import find_misread_candidates
from roadspan.plans.speeds import typical_travel_time
from roadspan.plans.trips import first_in_first_out_trips
from roadspan.settings import Rules
from roadspan.sources.tables import read_detections
from tests.building import detections_frame, frame, rows_of


def generate_skewed_detections(seed, span_ms=1_500):
    """Generate detections for plates with varying entry/exit probabilities, plus duplicates and edge cases."""
    rng = random.Random(seed)
    rows = [
        (
            f"{size}/{entry_share}",
            "A" if rng.random() < entry_share else "B",
            rng.randrange(span_ms),
        )
        for size in (3, 40, 300, 1_200)
        for entry_share in (0.3, 0.5, 0.7)
    ]
    edge_cases = [
        (None, "A", 5),
        (None, "B", 6),
        ("", "A", 5),
        ("", "B", 6),
        ("", "a", 4),
        ("", "B", None),
    ]
    return rows + rows[::7] + edge_cases + rows[-9:] * 2_000


def times_by_plate(rows):
    times = defaultdict(lambda: {"A": [], "B": []})
    for plate, radar, ts in sorted(
        {row for row in rows if None not in row and row[1] in ("A", "B")}
    ):
        times[plate][radar].append(ts)
    return [(plate, by_radar["A"], by_radar["B"]) for plate, by_radar in times.items()]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("band", [Band(1, 10), Band.around(3), Band(0, 0)])
def test_band_join(spark, band, distinct):
    rng = random.Random(1)
    left, right = (
        [
            (rng.choice(["x", "X", "", None]), rng.randrange(-100, 100))
            for _ in range(200)
        ]
        + [("x", None)]
        for _ in "lr"
    )
    expected = Counter()
    for key, left_ts in left:
        candidates = [
            ts
            for right_key, ts in right
            if right_key == key and None not in (key, left_ts, ts)
        ]
        matches = [
            ts for ts in candidates if band.lower_ms <= ts - left_ts <= band.upper_ms
        ]
        expected.update((key, left_ts, ts) for ts in matches)
    sides = frame(spark, left, "key string, one bigint"), frame(
        spark, right, "key string, other bigint"
    )
    actual = rows_of(band_join(*sides, ["key"], ("one", "other"), band, distinct))
    assert actual == (Counter(set(expected)) if distinct else expected)


@pytest.mark.parametrize(
    ("flood", "max_listed", "rows_left"), [(0, 9, 5), (3_000, 9, 8), (3_000, 1, 7)]
)
def test_collapse_duplicates_merges_frequent_rows_and_preserves_counts(
    spark, flood, max_listed, rows_left
):
    rows = [("once", 1), ("twice", 1), ("twice", 1), ("stuck", 2), ("", None)]
    rows += [("stuck", 1), ("", 1), ("NOREAD", None)] * flood
    collapsed = collapse_duplicates(
        frame(spark, rows, "plate string, ts_ms bigint"), max_listed
    ).collect()
    assert Counter(row[:2] for row in collapsed for _ in range(row.copies)) == Counter(
        rows
    )
    assert len(collapsed) == rows_left


def test_distinct_and_weighted_trips_match_brute_force(spark):
    rows = generate_skewed_detections(10)
    rules = Rules(max_travel_ms=9)
    row_counts = Counter(rows)
    expected = {
        (plate, entry_ms, exit_ms): row_counts[plate, "A", entry_ms]
        * row_counts[plate, "B", exit_ms]
        for plate, entries, exits in times_by_plate(rows)
        for entry_ms in entries
        for exit_ms in exits
        if 0 < exit_ms - entry_ms <= rules.max_travel_ms
    }
    detections = detections_frame(spark, rows)
    assert rows_of(distinct_trips(detections, rules), *TRIP_KEY) == Counter(
        set(expected)
    )
    totals = weighted_trips(detections, rules).groupBy(*TRIP_KEY).sum("copies")
    assert {row[:3]: row[3] for row in totals.collect()} == expected


def expected_neighbours(rows, max_gap):
    expected = Counter()
    for plate, entries, exits in times_by_plate(rows):
        events = sorted([(ts, True) for ts in entries] + [(ts, False) for ts in exits])
        for ts in entries:
            gap = min(
                (exit_ms - ts for exit_ms in exits if 0 < exit_ms - ts <= max_gap),
                default=None,
            )
            next_ms, is_entry = next(
                (event for event in events if 0 < event[0] - ts <= max_gap),
                (None, None),
            )
            expected[plate, "A", ts, gap, is_entry, next_ms] += 1
        for ts in exits:
            gap = min(
                (ts - entry_ms for entry_ms in entries if 0 < ts - entry_ms <= max_gap),
                default=None,
            )
            expected[plate, "B", ts, gap, None, None] += 1
    return expected


@pytest.mark.parametrize("slice_ms", [1, 4, 50])
def test_neighbours(spark, slice_ms):
    rows, max_gap = generate_skewed_detections(2), 9
    assert rows_of(
        with_neighbours(detections_frame(spark, rows), max_gap, slice_ms)
    ) == expected_neighbours(rows, max_gap)


@pytest.mark.parametrize("slice_ms", [1, 4, 50, 5_000])
def test_neighbours_are_independent_of_hot_key_selection(spark, slice_ms):
    rng, max_gap = random.Random(3), 9
    rows = [
        (str(size), rng.choice("AB"), rng.randrange(-1_000, 1_000))
        for size in (30, 90, 1_500)
        for _ in range(size)
    ]
    edge_cases = [
        (None, "A", 5),
        (None, "B", 6),
        ("", "A", 5),
        ("", "B", 5),
        ("", "b", 6),
        ("", None, 6),
        ("", "B", None),
    ]
    rows += rows[::3] + edge_cases * 3
    assert rows_of(
        with_neighbours(detections_frame(spark, rows), max_gap, slice_ms)
    ) == expected_neighbours(rows, max_gap)


@pytest.mark.parametrize(
    "rows", [[], [(None, "A", 1), ("x", None, 1), ("x", "B", None)]]
)
def test_neighbours_are_empty_without_valid_detections(spark, rows):
    assert with_neighbours(detections_frame(spark, rows), 9).isEmpty()


@pytest.mark.parametrize("wrong", ["X", " ", "É", "🚗"])
def test_only_single_character_misreads_match_and_each_matches_once(spark, wrong):
    # The plate and its misreads are synthetic.
    plate = "AB-123-CÈ"

    def misread(*positions):
        return "".join(
            wrong if pos in positions else character
            for pos, character in enumerate(plate)
        )

    rows = [
        (misread(*positions), "B", 20)
        for count in (1, 2, 3)
        for positions in combinations(range(9), count)
    ]
    edge_cases = [
        (None, "B", 20),
        ("", "B", 20),
        (plate[1:], "B", 20),
        (plate + wrong, "B", 20),
    ]
    edge_cases += [
        (misread(0), None, 21),
        (misread(0), "B", None),
        (misread(0), "B", 10),
        (plate, "B", 10),
    ]
    actual = find_misread_candidates(
        detections_frame(spark, [(plate, "A", 10), *rows, *edge_cases] * 2)
    )
    assert rows_of(actual) == {(plate, 10, misread(pos), 20): 1 for pos in range(9)}


def expected_fifo_pairs(rows, range_ms):
    pairs = Counter()
    for plate, entries, exits in times_by_plate(rows):
        pending_entries = deque(entries)
        for exit_ms in exits:
            while pending_entries and exit_ms - pending_entries[0] > range_ms:
                pending_entries.popleft()
            if pending_entries and pending_entries[0] < exit_ms:
                pairs[plate, pending_entries.popleft(), exit_ms] += 1
    return pairs


@pytest.mark.parametrize(
    ("seed", "range_ms", "batch_rows"), [(3, 1, 10_000), (4, 6, 7), (5, 25, 100)]
)
def test_fifo_pairing(spark, seed, range_ms, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = generate_skewed_detections(seed)
    assert rows_of(
        pair_fifo(detections_frame(session, rows), range_ms)
    ) == expected_fifo_pairs(rows, range_ms)


def test_extra_entry_shifts_fifo_pairing_across_all_slices(spark):
    rows = [("x", "A", -2)] + [
        ("x", radar, 4 * step + i)
        for step in range(500)
        for i, radar in enumerate("AB")
    ]
    pairs = rows_of(pair_fifo(detections_frame(spark, rows), 10))
    assert pairs == expected_fifo_pairs(rows, 10)
    assert ("x", 1_992, 1_997) in pairs


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_fifo_trips_job(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = expected_fifo_pairs(
        rows_of(read_detections(spark, data_dir), *DETECTION_KEY), 1_800_000
    )
    assert rows_of(first_in_first_out_trips(spark, data_dir), *TRIP_KEY) == expected


def test_sessionize_handles_sessions_of_any_length(spark):
    rng, gap = random.Random(6), 2
    rows = [("unbroken", ts) for ts in range(-100, 45_000, gap)] + [
        ("stuck", 50),
        ("stuck", 999),
    ] * 3_000
    rows += [
        (str(key), bound + rng.randrange(-8, 8))
        for key in range(30)
        for bound in (0, 20_000)
        for _ in range(6)
    ]
    expected = []
    for key, ts in sorted(rows):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))
    collapsed = collapse_duplicates(frame(spark, rows, "plate string, ms bigint"))
    assert rows_of(sessionize_events(collapsed, ["plate"], "ms", gap)) == Counter(
        expected
    )


@pytest.mark.parametrize("slice_width", [1, 16, 10_000])
def test_sliced_window_functions(spark, slice_width):
    rng = random.Random(7)
    rows, lags, sums, maxima = [], set(), set(), set()
    for key, size in (("lone", 1), ("sparse", 9), ("dense", 250)):
        positions = sorted(rng.sample(range(-150, 150), size))
        values = [rng.randrange(-50, 50) + pos for pos in positions]
        key_rows = [(key, *pair) for pair in zip(positions, values, strict=True)]
        rows += key_rows
        lags |= {
            (*row, *prev_row[1:])
            for prev_row, row in pairwise([(key, None, None), *key_rows])
        }
        sums |= {
            (*row, running_sum, sum(values))
            for row, running_sum in zip(key_rows, accumulate(values), strict=True)
        }
        maxima |= {
            (*row, max(values[:i], default=None)) for i, row in enumerate(key_rows)
        }
    df = frame(spark, rows, "key string, place bigint, value bigint")
    window = SlicedWindow(["key"], "place", slice_width)
    assert rows_of(window.with_previous(df)) == Counter(lags)
    assert rows_of(window.with_running_sum(df, "value")) == Counter(sums)
    assert rows_of(window.with_earlier_max(df, "value")) == Counter(maxima)


@pytest.mark.parametrize("slice_width", [None, 8])
def test_exact_quantiles(spark, slice_width):
    rng = random.Random(8)
    percents = (15, 50, 85, 100)
    groups = {
        size: sorted(rng.randrange(-30, 30) for _ in range(size))
        for size in (1, 2, 7, 20, 100, 101)
    }
    df = frame(
        spark,
        [(size, value) for size in groups for value in groups[size]],
        "size int, value bigint",
    )
    quantiles = [
        quantile("value", percent).alias(f"p{percent}") for percent in percents
    ]
    actual = (
        cumulative_histogram(df, ["size"], "value", slice_width=slice_width)
        .groupBy("size")
        .agg(*quantiles)
    )
    assert set(rows_of(actual)) == {
        (size, *[values[(percent * size - 1) // 100] for percent in percents])
        for size, values in groups.items()
    }


def test_connected_components(spark):
    rng = random.Random(9)
    chain = list(pairwise(rng.sample(range(200), 200)))
    star = [(400, leaf) for leaf in range(300, 500)]
    random_edges = [
        (rng.randrange(1_000, 1_150), rng.randrange(1_000, 1_150)) for _ in range(80)
    ]
    edges = [edge for edge in chain + star + random_edges if edge[0] != edge[1]]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    dirty_edges = [*edges[:5], edges[0][::-1], (9_000, 9_000), (9_001, None)]
    actual = connected_components(
        frame(spark, edges + dirty_edges, "one int, other int"), "one", "other"
    )
    assert rows_of(actual) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def trim_outliers_iteratively(values):
    inliers, passes = values, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        remaining = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
        if len(remaining) == len(inliers):
            return (
                len(values),
                len(inliers),
                passes,
                pytest.approx(float(mean)),
                pytest.approx(math.sqrt(variance)),
            )
        inliers, passes = remaining, passes + 1


def test_sigma_clipping(spark):
    exactly_three_sigma = [100_000] * 9 + [100_010]
    one_outlier_per_pass = [0] * 12 + [6**power for power in range(1, 23)]
    groups = dict(
        enumerate(
            [
                [5],
                [7, 7, 7],
                exactly_three_sigma,
                [100_000] * 10 + [100_010],
                one_outlier_per_pass,
            ]
        )
    )
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "hour bigint, ms bigint",
    )
    actual = {
        key: tuple(stats) for key, *stats in clip_outliers(df, "hour", "ms").collect()
    }
    assert actual == {
        key: trim_outliers_iteratively(values) for key, values in groups.items()
    }
    assert [actual[key][2] for key in (2, 3, 4)] == [0, 1, 22]


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_typical_travel_time_job(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    times_by_hour = defaultdict(list)
    for trip in (
        distinct_trips(read_detections(spark, data_dir))
        .select("ts_ms_a", "travel_ms")
        .collect()
    ):
        times_by_hour[trip.ts_ms_a - trip.ts_ms_a % HOUR_MS].append(trip.travel_ms)
    actual = (
        typical_travel_time(spark, data_dir)
        .withColumn("hour_start", F.unix_millis("hour_start"))
        .collect()
    )
    assert {hour: tuple(stats) for hour, *stats in actual} == {
        hour: trim_outliers_iteratively(times) for hour, times in times_by_hour.items()
    }
