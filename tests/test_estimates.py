"""Check sketch estimates and samples against exact results."""

import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS
from roadspan.operators.pairing import TRIP_KEY
from roadspan.plans.estimates import (
    approx_distinct_plates,
    approx_frequent_plates,
    approx_returning_plates,
    approx_travel_time_quantiles,
)
from roadspan.plans.fines import draw_stratified_sample, violation_review_sample
from roadspan.sources.tables import table_path
from roadspan.sql_statements import get_statement
from tests.building import MIDNIGHT, frame, rows_of
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write three days of detections with far more plates than a sketch can hold, some near the heavy-hitter threshold."""
    row_id = F.col("id")
    vehicle_id = F.floor(row_id / 2)
    frequent_plate = F.when(
        vehicle_id % 10 == 0,
        -F.floor(F.sqrt(F.pmod(F.xxhash64(vehicle_id), F.lit(45_000)))),
    )
    plate = F.coalesce(
        frequent_plate, F.pmod(F.xxhash64(vehicle_id), F.lit(400_000))
    ).cast("string")
    ts_ms = (
        MIDNIGHT
        + vehicle_id * 570
        + row_id % 2 * (60_000 + F.pmod(F.xxhash64(row_id), F.lit(200_000)))
    )
    detections_df = spark.range(900_000).select(
        plate.alias("plate"),
        F.when(row_id % 2 == 0, "A").otherwise("B").alias("radar_id"),
        ts_ms.alias("ts_ms"),
        F.timestamp_millis(ts_ms).alias("received_at"),
    )
    output_dir = str(tmp_path_factory.mktemp("crowded"))
    detections_df.repartition(8).write.parquet(table_path(output_dir, "detections"))
    return output_dir


@pytest.fixture(params=["awkward_dir", "small_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_rows(sql, data_dir):
    return list(zip(*run_sql(sql, data_dir).to_pydict().values(), strict=True))


def date_from_ms(ms):
    return date(1970, 1, 1) + timedelta(ms // DAY_MS)


def plates_by_day(data_dir, radars):
    daily_plates = defaultdict(set)
    valid_timestamp_predicate = (
        "abs(ts_ms - epoch_us(received_at) // 1000) <= 48 * 3600000"
    )
    for plate, radar, ts_ms in query_rows(
        f"SELECT plate, radar_id, ts_ms FROM detections WHERE {valid_timestamp_predicate}",
        data_dir,
    ):
        if plate is not None and radar in radars:
            daily_plates[date_from_ms(ts_ms)].add(plate)
    return dict(daily_plates)


def test_distinct_plate_estimates_are_within_five_percent(spark, data_dir):
    daily_plates = plates_by_day(data_dir, ("A", "B"))
    plates_by_period = defaultdict(set)
    for day, plates in daily_plates.items():
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", min(daily_plates)),
        ):
            plates_by_period[period] |= plates
    estimates = {
        (period, start): n_plates
        for period, start, n_plates in approx_distinct_plates(spark, data_dir).collect()
    }
    assert estimates == {
        period: pytest.approx(len(plates), rel=0.05, abs=2)
        for period, plates in plates_by_period.items()
    }


def test_returning_plate_error_is_within_three_percent_of_union_size(spark, data_dir):
    daily_plates = plates_by_day(data_dir, ("A",))
    estimates = {
        (day, return_day): n_plates
        for day, return_day, n_plates in approx_returning_plates(
            spark, data_dir
        ).collect()
    }
    assert estimates == {
        (day, return_day): pytest.approx(
            len(daily_plates[day] & daily_plates[return_day]),
            abs=max(2, 0.03 * len(daily_plates[day] | daily_plates[return_day])),
        )
        for day in daily_plates
        for return_day in daily_plates
        if 1 <= (return_day - day).days <= 7
    }


def test_travel_time_quantile_rank_error_is_within_half_a_percentage_point(
    spark, data_dir
):
    times_by_scope = defaultdict(list)
    for entry_ms, travel_ms in query_rows(
        f"SELECT ts_ms_a, ts_ms_b - ts_ms_a FROM ({get_statement('trips')}) ORDER BY 2",
        data_dir,
    ):
        times_by_scope[str(date_from_ms(entry_ms))].append(travel_ms)
        times_by_scope["all"].append(travel_ms)
    estimates = approx_travel_time_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == [
        (scope, pct) for scope in sorted(times_by_scope) for pct in (5, 50, 85, 95, 99)
    ]
    for scope, pct, n_trips, travel_ms in estimates:
        lower_rank = bisect.bisect_left(times_by_scope[scope], travel_ms)
        upper_rank = bisect.bisect_right(times_by_scope[scope], travel_ms)
        assert n_trips == len(times_by_scope[scope])
        assert lower_rank < upper_rank
        assert 100 * lower_rank / n_trips <= pct + 0.5
        assert 100 * upper_rank / n_trips >= pct - 0.5


def test_frequent_plates_include_all_heavy_hitters_and_no_rare_plates(spark, data_dir):
    rows = query_rows(
        "SELECT radar_id, plate FROM detections WHERE radar_id IN ('A', 'B') AND plate IS NOT NULL",
        data_dir,
    )
    counts = Counter(rows)
    radar_totals = Counter(radar for radar, _ in rows)
    estimates = approx_frequent_plates(spark, data_dir).collect()
    assert {
        key for key, count in counts.items() if count > radar_totals[key[0]] / 2000
    } <= {row[:2] for row in estimates}
    for radar, plate, estimate, total in estimates:
        assert total == radar_totals[radar]
        assert counts[radar, plate] >= total / 4000
        assert abs(estimate - counts[radar, plate]) <= total / 4000


def test_samples_up_to_five_violations_per_stratum(spark, data_dir):
    strata = defaultdict(set)
    for fine, *trip in query_rows(
        f"SELECT fine_eur, plate, ts_ms_a, ts_ms_b FROM ({get_statement('violations')})",
        data_dir,
    ):
        strata[date_from_ms(trip[1]), fine].add(tuple(trip))
    sampled_rows = violation_review_sample(spark, data_dir).collect()
    assert Counter(row[:4] for row in sampled_rows) == {
        (*stratum, index + 1, len(trips)): 1
        for stratum, trips in strata.items()
        for index in range(min(5, len(trips)))
    }
    assert all(row[4:] in strata[row[:2]] for row in sampled_rows)
    assert len({row[4:] for row in sampled_rows}) == len(sampled_rows)


def test_sample_is_uniform_and_independent_of_row_order(spark):
    plates = ["NOREAD"] * 10 + [f"AB-00{i}-CD" for i in range(10)]
    days = range(0, 800 * DAY_MS, DAY_MS)
    rows = [
        (plate, day + i, day + 90_000, 68)
        for day in days
        for i, plate in enumerate(plates)
    ]
    schema = "plate string, ts_ms_a bigint, ts_ms_b bigint, fine_eur int"
    sampled_rows = rows_of(
        draw_stratified_sample(frame(spark, rows, schema)), *TRIP_KEY, "draw_no"
    )
    assert (
        rows_of(
            draw_stratified_sample(frame(spark, rows[::-1], schema).repartition(3)),
            *TRIP_KEY,
            "draw_no",
        )
        == sampled_rows
    )
    selection_counts = Counter(entry_ms % DAY_MS for _, entry_ms, _, _ in sampled_rows)
    assert [selection_counts[i] for i in range(20)] == [pytest.approx(200, abs=45)] * 20
