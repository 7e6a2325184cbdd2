"""Test boundary conditions of the speed, fine, time and plate functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from roadspan.functions.clock import (
    HOUR_MS,
    hour_of_day,
    iso_weekday,
    week_start,
    utc_date,
    format_utc,
)
from roadspan.functions.plates import is_normalisable, is_well_formed, normalise_plate
from roadspan.functions.speed import excess_kmh, speed_kmh
from roadspan.operators.pairing import build_raw_trips
from roadspan.settings import Rules, StreamSettings
from tests.building import MIDNIGHT, detections_frame, frame, passage, rows_of

VERDICT_COLUMNS = ("travel_ms", "avg_speed_kmh", "violation", "excess_kmh", "fine_eur")


def compute_verdicts(spark, travel_times, rules):
    detections = [
        row
        for travel_ms in travel_times
        for row in passage(str(travel_ms), MIDNIGHT - 1, travel_ms)
    ]
    return set(
        rows_of(
            build_raw_trips(detections_frame(spark, detections), rules),
            *VERDICT_COLUMNS,
        )
    )


def test_violations_and_fines_use_rounded_speed(spark):
    expected = {
        (1, 10_800_000.0, True, 10_799_890.0, 1500),
        (67_400, 160.2, True, 50.2, 1500),
        (67_500, 160.0, True, 50.0, 400),
        (71_900, 150.2, True, 40.2, 400),
        (72_000, 150.0, True, 40.0, 135),
        (77_050, 140.2, True, 30.2, 135),
        (77_143, 140.0, True, 30.0, 90),
        (83_000, 130.1, True, 20.1, 90),
        (83_077, 130.0, True, 20.0, 68),
        (98_137, 110.1, True, 0.1, 68),
        (98_138, 110.0, False, 0.0, 0),
        (115_200, 93.8, False, 0.0, 0),
        (1_800_000, 6.0, False, 0.0, 0),
    }
    out_of_range = [-1, 0, 1_800_001]
    assert (
        compute_verdicts(spark, [row[0] for row in expected] + out_of_range, Rules())
        == expected
    )


def test_distance_speed_limit_travel_range_and_fines_are_configurable(spark):
    rules = Rules(
        distance_km=5.0,
        limit_kmh=80.0,
        max_travel_ms=240_000,
        fine_steps=((15, 200), (0, 50)),
    )
    assert compute_verdicts(spark, [180_000, 200_000, 240_000, 240_001], rules) == {
        (180_000, 100.0, True, 20.0, 200),
        (200_000, 90.0, True, 10.0, 50),
        (240_000, 75.0, False, 0.0, 0),
    }


def test_rounding_matches_spark_round_for_every_travel_time(spark):
    expected_kmh = F.round(3.0 / (F.col("id") / float(HOUR_MS)), 1)
    expected_excess = F.greatest(F.round(expected_kmh - 110, 1), F.lit(0.0))
    is_mismatch = (speed_kmh(F.col("id"), 3.0) != expected_kmh) | (
        excess_kmh(expected_kmh, 110.0) != expected_excess
    )
    assert spark.range(1, 1_800_001).filter(is_mismatch).count() == 0


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(2.875, 112.65), Rules(0.5, 30.0), Rules(3.0, 0.01)]
)
def test_speeding_only_range_includes_all_violations(spark, rules):
    excluded_df = spark.range(
        rules.speeding_only().max_travel_ms + 1, rules.max_travel_ms + 1
    )
    assert (
        excluded_df.filter(
            speed_kmh(F.col("id"), rules.distance_km) > rules.limit_kmh
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("kind", "name", "value"),
    [
        (Rules, "distance_km", 0),
        (Rules, "limit_kmh", float("nan")),
        (Rules, "max_travel_ms", -1),
        (StreamSettings, "trip_lateness_ms", -1),
        (StreamSettings, "window_ms", 0),
    ],
)
def test_rejects_invalid_settings(kind, name, value):
    with pytest.raises(ValueError, match=name):
        kind(**{name: value})


def test_datetime_functions_use_utc(spark):
    timestamps_df = frame(
        spark, [(0,), (MIDNIGHT - 1,), (MIDNIGHT + 10_100,), (None,)], "ms bigint"
    )
    result_df = timestamps_df.select(
        format_utc("ms"),
        hour_of_day("ms"),
        iso_weekday("ms"),
        week_start(utc_date("ms")),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("1970-01-01 00:00:00", 0, 4, date(1969, 12, 29)),
        ("2025-03-23 23:59:59.999", 23, 7, date(2025, 3, 17)),
        ("2025-03-24 00:00:10.1", 0, 1, date(2025, 3, 24)),
        (None, None, None, None),
    ]


def test_plate_normalisation_uses_only_ascii_letters_and_digits(spark):
    normalisable_plates = [
        "AB-123-CD",
        "ab123cd",
        " AB 123 CD\n",
        "AB-123-CD\n",
        "éA.b\N{EN DASH}1,2,3-Cd",
    ]
    invalid_plates = [
        None,
        "",
        "NOREAD",
        "ÀB-123-CD",
        "AB-123-CDE",
        "AB-12-3C",
        "AB-١٢٣-CD",
        "-" * 4000,
    ]
    plate = F.col("plate")
    plates_df = frame(
        spark,
        [(text,) for text in normalisable_plates + invalid_plates],
        "plate string",
    )
    normalised_df = plates_df.filter(is_normalisable(plate)).withColumn(
        "restored", normalise_plate(plate)
    )
    assert set(rows_of(normalised_df)) == {
        (text, "AB-123-CD") for text in normalisable_plates
    }
    assert set(rows_of(plates_df.filter(~is_normalisable(plate)))) == {
        (text,) for text in invalid_plates
    }
    assert set(rows_of(plates_df.filter(is_well_formed(plate)))) == {("AB-123-CD",)}
