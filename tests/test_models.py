"""Model tests: accuracy on a holdout period, no leakage of future data, and recovery of synthetic ground truth."""

import json
import random

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roadspan.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from roadspan.models.calibration import distance_calibration
from roadspan.models.forecast import traffic_forecast
from roadspan.models.incidents import incident_detection
from roadspan.models.mixture import speed_mixture, fit_speed_components
from roadspan.models.risk import score_vehicles, violation_risk_model
from roadspan.models.segments import driver_segments, segment_vehicles
from roadspan.models.travel_time import travel_time_prediction
from roadspan.plans.health import radar_outages
from roadspan.sources.tables import table_path
from roadspan.sql_statements import get_statement
from tests.building import MIDNIGHT, frame, passage, rows_of, write_tables
from tests.comparison import run_sql


def read_quality_metrics(output_dir):
    (line,) = [
        line
        for file in (output_dir / "quality").glob("*.json")
        for line in file.read_text().splitlines()
    ]
    return json.loads(line)


def write_archive_before(cutoff_ms, data_dir, output_dir):
    detections = pq.read_table(
        table_path(data_dir, "detections"), filters=pc.field("ts_ms") < cutoff_ms
    )
    pq.write_table(detections, table_path(str(output_dir), "detections"))
    return str(output_dir)


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def test_forecast_uses_history_of_any_age(spark, tmp_path):
    hours = range(MIDNIGHT - 11 * WEEK_MS, MIDNIGHT - 9 * WEEK_MS, HOUR_MS)
    data_dir = write_tables(
        tmp_path, detections=[("x", "A", hour, hour) for hour in hours] * 30
    )
    assert rows_of(traffic_forecast(spark, data_dir), "forecast") == {(30.0,): 168}


def test_forecast_halves_constant_baseline_error(spark, small_dir, tmp_path):
    week = traffic_forecast(spark, small_dir, folder=str(tmp_path)).toPandas()
    assert len(week) == 168
    assert read_quality_metrics(tmp_path)["model_error"] == pytest.approx(
        (week.actual - week.forecast).abs().mean()
    )
    assert read_quality_metrics(tmp_path)["error_ratio"] < 0.5


def test_forecast_does_not_leak_future_data(spark, small_dir, tmp_path):
    truncated_df = traffic_forecast(
        spark, write_archive_before(MIDNIGHT, small_dir, tmp_path)
    )
    full_df = traffic_forecast(spark, small_dir)
    assert rows_of(truncated_df, "hour_start", "forecast") == rows_of(
        full_df, "hour_start", "forecast"
    )
    assert rows_of(truncated_df, "actual") == {(0,): 168}


def test_travel_time_prediction_beats_constant_baseline(spark, large_dir, tmp_path):
    windows = travel_time_prediction(spark, large_dir, folder=str(tmp_path)).toPandas()
    assert read_quality_metrics(tmp_path)["model_error"] == pytest.approx(
        (windows.actual_ms - windows.predicted_ms).abs().mean()
    )
    assert read_quality_metrics(tmp_path)["error_ratio"] < 0.8


def test_travel_time_prediction_does_not_leak_target_window(spark, large_dir, tmp_path):
    mid_window_ms = MIDNIGHT + DAY_MS + 8 * HOUR_MS + 2 * MINUTE_MS
    truncated_df = travel_time_prediction(
        spark, write_archive_before(mid_window_ms, large_dir, tmp_path)
    )
    full_df = travel_time_prediction(spark, large_dir)
    assert (
        truncated_df.agg(F.unix_millis(F.max("window_start"))).first()[0]
        == mid_window_ms - 2 * MINUTE_MS
    )
    assert rows_of(truncated_df, "window_start", "predicted_ms") < rows_of(
        full_df, "window_start", "predicted_ms"
    )


def test_risk_scores_rank_future_offenders_and_match_saved_model(
    spark, small_dir, tmp_path
):
    scored_df = violation_risk_model(spark, small_dir, folder=str(tmp_path))
    plates = scored_df.toPandas()
    positives = plates.offended.sum()
    negatives = (~plates.offended).sum()
    auc = (
        plates.risk.rank()[plates.offended].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.75
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    risks = collect_as_dict(scored_df, "plate", "risk")
    model = PipelineModel.load(str(tmp_path / "model"))
    records = spark.read.parquet(str(tmp_path / "records"))
    assert collect_as_dict(score_vehicles(model, records), "plate", "risk") == risks
    truncated_df = violation_risk_model(
        spark, write_archive_before(MIDNIGHT, small_dir, tmp_path)
    )
    assert collect_as_dict(truncated_df, "plate", "risk") == pytest.approx(risks)


def test_predictions_stay_in_range_on_dirty_data(spark, awkward_dir):
    assert (
        traffic_forecast(spark, awkward_dir).toPandas().forecast.between(0, 1_000).all()
    )
    assert (
        travel_time_prediction(spark, awkward_dir)
        .toPandas()
        .predicted_ms.between(1, 1_800_000)
        .all()
    )
    assert violation_risk_model(spark, awkward_dir).toPandas().risk.between(0, 1).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "large_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plates = driver_segments(spark, data_dir).toPandas().set_index("plate").sort_index()
    features_sql = f"""
        SELECT plate, count(*), avg(avg_speed_kmh), avg(violation::INT), avg((ts_ms_a // 3600000 % 24 < 6)::INT)
        FROM (SELECT DISTINCT * FROM ({get_statement("trips")})) WHERE avg_speed_kmh <= 250
        GROUP BY plate HAVING count(*) >= 5"""
    features = (
        run_sql(features_sql, data_dir)
        .to_pandas()
        .set_index("plate")
        .sort_index()
        .to_numpy(float)
    )
    assert plates.drop(columns="segment").to_numpy(float) == pytest.approx(features)

    features[:, 0] = np.log(features[:, 0])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = plates.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.97
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_identical_vehicles_form_one_segment(spark):
    schema = "plate string, trips bigint, mean_kmh double, violation_share double, night_share double"
    features = frame(spark, [(plate, 5, 100.1, 0.0, 0.2) for plate in "xyz"], schema)
    assert rows_of(segment_vehicles(features), "segment") == {(0,): 3}


def test_mixture_recovers_known_components(spark):
    rng = np.random.default_rng(1)
    true_params = [(0.2, 40.0, 8.0), (0.7, 104.0, 3.0), (0.1, 135.0, 10.0)]
    speeds = np.concatenate(
        [
            rng.normal(mean, stddev, int(weight * 20_000))
            for weight, mean, stddev in true_params
        ]
    )
    trips = frame(
        spark,
        [(kmh,) for kmh in [*speeds.round(1), 10_800_000.0]],
        "avg_speed_kmh double",
    )
    assert [tuple(row) for row in fit_speed_components(trips).collect()] == [
        pytest.approx((component, 20_000, *params), rel=0.05)
        for component, params in enumerate(true_params, start=1)
    ]


@pytest.mark.parametrize(
    ("speeds", "components"),
    [([90.0, 90.0, 100.0], 0), ([90.0] * 50 + [90.1, 250.0], 3)],
)
def test_mixture_requires_three_distinct_speeds(spark, speeds, components):
    fitted = fit_speed_components(
        frame(spark, [(kmh,) for kmh in speeds], "avg_speed_kmh double")
    ).collect()
    assert len(fitted) == components
    assert all(row.weight > 0 and row.stddev_kmh >= 0.1 for row in fitted)


def test_mixture_fits_observed_speeds_better_than_single_gaussian(spark, small_dir):
    query = f"SELECT avg_speed_kmh FROM (SELECT DISTINCT * FROM ({get_statement('trips')})) WHERE avg_speed_kmh <= 250"
    speeds = run_sql(query, small_dir)[0].to_numpy()

    def density(mean, stddev):
        return np.exp(-(((speeds - mean) / stddev) ** 2) / 2) / stddev

    fitted = speed_mixture(spark, small_dir).collect()
    mixture_density = sum(
        row.weight * density(row.mean_kmh, row.stddev_kmh) for row in fitted
    )
    assert np.log(mixture_density / density(speeds.mean(), speeds.std())).mean() > 0.4
    assert sum(row.weight * row.mean_kmh for row in fitted) == pytest.approx(
        speeds.mean()
    )
    assert {row.trips for row in fitted} == {len(speeds)}


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_calibrated_distance_minimises_absolute_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matches_sql = f"""
        SELECT DISTINCT speed_kmh, 3600000 / (t.ts_ms_b - t.ts_ms_a), plate, l.ts_ms_a, t.ts_ms_a
        FROM speed_logs l JOIN ({get_statement("trips")}) t USING (plate)
        WHERE speed_kmh BETWEEN 6 AND 250 AND abs(l.ts_ms_a - t.ts_ms_a) <= 5000 AND t.ts_ms_b - t.ts_ms_a >= 43200"""
    speeds, inverse_hours = (
        column.to_numpy() for column in run_sql(matches_sql, data_dir).columns[:2]
    )
    best_km = min(
        sorted(speeds / inverse_hours),
        key=lambda km: np.abs(speeds - km * inverse_hours).sum().round(6),
    )
    assert tuple(distance_calibration(spark, data_dir).first()) == (
        len(speeds),
        pytest.approx(best_km, rel=2e-4),
    )


def test_injected_incidents_are_detected_and_classified(spark, tmp_path):
    injected = {
        (1, 13): "accident",
        (2, 8): "rush_hour_jam",
        (3, 14): "lowered_limit",
        (8, 11): "radar_a_fault",
        (9, 15): "radar_b_fault",
    }
    travel_ms = {
        "accident": 420_000,
        "rush_hour_jam": 260_000,
        "lowered_limit": 160_000,
    }
    offline_radars = {"radar_a_fault": "A", "radar_b_fault": "B"}
    rng, rows = random.Random(2), [
        ("NOREAD", "A", MIDNIGHT, MIDNIGHT),
        (None, None, None, MIDNIGHT),
    ]
    for hour in range(12 * 24):
        cause = injected.get(divmod(hour, 24))
        for vehicle in range(400 if hour % 24 in (7, 8, 17) else 120):
            entry_ms = MIDNIGHT + hour * HOUR_MS + rng.randrange(HOUR_MS)
            pair = passage(
                f"{hour}-{vehicle}",
                entry_ms,
                round(travel_ms.get(cause, 104_000) * rng.gauss(1, 0.05)),
            )
            rows += [
                (*row, row[2])
                for row in pair
                if row[1] != offline_radars.get(cause) and rng.random() > 0.02
            ]
    # These vehicles enter during the radar B outage and pass it on a second trip just after it recovers.
    exit_ms = MIDNIGHT + 9 * DAY_MS + 16 * HOUR_MS + 3 * MINUTE_MS
    rows += [
        (*row, row[2])
        for n in range(4)
        for row in passage(f"again-{n}", exit_ms - 25 * MINUTE_MS, 25 * MINUTE_MS)
    ]
    limit_change_ms = MIDNIGHT + 3 * DAY_MS + 14 * HOUR_MS
    changes = [
        (1, limit_change_ms, 70.0, "works"),
        (2, limit_change_ms + HOUR_MS, 110.0, None),
    ]
    archived = [row for row in rows if row[3] < MIDNIGHT + 12 * DAY_MS]
    incidents = incident_detection(
        spark, write_tables(tmp_path, detections=archived, limit_changes=changes)
    )
    actual = incidents.withColumn(
        "hour", F.floor((F.unix_millis("episode_start") - MIDNIGHT) / HOUR_MS)
    )
    assert sorted(
        (divmod(row.hour, 24), row.cause) for row in actual.collect()
    ) == sorted(injected.items())


def test_no_accident_is_reported_within_radar_outage(spark, large_dir):
    accidents = incident_detection(spark, large_dir).where("cause = 'accident'")
    spans = accidents.select(
        F.unix_millis("episode_start"), F.unix_millis("episode_end")
    ).collect()
    outages = radar_outages(spark, large_dir).collect()
    assert spans
    assert not [
        span
        for span in spans
        for outage in outages
        if outage.from_ts_ms <= span[0] < span[1] <= outage.to_ts_ms
    ]
