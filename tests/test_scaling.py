"""Scalability tests: query plan shape and job workload under heavy data skew."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from roadspan.catalog import JOBS
from roadspan.functions.clock import DAY_MS, HOUR_MS
from roadspan.operators.neighbours import find_unpaired_detections, with_neighbours
from roadspan.operators.pairing import build_raw_trips, weighted_trips, distinct_trips
from roadspan.plans.dashboard import list_recent_messages
from roadspan.plans.estimates import compute_travel_percentiles
from roadspan.plans.fines import aggregate_by_fine
from roadspan.plans.offenders import find_racing_pairs
from roadspan.plans.plates import find_misread_candidates
from roadspan.session import session_options
from roadspan.sources.wire import VIOLATIONS
from tests.building import MIDNIGHT, messages_frame, result_value, rows_of

BATCH_JOBS = [
    name for name, job in JOBS.items() if job.__module__.startswith("roadspan.plans.")
]


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def make_single_plate_detections(session, rows, ts_expr):
    """Generate `rows` detections of a single plate, alternating between the two radars."""
    radar = F.when(F.col("id") % 2 == 0, "A").otherwise("B")
    return session.range(rows).select(
        F.lit("NOREAD").alias("plate"), radar.alias("radar_id"), ts_expr.alias("ts_ms")
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cross_join_forced_broadcast_or_row_wise_udf(
    as_if_large, awkward_dir, capsys, name
):
    plan = get_query_plan(JOBS[name](as_if_large, awkward_dir), capsys)
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", plan)


def test_pairing_pushes_down_filters_prunes_columns_and_shuffles_each_side_once(
    as_if_large, small_dir, capsys
):
    plan = get_query_plan(JOBS["trips"](as_if_large, small_dir), capsys)
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert re.findall(r"EqualTo\(radar_id,(.)\)", plan) == ["A", "B"]
    assert "received_at" not in plan


@pytest.mark.parametrize("name", ["daily_top_speeders", "violation_review_sample"])
def test_rank_limits_apply_before_shuffle(as_if_large, awkward_dir, capsys, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(JOBS[name](as_if_large, awkward_dir), capsys),
    )


def test_single_plate_is_distributed_across_partitions(as_if_large):
    trips = build_raw_trips(
        make_single_plate_detections(
            as_if_large, 20_000, MIDNIGHT + F.col("id") * (28 * DAY_MS // 20_000)
        )
    )
    partition_sizes = [
        row["count"] for row in trips.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def get_shuffle_rows_per_task(rows):
    """Execute the DataFrame and yield the per-task shuffle read counts for each post-shuffle stage."""
    sc = rows.sparkSession.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    rows.write.format("noop").mode("append").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage, 0, 10_000)
        counts = [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
        if any(counts):
            yield counts


def make_hot_key_detections(session, rows=300_000):
    row_id, is_hot = F.col("id"), F.col("id") % 3 == 0
    return session.range(rows).select(
        F.when(is_hot, "NOREAD")
        .otherwise(F.floor(row_id / 3).cast("string"))
        .alias("plate"),
        F.when((row_id % 3 == 2) | (row_id == rows // 2), "B")
        .otherwise("A")
        .alias("radar_id"),
        (MIDNIGHT + row_id * (HOUR_MS // rows)).alias("ts_ms"),
    )


def test_skewed_partition_is_split_without_forced_skew_join(as_if_large):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_options(as_if_large, skew_conf):
        trips = distinct_trips(make_hot_key_detections(as_if_large))
        assert max(map(max, get_shuffle_rows_per_task(trips))) < 60_000


def test_neighbours_splits_hot_key_hour_across_tasks(as_if_large):
    neighbours = with_neighbours(make_hot_key_detections(as_if_large), 1_800_000)
    assert max(map(max, get_shuffle_rows_per_task(neighbours))) < 60_000


def test_unpaired_detections_use_one_shuffle_without_hot_keys(as_if_large, capsys):
    detections = make_hot_key_detections(as_if_large).filter(F.col("plate") != "NOREAD")
    assert (
        len(
            re.findall(
                r"\) Exchange",
                get_query_plan(find_unpaired_detections(detections, 1_800_000), capsys),
            )
        )
        == 1
    )


def test_hot_key_adds_no_extra_shuffle_for_other_keys(as_if_large):
    unpaired = find_unpaired_detections(
        make_hot_key_detections(as_if_large, rows=300_000), 1_800_000
    )
    # The margin allows for rows near a time slice boundary, which are replicated to both slices.
    assert sum(map(sum, get_shuffle_rows_per_task(unpaired))) < 1.5 * 300_000


def test_travel_percentiles_weight_duplicates_without_materialising_them(as_if_large):
    trips = weighted_trips(
        make_single_plate_detections(
            as_if_large, 2_000_000, MIDNIGHT + F.col("id") % 2 * 90_000
        )
    )
    assert rows_of(compute_travel_percentiles(trips), "trips", "travel_ms") == {
        (10**12, 90_000): 10
    }


def test_duplicate_trips_are_counted_without_materialising_them(as_if_large):
    trips = weighted_trips(
        make_single_plate_detections(
            as_if_large, 2_000_000, MIDNIGHT + F.col("id") % 2 * 90_000
        )
    )
    assert rows_of(aggregate_by_fine(trips), "fine_eur", "trips") == {(68, 10**12): 1}


def test_unpaired_detections_are_found_without_materialising_pairs(as_if_large):
    exit_first_and_entry_last = make_single_plate_detections(
        as_if_large, 400_000, MIDNIGHT - F.col("id")
    )
    unpaired = find_unpaired_detections(exit_first_and_entry_last, 1_800_000)
    assert rows_of(unpaired, "radar_id", "ts_ms") == {
        ("B", MIDNIGHT - 399_999): 1,
        ("A", MIDNIGHT): 1,
    }


def test_misread_search_shuffles_each_unpaired_detection_three_times(as_if_large):
    detections = make_single_plate_detections(
        as_if_large, 2_000, MIDNIGHT + HOUR_MS + F.col("id")
    )
    unpaired = detections.withColumn(
        "plate", F.format_string("%09d", F.col("ts_ms") - MIDNIGHT)
    )
    assert (
        sum(map(sum, get_shuffle_rows_per_task(find_misread_candidates(unpaired))))
        == 3 * 2_000
    )


def test_racing_pairs_skip_one_time_offenders(as_if_large):
    fields = {
        "plate": F.col("id").cast("string"),
        "ts_ms_a": F.lit(MIDNIGHT + 9_000),
        "avg_speed_kmh": F.lit(120.0),
    }
    violations = (
        as_if_large.range(300_000)
        .withColumns(fields)
        .withColumn("ts_ms_b", F.col("ts_ms_a") + 90_000)
    )
    assert find_racing_pairs(violations).isEmpty()


def test_recent_messages_skip_trailing_malformed_records(spark):
    values = [result_value(plate=str(i)) for i in range(30)] + [b"not JSON"] * 100
    recent = list_recent_messages(messages_frame(spark, values, VIOLATIONS), VIOLATIONS)
    assert sorted(rows_of(recent, "list_no", "plate")) == [
        (rank, str(30 - rank)) for rank in range(1, 21)
    ]
