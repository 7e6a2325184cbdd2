"""Archive maintenance: daily partitioning, message upserts, plate redaction and incremental violation refresh."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.functions.clock import WEEK_MS, epoch_ms, ms_to_timestamp, utc_date
from roadspan.operators.pairing import (
    DETECTION_KEY,
    TRIP_KEY,
    distinct_violations,
    entries,
    exits,
    pair,
    filter_valid_detections,
)
from roadspan.settings import ENTRY_RADAR, EXIT_RADAR, RADARS, DEFAULT_RULES, Rules
from roadspan.sources.scratch import work_folder, write_new
from roadspan.sources.store import PartitionedTable
from roadspan.sources.tables import SCHEMAS, read_detections, read_table
from roadspan.sources.wire import decode_detections


def write_by_radar_and_day(detections: DataFrame, path: str) -> PartitionedTable:
    """Write detections with a non-null plate and a known radar, partitioned by radar and event date.

    The affected partitions are fully overwritten, so reruns are idempotent.
    """
    schema = "plate string, ts_ms bigint, event_time timestamp, received_at timestamp, radar_id string, day date"
    table = PartitionedTable(path, schema, ("radar_id", "day"))
    valid_detections = detections.filter(
        F.col("plate").isNotNull() & F.col("radar_id").isin(*RADARS)
    )
    table.replace(
        valid_detections.withColumns(
            {"event_time": ms_to_timestamp("ts_ms"), "day": utc_date("ts_ms")}
        )
    )
    return table


def summarise_days(detections: DataFrame) -> DataFrame:
    """Return the row count, distinct plate count and timestamp range for each stored radar and day."""
    return detections.groupBy("radar_id", "day").agg(
        F.count("*").alias("detections"),
        F.count_distinct("plate").alias("plates"),
        F.min("ts_ms").alias("min_ts_ms"),
        F.max("ts_ms").alias("max_ts_ms"),
    )


@dataclass(frozen=True)
class DeduplicatedArchive:
    """A table of deduplicated detections, each with its earliest arrival time and origin.

    It is partitioned by event date, so all duplicates of a detection land in the same partition
    and a merge rewrites only the partitions that have incoming rows.
    """

    path: str

    def add_detections(self, detections: DataFrame) -> None:
        """Upsert all decoded detections, including those with null fields."""
        self._merge(detections, "archive")

    def add_messages(self, messages: DataFrame) -> None:
        """Decode raw radar messages and upsert those with a non-null plate, radar and timestamp."""
        valid_detections = decode_detections(messages).dropna(subset=DETECTION_KEY)
        self._merge(
            valid_detections.withColumnRenamed("broker_ts", "received_at"), "topic"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the detections with their ``origin``: ``archive``, ``topic`` or ``both``."""
        return self._table.read(spark).drop("day")

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.path, f"{SCHEMAS['detections']}, origin string, day date", ("day",)
        )

    def _merge(self, detections: DataFrame, origin: str) -> None:
        day = F.when(ms_to_timestamp("ts_ms").isNotNull(), utc_date("ts_ms"))
        updates = detections.select(
            *DETECTION_KEY,
            "received_at",
            F.lit(origin).alias("origin"),
            day.alias("day"),
        )
        self._table.merge(updates, self._one_row_each)

    @staticmethod
    def _one_row_each(detections: DataFrame) -> DataFrame:
        in_archive = F.bool_or(F.col("origin") != "topic")
        in_topic = F.bool_or(F.col("origin") != "archive")
        origin = (
            F.when(in_archive & in_topic, "both")
            .when(in_topic, "topic")
            .otherwise("archive")
        )
        first_arrival = F.min("received_at").alias("received_at")
        return detections.groupBy(*DETECTION_KEY, "day").agg(
            first_arrival, origin.alias("origin")
        )


def redact_expired_plates(
    detections: DataFrame, rules: Rules = DEFAULT_RULES, retention_ms: int = WEEK_MS
) -> DataFrame:
    """Null out the plate in rows past the retention period, unless they are the entry or exit of a violation."""
    ts_by_radar = F.create_map(
        F.lit(ENTRY_RADAR), "ts_ms_a", F.lit(EXIT_RADAR), "ts_ms_b"
    )
    evidence = distinct_violations(detections, rules).select(
        "plate", F.explode(ts_by_radar).alias("radar_id", "ts_ms")
    )
    age_us = detections.agg(
        F.unix_micros(F.max("received_at"))
    ).scalar() - F.unix_micros("received_at")
    action = (
        F.when(age_us <= retention_ms * 1_000, "recent")
        .when(F.col("needed"), "evidence")
        .otherwise("erased")
    )
    return (
        detections.join(
            evidence.distinct().withColumn("needed", F.lit(True)),
            ["ts_ms", "radar_id", "plate"],
            "left",
        )
        .select(*detections.columns, action.alias("action"))
        .withColumn("plate", F.when(F.col("action") != "erased", F.col("plate")))
    )


@dataclass(frozen=True)
class ViolationHistory:
    """A day-partitioned table of distinct violations, loaded incrementally without recomputing history.

    The loaded detections are stored alongside it, also by day. A load reads only the days within
    pairing range of its rows and overwrites only its own partitions, so it is idempotent.
    """

    path: str
    rules: Rules = DEFAULT_RULES

    def add_load(self, detections: DataFrame, load_no: int) -> None:
        """Add the violations found by pairing these detections with each other or with those of earlier loads."""
        rules = self.rules.speeding_only()
        ts_ms = F.col("ts_ms")
        new_detections = filter_valid_detections(detections).select(
            *DETECTION_KEY,
            utc_date(ts_ms).alias("day"),
            F.lit(load_no).alias("load_no"),
        )
        self._detections.replace(new_detections)

        days_in_range = F.sequence(
            utc_date(ts_ms - rules.max_travel_ms), utc_date(ts_ms + rules.max_travel_ms)
        )
        partitions = self._detections.partitions_of(
            new_detections.select(F.explode(days_in_range).alias("day"))
        )
        candidates = (
            self._detections.read_partitions(detections.sparkSession, partitions)
            .filter(F.col("load_no") <= load_no)
            .groupBy(*DETECTION_KEY)
            .agg(F.min("load_no").alias("load_no"))
        )
        new_violations = (
            pair(entries(candidates, "load_no"), exits(candidates, "load_no"), rules)
            .withColumns(
                {
                    "day": utc_date("ts_ms_a"),
                    "load_no": F.greatest("load_no_a", "load_no_b"),
                }
            )
            .filter(F.col("violation") & (F.col("load_no") == load_no))
        )
        self._violations.replace(
            new_violations.select(
                *TRIP_KEY, "avg_speed_kmh", "fine_eur", "day", "load_no"
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the violations, each with the ``load_no`` that completed its entry-exit pair."""
        return self._violations.read(spark).drop("day")

    @property
    def _detections(self) -> PartitionedTable:
        return self._by_day_and_load(
            "detections", "plate string, radar_id string, ts_ms bigint"
        )

    @property
    def _violations(self) -> PartitionedTable:
        data_schema = "plate string, ts_ms_a bigint, ts_ms_b bigint, avg_speed_kmh double, fine_eur int"
        return self._by_day_and_load("violations", data_schema)

    def _by_day_and_load(self, table_name: str, data_schema: str) -> PartitionedTable:
        return PartitionedTable(
            f"{self.path}/{table_name}",
            f"{data_schema}, day date, load_no int",
            ("day", "load_no"),
        )


def archive_by_radar_and_day(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the detections by radar and day, so that later jobs can prune partitions, and summarise the result."""
    table = write_by_radar_and_day(
        read_detections(spark, data_dir),
        folder or work_folder(spark, "by_radar_and_day"),
    )
    return summarise_days(table.read(spark))


def archive_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the raw radar topic into a stored copy of the archive, deduplicating the overlap."""
    archive = DeduplicatedArchive(folder or work_folder(spark, "merged_archive"))
    archive.add_detections(read_detections(spark, data_dir))
    archive.add_messages(read_table(spark, data_dir, "radar_messages"))
    return archive.read(spark)


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Write a new archive, redacting plates in rows that are over a week old and not evidence of a violation."""
    redacted = redact_expired_plates(read_detections(spark, data_dir), rules)
    return write_new(redacted, folder or work_folder(spark, "retained_archive"))


def violations_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
    second_load_from: str = "2025-03-24 00:00:00",
) -> DataFrame:
    """Build the violations table from an initial load and an append-only incremental load, split by arrival time."""
    detections = read_detections(spark, data_dir)
    in_first_load = F.col("received_at") < F.timestamp_millis(
        F.lit(epoch_ms(second_load_from))
    )
    history = ViolationHistory(folder or work_folder(spark, "violation_history"), rules)
    history.add_load(detections.filter(in_first_load), 1)
    history.add_load(detections.filter(~in_first_load), 2)
    return history.read(spark)
