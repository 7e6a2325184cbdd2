"""Per-vehicle tracking: last-seen status, fine totals and known-offender alerts.

These tables have one row per plate and are bucketed by a hash of the plate. Any realistic batch touches
every bucket, so the stream never rewrites them. Instead it aggregates each batch to one row per key and
appends the result to a change log. The log is merged on read, so results are always current, and
``compact`` merges it into the base table to keep reads cheap.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import DAY_MS, slot_index
from roadspan.functions.plates import UNREAD_PLATE
from roadspan.operators.pairing import (
    TRIP_KEY,
    distinct_violations,
    filter_valid_detections,
)
from roadspan.settings import (
    ENTRY_RADAR,
    EXIT_RADAR,
    LIVE,
    DEFAULT_RULES,
    Rules,
    StreamSettings,
)
from roadspan.sources.scratch import materialise
from roadspan.sources.store import ChangeLog, PartitionedTable, plate_bucket
from roadspan.sources.tables import read_detections
from roadspan.sources.wire import VIOLATIONS, decode, schema_of
from roadspan.streaming.detections import decode_timed_detections
from roadspan.streaming.replay import Replay
from roadspan.streaming.runtime import start_query, await_queries

# A large bucket is written by many tasks, so this number does not limit parallelism.
PLATE_BUCKETS = 16

_LAST_SEEN_SCHEMA = "plate string, last_a_ms bigint, last_b_ms bigint, bucket int"
_CHARGE_SCHEMA = f"{schema_of(TRIP_KEY)}, broker_ts timestamp, msg_id bigint, fine_eur int, day_no bigint"


@dataclass(frozen=True)
class LastSeenTable:
    """A table of each plate's latest detection timestamp at each radar."""

    path: str

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Ingest a batch of radar messages. Only the latest timestamps are kept, so arrival order does not matter."""
        timestamp_columns = [
            F.when(F.col("radar_id") == radar, F.col("ts_ms")).alias(name)
            for radar, name in ((ENTRY_RADAR, "last_a_ms"), (EXIT_RADAR, "last_b_ms"))
        ]
        detections = filter_valid_detections(decode_timed_detections(messages)).select(
            "plate", *timestamp_columns
        )
        self._changes.append(self._latest(detections), batch_id)

    def compact(self, spark: SparkSession) -> None:
        """Merge pending changes into the base table."""
        self._changes.fold(
            spark, lambda changes: self._table.merge(changes, self._latest)
        )

    def read(self, spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
        """Return each plate's last-seen timestamps and its ``status`` as of the latest timestamp in the table."""
        last_seen = self._latest(
            self._changes.pending(spark).unionByName(self._table.read(spark))
        ).drop("bucket")
        entry_ms = F.col("last_a_ms")
        exit_ms = F.col("last_b_ms")
        as_of_ms = last_seen.agg(F.max(F.greatest(entry_ms, exit_ms))).scalar()
        status = (
            F.when(entry_ms.isNull() | (exit_ms > entry_ms), "left")
            .when(as_of_ms - entry_ms < rules.max_travel_ms, "in_flight")
            .otherwise("overdue")
        )
        return last_seen.withColumn("status", status)

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(f"{self.path}/plates", _LAST_SEEN_SCHEMA, ("bucket",))

    @property
    def _changes(self) -> ChangeLog:
        return ChangeLog(f"{self.path}/changes", _LAST_SEEN_SCHEMA)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest = df.groupBy("plate").agg(
            *[F.max(name).alias(name) for name in ("last_a_ms", "last_b_ms")]
        )
        return latest.withColumn("bucket", plate_bucket(PLATE_BUCKETS))


@dataclass(frozen=True)
class FineLedger:
    """Fine totals per plate, together with the individual charges they are aggregated from.

    Totals are always recomputed from the charges rather than incremented, so replayed messages
    and retried batches are never double-counted.
    """

    path: str

    def apply_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Record the batch's violations as charges. The latest message for a violation determines its fine."""
        charges = (
            decode(messages, VIOLATIONS, fields=[*TRIP_KEY, "fine_eur"])
            .select(
                *TRIP_KEY,
                "fine_eur",
                "broker_ts",
                "msg_id",
                slot_index("ts_ms_a", DAY_MS).alias("day_no"),
            )
            .dropna()
        )
        self._changes.append(self._newest_charges(charges), batch_id)

    def compact(self, spark: SparkSession) -> None:
        """Merge pending changes into the stored charges, and upsert the totals of the affected plates."""

        def apply_changes(changes: DataFrame) -> None:
            self._totals.upsert(self._totals_after(changes), ["plate"])
            self._charges.merge(changes, self._newest_charges)

        self._changes.fold(spark, apply_changes)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each plate's violation count, total and maximum fine, and last exit timestamp."""
        changes = self._changes.pending(spark)
        unchanged = self._totals.read(spark).join(
            changes.select("plate").distinct(), "plate", "left_anti"
        )
        return unchanged.unionByName(self._totals_after(changes)).drop("bucket")

    def _totals_after(self, changes: DataFrame) -> DataFrame:
        """Recompute the totals for the plates affected by ``changes``."""
        stored_charges = self._charges.read(changes.sparkSession).join(
            changes.select("plate").distinct(), "plate"
        )
        totals = (
            self._newest_charges(stored_charges.unionByName(changes))
            .groupBy("plate")
            .agg(
                F.count("*").alias("violations"),
                F.sum("fine_eur").alias("total_eur"),
                F.max("fine_eur").alias("max_fine_eur"),
                F.max("ts_ms_b").alias("last_ts_ms_b"),
            )
        )
        return totals.withColumn("bucket", plate_bucket(PLATE_BUCKETS))

    @property
    def _changes(self) -> ChangeLog:
        return ChangeLog(f"{self.path}/changes", _CHARGE_SCHEMA)

    @property
    def _charges(self) -> PartitionedTable:
        return PartitionedTable(f"{self.path}/charges", _CHARGE_SCHEMA, ("day_no",))

    @property
    def _totals(self) -> PartitionedTable:
        columns = "plate string, violations bigint, total_eur bigint, max_fine_eur int, last_ts_ms_b bigint"
        return PartitionedTable(
            f"{self.path}/totals", f"{columns}, bucket int", ("bucket",)
        )

    @staticmethod
    def _newest_charges(charges: DataFrame) -> DataFrame:
        latest_charge = F.max(F.struct("broker_ts", "msg_id", "fine_eur")).alias(
            "newest"
        )
        return (
            charges.groupBy(*TRIP_KEY, "day_no")
            .agg(latest_charge)
            .select(*TRIP_KEY, "day_no", "newest.*")
        )


def start_whereabouts(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Update the ``LastSeenTable`` at ``path`` from a stream of radar messages. Late data is never dropped."""
    return start_query(
        messages,
        LastSeenTable(path).apply_batch,
        checkpoint,
        settings,
        settings.stats_cadence_ms,
    )


def start_ledger(
    messages: DataFrame, path: str, checkpoint: str, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Update the ``FineLedger`` at ``path`` from a stream of result messages. Late data is never dropped."""
    return start_query(
        messages,
        FineLedger(path).apply_batch,
        checkpoint,
        settings,
        settings.stats_cadence_ms,
    )


def find_known_offenders(
    detections: DataFrame, rules: Rules = DEFAULT_RULES, min_violations: int = 3
) -> DataFrame:
    """Return the ``past_violations`` count of each readable plate with at least ``min_violations`` violations."""
    violations = distinct_violations(
        detections.filter(F.col("plate") != UNREAD_PLATE), rules
    )
    violation_counts = violations.groupBy("plate").agg(
        F.count("*").alias("past_violations")
    )
    return violation_counts.filter(F.col("past_violations") >= min_violations)


def start_offender_alerts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    archive: DataFrame,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append an alert to a table whenever a known offender from the detection archive enters the section.

    The offender table is materialised once at startup. The stream-static join runs for every micro-batch,
    and Spark broadcasts the table only if its files are small enough.
    """
    offenders = materialise(find_known_offenders(archive, rules), "offenders")
    entry_stream = decode_timed_detections(messages, ENTRY_RADAR).filter(
        F.col("plate") != UNREAD_PLATE
    )
    alerts = entry_stream.join(offenders, "plate").select(
        "msg_id", "plate", "ts_ms", "past_violations"
    )
    return start_query(alerts, path, checkpoint, settings, settings.trip_cadence_ms)


def stream_vehicles_in_flight(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Track each plate's status from the radar stream: ``in_flight``, ``overdue`` or ``left``."""
    replay = Replay(spark, data_dir, "radar_messages", "whereabouts", folder)
    await_queries(
        [
            start_whereabouts(
                replay.messages, replay.output, replay.checkpoint, replay.settings
            )
        ]
    )
    last_seen_table = LastSeenTable(replay.output)
    last_seen_table.compact(spark)
    return last_seen_table.read(spark, rules)


def plate_ledger_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a per-plate fine ledger from the violations feed, charging each violation once."""
    replay = Replay(spark, data_dir, "result_messages", "ledger", folder)
    await_queries(
        [
            start_ledger(
                replay.messages, replay.output, replay.checkpoint, replay.settings
            )
        ]
    )
    ledger = FineLedger(replay.output)
    ledger.compact(spark)
    return ledger.read(spark)


def stream_known_offender_alerts(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Alert when a vehicle with three or more violations in the archive enters the section."""
    replay = Replay(spark, data_dir, "radar_messages", "offender_alerts", folder)
    archive = read_detections(spark, data_dir)
    query = start_offender_alerts(
        replay.messages,
        replay.output,
        replay.checkpoint,
        archive,
        replay.settings,
        rules,
    )
    await_queries([query])
    return spark.read.schema(
        "msg_id bigint, plate string, ts_ms bigint, past_violations bigint"
    ).parquet(replay.output)
