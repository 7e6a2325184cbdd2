"""Replay a recorded topic through a streaming job, either all at once or in staged deliveries."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import epoch_ms
from roadspan.settings import Rules, StreamSettings
from roadspan.sources.files import HadoopPath
from roadspan.sources.scratch import work_folder
from roadspan.sources.tables import read_table, table_path
from roadspan.sources.topics import FolderTopics
from roadspan.streaming.floods import find_hot_keys
from roadspan.streaming.runtime import await_queries

# Default split points for the late-data jobs, chosen to fall mid-window during the morning rush hour.
DELIVERY_STARTS = ("2025-04-01 08:00:15", "2025-04-03 08:00:15", "2025-04-04 08:00:15")

_POLLING_CADENCE_MS = 50


class Replay:
    """Exposes a recorded topic as the ``messages`` stream, with ``output`` and ``checkpoint`` folders.

    Both folders are new unless ``folder`` points to an earlier run, in which case the job resumes that run.
    As in a live job, state is on disk and uses the session's shuffle partitions, regardless of input size.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        label: str,
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder or work_folder(spark, label)
        self.output = f"{self.folder}/output"
        self.checkpoint = f"{self.folder}/checkpoint"
        self.source = FolderTopics(table_path(data_dir, table))
        self._recording = read_table(spark, data_dir, table)
        self.settings = StreamSettings(drain=True)

    @property
    def messages(self) -> DataFrame:
        """The job's input stream."""
        return self.source.subscribe(self.spark)

    def for_pairing(self, rules: Rules) -> Self:
        """Detect hot keys in the recording and add them to the settings."""
        hot_keys = find_hot_keys(self._recording, rules, self.settings.flood_salts)
        self.settings = replace(
            self.settings, floods=tuple((dict(self.settings.floods) | hot_keys).items())
        )
        return self


class StagedReplay(Replay):
    """A replay split at the given arrival times into deliveries numbered from 1.

    The recording is partitioned once. Each delivery is then moved into the source folder with a single
    rename, so that the job reads it as one micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        label: str,
        split_times: Sequence[str],
    ) -> None:
        super().__init__(spark, data_dir, table, label)
        self.source = FolderTopics(f"{self.folder}/delivered")
        self._deliveries = len(split_times) + 1
        self._delivered = 0
        self._last_batch_ids: list[int] = []
        split_flags = [
            (F.unix_millis("broker_ts") >= epoch_ms(split_time)).cast("int")
            for split_time in split_times
        ]
        numbered = self._recording.withColumn("delivery", sum(split_flags, F.lit(1)))
        numbered.write.partitionBy("delivery").parquet(f"{self.folder}/held")
        HadoopPath(spark, self.source.path).make_folder()

    def deliver_next(self) -> None:
        """Move the next delivery into the stream's source folder."""
        self._delivered += 1
        staged_path = HadoopPath(
            self.spark, f"{self.folder}/held/delivery={self._delivered}"
        )
        if staged_path.exists():
            staged_path.move_to(f"{self.source.path}/{self._delivered}")

    def run_next(self, start_job: Callable[[StreamSettings], StreamingQuery]) -> None:
        """Start the job from its checkpoint, process the next delivery, and stop."""
        self.deliver_next()
        query = start_job(self.settings)
        await_queries([query])
        self._note_progress(query)

    def run_through(
        self, start_job: Callable[[StreamSettings], StreamingQuery]
    ) -> None:
        """Process all deliveries in a single run of the job, finishing each before delivering the next."""
        trigger_intervals = {
            "trip_cadence_ms": _POLLING_CADENCE_MS,
            "stats_cadence_ms": _POLLING_CADENCE_MS,
        }
        query = start_job(replace(self.settings, drain=False, **trigger_intervals))
        try:
            while self._delivered < self._deliveries:
                self.deliver_next()
                query.processAllAvailable()
                self._note_progress(query)
        finally:
            query.stop()

    def delivery_no(self) -> Column:
        """Map an output row's ``batch_id`` to its delivery number."""
        return sum(
            [
                (F.col("batch_id") > last_id).cast("int")
                for last_id in self._last_batch_ids[:-1]
            ],
            F.lit(1),
        )

    def _note_progress(self, query: StreamingQuery) -> None:
        nonempty_batch_ids = [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ]
        self._last_batch_ids.append(
            max([-1, *self._last_batch_ids, *nonempty_batch_ids])
        )
