"""The enforcement application: produces trips, violations and traffic counts from a single radar stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspan.functions.clock import utc_date
from roadspan.settings import LIVE, DEFAULT_RULES, Rules, StreamSettings
from roadspan.sources.topics import FolderTopics, Topics
from roadspan.sources.wire import TRAFFIC_STATS, TRIP_TOPICS, decode
from roadspan.streaming.replay import Replay
from roadspan.streaming.runtime import start_all, await_queries
from roadspan.streaming.traffic import last_published_counts, start_traffic_feed
from roadspan.streaming.trips import start_trip_feeds


def start_enforcement(
    messages: DataFrame,
    output: Topics,
    checkpoint: str,
    settings: StreamSettings = LIVE,
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Start or resume the two concurrent queries that publish the three result topics."""
    return start_all(
        lambda: start_trip_feeds(
            messages, output, f"{checkpoint}/trips", settings, rules
        ),
        lambda: start_traffic_feed(messages, output, f"{checkpoint}/traffic", settings),
    )


def summarise_output(spark: SparkSession, output: FolderTopics) -> DataFrame:
    """Return the number of published ``records`` and their ``total`` (euros or vehicles) per topic and day."""
    trip_summary = (
        decode(
            output.published(spark, TRIP_TOPICS),
            *TRIP_TOPICS,
            fields=["ts_ms_a", "fine_eur"],
        )
        .groupBy("topic", utc_date("ts_ms_a").alias("day"))
        .agg(F.count("*").alias("records"), F.sum("fine_eur").alias("total"))
    )
    traffic_summary = (
        last_published_counts(spark, output)
        .groupBy(
            F.lit(TRAFFIC_STATS).alias("topic"),
            F.col("window_start").cast("date").alias("day"),
        )
        .agg(F.count("*").alias("records"), F.sum("vehicles_at_a").alias("total"))
    )
    return trip_summary.unionByName(traffic_summary)


def enforcement_app(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    folder: str | None = None,
) -> DataFrame:
    """Run the ``enforce`` command's queries over the recorded radar topic and summarise their output."""
    replay = Replay(
        spark, data_dir, "radar_messages", "enforcement", folder
    ).for_pairing(rules)
    output = FolderTopics(replay.output)
    await_queries(
        start_enforcement(
            replay.messages, output, replay.checkpoint, replay.settings, rules
        )
    )
    return summarise_output(spark, output)
