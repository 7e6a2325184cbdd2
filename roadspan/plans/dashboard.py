"""Dashboard metrics and panels computed from the three result topics. Replayed messages are not deduplicated."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspan.functions.speed import compliance_pct
from roadspan.settings import DEFAULT_RULES, Rules
from roadspan.sources.csv_files import export_csv, read_csv
from roadspan.sources.scratch import work_folder
from roadspan.sources.tables import read_table
from roadspan.sources.wire import (
    ALL_VEHICLES,
    TRAFFIC_STATS,
    TRIP_TOPICS,
    VIOLATIONS,
    decode,
)

# Display labels for the dashboard columns.
COLUMN_LABELS = {
    "plate": "Plate",
    "avg_speed_kmh": "Speed (km/h)",
    "violation": "Violation",
    "excess_kmh": "Excess (km/h)",
    "fine_eur": "Fine (EUR)",
    "detected_at": "Detected at",
    "window_start": "Window start",
    "window_end": "Window end",
    "vehicles_at_a": "Vehicles / window",
}
DISPLAY_FIELDS = {
    ALL_VEHICLES: ("plate", "avg_speed_kmh", "violation", "detected_at"),
    VIOLATIONS: ("plate", "avg_speed_kmh", "excess_kmh", "fine_eur", "detected_at"),
    TRAFFIC_STATS: ("window_start", "window_end", "vehicles_at_a"),
}

# Messages per topic used for the recent KPIs, and row limits for the lists and the sidebar.
BUFFER_MESSAGES = 500
LIST_ROWS = 20
SIDEBAR_ROWS = 8

MIN_GOOD_COMPLIANCE_PCT = 90


def apply_column_labels(df: DataFrame) -> DataFrame:
    """Rename columns to their dashboard display labels."""
    return df.withColumnsRenamed(COLUMN_LABELS)


def counter_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions behind the KPIs, for batch or streaming decoded messages."""
    is_vehicle = F.col("topic") == ALL_VEHICLES
    kmh = F.when(is_vehicle & (F.col("avg_speed_kmh") != 0), F.col("avg_speed_kmh"))
    return {
        "total": F.count_if(is_vehicle),
        "violations": F.count_if(F.col("topic") == VIOLATIONS),
        "speeds": F.count(kmh),
        "summed_speed": F.sum(kmh),
        "max_speed": F.max(kmh),
        "last_update": F.max(F.when(is_vehicle, F.col("broker_ts"))),
    }


def kpi_columns(
    counters: Mapping[str, Column] | DataFrame | None = None,
) -> list[Column]:
    """Return the KPI columns derived from stored ``counters``, defaulting to ``counter_aggregates()``."""
    counters = counter_aggregates() if counters is None else counters
    return [
        counters["total"].alias("total"),
        counters["violations"].alias("violations"),
        F.round(compliance_pct(counters["violations"], counters["total"]), 1).alias(
            "compliance_pct"
        ),
        F.coalesce(
            F.round(F.try_divide(counters["summed_speed"], counters["speeds"]), 1),
            F.lit(0.0),
        ).alias("avg_speed"),
        F.coalesce(F.round(counters["max_speed"], 1), F.lit(0.0)).alias("max_speed"),
        counters["last_update"].alias("last_update"),
    ]


def status_flags(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return the feed status column and the flags that mark KPIs as red."""
    return [
        F.when(F.col("total") > 0, "LIVE").otherwise("WAITING").alias("feed_status"),
        (F.col("violations") > 0).alias("violations_red"),
        (F.col("compliance_pct") < MIN_GOOD_COMPLIANCE_PCT).alias("compliance_red"),
        (F.col("avg_speed") > rules.limit_kmh).alias("avg_red"),
        (F.col("max_speed") > rules.limit_kmh).alias("max_red"),
    ]


def compute_overall_kpis(messages: DataFrame) -> DataFrame:
    """Compute a single row of KPIs over all published trip messages."""
    return decode(messages, *TRIP_TOPICS, fields=["avg_speed_kmh"]).agg(*kpi_columns())


def _newest_first() -> list[Column]:
    return [F.desc("broker_ts"), F.desc("msg_id")]


def get_latest_messages(
    messages: DataFrame, topics: Sequence[str], limit: int
) -> list[DataFrame]:
    """Decode the latest ``limit`` decodable messages of each topic, returning one DataFrame per topic.

    One pass over the broker timestamps finds a cutoff per topic, so normally only the tail of each log is
    read and parsed. Falls back to decoding the whole topic if its tail has too few decodable messages.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("broker_ts"))
    )
    arrivals = messages.filter(F.col("topic").isin(*topics)).select(
        "topic", "broker_ts", recency_rank.alias("place")
    )
    tails = arrivals.filter(F.col("place") <= 2 * limit).groupBy("topic")
    cutoff_us = dict(tails.agg(F.unix_micros(F.min("broker_ts"))).collect())
    decoded_tails = {
        topic: decode(
            messages.filter(
                F.col("broker_ts")
                >= F.timestamp_micros(F.lit(cutoff_us.get(topic) or 0))
            ),
            topic,
        )
        for topic in topics
    }
    counts = (
        reduce(DataFrame.union, (df.select("topic") for df in decoded_tails.values()))
        .groupBy("topic")
        .count()
    )
    complete_topics = {
        row.topic for row in counts.filter(F.col("count") >= limit).collect()
    }
    candidates = (
        decoded_tails[topic] if topic in complete_topics else decode(messages, topic)
        for topic in topics
    )
    return [df.orderBy(*_newest_first()).limit(limit) for df in candidates]


def compute_recent_kpis(
    messages: DataFrame, buffer_size: int = BUFFER_MESSAGES
) -> DataFrame:
    """Compute a single row of KPIs over the latest ``buffer_size`` messages of each trip topic.

    The two buffers fill independently, so ``compliance_pct`` drops to 0 once both are full.
    ``true_compliance_pct`` instead counts the violations among the buffered vehicles.
    """
    vehicles, violations = get_latest_messages(
        messages, (ALL_VEHICLES, VIOLATIONS), buffer_size
    )
    kpis = vehicles.unionByName(violations, allowMissingColumns=True).agg(
        *kpi_columns(), F.count_if("violation").alias("flagged")
    )
    true_compliance = F.round(
        compliance_pct(F.col("flagged"), F.col("total")), 1
    ).alias("true_compliance_pct")
    return kpis.select(
        "total",
        "violations",
        "compliance_pct",
        "flagged",
        true_compliance,
        "avg_speed",
        "max_speed",
    )


def list_recent_messages(
    messages: DataFrame, topic: str, limit: int = LIST_ROWS
) -> DataFrame:
    """Return the display fields of a topic's latest messages, ranked newest first by ``list_no``."""
    list_no = F.row_number().over(Window.orderBy(*_newest_first()))
    return get_latest_messages(messages, [topic], limit)[0].select(
        list_no.alias("list_no"), *DISPLAY_FIELDS[topic]
    )


def with_sidebar_labels(windows: DataFrame, limit: int = SIDEBAR_ROWS) -> DataFrame:
    """Add time-of-day sidebar labels to the first ``limit`` windows in the list."""

    def time_label(col_name: str) -> Column:
        time_of_day = F.when(
            F.col(col_name) != "", F.right(col_name, F.lit(len("HH:mm:ss")))
        ).otherwise("\N{EM DASH}")
        return F.when(F.col("list_no") <= limit, time_of_day)

    return windows.withColumns(
        {
            "start_label": time_label("window_start"),
            "end_label": time_label("window_end"),
        }
    )


def build_panels(
    kpis: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the dashboard panels, keyed by title, from the overall KPIs and at least the latest messages."""
    return {
        "Session": kpis.select("*", *status_flags(rules)),
        f"Last {BUFFER_MESSAGES} messages": compute_recent_kpis(messages),
        "Traffic windows": apply_column_labels(
            list_recent_messages(messages, TRAFFIC_STATS)
        ),
        "Recent violations": apply_column_labels(
            list_recent_messages(messages, VIOLATIONS)
        ),
        "Last vehicles": apply_column_labels(
            list_recent_messages(messages, ALL_VEHICLES)
        ),
    }


def export_violations(messages: DataFrame, folder: str) -> DataFrame:
    """Export all published violations as CSV with the display labels as headers, and read the files back."""
    fields = DISPLAY_FIELDS[VIOLATIONS]
    records = apply_column_labels(
        decode(messages, VIOLATIONS, fields=fields).select(*fields)
    )
    path = export_csv(records, folder, VIOLATIONS)
    return read_csv(messages.sparkSession, path, records.schema).toDF(*fields)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip and violation counts, compliance rate, average and maximum speed, and last update time."""
    return compute_overall_kpis(read_table(spark, data_dir, "result_messages"))


def dashboard_status(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sidebar's feed status and warning flags over all published trip messages."""
    return dashboard_kpis(spark, data_dir).select(
        "total", "violations", *status_flags(rules)
    )


def dashboard_kpis_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs over the latest 500 messages per trip topic, including the true compliance rate."""
    return compute_recent_kpis(read_table(spark, data_dir, "result_messages"))


def recent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most recently published vehicle trips."""
    return list_recent_messages(
        read_table(spark, data_dir, "result_messages"), ALL_VEHICLES
    )


def recent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 latest violations."""
    return list_recent_messages(
        read_table(spark, data_dir, "result_messages"), VIOLATIONS
    )


def recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 latest traffic counts, with sidebar labels on the first eight."""
    return with_sidebar_labels(
        list_recent_messages(
            read_table(spark, data_dir, "result_messages"), TRAFFIC_STATS
        )
    )


def violations_csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all published violations as CSV and return the records read back from the export."""
    return export_violations(
        read_table(spark, data_dir, "result_messages"),
        folder or work_folder(spark, "export"),
    )
