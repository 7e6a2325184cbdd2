"""Input tables, each stored as a Parquet file or directory ``NAME.parquet`` in a common data directory."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, msg_partition int, msg_offset bigint, broker_ts timestamp, "
    "msg_key binary, msg_value binary"
)

SCHEMAS = {
    "detections": "plate string, radar_id string, ts_ms bigint, received_at timestamp",
    "radar_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "speed_logs": "plate string, ts_ms_a bigint, speed_kmh double",
    "limit_changes": "change_id bigint, valid_from timestamp, limit_kmh double, reason string",
    "rule_sets": "rule_set_id bigint, rule_name string, distance_km double, limit_kmh double, max_travel_ms bigint",
    "fine_tiers": "rule_set_id bigint, above_kmh double, fine_eur int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded radar detections."""
    return read_table(spark, data_dir, "detections")
