"""Detect hot keys (plates with very many detections at one radar) and salt them in the stream-stream join.

A hot plate has one state cell per time slice and salt. Its detections at the skewed radar are distributed
across the salts, and those at the other radar are replicated to every salt. Hot keys can be added on any
restart. Salting then starts after the plate's last slice in state, so rows already buffered can still match.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspan.operators.pairing import pairing_band, filter_valid_detections
from roadspan.settings import ENTRY_RADAR, EXIT_RADAR, Rules, StreamSettings
from roadspan.sources.files import HadoopPath
from roadspan.sources.wire import decode_detections

# The hot key threshold corresponds to about 2,000 messages in one time slice before sampling.
_SAMPLED_SHARE, _SAMPLED_FLOOD = 0.01, 20
_MAX_HOT_KEYS = 500


class HotKey(NamedTuple):
    """A salted plate, the radar at which it is skewed, and its last unsalted time slice."""

    plate: str
    radar: str
    after_slice: int


def find_hot_keys(messages: DataFrame, rules: Rules, num_salts: int) -> dict[str, str]:
    """Return the top plates whose peak count per time slice reaches the threshold, mapped to their skewed radar.

    A plate must be rare at the other radar, because salting replicates its detections there. Sampling
    is sufficient, since the choice of hot keys affects only load balancing and not the results.
    """
    is_entry = F.col("radar_id") == ENTRY_RADAR
    is_one_sided = F.least("at_a", "at_b") * num_salts <= F.greatest("at_a", "at_b")
    hot_keys = (
        filter_valid_detections(
            decode_detections(messages.sample(_SAMPLED_SHARE, seed=0))
        )
        .groupBy("plate", pairing_band(rules).slice_of(F.col("ts_ms")))
        .agg(F.count_if(is_entry).alias("a"), F.count_if(~is_entry).alias("b"))
        .groupBy("plate")
        .agg(
            F.sum("a").alias("at_a"),
            F.sum("b").alias("at_b"),
            F.max(F.greatest("a", "b")).alias("peak"),
        )
        .filter((F.col("peak") >= _SAMPLED_FLOOD) & is_one_sided)
        .orderBy(F.desc("peak"))
        .select(
            "plate",
            F.when(F.col("at_a") > F.col("at_b"), ENTRY_RADAR).otherwise(EXIT_RADAR),
        )
    )
    return dict(hot_keys.take(_MAX_HOT_KEYS))


def _last_slices_in_state(
    spark: SparkSession, checkpoint: str, plates: list[str]
) -> dict[str, int]:
    """Return each plate's last time slice in the join state. The plates must be unsalted, so cell equals slice."""
    if not any(
        name.isdigit() for name in HadoopPath(spark, f"{checkpoint}/commits").names()
    ):
        return {}
    operators = spark.read.format("state-metadata").load(checkpoint)
    join_id = (
        operators.filter(F.col("operatorName") == "symmetricHashJoin")
        .first()
        .operatorId
    )

    def read_join_state(side: str, suffix: str) -> DataFrame:
        state = (
            spark.read.format("statestore")
            .options(joinSide=side, operatorId=join_id)
            .load(checkpoint)
        )
        return state.select(f"value.plate_{suffix}", f"value.cell_{suffix}").toDF(
            "plate", "cell"
        )

    buffered = (
        read_join_state("left", "a")
        .union(read_join_state("right", "b"))
        .filter(F.col("plate").isin(plates))
    )
    return dict(buffered.groupBy("plate").max("cell").collect())


def resolve_hot_keys(
    spark: SparkSession, checkpoint: str, settings: StreamSettings
) -> list[HotKey]:
    """Save any new hot keys from the settings to the checkpoint, and return them with those of all earlier runs."""
    folder = f"{checkpoint}/floods"
    files = [name for name in HadoopPath(spark, folder).names() if name.isdigit()]
    hot_keys = [
        HotKey(*record)
        for name in files
        for record in json.loads(HadoopPath(spark, f"{folder}/{name}").read_bytes())
    ]
    known_plates = {hot_key.plate for hot_key in hot_keys}
    if new_plates := {
        plate: radar for plate, radar in settings.floods if plate not in known_plates
    }:
        last_slices = _last_slices_in_state(spark, checkpoint, list(new_plates))
        new_keys = [
            HotKey(plate, radar, max(last_slices.get(plate, -1), -1))
            for plate, radar in new_plates.items()
        ]
        HadoopPath(spark, f"{folder}/{len(files)}").write_bytes(
            json.dumps(new_keys).encode()
        )
        hot_keys += new_keys
    return hot_keys


def state_cells(
    slice_no: Column, radar: str, hot_keys: Sequence[HotKey], num_salts: int
) -> Column:
    """Return a detection's state cells for a time slice, salting hot keys. Requires ``plate`` and ``msg_id``."""
    if not hot_keys:
        return F.array(slice_no)
    map_args = [
        arg
        for plate, *fields in hot_keys
        for arg in (F.lit(plate), F.struct(*map(F.lit, fields)))
    ]
    hot_key = F.create_map(*map_args)[F.col("plate")].cast(
        "struct<radar string, after_slice bigint>"
    )
    is_salted = slice_no > hot_key["after_slice"]
    base_cell = slice_no * num_salts
    return (
        F.when(
            is_salted & (hot_key["radar"] == radar),
            F.array(base_cell + F.pmod(F.xxhash64("msg_id"), F.lit(num_salts))),
        )
        .when(is_salted, F.sequence(base_cell, base_cell + num_salts - 1))
        .otherwise(F.array(slice_no))
    )
