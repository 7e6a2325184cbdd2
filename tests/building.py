"""Helpers for building small test inputs. Rows are tuples with timestamps in epoch milliseconds."""

import json
import os
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadspan.functions.clock import epoch_ms
from roadspan.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path
from roadspan.sources.topics import FolderTopics
from roadspan.sources.wire import RADAR_EVENTS

# Midnight on a Monday, which is a boundary for most time slices, windows and days.
MIDNIGHT = epoch_ms("2025-03-24 00:00:00")

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("ms", "UTC"),
}


def arrow_table(rows, schema):
    fields = [field.split() for field in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def detections_frame(spark, rows):
    """Build a DataFrame from (plate, radar, event time[, arrival time]) rows. Arrival defaults to event time."""
    return frame(
        spark, [(*row, row[2] or 0)[:4] for row in rows], SCHEMAS["detections"]
    )


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def sample_dir(name):
    """Return the directory of a sample dataset, or skip the test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows_of(table, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, table.select(*(columns or table.columns)).collect()))


def passage(plate, entry_ms, travel_ms):
    return [(plate, "A", entry_ms), (plate, "B", entry_ms + travel_ms)]


def detection_value(plate, radar_id, ts_ms):
    return json.dumps({"plate": plate, "radar_id": radar_id, "ts_ms": ts_ms}).encode()


def result_value(**fields):
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()


def make_message(msg_id, value, topic=RADAR_EVENTS, arrival_ms=MIDNIGHT):
    return msg_id, topic, 0, msg_id, arrival_ms, None, value


def messages_frame(spark, values, topic=RADAR_EVENTS):
    return frame(
        spark,
        [make_message(i, value, topic, MIDNIGHT + i) for i, value in enumerate(values)],
        MESSAGE_SCHEMA,
    )


class StreamFixture:
    """File-based streaming source that tests append messages to, with output and checkpoint paths for the job."""

    def __init__(self, spark, folder):
        self._folder = folder / "inbox"
        self._folder.mkdir()
        self._ids = count()
        self.source = FolderTopics(str(self._folder))
        self.messages = self.source.subscribe(spark)
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def send_values(self, values, topic=RADAR_EVENTS):
        rows = [
            make_message(i, value, topic, MIDNIGHT + i)
            for value, i in zip(values, self._ids, strict=False)
        ]
        pq.write_table(
            arrow_table(rows, MESSAGE_SCHEMA), self._folder / f"{rows[0][0]}.parquet"
        )

    def send(self, *detections):
        self.send_values([detection_value(*detection) for detection in detections])
