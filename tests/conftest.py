"""Shared fixtures for the Spark session and input tables."""

import pytest

from roadspan.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.building import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone far from UTC, to catch results that depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Needed by tests that assert on state store row counts.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    """Sample tables with about 30,000 detections."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Sample tables with about 300,000 detections, enough to evaluate estimates and models."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Input tables with edge cases and malformed records."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
