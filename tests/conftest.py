"""Shared fixtures: a local Spark session and the sample table directories."""

import os
from pathlib import Path

import pytest

from clickmill.session import build_session, session_settings
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, AppendableTopic, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many plans once each, so the JVM's optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("clickmill tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its data directory."""
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def topic(spark, tmp_path):
    return AppendableTopic(str(tmp_path / "topic"))


@pytest.fixture(params=["small data", "large data"])
def either_route(request, spark):
    """Run a test twice: with default settings, and forcing the non-broadcast join and skewed-key code paths."""
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large data" else {}
    ):
        yield
