"""Shared Spark session and test data fixtures."""

import os

import pytest

from aislepulse.session import build_session
from aislepulse.storage.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are tiny, so startup time matters more than peak throughput.
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
        ),
    }
    session = build_session("aislepulse-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def extracts():
    """Return the sample extracts directory, or skip the test if TEST_DATA_DIR is not set."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(extracts):
    """Return the path to a realistic e-commerce clickstream sample."""
    return os.path.join(extracts, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(extracts):
    """Return the path to a clickstream sample large enough for sketches to be approximate."""
    return os.path.join(extracts, "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small tables with nulls, ties, duplicates, hot keys and boundary timestamps."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables with the same schemas as those in `awkward_dir`."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
