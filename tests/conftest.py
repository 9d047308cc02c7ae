"""Fixtures shared by all tests."""

import os
import time

import pytest

from quotemill.session import build_session
from quotemill.sources.warehouse import Warehouse
from tests.rough_market import generate_dirty_market_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "quotemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Checksum files would double the cost of the many tiny writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables covering about fifty securities."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample tables."
    )
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Directory of small, dirty tables with many invalid records, ties and edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_market_data()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
