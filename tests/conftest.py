"""Shared pytest fixtures, including one local Spark session for all tests."""

from __future__ import annotations

import uuid

import pytest

from civitally.session import build_session
from civitally.storage.warehouse import Warehouse
from tests.comparison import get_data_folder

_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+DisableExplicitGC",
    "-Xmn600m",
    "-XX:MetaspaceSize=400m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="data folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def data(request):
    """Return the data folder used for correctness and accuracy tests."""
    return get_data_folder(request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            # Thousands of tiny jobs gain nothing from large buffers or the optimising JIT compiler.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
