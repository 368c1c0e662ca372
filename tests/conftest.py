from __future__ import annotations

import os
from pathlib import Path

import pytest

from modelyard.session import build_session
from tests.support import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the tests add their rows to",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(8, {"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables")


@pytest.fixture(scope="session")
def new_dataset(given, tmp_path_factory):
    """Return a factory for empty datasets that take their schemas, and optionally rows, from the base test tables."""
    return lambda: Dataset(given, tmp_path_factory.mktemp("data"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions, as they do on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def large() -> str:
    """Return the path to the largest test dataset, which has enough examples for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
