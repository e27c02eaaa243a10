"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from rowtide import build_session
from tests.support import shrink_limits


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST to expose timestamp handling bugs."""
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run thousands of jobs too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_huge(monkeypatch):
    shrink_limits(monkeypatch)


@pytest.fixture
def uncoalesced(spark):
    """Disable shuffle partition coalescing and auto-broadcast joins to simulate large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
