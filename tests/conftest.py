"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from exprlake.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a half-hour UTC offset to catch time zone dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the folder of input tables with about 600 runs of each kind."""
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the folder of input tables with about 60 runs of each kind."""
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the folder of input tables with only a few runs."""
    return _data_folder("sf0.001")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a fresh output path containing URL and glob special characters."""
    return str(tmp_path / "out [1] 50%")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
