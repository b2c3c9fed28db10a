"""Shared test fixtures, including the Spark session and data directories."""

import os
from contextlib import contextmanager
from uuid import uuid4

import pytest

from tests import awkward
from tillfare.session import get_local_session
from tillfare.sources import files
from tillfare.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run many small plans once each, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        # This time zone skipped 30 December 2011, which exposes any date that is converted through a timestamp.
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_dir(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    planning_tables = ("retail_policies", "mobility_policies", "run_factors")
    empty_tables = {
        name: [] for name in awkward.ROWS_BY_TABLE if name not in planning_tables
    }
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), **empty_tables)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def schema():
    return f"test_{uuid4().hex[:8]}"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that joins are planned as they would be on large data."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that interrupts a job after it writes its files but before it publishes them."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_publish():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_text", raise_interrupted)
            yield

    return interrupt_publish
