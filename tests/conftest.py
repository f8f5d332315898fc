"""Shared pytest fixtures for the Spark session, store and sample data."""

from contextlib import ExitStack

import pytest

from remitflow.plans.store import Store
from remitflow.session import build_session, using_settings
from tests.rows import LARGE_DATA_CONF, NO_SAMPLES_REASON, get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST and a half-hour offset, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the medium sample tables."""
    return get_sample_dir() or pytest.fail(NO_SAMPLES_REASON, pytrace=False)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def many_tasks(configure):
    configure(LARGE_DATA_CONF)
