"""Shared fixtures for the Spark session, test archives and Spark config overrides."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from courtledger.operators.skew import SKEW_THRESHOLD_KEY
from courtledger.stored_tables import RANGE_SETTING
from tests.awkward import generate_edge_case_tables
from tests.compare import rows
from tests.feed import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the archive sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a job on an archive of the given tables and collects its rows."""
    return lambda job, **tables: rows(job(spark, write_archive(tmp_path, **tables)))


@contextmanager
def _override_spark_conf(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def settings(spark):
    """Return a context manager factory for temporarily overriding the Spark config."""
    return lambda overrides: _override_spark_conf(spark, overrides)


@pytest.fixture
def small_ranges(settings):
    """Shrink the id ranges of stored tables so that even small test data spans several."""
    with settings({RANGE_SETTING: "32"}):
        yield


@pytest.fixture
def crowded(settings):
    """Treat groups of more than three rows as skewed, and stop AQE coalescing small partitions."""
    with settings(
        {
            SKEW_THRESHOLD_KEY: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield
