"""Shared fixtures for the Spark session and the test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from fantally.operators import joins
from fantally.session import session_settings, tune_session
from fantally.streaming import replay
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A large, fractional-hour UTC offset exposes any accidental use of local time.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield tune_session(session)
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small inputs: many partitions, salting and no broadcasts."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    monkeypatch.setattr(replay, "LEAST_BYTES_PER_TASK", 1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest set of sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Sample tables with enough rows to train a model and stress-test a sketch."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with nulls, duplicates, ties, near matches and malformed lines."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """An empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
