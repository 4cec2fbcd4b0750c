"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.rows import Tables
from tillsift.operators.skew import HOT_KEY_ROWS_CONF


@pytest.fixture(scope="session")
def spark():
    """Create a session with a time zone far from UTC to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table plans: disable auto-broadcast and set the hot key threshold to 30 rows."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS_CONF, 30)


@pytest.fixture(scope="session")
def tables(spark) -> Tables:
    """Return a factory that builds DataFrames from ``tests.rows`` rows."""
    return Tables(spark)


@pytest.fixture(scope="session")
def sample_data():
    """Return a function mapping a scale factor (0.001, 0.01 or 0.1) to its sample data path."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return lambda scale: str(Path(data_dir, f"sf{scale}"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates, skew and malformed lines."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), n_orders=600)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Return a directory where all tables are empty except the state and margin tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), n_orders=0)


@pytest.fixture(params=["sample", "odd", "empty"])
def any_data(request) -> str:
    """Parametrize over the largest sample, edge cases with large-table plans, and empty tables."""
    if request.param == "sample":
        return request.getfixturevalue("sample_data")(0.1)
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")
