"""Shared fixtures for Spark sessions and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from clickloom.operators.lookup import BROADCAST_LIMIT_CONFIG_KEY
from clickloom.runtime import build_session
from tests.awkward_data import write_edge_case_tables


def get_provided_data_dir(name: str) -> str:
    """Return the path to the named dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a time zone far from UTC, to expose time-zone-dependent results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_without_broadcast(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled, to simulate very large inputs on a cluster."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONFIG_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the smallest provided dataset."""
    return get_provided_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to the largest provided dataset, used for tests of statistical quality."""
    return get_provided_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Generate a dataset of ties, boundary values, nulls and near-identical names, and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)
