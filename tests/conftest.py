"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from ridegauge.operators.spatial import ShapeIndex
from ridegauge.operators.zones import index_zones
from ridegauge.session import build_session, local_settings
from tests import odd_city
from tests.rows import TWO_SQUARES, table

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that mimics a cluster, with a shared checkpoint directory and one retry per task."""
    resource_conf = local_settings(4) | {
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
    }
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "ridegauge-tests", "local[*,2]", resource_conf | checkpoint_conf
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory that holds the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables from `odd_city` to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("odd_city")
    odd_city.write_tables(data_dir, odd_city.build_tables())
    return str(data_dir)


@pytest.fixture(scope="session")
def two_squares(spark) -> ShapeIndex:
    return index_zones(table(spark, "zones", TWO_SQUARES))


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles keep several partitions, as they would on a cluster."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)
