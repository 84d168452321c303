"""Shared fixtures for the Spark session, test datasets and query planner settings."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_INPUT_CONF, override_spark_conf
from tests.variants import (
    write_empty_dataset,
    write_extreme_dataset,
    write_skewed_dataset,
)
from wardflow.session import build_session
from wardflow.storage.lake import Lake


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.retainedExecutions": "5",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "root"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def skewed_dir(tiny_dir, tmp_path_factory) -> str:
    return write_skewed_dataset(tiny_dir, tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="session")
def extreme_dir(tiny_dir, tmp_path_factory) -> str:
    return write_extreme_dataset(tiny_dir, tmp_path_factory.mktemp("extreme"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_dataset(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_plans(spark) -> Iterator[None]:
    """Force the query plans Spark would use for large inputs."""
    with override_spark_conf(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def both_plans(spark, request) -> Iterator[None]:
    """Run a test with both small-input and large-input query plans."""
    with override_spark_conf(
        spark, LARGE_INPUT_CONF if request.param == "large" else {}
    ):
        yield
