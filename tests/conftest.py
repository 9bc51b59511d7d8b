"""Shared fixtures for the Spark session, sample tables and an empty per-test warehouse."""

import os
from pathlib import Path

import pytest

from tests.helpers import connect_duckdb
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tillhouse-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--sample"))


@pytest.fixture(scope="session")
def duck(sample):
    with connect_duckdb(sample) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
