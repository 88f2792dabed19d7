"""Shared fixtures for the Spark session and input table folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hearthline.session import build_session
from tests.support.tables import MessyTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Small queries finish before the optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Jobs must be correct under Spark's default, even though `build_session` disables it.
        "spark.sql.unionOutputPartitioning": "true",
        # Vectored reads are not included in the file system's bytes-read metric.
        "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("hearthline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Set session options for one test and restore them afterwards."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            original_options.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_options.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder of realistic sample tables, with about 15,000 shelter rows."""
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the folder of tables ten times the sample size, for accuracy tests."""
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return MessyTableGenerator(seed=1).all()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, messy_tables) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(messy_tables, [])
    )


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
