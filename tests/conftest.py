"""Shared fixtures for the Spark session and raw test data."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support.extracts import Extract, corrupt_extract
from tests.support.options import NO_BROADCAST, options_set
from tillhouse import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # For hundreds of tiny queries, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(spark, data_dir) -> Extract:
    return Extract(spark, data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample(spark, data_dir) -> Extract:
    return Extract(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(spark, data_dir) -> Extract:
    return Extract(spark, data_dir / "sf0.1")


@pytest.fixture(scope="session")
def soiled(spark, data_dir, tmp_path_factory) -> Extract:
    """Return the sample extract corrupted with far more nulls, duplicates and invalid values than real data has."""
    corrupted_dir = tmp_path_factory.mktemp("soiled")
    corrupt_extract(data_dir / "sf0.01", corrupted_dir)
    return Extract(spark, corrupted_dir)


@pytest.fixture
def mart_dir(tmp_path) -> str:
    return str(tmp_path / "mart")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL options for the duration of one test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(options_set(spark, options))


@pytest.fixture
def without_broadcast(configure):
    configure(NO_BROADCAST)
