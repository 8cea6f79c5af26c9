"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from onblock.session import create_session
from onblock.sources.layers import Lakehouse, create_scratch_lakehouse
from tests import awkward
from tests.rows import write_data_dir

pytest.register_assert_rewrite("tests.comparison", "tests.open_results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # The library must also split skewed keys under this Spark default.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    session = create_session("onblock-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_conf = spark.conf.getAll
    changed_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield apply_settings
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def lakehouse(spark: SparkSession) -> Lakehouse:
    return create_scratch_lakehouse(spark)


def _data_dir(scale: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
