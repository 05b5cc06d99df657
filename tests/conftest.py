"""Shared Spark session and source table fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from firstuse.operators.joins import BROADCAST_BYTES_SETTING
from firstuse.operators.ordering import MIN_RANGE_ROWS_SETTING
from firstuse.session import build_session
from firstuse.sources.tables import Tables
from tests.builders import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Provide a non-UTC session that splits even small inputs into many range partitions."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        MIN_RANGE_ROWS_SETTING: "200",
    }
    session = build_session("firstuse-tests", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    configure({BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


def _table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _table_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _table_folder("sf0.01")


@pytest.fixture(scope="session")
def tables(spark, data_dir) -> Tables:
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, output_dir)
    return str(output_dir)
