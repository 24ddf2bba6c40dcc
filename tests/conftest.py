"""Shared SparkSession and sample dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sideline.models.registry import Registry
from sideline.operators.ordering import MIN_SLICE_ROWS_SETTING
from sideline.session import build_session
from tests.builders import register_run, make_stump
from tests.samples import make_corrupted_copy


def sample_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local SparkSession with a time zone far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to a sample dataset of about 10 games."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a sample dataset of about 100 games."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a sample dataset of about 1,000 games."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def dirty_data(medium_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy of the medium dataset with many more nulls, duplicates and conflicts, skewed so one game has a third of the rows."""
    return make_corrupted_copy(medium_data, tmp_path_factory.mktemp("dirty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small inputs exercise the large-group window logic."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(scope="session")
def stump_registry(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to a model registry with one decision stump, which predicts 0.75 for a leading team and 0.25 otherwise."""
    registry = Registry(spark, str(tmp_path_factory.mktemp("registry")))
    register_run(registry, make_stump(), r2=0.3)
    return registry.folder
