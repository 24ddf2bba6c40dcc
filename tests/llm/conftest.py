"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from sideline.llm.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge-case documents: nulls in every column, empty and very long texts, duplicate IDs and duplicate rows."""
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    """Empty documents DataFrame."""
    return make_documents_df(spark, [])


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcast joins."""
    config_keys = [BROADCAST_BYTES_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
