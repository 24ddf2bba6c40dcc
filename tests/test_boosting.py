"""Tests for gradient-boosted trees on synthetic tables too large for MLlib's cache."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.models.binned import binned_rows, shared_binning
from sideline.models.encoding import Encoding
from sideline.models.growing import (
    BoostingSettings,
    ForestSettings,
    fit_boosted_trees,
    fit_random_forest,
)
from sideline.models.training import evaluate_model
from sideline.session import run_concurrently
from tests.test_models import INPUTS, make_nonlinear_df

LETTER_ENCODING = Encoding(list("abcd"))


def make_low_cardinality_df(
    spark: SparkSession, seed: int, num_rows: int = 4_000
) -> DataFrame:
    """Generate data where each feature value gets its own bin, so thresholds do not depend on sampling."""
    rng = np.random.default_rng(seed)
    features_pdf = pd.DataFrame(
        rng.integers(0, [30, 2, 1, 12], (num_rows, 4)), columns=LETTER_ENCODING.inputs
    )
    labels = (
        rng.random(num_rows)
        * features_pdf["b"]
        * (features_pdf["a"] + features_pdf["d"])
        / 40
    )
    return spark.createDataFrame(
        features_pdf.assign(win=labels, copies=rng.integers(1, 4, num_rows))
    )


@pytest.mark.parametrize(
    ("settings", "collected_sums", "kept"),
    [
        (BoostingSettings(3, 3), 64, 3),
        (BoostingSettings(2, 2), 2, 2),
        (BoostingSettings(2, 1, step_size=1.0), 64, 1),
    ],
)
def test_binned_boosting_matches_mllib(
    spark, monkeypatch, settings, collected_sums, kept
):
    train_df = make_low_cardinality_df(spark, seed=0)
    validation_df = make_low_cardinality_df(spark, seed=1)
    if kept < settings.trees:
        validation_df = validation_df.withColumn("win", F.col("b") / 4)
    mllib_model = fit_boosted_trees(train_df, validation_df, LETTER_ENCODING, settings)
    monkeypatch.setattr("sideline.models.growing.MAX_ROWS_PER_TASK", 1)
    monkeypatch.setattr("sideline.models.binned.MIN_ROWS_PER_SHARD", 1_000)
    monkeypatch.setattr("sideline.models.boosting.MAX_COLLECTED_SUMS", collected_sums)
    monkeypatch.delattr("sideline.models.growing.GBTRegressor")
    binned_model = fit_boosted_trees(train_df, validation_df, LETTER_ENCODING, settings)
    features = train_df.select(*LETTER_ENCODING.inputs).toPandas().to_numpy(float).T
    assert len(binned_model.roots) == len(mllib_model.roots) == kept
    np.testing.assert_allclose(
        binned_model.predict(features), mllib_model.predict(features), atol=1e-9
    )


def test_large_table_is_binned_once_for_forest_and_boosted_trees(spark, monkeypatch):
    monkeypatch.delattr("sideline.models.growing.GBTRegressor")
    train_df = make_nonlinear_df(spark, seed=1, size=500_001)
    with patch(
        "sideline.models.binned.binned_rows", wraps=binned_rows
    ) as binned_rows_spy, shared_binning() as binning:
        models = run_concurrently(
            spark,
            lambda: fit_random_forest(train_df, INPUTS, ForestSettings(2, 2), binning),
            lambda: fit_boosted_trees(
                train_df, train_df.limit(0), INPUTS, BoostingSettings(2, 2), binning
            ),
        )
    assert binned_rows_spy.call_count == 1
    for model in models:
        assert len(model.roots) == 2
        assert (
            evaluate_model(model, make_nonlinear_df(spark, seed=20), ["accuracy"])
            .first()
            .accuracy
            > 0.95
        )
