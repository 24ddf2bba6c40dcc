"""Tests for random forest training on synthetic tables too large for a single task."""

import math
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from sideline.models.binned import (
    BOOTSTRAP_COUNTS,
    Bins,
    TreePlan,
    _pack_sums,
    _compute_shard_histograms,
    binned_rows,
    bootstrap_draws,
)
from sideline.models.encoding import Encoding
from sideline.models.growing import (
    ForestSettings,
    from_mllib,
    fit_random_forest,
    fit_random_forests,
)
from sideline.models.training import evaluate_model
from sideline.sources.scratch import materialize
from tests.test_models import INPUTS, make_nonlinear_df


def test_tree_matches_mllib_on_same_bootstrap_sample(spark, monkeypatch):
    monkeypatch.setattr("sideline.models.binned.MIN_ROWS_PER_SHARD", 2_000)
    rng = np.random.default_rng(0)
    num_rows = 6_000
    encoding = Encoding(list("abcd"))
    train_pdf = pd.DataFrame(
        rng.integers(0, [30, 2, 1, 12], (num_rows, 4)), columns=encoding.inputs
    )
    train_pdf = train_pdf.assign(
        win=rng.random(num_rows) * (train_pdf["a"] + train_pdf["d"]) / 40,
        copies=rng.integers(1, 4, num_rows),
    )
    train_df = spark.createDataFrame(train_pdf)
    with binned_rows(train_df, num_rows, encoding, max_bins=32, seed=7) as binned:
        forest = binned.grow(tree_count=2, max_depth=7, inputs_per_split=4, seed=7)

    sharded = train_df.repartition(3).sortWithinPartitions(
        F.xxhash64(*train_df.columns)
    )
    sharded = sharded.withColumn("shard", F.spark_partition_id()).toPandas()
    for tree_index in range(2):
        draws = [
            bootstrap_draws(7, tree_index, shard, len(shard_pdf))
            for shard, shard_pdf in sharded.groupby("shard")
        ]
        sample_pdf = sharded.assign(
            copies=sharded["copies"] * BOOTSTRAP_COUNTS[np.concatenate(draws)]
        ).query("copies > 0")
        mllib_model = RandomForestRegressor(
            numTrees=1, maxDepth=7, bootstrap=False, labelCol="win", weightCol="copies"
        ).fit(
            VectorAssembler(inputCols=encoding.inputs, outputCol="features").transform(
                spark.createDataFrame(sample_pdf)
            )
        )
        binned_model, mllib_model = forest.from_trees(
            forest.to_trees().take([tree_index])
        ), from_mllib(spark, mllib_model, encoding)
        predictions = [
            tree.predict(sample_pdf[tree.encoding.inputs].to_numpy(float).T)
            for tree in (binned_model, mllib_model)
        ]
        np.testing.assert_allclose(*predictions, atol=1e-9)


def test_bootstrap_samples_are_poisson_and_independent():
    counts = np.array(
        [
            BOOTSTRAP_COUNTS[bootstrap_draws(42, tree, shard, 200_001)]
            for tree in (0, 1)
            for shard in (0, 1)
        ]
    )
    np.testing.assert_allclose(np.cov(counts), np.eye(4), atol=0.02)
    np.testing.assert_allclose((counts == 0).mean(axis=1), math.exp(-1), atol=0.005)


def test_large_table_with_extreme_values_trains_without_mllib_cache(spark, monkeypatch):
    monkeypatch.delattr("sideline.models.growing.RandomForestRegressor")
    corrupted_noise = F.coalesce(
        F.get(
            F.lit([math.inf, math.nan, 1.7e308, -1.7e308]),
            (F.col("id") % 40).cast("int"),
        ),
        "noise",
    )
    train_df = make_nonlinear_df(spark, seed=1, size=60_000).withColumn(
        "noise", corrupted_noise
    )
    forest = fit_random_forest(
        train_df, INPUTS, ForestSettings(trees=12, features_per_split="2")
    )
    assert len(forest.roots) == 12 and set(forest.feature[forest.roots]) == {0, 1}
    assert (
        evaluate_model(forest, make_nonlinear_df(spark, seed=20), ["accuracy"])
        .first()
        .accuracy
        > 0.95
    )
    assert (
        forest.score(train_df).filter(F.col("win_prob").between(0, 1)).count() == 60_000
    )


def test_constant_features_predict_weighted_mean(spark):
    is_win = F.col("id") % 2 == 0
    labels = {
        "win": F.when(is_win, 1.0).otherwise(0.5),
        "copies": F.when(is_win, 4).otherwise(1),
    }
    train_df = spark.range(30_000).withColumns(
        dict.fromkeys(INPUTS.inputs, F.lit(0.0)) | labels
    )
    assert fit_random_forest(
        train_df, INPUTS, ForestSettings(trees=3)
    ).value == pytest.approx([0.9] * 3, abs=0.01)


@pytest.mark.parametrize(
    ("rule", "count"),
    [
        ("all", 16),
        ("onethird", 6),
        ("auto", 6),
        ("sqrt", 4),
        ("log2", 4),
        ("0.5", 8),
        ("99", 16),
    ],
)
def test_inputs_per_split(rule, count):
    assert ForestSettings(features_per_split=rule).inputs_per_split(16) == count


def test_candidates_share_one_job_per_level_and_match_separate_fits(spark):
    train_df = make_nonlinear_df(spark, seed=1, size=30_000)
    candidates = [
        ForestSettings(2, 1),
        ForestSettings(3, 2, features_per_split="2"),
        ForestSettings(1, 0),
    ]
    with patch(
        "sideline.models.binned.materialize", wraps=materialize
    ) as materialize_spy:
        forests = fit_random_forests(train_df, INPUTS, candidates)
    assert materialize_spy.call_count == 2
    for settings, forest in zip(candidates, forests, strict=True):
        assert (
            forest.to_trees()
            == fit_random_forest(train_df, INPUTS, settings).to_trees()
        )


@pytest.mark.parametrize(
    ("labels", "most_copies", "is_counted"),
    [
        ([0, 0.5, 1], 3, True),
        ([0, 0.5, 1], 10**6, False),
        ([0, 0.25, 1], 3, False),
        ([-1, 1], 3, False),
    ],
)
def test_label_sums_use_integer_counts_when_exact(labels, most_copies, is_counted):
    rng = np.random.default_rng(0)
    num_rows = 60_001
    bins = Bins([np.array([0.5, 1.5]), np.array([0.5])])
    codes = bins.codes(rng.integers(0, 3, (2, num_rows)))
    row_sums = rng.integers(1, most_copies + 1, num_rows) * (
        1 + 1j * rng.choice(labels, num_rows)
    )
    assert (_pack_sums(row_sums).dtype == np.uint64) == is_counted

    batch = pa.record_batch(
        {"shard": [5], "codes": [codes.tobytes()], "sums": [row_sums.tobytes()]}
    )
    [histograms] = _compute_shard_histograms(
        bins, [TreePlan(0, 1, 2)], {0: []}, 7, iter([batch])
    )
    sampled_sums = row_sums * BOOTSTRAP_COUNTS[bootstrap_draws(7, 0, 5, num_rows)]
    left_sums = [
        sampled_sums[codes[feature] <= code].sum()
        for feature, code in [(0, 0), (0, 1), (1, 0)]
    ]
    assert np.frombuffer(histograms["sums"][0].as_py(), complex).tolist() == [
        sampled_sums.sum(),
        *left_sums,
    ]
