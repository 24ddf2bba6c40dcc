"""Tests for training multiple forests with shared preprocessing, using synthetic data."""

import math
from unittest.mock import patch

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.models import binned, studies
from sideline.models.encoding import Encoding
from sideline.models.growing import ForestSettings
from sideline.models.overlapping import FitSpec, fit_overlapping_forests
from sideline.schemas import FEATURES
from tests.test_models import make_nonlinear_df

SHALLOW_FOREST = ForestSettings(trees=3, max_depth=2)


def make_seasons_df(spark: SparkSession) -> DataFrame:
    """Build four seasons of 15,000 plays where the leading team always wins. Each season has a distinct location."""
    season = (2000 + F.col("id") % 4).cast("int")
    columns = dict.fromkeys(FEATURES, F.lit(1.0)) | {
        "season": season,
        "location": season.cast("string"),
        "score_diff": F.col("id") % 7 - 3,
        "win": (F.col("id") % 7 > 3).cast("double"),
        "game_id": (F.col("id") % 100).cast("string"),
        "copies": F.lit(1),
    }
    return spark.range(60_000).withColumns(columns)


def test_backtest_shards_data_once_and_trains_only_on_prior_seasons(spark):
    df = make_seasons_df(spark).withColumn(
        "win", F.col("win") * (F.col("season") - 1999) / 4
    )
    with patch.object(binned, "_shards", wraps=binned._shards) as shards_spy:
        scored_df = studies.run_walk_forward_backtest(
            df, seasons_per_block=1, settings=ForestSettings(trees=3, max_depth=1)
        )
    assert shards_spy.call_count == 1
    avg_leading_prob = F.avg(F.when(F.col("score_diff") > 0, F.col("win_prob")))
    actual = sorted(
        scored_df.groupBy("season", "trained_through")
        .agg(F.count("*"), avg_leading_prob)
        .collect()
    )
    expected = [
        (2001, 2000, 15_000, 0.25),
        (2002, 2001, 15_000, 0.375),
        (2003, 2002, 15_000, 0.5),
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=0.01)


def test_binned_subset_is_filtered_and_rebinned(spark):
    df = spark.range(900).withColumns(
        {"kept": F.col("id") % 3 == 0, "win": F.col("id") * 1.0, "copies": F.lit(1)}
    )
    fine_bins = binned.Bins([np.array([0.5]), np.arange(0.0, 900, 3)])
    coarse_edges = np.array([6.0, 300.0, 897.0])
    with (
        binned.rows_in_bins(
            df, 900, Encoding(["kept=true", "id"]), fine_bins
        ) as dataset,
        dataset.part(
            "kept=true", Encoding(["id"]), binned.Bins([coarse_edges])
        ) as subset,
    ):
        (block,) = subset.shards.collect()
    ids = np.frombuffer(block.sums, complex).imag
    assert sorted(ids) == list(range(0, 900, 3))
    assert list(block.codes) == list(coarse_edges.searchsorted(ids))


def test_row_with_infinite_feature_is_excluded_only_from_models_using_that_feature(
    spark,
):
    df = make_nonlinear_df(spark, seed=1, size=60_000)
    df = df.withColumn(
        "noise", F.when(F.col("win") == 1, math.inf).otherwise(F.col("noise"))
    )
    xy_forest, noise_forest = fit_overlapping_forests(
        df,
        [FitSpec(F.lit(True), features) for features in (["x", "y"], ["noise", "x"])],
        SHALLOW_FOREST,
    )
    assert xy_forest.predict(np.array([[0.9], [900.0]]))[0] > 0.9
    assert not noise_forest.value.any()


def test_feature_ablation_shards_data_once_and_selects_features_per_step(spark):
    df = make_seasons_df(spark).withColumn(
        "subset", F.when(F.col("season") < 2003, "train").otherwise("test")
    )
    with patch.object(binned, "_shards", wraps=binned._shards) as shards_spy:
        ablation_df = studies.run_feature_ablation(
            df, [["down", "location"], ["score_diff"]], SHALLOW_FOREST
        )
    assert shards_spy.call_count == 1
    actual = sorted(
        ablation_df.select("step", "feature_count", "test_games", "r2").collect()
    )
    np.testing.assert_allclose(
        actual, [(1, 2, 25, 0), (2, 3, 25, 1)], rtol=0, atol=0.01
    )
