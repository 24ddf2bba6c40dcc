"""Experiments that fit or evaluate multiple models. Each takes materialized training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, batched, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.metrics import metric_aggregates, weighted_mean
from sideline.functions.splits import assign_fold
from sideline.models.binned import shared_binning
from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.growing import (
    BoostingSettings,
    ForestSettings,
    fit_boosted_trees,
    fit_random_forest,
    fit_random_forests,
)
from sideline.models.model import EVEN_CHANCE, Model
from sideline.models.network import Network, NetworkSettings, train_network
from sideline.models.overlapping import FitSpec, fit_overlapping_forests
from sideline.models.ranked import ranked_metrics
from sideline.models.training import METRICS, score_with_models, subset
from sideline.operators.auc import compute_exact_auc
from sideline.operators.training_set import COPIES_COLUMN
from sideline.schemas import FEATURES
from sideline.session import map_concurrently, run_concurrently
from sideline.sources.scratch import materialize
from sideline.sources.tables import create_small_dataframe, repartition_small_scan

N_FOLDS = 3
TREE_COUNTS = (20, 100)
DEPTHS = (3, 6, 10)
SEASONS_PER_BLOCK = 3

FEATURE_GROUPS = [
    ["score_diff"],
    ["qtr", "time_seconds", "time_seconds_total"],
    ["down", "ydstogo", "yardline_100"],
    ["posteam_timeouts_remaining", "defteam_timeouts_remaining"],
    ["posteam_score", "defteam_score", "posteam_is_home", "location"],
]

ARCHITECTURES = {
    "forest": ForestSettings(),
    "network": NetworkSettings(),
    "boosted": BoostingSettings(),
}


def cross_validate_forests(
    df: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = N_FOLDS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute out-of-fold error for a grid of tree counts and depths, fitting each combination separately per fold."""
    fold = assign_fold("game_id", folds=num_folds, seed=settings.seed)
    param_grid = {
        f"{num_trees}x{depth}": (num_trees, depth)
        for num_trees, depth in product(tree_counts, depths)
    }

    def predict_fold(fold_index: int) -> DataFrame:
        train_df = df.filter(fold != fold_index)
        grid_settings = [
            replace(settings, trees=num_trees, max_depth=depth)
            for num_trees, depth in param_grid.values()
        ]
        forests = dict(
            zip(
                param_grid,
                fit_random_forests(
                    train_df, Encoding.learn(train_df, FEATURES), grid_settings
                ),
            )
        )
        return score_with_models("setting", forests, df.filter(fold == fold_index))

    predictions = reduce(
        DataFrame.unionByName,
        map_concurrently(df.sparkSession, predict_fold, range(num_folds)),
    )
    metrics_df = predictions.groupBy("setting").agg(
        *metric_aggregates("row_count", "mse", "r2", weight=COPIES_COLUMN)
    )
    grid_df = create_small_dataframe(
        df.sparkSession,
        [
            {"setting": name, "tree_count": num_trees, "max_depth": depth}
            for name, (num_trees, depth) in param_grid.items()
        ],
        {"setting": "string", "tree_count": "int", "max_depth": "int"},
    )
    return (
        grid_df.join(metrics_df, "setting", "left")
        .fillna(0, ["row_count"])
        .drop("setting")
    )


def fit_architectures(df: DataFrame) -> dict[str, Model]:
    """Fit a constant baseline, a random forest, a neural network and boosted trees on the ``train`` subset."""
    train_df = subset(df, "train")
    validation_df = subset(df, "validation")
    encoding = Encoding.learn(train_df, FEATURES)
    win_rate = train_df.agg(
        F.coalesce(
            weighted_mean(F.col("win"), F.col(COPIES_COLUMN)), F.lit(EVEN_CHANCE)
        )
    ).first()[0]
    with shared_binning() as binning:
        trainers = {
            "network": lambda: train_network(
                train_df, encoding, ARCHITECTURES["network"]
            )[-1],
            "boosted": lambda: fit_boosted_trees(
                train_df, validation_df, encoding, ARCHITECTURES["boosted"], binning
            ),
            "forest": lambda: fit_random_forest(
                train_df, encoding, ARCHITECTURES["forest"], binning
            ),
            "constant": lambda: Forest.constant(win_rate),
        }
        return dict(
            zip(trainers, run_concurrently(df.sparkSession, *trainers.values()))
        )


def evaluate_models(models: Mapping[str, Model], test_df: DataFrame) -> DataFrame:
    """Return one row per ``model`` with its metrics on the same test set. Metrics are null if the test set is empty."""
    predictions = materialize(
        score_with_models("model", models, test_df, keep=["game_id"]),
        "test-predictions",
    )
    metrics_df = predictions.groupBy("model").agg(
        F.count_distinct("game_id").alias("test_games"),
        F.sum(COPIES_COLUMN).alias("test_rows"),
        *metric_aggregates(*METRICS, weight=COPIES_COLUMN),
    )
    auc_df = compute_exact_auc(predictions, ["model"], weight=COPIES_COLUMN).select(
        "model", "auc"
    )
    models_df = create_small_dataframe(
        test_df.sparkSession, [{"model": name} for name in models], {"model": "string"}
    )
    return (
        models_df.join(metrics_df, "model", "left")
        .join(auc_df, "model", "left")
        .fillna(0, ["test_games", "test_rows"])
    )


def run_feature_ablation(
    df: DataFrame,
    feature_groups: Sequence[Sequence[str]] = FEATURE_GROUPS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add feature groups cumulatively, and report the forest's test error and MSE reduction at each step."""
    spark = df.sparkSession
    train_df = subset(df, "train")
    features_by_step = dict(enumerate(accumulate(map(list, feature_groups)), start=1))
    forests = fit_overlapping_forests(
        train_df,
        [FitSpec(F.lit(True), features) for features in features_by_step.values()],
        settings,
    )
    predictions = score_with_models(
        "step",
        dict(zip(features_by_step, forests)),
        subset(df, "test"),
        keep=["game_id"],
    )
    metrics_df = predictions.groupBy("step").agg(
        F.count_distinct("game_id").alias("test_games"),
        *metric_aggregates("mse", "r2", weight=COPIES_COLUMN),
    )
    steps_df = create_small_dataframe(
        spark,
        [
            {"step": step, "feature_count": len(features)}
            for step, features in features_by_step.items()
        ],
        {"step": "int", "feature_count": "int"},
    )
    mse_gain = F.lag("mse").over(Window.orderBy("step")) - F.col("mse")
    return (
        steps_df.join(metrics_df, "step", "left")
        .fillna(0, ["test_games"])
        .withColumn("mse_gain", mse_gain)
    )


def run_walk_forward_backtest(
    df: DataFrame,
    seasons_per_block: int = SEASONS_PER_BLOCK,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each block of seasons after the first with a forest trained only on earlier blocks."""
    season = F.col("season")
    seasons = sorted(row.season for row in df.select(season).distinct().collect())
    cutoffs = [block[-1] for block in batched(seasons, seasons_per_block)][:-1]
    if not cutoffs:
        return df.limit(0).withColumns(
            {"win_prob": F.lit(EVEN_CHANCE), "trained_through": season}
        )
    forests = fit_overlapping_forests(
        df, [FitSpec(season <= cutoff, list(FEATURES)) for cutoff in cutoffs], settings
    )
    joint_encoding = Encoding.joint(
        [Encoding(["season"]), *(forest.encoding for forest in forests)]
    )
    scored_df = _WalkForwardScorer(joint_encoding, cutoffs, forests).score(
        repartition_small_scan(df.filter(season > cutoffs[0]))
    )
    return scored_df.withColumn(
        "trained_through",
        F.coalesce(*[F.when(season > cutoff, cutoff) for cutoff in reversed(cutoffs)]),
    )


@dataclass(frozen=True, eq=False)
class _WalkForwardScorer(Model):
    """Scores each row with the latest forest trained only on earlier seasons. The season must be the first input."""

    ends: Sequence[int]
    forests: Sequence[Forest]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        forest_indices = np.searchsorted(self.ends, inputs[0]) - 1
        predictions = np.full(inputs.shape[1], EVEN_CHANCE)
        for forest_index, forest in enumerate(self.forests):
            row_indices = np.flatnonzero(forest_indices == forest_index)
            if row_indices.size:
                predictions[row_indices] = forest.predict(
                    inputs[
                        np.ix_(forest.encoding.places_in(self.encoding), row_indices)
                    ]
                )
        return predictions


def compute_epoch_history(networks: Sequence[Network], df: DataFrame) -> DataFrame:
    """Compute the network's exact log loss, accuracy and AUC after each epoch on the training and validation sets."""
    join_keys = ["epoch", "subset"]
    train_val_df = df.filter(F.col("subset") != "test")
    metrics_df = ranked_metrics(networks, train_val_df, ["log_loss", "accuracy"])
    metrics_df = metrics_df.withColumn("epoch", (F.col("model") + 1).cast("int")).drop(
        "model"
    )
    expected_keys_df = create_small_dataframe(
        df.sparkSession,
        [
            dict(zip(join_keys, pair))
            for pair in product(range(1, len(networks) + 1), ("train", "validation"))
        ],
        {"epoch": "int", "subset": "string"},
    )
    return expected_keys_df.join(metrics_df, join_keys, "left").fillna(0, ["row_count"])


def evaluate_by_subset(model: Model, df: DataFrame) -> DataFrame:
    """Compute a model's standard metrics and exact AUC for each ``subset``."""
    predictions = materialize(
        score_with_models("model", {"model": model}, df, keep=["subset"]), "predictions"
    )
    metrics_df = predictions.groupBy("subset").agg(
        *metric_aggregates("row_count", *METRICS, weight=COPIES_COLUMN)
    )
    return metrics_df.join(
        compute_exact_auc(predictions, ["subset"], weight=COPIES_COLUMN).select(
            "subset", "auc"
        ),
        "subset",
    )
