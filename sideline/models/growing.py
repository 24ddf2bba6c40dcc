"""Random forest and gradient-boosted tree training. Both are regressors, so a tie is simply a label of 0.5."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.splits import SEED
from sideline.models.binned import Binning, binned_rows
from sideline.models.boosting import fit_boosted_ensemble
from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.model import EVEN_CHANCE
from sideline.operators.training_set import COPIES_COLUMN
from sideline.session import choose_task_count
from sideline.sources.scratch import cached, new_scratch_path

log = logging.getLogger(__name__)

# A forest is sent to every task that scores with it; this many nodes take about 200 MB.
MAX_FOREST_NODES = 5_000_000
# Each MLlib task sends statistics for every node, and caches far more per row than a Parquet split holds.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 500_000
STATISTICS_MB_PER_TASK = 48
# Beyond this depth, caching each row's node ID is cheaper than traversing from the root at every level.
MAX_WALKED_DEPTH = 6
# MLlib's default.
BOOSTING_BINS = 32


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. A game's plays share a label, so deep trees overfit: depth beyond 6 gains little."""

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 32
    features_per_split: str = "all"
    seed: int = SEED

    def params(self) -> dict[str, object]:
        """Return the settings keyed by the run registry's parameter names."""
        return {
            "model_type": "forest",
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "max_bins": self.max_bins,
            "features_per_split": self.features_per_split,
            "random_state": self.seed,
        }

    def inputs_per_split(self, inputs: int) -> int:
        """Return the number of candidate inputs per split, interpreting ``features_per_split`` as MLlib does."""
        subset_sizes = {
            "all": inputs,
            "onethird": inputs / 3,
            "sqrt": math.sqrt(inputs),
            "log2": max(1, math.log2(inputs)),
        }
        subset_sizes["auto"] = subset_sizes["all" if self.trees == 1 else "onethird"]
        strategy = self.features_per_split.lower()
        if strategy in subset_sizes:
            return math.ceil(subset_sizes[strategy])
        count = (
            min(int(strategy), inputs)
            if strategy.isdigit()
            else math.ceil(float(strategy) * inputs)
        )
        if not 0 < count <= inputs:
            raise ValueError(
                f"features_per_split {strategy!r} is neither a positive count nor a share"
            )
        return count


# Inputs that are constant within a game identify it, so trees that consider all of them at every split overfit.
GAME_INPUT_FOREST_SETTINGS = ForestSettings(features_per_split="onethird")


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``trees`` is the maximum; validation error determines how many are kept."""

    trees: int = 16
    max_depth: int = 4
    step_size: float = 0.25
    seed: int = SEED

    def params(self) -> dict[str, object]:
        """Return the settings keyed by the run registry's parameter names."""
        return {
            "model_type": "boosted",
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "step_size": self.step_size,
            "random_state": self.seed,
        }


def check_forest_size(nodes: int, description: str) -> None:
    """Raise ``ValueError`` if a forest is too large to load and send to tasks."""
    if nodes > MAX_FOREST_NODES:
        raise ValueError(
            f"{description} has {nodes} nodes, more than the {MAX_FOREST_NODES} that can be served"
        )


def fit_random_forest(
    train: DataFrame,
    encoding: Encoding,
    settings: ForestSettings = ForestSettings(),
    binning: Binning = binned_rows,
) -> Forest:
    """Fit a random forest to ``win`` on all rows with finite inputs, weighted by ``copies``."""
    return fit_random_forests(train, encoding, [settings], binning)[0]


def fit_random_forests(
    train: DataFrame,
    encoding: Encoding,
    candidates: Sequence[ForestSettings],
    binning: Binning = binned_rows,
) -> list[Forest]:
    """Fit one forest per candidate, as in :func:`fit_random_forest`, preparing the training data once.

    Data that fits in one task is trained with MLlib. Its runtime and cache usage per row and tree are too high for
    larger tables, which use the same algorithm as implemented in :mod:`sideline.models.binned`.
    """
    train = _select_training_data(train, encoding)
    size = train.count()
    if size <= MIN_ROWS_PER_TASK:
        return [
            (
                _fit_forest_with_mllib(train, size, encoding, settings)
                if size
                else _baseline_forest()
            )
            for settings in candidates
        ]
    forests = []
    for (max_bins, seed), group in groupby(
        candidates, lambda settings: (settings.max_bins, settings.seed)
    ):
        forest_params = [
            (
                candidate.trees,
                candidate.max_depth,
                candidate.inputs_per_split(len(encoding.inputs)),
            )
            for candidate in group
        ]
        with binning(train, size, encoding, max_bins, seed) as binned:
            forests += binned.grow_together(forest_params, seed)
    for forest in forests:
        check_forest_size(len(forest.value), "the fitted model")
    return forests


def _fit_forest_with_mllib(
    train: DataFrame, size: int, encoding: Encoding, settings: ForestSettings
) -> Forest:
    estimator = RandomForestRegressor(
        weightCol=COPIES_COLUMN,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.features_per_split,
        cacheNodeIds=settings.max_depth > MAX_WALKED_DEPTH,
        maxMemoryInMB=STATISTICS_MB_PER_TASK,
        seed=settings.seed,
    )
    with cached(_repartition_and_sort_examples(train, size, encoding)) as examples_df:
        return from_mllib(train.sparkSession, estimator.fit(examples_df), encoding)


def fit_boosted_trees(
    train: DataFrame,
    validation: DataFrame,
    encoding: Encoding,
    settings: BoostingSettings = BoostingSettings(),
    binning: Binning = binned_rows,
) -> Forest:
    """Fit gradient-boosted trees to ``win`` and keep the number of trees that minimises the ``validation`` error.

    Data that one task can cache is trained with MLlib. Larger tables use the same algorithm as implemented in
    :mod:`sideline.models.boosting`. Leaf values are scaled so that their mean equals the boosted sum, which lets the
    result be stored and served like any other forest.
    """
    train, validation = (
        _select_training_data(df, encoding) for df in (train, validation)
    )
    size = train.count()
    if not size:
        return _baseline_forest()
    if size <= MAX_ROWS_PER_TASK:
        forest, weights, errors = _boost_with_mllib(
            train, size, validation, encoding, settings
        )
    else:
        with binning(train, size, encoding, BOOSTING_BINS, settings.seed) as binned:
            fitted = fit_boosted_ensemble(
                binned, settings.trees, settings.max_depth, settings.step_size
            )
        forest = fitted.forest()
        weights = fitted.weights
        errors = fitted.errors(validation)
        check_forest_size(len(forest.value), "the fitted model")
    best_tree_count = 1 + int(np.argmin(errors)) if errors else settings.trees
    forest = forest.first_trees(best_tree_count)
    tree_sizes = np.diff(forest.roots, append=len(forest.value))
    return replace(
        forest,
        value=forest.value
        * np.repeat(weights[:best_tree_count], tree_sizes)
        * best_tree_count,
        clipped=True,
    )


def _boost_with_mllib(
    train: DataFrame,
    size: int,
    validation: DataFrame,
    encoding: Encoding,
    settings: BoostingSettings,
) -> tuple[Forest, list[float], list[float]]:
    """Return the fitted trees, their weights, and the error after each tree (empty if ``validation`` is empty)."""
    estimator = GBTRegressor(
        weightCol=COPIES_COLUMN,
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=BOOSTING_BINS,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    with cached(_repartition_and_sort_examples(train, size, encoding)) as examples_df:
        fitted = estimator.fit(examples_df)
    errors = (
        []
        if validation.isEmpty()
        else fitted.evaluateEachIteration(
            _to_mllib_examples(validation, encoding), "squared"
        )
    )
    return (
        from_mllib(train.sparkSession, fitted, encoding),
        fitted.treeWeights,
        list(errors),
    )


def from_mllib(
    spark: SparkSession,
    fitted: RandomForestRegressionModel | GBTRegressionModel,
    encoding: Encoding,
) -> Forest:
    """Convert an MLlib model to a forest via its saved node table, the only way PySpark exposes the nodes."""
    check_forest_size(fitted.totalNumNodes, "the fitted model")
    path = new_scratch_path(spark, "trees")
    fitted.save(path)
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    return Forest.assemble(
        encoding,
        np.bincount(nodes["treeID"]),
        nodes["featureIndex"].to_numpy(),
        nodes["threshold"].to_numpy(),
        np.column_stack([nodes["leftChild"], nodes["rightChild"]]),
        nodes["prediction"].to_numpy(),
    )


def _select_training_data(rows: DataFrame, encoding: Encoding) -> DataFrame:
    return encoding.learnable(rows).select(*encoding.columns, "win", COPIES_COLUMN)


def _baseline_forest() -> Forest:
    log.warning("there are no training rows; the model gives every play an even chance")
    return Forest.constant(EVEN_CHANCE)


def _repartition_and_sort_examples(
    rows: DataFrame, size: int, encoding: Encoding
) -> DataFrame:
    """Repartition the rows evenly and sort within each partition.

    Consecutive rows then tend to reach the same nodes, which makes deep trees several times faster to train. Sorting
    also makes bootstrap weights deterministic, so a partition recomputed after a failure gets the same ones.
    """
    task_count = choose_task_count(
        rows.sparkSession, size, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    return _to_mllib_examples(
        rows.repartition(task_count).sortWithinPartitions(
            *encoding.columns, "win", COPIES_COLUMN
        ),
        encoding,
    )


def _to_mllib_examples(rows: DataFrame, encoding: Encoding) -> DataFrame:
    vector = array_to_vector(F.array(*encoding.values()))
    return rows.select(
        vector.alias("features"),
        F.col("win").alias("label"),
        F.col(COPIES_COLUMN).cast("double"),
    )
