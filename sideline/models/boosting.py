"""Gradient-boosted tree training on binned rows, with one Spark aggregation per level of each tree.

Uses MLlib's algorithm for squared error: the first tree fits the labels, and each later tree fits the negative
gradient. MLlib caches every row as objects and re-caches its prediction after every tree. This implementation caches
only the compact shards, and each task recomputes the residuals by evaluating the fitted trees with row bitmasks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.models.binned import (
    BinnedRows,
    Bins,
    Shard,
    Tree,
    assemble,
    find_best_splits,
    summed_nodes,
    derive_sibling_sums,
)
from sideline.models.encoding import Encoding
from sideline.models.forest import LEAF, Forest
from sideline.models.model import as_matrix
from sideline.operators.training_set import COPIES_COLUMN

# Above this many shards, partial sums are pre-aggregated on the executors before being collected.
MAX_COLLECTED_SUMS = 64
BRANCH_ROW_SCHEMA = "branch bigint, sums binary"


@dataclass(frozen=True, eq=False)
class BoostedEnsemble:
    """A tree ensemble whose prediction is the weighted sum of its trees' leaf values."""

    encoding: Encoding
    bins: Bins
    max_depth: int
    trees: Sequence[Tree]
    weights: Sequence[float]

    def forest(self) -> Forest:
        """Return the trees as a forest with unweighted leaf values."""
        return assemble(self.trees, self.encoding, self.bins, self.max_depth)

    def errors(self, df: DataFrame) -> list[float]:
        """Return the sum of squared errors after each tree, or ``[]`` if ``df`` is empty. Inputs must be finite."""

        def compute_batch_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *inputs, labels, sample_weights = as_matrix(batch.columns)
                predictions = np.cumsum(
                    list(self.steps(Shard(self.bins, self.bins.codes(inputs)))), axis=0
                )
                errors = (labels - predictions) ** 2 @ sample_weights
                yield pa.record_batch({"tree": np.arange(len(errors)), "error": errors})

        errors_df = df.select(*self.encoding.values(), "win", COPIES_COLUMN).mapInArrow(
            compute_batch_errors, "tree bigint, error double"
        )
        return [
            error
            for _, error in sorted(
                errors_df.groupBy("tree").agg(F.sum("error")).collect()
            )
        ]

    def steps(self, shard: Shard) -> Iterator[np.ndarray]:
        """Yield each tree's weighted contribution to the prediction for every row."""
        for tree, weight in zip(self.trees, self.weights):
            last_level_means = tree[-1]["child_means"][
                tree[-1]["candidate"] != LEAF
            ].ravel()
            means = [*(level["mean"] for level in tree), last_level_means]
            level_offsets, values = np.cumsum(
                [0, *map(len, tree)]
            ).tolist(), weight * np.concatenate(means)
            leaves = (
                (level_offsets[depth] + node, row_mask)
                for depth, node, row_mask in shard.leaves(tree)
            )
            yield values.take(shard.numbers(leaves, len(values))[1])


def fit_boosted_ensemble(
    binned: BinnedRows, tree_count: int, max_depth: int, step_size: float
) -> BoostedEnsemble:
    """Fit each tree to the residuals of the previous trees, without subsampling rows."""
    # The gradient of the squared error is twice the residual.
    trees = []
    weights = [1.0, *[2 * step_size] * (tree_count - 1)]
    fitted = BoostedEnsemble(binned.encoding, binned.bins, max_depth, trees, weights)
    for _ in weights:
        trees.append(_fit_next_tree(binned, fitted))
    return fitted


def _fit_next_tree(binned: BinnedRows, fitted: BoostedEnsemble) -> Tree:
    sums = _level_sums(binned, fitted, [])
    tree = [find_best_splits(sums, fitted.max_depth > 0)]
    while len(tree) < fitted.max_depth and summed_nodes(tree):
        sums = derive_sibling_sums(
            _level_sums(binned, fitted, tree),
            sums[tree[-1]["candidate"] != LEAF],
            tree[-1],
        )
        tree.append(find_best_splits(sums, True))
    return tree


def _level_sums(binned: BinnedRows, fitted: BoostedEnsemble, tree: Tree) -> np.ndarray:
    sums_df = binned.shards.mapInArrow(
        partial(_sum_residuals, fitted, tree), BRANCH_ROW_SCHEMA
    )
    if binned.shard_count > MAX_COLLECTED_SUMS:
        sums_df = sums_df.groupBy("branch").applyInArrow(
            _merge_branch_sums, BRANCH_ROW_SCHEMA
        )
    return sum(
        np.frombuffer(sums, complex) for _, sums in sorted(sums_df.collect())
    ).reshape(summed_nodes(tree), -1)


def _sum_residuals(
    fitted: BoostedEnsemble, tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (unpacked := Shard.unpack(fitted.bins, batches)):
        return
    shard_id, shard, row_sums = unpacked
    predictions = np.zeros(len(row_sums))
    for contribution in fitted.steps(shard):
        predictions += contribution
    row_sums.imag -= row_sums.real * predictions
    sums = shard.level_sums(tree, summed_nodes(tree), row_sums.take)
    yield pa.record_batch(
        {"branch": [shard_id % MAX_COLLECTED_SUMS], "sums": [sums.tobytes()]}
    )


def _merge_branch_sums(parts: pa.Table) -> pa.Table:
    """Add the partial sums in sorted order, so floating-point rounding does not depend on arrival order."""
    total = sum(
        np.frombuffer(sums, complex) for sums in sorted(parts["sums"].to_pylist())
    )
    return pa.table({"branch": parts["branch"][:1], "sums": [total.tobytes()]})
