"""Storage format and scoring for tree ensembles, independent of how they were trained."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from sideline.models.encoding import Encoding
from sideline.models.model import Model

NODE_FIELDS = ["feature", "threshold", "left_child", "right_child", "leaf_value"]
LEAF = -1

TOP_LEVELS = 6
EXITS = 2**TOP_LEVELS
ALL_EXITS_MASK = np.uint64(2**EXITS - 1)

# Rows and trees are scored in blocks whose working arrays fit in the CPU cache.
TREES_PER_BLOCK = 128
ROWS_PER_BLOCK = 384


@dataclass(frozen=True, eq=False)
class Forest(Model):
    """A tree ensemble that predicts the mean leaf value. The nodes of all trees are concatenated in parallel arrays.

    A row goes to ``children[node, 0]`` if its input ``feature[node]`` is at most ``threshold[node]``, and otherwise
    to ``children[node, 1]``. Both children of a leaf point to the leaf itself. ``clipped`` clips the mean to [0, 1].
    """

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    clipped: bool = False

    @classmethod
    def assemble(
        cls,
        encoding: Encoding,
        tree_sizes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        children: np.ndarray,
        value: np.ndarray,
    ) -> "Forest":
        """Build a forest from node arrays. ``children`` are relative to each tree's root, or ``LEAF`` for leaves."""
        if (
            not tree_sizes.all()
            or (children >= np.repeat(tree_sizes, tree_sizes)[:, None]).any()
        ):
            raise ValueError(
                "a tree is empty or points to a node that it does not have"
            )
        roots = np.cumsum(tree_sizes) - tree_sizes
        global_children = np.where(
            children == LEAF,
            np.arange(len(value))[:, None],
            children + np.repeat(roots, tree_sizes)[:, None],
        )
        depths = np.array(
            [
                _tree_depth(global_children, root, size)
                for root, size in zip(roots, tree_sizes)
            ]
        )
        return cls(
            encoding,
            roots,
            depths,
            np.maximum(feature, 0).astype(np.intp),
            threshold,
            global_children,
            value,
        )

    @classmethod
    def constant(cls, probability: float) -> "Forest":
        """Build a model that predicts the same probability for every row."""
        no_feature = np.array([LEAF])
        no_children = np.full((1, 2), LEAF)
        return cls.assemble(
            Encoding([]),
            np.array([1]),
            no_feature,
            np.zeros(1),
            no_children,
            np.array([probability]),
        )

    @classmethod
    def from_trees(
        cls,
        trees: pa.ListArray,
        fills: Mapping[str, float] | None = None,
        clipped: bool = False,
    ) -> "Forest":
        """Deserialise a forest from one list of nodes per tree, where internal nodes reference inputs by name."""
        nodes = trees.flatten()
        feature_names = nodes.field("feature").dictionary_encode()
        forest = cls.assemble(
            Encoding(feature_names.dictionary.to_pylist(), fills or {}),
            trees.value_lengths().to_numpy(),
            feature_names.indices.fill_null(LEAF).to_numpy(),
            nodes.field("threshold").to_numpy(zero_copy_only=False),
            np.column_stack(
                [
                    nodes.field(side).fill_null(LEAF).to_numpy()
                    for side in ("left_child", "right_child")
                ]
            ),
            nodes.field("leaf_value").to_numpy(zero_copy_only=False),
        )
        return replace(forest, clipped=clipped)

    def to_trees(self) -> pa.ListArray:
        """Serialise the trees for storage. The inverse of :meth:`from_trees`."""
        offsets = np.append(self.roots, len(self.value))
        is_leaf = self.children[:, 0] == np.arange(len(self.value))
        left, right = (
            self.children - np.repeat(self.roots, np.diff(offsets))[:, None]
        ).T.astype(np.int32)
        fields = [
            pa.array(self.encoding.inputs, pa.string()).take(
                pa.array(self.feature, mask=is_leaf)
            ),
            *[
                pa.array(values, mask=is_leaf)
                for values in (self.threshold, left, right)
            ],
            pa.array(self.value, mask=~is_leaf),
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.StructArray.from_arrays(fields, NODE_FIELDS)
        )

    def first_trees(self, count: int) -> "Forest":
        """Return a forest truncated to the first ``count`` trees."""
        end = self.roots[count] if count < len(self.roots) else len(self.value)
        node_arrays = {
            name: getattr(self, name)[:end]
            for name in ("feature", "threshold", "children", "value")
        }
        return replace(
            self, roots=self.roots[:count], depths=self.depths[:count], **node_arrays
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Score blocks of trees using lookup tables for the top levels, then traverse the rest level by level."""
        total = np.zeros(inputs.shape[1])
        for tree_slice, top_levels in self._top_levels:
            for row_slice in _block_slices(len(total), ROWS_PER_BLOCK):
                block = inputs[:, row_slice]
                node = top_levels.exits(block)
                row = np.arange(block.shape[1])[:, None]
                for _ in range(self.depths[tree_slice].max() - TOP_LEVELS):
                    value = block.take(self.feature.take(node) * block.shape[1] + row)
                    node = self.children.take(
                        2 * node + ~(value <= self.threshold.take(node))
                    )
                total[row_slice] += self.value.take(node).sum(axis=1)
        mean = total / len(self.roots)
        return mean.clip(0, 1) if self.clipped else mean

    @cached_property
    def _top_levels(self) -> list[tuple[slice, "_TopLevels"]]:
        return [
            (tree_slice, _TopLevels(self, self.roots[tree_slice]))
            for tree_slice in _block_slices(len(self.roots), TREES_PER_BLOCK)
        ]


class _TopLevels:
    """Lookup tables that find each row's exit node from the top six levels of a block of trees, without traversal.

    Each of a tree's 64 exits is a bit. A node whose split condition is false masks out the exits under its left child,
    and a row takes the leftmost remaining exit (Lucchese et al., "QuickScorer", 2015). Which conditions on an input are
    false depends only on its rank among their thresholds, so their combined mask is precomputed in a table per input.
    """

    def __init__(self, forest: Forest, roots: np.ndarray):
        level, splits = roots[:, None], []
        for depth in range(TOP_LEVELS):
            width = EXITS >> depth
            left_exits = np.uint64(2 ** (width // 2) - 1) << np.arange(
                0, EXITS, width, dtype=np.uint64
            )
            tree, position = np.nonzero(forest.children[level, 0] != level)
            splits.append((tree, level[tree, position], ~left_exits[position]))
            level = forest.children[level].reshape(len(roots), -1)
        self._exit_nodes, self._tables = level, []

        tree, node, exit_masks = map(np.concatenate, zip(*splits))
        for feature in np.unique(forest.feature[node]):
            uses_feature = forest.feature[node] == feature
            thresholds, rank = np.unique(
                forest.threshold[node[uses_feature]], return_inverse=True
            )
            table = np.full((len(thresholds) + 1, len(roots)), ALL_EXITS_MASK)
            np.bitwise_and.at(
                table, (rank + 1, tree[uses_feature]), exit_masks[uses_feature]
            )
            self._tables.append((feature, thresholds, np.bitwise_and.accumulate(table)))

    def exits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the exit node for each row and tree."""
        tree_count = len(self._exit_nodes)
        remaining = np.full((inputs.shape[1], tree_count), ALL_EXITS_MASK)
        for feature, thresholds, table in self._tables:
            remaining &= table[thresholds.searchsorted(inputs[feature])]
        leftmost = np.bitwise_count(~remaining & (remaining - 1))
        return self._exit_nodes.take(leftmost + EXITS * np.arange(tree_count))


def _block_slices(count: int, block_size: int) -> list[slice]:
    return [slice(start, start + block_size) for start in range(0, count, block_size)]


def _tree_depth(children: np.ndarray, root: int, node_count: int) -> int:
    level = np.array([root])
    for depth in range(node_count):
        internal_nodes = level[children[level, 0] != level]
        if not internal_nodes.size:
            return depth
        level = np.unique(children[internal_nodes])
    raise ValueError("a tree's nodes form a cycle")
