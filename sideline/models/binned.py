"""Train a random forest on binned features, with one Spark aggregation per tree level.

The algorithm follows MLlib: Poisson bootstrap weights, candidate thresholds at quantiles, and splits chosen by variance
reduction. MLlib caches a weight per row and tree, and aggregates every row for every tree at every level. Here the
weights are regenerated from their seed, and only the lower-weight child of a split is aggregated; its sibling is
derived by histogram subtraction. Histograms stay on the executors; the driver collects only the chosen splits.

Sums are complex numbers, so one pass accumulates both the weights (real) and the weighted labels (imaginary).
"""

import itertools
import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.models.encoding import Encoding
from sideline.models.forest import LEAF, Forest
from sideline.models.model import as_matrix
from sideline.operators.training_set import COPIES_COLUMN
from sideline.session import choose_task_count
from sideline.sources.scratch import cached, materialize, scratch_scope

# A shard is held in memory. Each row takes one byte per feature plus 16 bytes.
MIN_ROWS_PER_SHARD = 50_000
MAX_ROWS_PER_SHARD = 1_000_000
MIN_SUMS_PER_TASK = 1_000_000
MAX_SUMS_PER_TASK = 16_000_000
# As in MLlib, sample this many rows for candidate thresholds, or the number of bins squared if that is larger.
THRESHOLD_SAMPLE_ROWS = 10_000
# Several features share one joint histogram, as long as it stays dense and fits in the CPU cache.
MAX_JOINT_CELLS, MIN_ROWS_PER_CELL = 32_768, 16
# Rows are accumulated in blocks so that the working arrays also fit in the CPU cache.
ROWS_PER_BLOCK = 16_384

# Lookup table from a 16-bit random draw to a row's bootstrap count, which is Poisson distributed with mean 1.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
BOOTSTRAP_COUNTS = POISSON_CDF.searchsorted(
    (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
MIN_IN_BAG_DRAW = int(BOOTSTRAP_COUNTS.searchsorted(1))

# Per node: its split candidate or ``LEAF``, its mean label, its children's mean labels, and its lower-weight child.
SPLIT_DTYPE = np.dtype(
    [("candidate", "i4"), ("mean", "f8"), ("child_means", "f8", 2), ("lighter", "i1")]
)
TREE_ROW_SCHEMA = "tree int, sums binary, splits binary"

# One array of splits per level. Each level lists both children of every internal node of the previous level, in order.
Tree = list[np.ndarray]


@dataclass(frozen=True)
class TreePlan:
    """Training settings for one tree. ``number`` is its index within its forest and seeds its random draws."""

    number: int
    max_depth: int
    inputs_per_split: int

    def has_level(self, depth: int) -> bool:
        """Return whether nodes at this depth are aggregated. Even a tree with no splits needs its root mean."""
        return depth < max(1, self.max_depth)


@dataclass(frozen=True, eq=False)
class Bins:
    """Ascending bin ``thresholds`` for each feature. A split candidate is an index into their concatenation."""

    thresholds: Sequence[np.ndarray]

    @classmethod
    def learn(
        cls, rows: DataFrame, size: int, encoding: Encoding, max_bins: int, seed: int
    ) -> "Bins":
        """Fit at most ``max_bins`` bins of roughly equal weight for each feature."""
        # PySpark ignores the seed keyword unless the fraction is also passed by keyword.
        sample_df = rows.sample(
            fraction=threshold_sample_fraction(size, max_bins), seed=seed
        )
        return cls.from_sample(
            sample_df.select(*encoding.values(), COPIES_COLUMN).toArrow(), max_bins
        )

    @classmethod
    def from_sample(cls, sample: pa.Table, max_bins: int) -> "Bins":
        """Fit bins to a table of features whose last column holds each row's copy count."""
        *inputs, copies = (column.to_numpy() for column in sample.columns)
        return cls([_compute_thresholds(values, copies, max_bins) for values in inputs])

    @property
    def sizes(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(thresholds) + 1 for thresholds in self.thresholds]

    @property
    def inputs(self) -> np.ndarray:
        """The feature index of each split candidate."""
        return np.repeat(np.arange(len(self.thresholds)), np.subtract(self.sizes, 1))

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(max(self.sizes))

    def codes(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """Return the bin index of each value, as a matrix with one row per feature."""
        return np.array(
            [
                edges.searchsorted(values)
                for edges, values in zip(self.thresholds, inputs)
            ],
            self.code_type,
        )


class Shard:
    """The binned rows of one task. Subsets of rows are routed through a tree as bitmasks."""

    def __init__(self, bins: Bins, codes: np.ndarray):
        self._codes = codes
        self._sizes = bins.sizes
        self._count = codes.shape[1]
        self._tests = [
            (feature, code)
            for feature, size in zip(codes, self._sizes)
            for code in range(size - 1)
        ]
        self._all = np.packbits(np.ones(self._count, bool))
        self._right_sides, self._tables = {}, {}

    @classmethod
    def unpack(
        cls, bins: Bins, batches: Iterator[pa.RecordBatch]
    ) -> tuple[int, "Shard", np.ndarray] | None:
        """Deserialize a cached shard into its id, binned rows and per-row sums, or return ``None`` if it is empty."""
        blocks = [
            block
            for batch in batches
            for block in zip(batch["shard"], batch["codes"], batch["sums"])
        ]
        if not blocks:
            return None
        (shard_id, *_), codes, sums = zip(*blocks)
        arrays = [
            np.frombuffer(block.as_buffer(), bins.code_type).reshape(
                len(bins.thresholds), -1
            )
            for block in codes
        ]
        row_sums = np.concatenate(
            [np.frombuffer(block.as_buffer(), complex) for block in sums]
        )
        return shard_id.as_py(), cls(bins, np.hstack(arrays)), row_sums

    def leaves(
        self, tree: Tree, among: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each leaf's depth, index within its level and row mask. Children not yet aggregated count as leaves."""
        candidates = [level["candidate"].tolist() for level in tree]
        ranks = [((level["candidate"] != LEAF).cumsum() - 1).tolist() for level in tree]
        stack = [(0, 0, self._all if among is None else np.packbits(among))]
        while stack:
            depth, node, row_mask = stack.pop()
            if depth == len(tree) or candidates[depth][node] == LEAF:
                yield depth, node, row_mask
            else:
                right_mask = row_mask & self._goes_right(candidates[depth][node])
                rank = ranks[depth][node]
                stack += [
                    (depth + 1, 2 * rank, row_mask ^ right_mask),
                    (depth + 1, 2 * rank + 1, right_mask),
                ]

    def numbers(
        self, indexed_masks: Iterable[tuple[int, np.ndarray]], count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given disjoint masks with indices below ``count``, return whether each row is in one, and its mask index."""
        covered, *bit_planes = np.zeros(
            (1 + (count - 1).bit_length(), len(self._all)), np.uint8
        )
        for index, row_mask in indexed_masks:
            for mask in (
                covered,
                *(plane for bit, plane in enumerate(bit_planes) if index >> bit & 1),
            ):
                mask |= row_mask
        indices = np.zeros(self._count, np.min_scalar_type(count - 1))
        for plane in reversed(bit_planes):
            indices += indices
            indices |= np.unpackbits(plane, count=self._count)
        return np.unpackbits(covered, count=self._count).view(bool), indices

    def level_sums(
        self,
        tree: Tree,
        max_nodes: int,
        get_sums: Callable[[np.ndarray], np.ndarray],
        among: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return one row per aggregated node, up to ``max_nodes``: its total, then the sum left of each candidate.

        ``get_sums`` maps row indices to the values those rows contribute to their node.
        """
        if max_nodes not in self._tables:
            self._tables[max_nodes] = list(
                _joint_tables(self._codes, self._sizes, max_nodes)
            )
        lighter = (
            tree[-1]["lighter"][tree[-1]["candidate"] != LEAF].tolist() if tree else [0]
        )
        frontier = (
            (node, row_mask)
            for depth, node, row_mask in self.leaves(tree, among)
            if depth == len(tree)
        )
        lighter_masks = (
            (node // 2, row_mask)
            for node, row_mask in frontier
            if node % 2 == lighter[node // 2]
        )
        is_aggregated, nodes = self.numbers(lighter_masks, len(lighter))
        rows = np.flatnonzero(is_aggregated)
        layouts = self._tables[max_nodes]

        histograms = [
            np.zeros(math.prod(shape) * max_nodes, get_sums(rows[:0]).dtype)
            for _, shape in layouts
        ]
        for start in range(0, len(rows), ROWS_PER_BLOCK):
            block = rows[start : start + ROWS_PER_BLOCK]
            block_sums = get_sums(block)
            block_nodes = nodes.take(block)
            for histogram, (cells, _) in zip(histograms, layouts):
                np.add.at(
                    histogram,
                    (cells.take(block) + block_nodes).astype(np.intp),
                    block_sums,
                )
        left_sums = []
        for histogram, (_, shape) in zip(histograms, layouts):
            for size in shape:
                histogram = histogram.reshape(size, -1, max_nodes)
                left_sums.append(np.einsum("brn->bn", histogram[:-1]).cumsum(axis=0))
                histogram = histogram.sum(axis=0)
        return np.vstack([histogram, *left_sums]).T[: len(lighter)]

    def _goes_right(self, candidate: int) -> np.ndarray:
        if candidate not in self._right_sides:
            feature, code = self._tests[candidate]
            self._right_sides[candidate] = np.packbits(feature > code)
        return self._right_sides[candidate]


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """Binned training data in ``shard_count`` cached ``shards``, reusable for training any number of forests."""

    encoding: Encoding
    bins: Bins
    shards: DataFrame
    shard_count: int

    def grow(
        self, tree_count: int, max_depth: int, inputs_per_split: int, seed: int
    ) -> Forest:
        """Train a forest, fitting each tree to its own bootstrap sample of all the rows."""
        return self.grow_together([(tree_count, max_depth, inputs_per_split)], seed)[0]

    def grow_together(
        self, configs: Sequence[tuple[int, int, int]], seed: int
    ) -> list[Forest]:
        """Train one forest per ``(tree_count, max_depth, inputs_per_split)``, sharing one Spark job per level."""
        plans = [
            TreePlan(number, *limits)
            for tree_count, *limits in configs
            for number in range(tree_count)
        ]
        trees: list[Tree] = [[] for _ in plans]
        parents = None
        with scratch_scope():
            for depth in itertools.count():
                eligible_ids = (
                    tree_id
                    for tree_id, plan in enumerate(plans)
                    if plan.has_level(depth)
                )
                active = {
                    tree_id: trees[tree_id][:]
                    for tree_id in eligible_ids
                    if summed_nodes(trees[tree_id])
                }
                if not active:
                    break
                sums = self.shards.mapInArrow(
                    partial(_compute_shard_histograms, self.bins, plans, active, seed),
                    TREE_ROW_SCHEMA,
                )
                histograms = (sums.union(parents) if depth else sums).repartition(
                    self._reducers(active), "tree"
                )
                level_df = materialize(
                    _choose_splits(histograms, self.bins, plans, seed, depth),
                    "forest-level",
                )
                for tree_id, splits in level_df.select("tree", "splits").collect():
                    trees[tree_id].append(np.frombuffer(splits, SPLIT_DTYPE))
                parents = level_df.filter(F.length("sums") > 0)
        fitted = iter(trees)
        return [
            assemble(itertools.islice(fitted, size), self.encoding, self.bins, depth)
            for size, depth, _ in configs
        ]

    @contextmanager
    def part(
        self, indicator: str, encoding: Encoding, bins: Bins
    ) -> Iterator["BinnedRows"]:
        """Yield the rows where ``indicator`` is set, with a subset of features and thresholds, without reshuffling."""
        indices = encoding.places_in(self.encoding)
        upper_edges = [
            np.append(self.bins.thresholds[index], math.inf) for index in indices
        ]
        bin_maps = [
            new.searchsorted(old).astype(bins.code_type)
            for new, old in zip(bins.thresholds, upper_edges)
        ]
        rebin = partial(
            _filter_and_rebin,
            self.bins,
            self.encoding.inputs.index(indicator),
            dict(zip(indices, bin_maps)),
        )
        with cached(self.shards.mapInArrow(rebin, self.shards.schema)) as shards:
            yield BinnedRows(encoding, bins, shards, self.shard_count)

    def _reducers(self, trees: dict[int, Tree]) -> int:
        n_sums = (
            self.shard_count
            * sum(map(summed_nodes, trees.values()))
            * (1 + len(self.bins.inputs))
        )
        return min(
            len(trees),
            choose_task_count(
                self.shards.sparkSession, n_sums, MIN_SUMS_PER_TASK, MAX_SUMS_PER_TASK
            ),
        )


Binning = Callable[
    [DataFrame, int, Encoding, int, int], AbstractContextManager[BinnedRows]
]


def threshold_sample_fraction(size: int, max_bins: int) -> float:
    """Return the fraction of ``size`` rows to sample for candidate thresholds."""
    return min(1.0, max(THRESHOLD_SAMPLE_ROWS, max_bins**2) / size)


def binned_rows(
    rows: DataFrame, size: int, encoding: Encoding, max_bins: int, seed: int
) -> AbstractContextManager[BinnedRows]:
    """Bin all ``size`` rows and cache them on the executors until the context exits. Features must be finite."""
    return rows_in_bins(
        rows, size, encoding, Bins.learn(rows, size, encoding, max_bins, seed)
    )


@contextmanager
def rows_in_bins(
    rows: DataFrame, size: int, encoding: Encoding, bins: Bins
) -> Iterator[BinnedRows]:
    """Like :func:`binned_rows`, but with precomputed bins."""
    count = choose_task_count(
        rows.sparkSession, size, MIN_ROWS_PER_SHARD, MAX_ROWS_PER_SHARD
    )
    # Every level waits for its last task, so round up to fill the last wave of tasks.
    count += -count % min(count, rows.sparkSession.sparkContext.defaultParallelism)
    with cached(_shards(rows, count, encoding, bins)) as shards:
        yield BinnedRows(encoding, bins, shards, count)


@contextmanager
def shared_binning() -> Iterator[Binning]:
    """Yield a thread-safe, memoized :func:`binned_rows`, so fits within the context bin the same data only once."""
    lock, cache_entries = threading.Lock(), []

    def get_binned_rows(
        rows: DataFrame, size: int, encoding: Encoding, max_bins: int, seed: int
    ) -> AbstractContextManager[BinnedRows]:
        with lock:
            for source_df, settings, binned in cache_entries:
                if settings == (encoding, max_bins, seed) and source_df.sameSemantics(
                    rows
                ):
                    return nullcontext(binned)
            binned = exit_stack.enter_context(
                binned_rows(rows, size, encoding, max_bins, seed)
            )
            # Materialize the cache before concurrent fits race to populate it.
            binned.shards.count()
            cache_entries.append((rows, (encoding, max_bins, seed), binned))
            return nullcontext(binned)

    with ExitStack() as exit_stack:
        yield get_binned_rows


def bootstrap_draws(seed: int, tree: int, shard: int, rows: int) -> np.ndarray:
    """Draw an index into ``BOOTSTRAP_COUNTS`` for each row of a shard, giving its count in the tree's sample."""
    return (
        np.random.SFC64([seed % 2**64, tree, shard])
        .random_raw(math.ceil(rows / 4))
        .view(np.uint16)[:rows]
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cdf = np.bincount(inverse, weights).cumsum()[:-1] / weights.sum()
    nearest = (
        np.interp(np.arange(1, max_bins) / max_bins, cdf, np.arange(len(midpoints)))
        .round()
        .astype(int)
    )
    # A frequent value spans several quantiles. Shift duplicate thresholds to the next midpoints so they are not lost.
    steps = np.arange(len(nearest))
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def _shards(rows: DataFrame, count: int, encoding: Encoding, bins: Bins) -> DataFrame:
    """Repartition and bin the rows. Row order is deterministic, so a recomputed shard gets the same weights."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *inputs, win, copies = as_matrix(batch.columns[1:])
            codes = bins.codes(inputs)
            sums = copies * (1 + 1j * win)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "codes": [codes.tobytes()],
                    "sums": [sums.tobytes()],
                }
            )

    sorted_df = rows.repartition(count).sortWithinPartitions(F.xxhash64(*rows.columns))
    encoded_df = sorted_df.select(
        F.spark_partition_id().alias("shard"), *encoding.values(), "win", COPIES_COLUMN
    )
    return encoded_df.mapInArrow(pack_batches, "shard int, codes binary, sums binary")


def _filter_and_rebin(
    bins: Bins,
    indicator: int,
    coarser: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Filter rows on ``indicator`` and rebin them. ``coarser`` maps old bins to new ones for each retained feature."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        old_codes = np.frombuffer(block["codes"], bins.code_type).reshape(
            len(bins.thresholds), -1
        )
        rows = np.flatnonzero(old_codes[indicator])
        if rows.size:
            codes = np.array(
                [
                    bin_map.take(old_codes[index].take(rows))
                    for index, bin_map in coarser.items()
                ]
            )
            sums = np.frombuffer(block["sums"], complex).take(rows)
            shard = pa.array([block["shard"]], pa.int32())
            yield pa.record_batch(
                {"shard": shard, "codes": [codes.tobytes()], "sums": [sums.tobytes()]}
            )


def summed_nodes(tree: Tree) -> int:
    """Count the next level's nodes that are aggregated from rows: the root, or one child of each new split."""
    return int((tree[-1]["candidate"] != LEAF).sum()) if tree else 1


def _compute_shard_histograms(
    bins: Bins,
    plans: Sequence[TreePlan],
    trees: dict[int, Tree],
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a matrix per tree with one row per aggregated node: its total, then the sum left of each candidate."""
    if not (unpacked := Shard.unpack(bins, batches)):
        return
    shard_id, shard, row_sums = unpacked
    row_sums = _pack_sums(row_sums)
    max_nodes = max(map(summed_nodes, trees.values()))
    for tree_id, tree in trees.items():
        draws = bootstrap_draws(seed, plans[tree_id].number, shard_id, len(row_sums))
        sums = shard.level_sums(
            tree,
            max_nodes,
            partial(_bootstrap_sums, row_sums, draws),
            draws >= MIN_IN_BAG_DRAW,
        )
        yield _tree_row(tree_id, _unpack_sums(sums).tobytes(), None)


def _pack_sums(row_sums: np.ndarray) -> np.ndarray:
    """Pack each sum into one integer as two counts of halves for faster addition, or leave unchanged if that is lossy.

    Packing is lossless for wins, ties and losses, unless the rows have so many copies that a count could overflow.
    """
    halves = 2 * row_sums.view(float)
    can_pack = (
        halves.min() >= 0
        and halves.sum() * BOOTSTRAP_COUNTS[-1] < 2**32
        and (halves == halves.round()).all()
    )
    return halves.astype(np.uint32).view(np.uint64) if can_pack else row_sums


def _unpack_sums(sums: np.ndarray) -> np.ndarray:
    return (
        sums
        if sums.dtype == complex
        else (np.ascontiguousarray(sums).view(np.uint32) / 2).view(complex)
    )


def _bootstrap_sums(
    row_sums: np.ndarray, draws: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    sums = row_sums.take(rows)
    sums *= BOOTSTRAP_COUNTS.take(draws.take(rows))
    return sums


def _joint_tables(
    codes: np.ndarray, sizes: Sequence[int], max_nodes: int
) -> Iterator[tuple[np.ndarray, list[int]]]:
    """Group consecutive features into joint histograms, yielding each one's per-row cell indices and shape.

    The last axis is reserved for ``max_nodes`` nodes.
    """
    max_cells = min(MAX_JOINT_CELLS, codes.shape[1] // MIN_ROWS_PER_CELL) // max_nodes
    groups = []
    for size in sizes:
        if groups and math.prod(groups[-1]) * size <= max_cells:
            groups[-1].append(size)
        else:
            groups.append([size])
    for shape, features in zip(
        groups, np.split(codes, np.cumsum([len(group) for group in groups]))
    ):
        cells = np.zeros(
            codes.shape[1],
            np.promote_types(
                codes.dtype, np.min_scalar_type(math.prod(shape) * max_nodes)
            ),
        )
        for feature, stride in zip(features, [*shape[1:], max_nodes]):
            cells += feature
            cells *= stride
        yield cells, shape


def _choose_splits(
    histograms: DataFrame, bins: Bins, plans: Sequence[TreePlan], seed: int, depth: int
) -> DataFrame:
    """Return each tree's new ``splits`` and the ``sums`` of the nodes that were split.

    Input rows with non-null ``splits`` come from the previous level.
    """
    candidate_features = bins.inputs

    def split_level(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id, sums, parents = key[0].as_py(), 0, None
        for row in (row for batch in batches for row in batch.to_pylist()):
            matrix = np.frombuffer(row["sums"], complex).reshape(
                -1, 1 + len(candidate_features)
            )
            if row["splits"] is None:
                sums = sums + matrix
            else:
                parents = matrix
                parent_splits = np.frombuffer(row["splits"], SPLIT_DTYPE)
        if parents is not None:
            sums = derive_sibling_sums(sums, parents, parent_splits)
        plan = plans[tree_id]
        feature_mask = np.tile(
            np.arange(len(bins.thresholds)) < plan.inputs_per_split, (len(sums), 1)
        )
        feature_mask = np.random.default_rng(
            [seed % 2**64, plan.number, depth]
        ).permuted(feature_mask, axis=1)
        splits = find_best_splits(sums, feature_mask[:, candidate_features])
        split_node_sums = (
            sums[splits["candidate"] != LEAF].tobytes()
            if plan.has_level(depth + 1)
            else None
        )
        yield _tree_row(tree_id, split_node_sums, splits.tobytes())

    return histograms.groupBy("tree").applyInArrow(split_level, histograms.schema)


def derive_sibling_sums(
    lighter_sums: np.ndarray, parents: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the sums of a full level, deriving each sibling by subtracting the lower-weight child from its parent."""
    left_sums = np.where(
        splits["lighter"][splits["candidate"] != LEAF, None],
        parents - lighter_sums,
        lighter_sums,
    )
    return np.stack([left_sums, parents - left_sums], axis=1).reshape(
        2 * len(left_sums), -1
    )


def find_best_splits(sums: np.ndarray, candidate_mask: np.ndarray | bool) -> np.ndarray:
    """Return the highest-gain split for each node.

    A node's total acts as a split that sends all rows left. It is chosen, making a leaf, if no candidate has any gain.
    """
    child_sums = np.stack([sums, sums[:, :1] - sums], axis=-1)
    weights = child_sums.real
    means = np.divide(
        child_sums.imag, weights, out=np.zeros(child_sums.shape), where=weights > 0
    )
    gain = weights[..., 0] * weights[..., 1] * (means[..., 0] - means[..., 1]) ** 2
    gain[:, 1:] *= candidate_mask
    nodes = np.arange(len(sums))
    best = gain.argmax(axis=1)
    splits = np.zeros(len(sums), SPLIT_DTYPE)
    splits["candidate"], splits["mean"] = np.where(best, best - 1, LEAF), means[:, 0, 0]
    splits["child_means"], splits["lighter"] = means[nodes, best], weights[
        nodes, best
    ].argmin(axis=1)
    return splits


def _tree_row(tree_id: int, sums: bytes | None, splits: bytes | None) -> pa.RecordBatch:
    schema = pa.schema({"tree": pa.int32(), "sums": pa.binary(), "splits": pa.binary()})
    return pa.record_batch([[tree_id], [sums], [splits]], schema=schema)


def assemble(
    trees: Iterable[Tree], encoding: Encoding, bins: Bins, max_depth: int
) -> Forest:
    """Build a forest from fitted trees. In level order, the k-th internal node's children are nodes 2k - 1 and 2k."""
    candidates, children, values = [], [], []
    for tree in trees:
        nodes = np.concatenate(tree)
        leaves = tree[-1]["child_means"][tree[-1]["candidate"] != LEAF].ravel()
        candidate = (
            np.append(nodes["candidate"], np.full(len(leaves), LEAF))
            if max_depth
            else np.array([LEAF])
        )
        is_internal = (candidate != LEAF)[:, None]
        candidates.append(candidate)
        children.append(
            np.where(is_internal, 2 * is_internal.cumsum(axis=0) + [-1, 0], LEAF)
        )
        values.append(np.append(nodes["mean"], leaves)[: len(candidate)])
    node_candidates = np.concatenate(candidates)
    return Forest.assemble(
        encoding,
        np.array([len(candidate) for candidate in candidates]),
        np.append(bins.inputs, LEAF)[node_candidates],
        np.concatenate([*bins.thresholds, [math.nan]])[node_candidates],
        np.concatenate(children),
        np.concatenate(values),
    )
