"""Exchange clustering: assign units to classes to maximize the likelihood of a class-bigram model.

Each unit is reassigned to the class that increases the likelihood most (Kneser and Ney, 1993). Tasks evaluate moves for
a fraction of the units in parallel, using the class counts from the previous step (as in Uszkoreit and Brants, 2008).
If a step lowers the likelihood, it is rolled back and the fraction is halved.

Unit 0 is the end-of-text marker and the only member of class 0. Bigram counts stay in materialized blocks; only the
class assignments are sent to every task, at one byte per unit for up to 256 classes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.joins import materialize_and_release
from sideline.llm.text import to_list_array, lengths_to_offsets, slices
from sideline.sources.scratch import release

NEIGHBOUR_BATCH_SIZE = 1 << 20
SHARDED_BIGRAMS_SCHEMA = (
    "shard bigint, first array<int>, second array<int>, counts array<bigint>"
)


def cluster_units(
    paths: DataFrame, n_units: int, n_classes: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram count matrix.

    Each row's ``path`` packs the ``n_tokens`` units of some complete texts, each followed by the end-of-text marker.
    """
    neighbours = materialize_and_release(
        _build_neighbour_blocks(paths, n_classes), "neighbours"
    )
    trial = np.insert(
        np.resize(
            np.arange(1, n_classes).astype(np.min_scalar_type(n_classes - 1)),
            n_units - 1,
        ),
        0,
        0,
    )
    classes, transitions, fraction = trial, None, 0.5
    for step in range(n_steps + 1):
        trial_transitions = _count_class_bigrams(neighbours, trial, n_classes)
        if transitions is not None and log_likelihood(
            trial_transitions
        ) < log_likelihood(transitions):
            trial, fraction = classes, fraction / 2
            continue
        classes, transitions = trial, trial_transitions
        if step < n_steps:
            trial = _run_exchange_step(neighbours, classes, transitions, step, fraction)
    release(neighbours)
    return classes, transitions


def pack_array(values: np.ndarray, dtype: type = np.int32) -> bytes:
    """Serialize an array to compressed bytes, which Spark transfers much faster than an array column."""
    return zstandard.compress(values.astype(dtype).tobytes(), 1)


def unpack(packed: pa.Scalar, dtype: type = np.int32) -> np.ndarray:
    """Deserialize an array packed by :func:`pack_array`."""
    return np.frombuffer(zstandard.decompress(packed.as_py()), dtype)


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log likelihood."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=0)).sum()


def best_class(
    transitions: np.ndarray,
    current: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the class that maximizes the likelihood for a unit, keeping ``current`` unless another is better.

    ``before`` and ``after`` count its neighbours by class, excluding the ``self_loops`` where it follows itself.
    Given one row for each of several units, every move is evaluated independently.
    """
    shape = np.shape(current)
    current = np.atleast_1d(current)
    self_loops = np.reshape(self_loops, (-1, 1))
    before, after = np.atleast_2d(before, after)
    is_current = current[:, None] == np.arange(len(transitions))
    # Removing a unit changes only the row and column of its class.
    row = transitions[current] - after - is_current * (before + self_loops)
    column = transitions.T[current] - before - is_current * (after + self_loops)
    gains = _side_gains(transitions, is_current, before, row, column)
    gains += _side_gains(transitions.T, is_current, after, column, row)
    # Correct the diagonal entry: both sums included it separately, but it receives all three counts at once.
    diagonal = np.where(is_current, row, transitions.diagonal())
    freq = before.sum(axis=1, keepdims=True) + self_loops
    gains += _x_log_x_delta(diagonal + before, after + self_loops) - _x_log_x_delta(
        diagonal, after
    )
    gains -= 2 * _x_log_x_delta(transitions.sum(axis=0) - is_current * freq, freq)
    is_better = gains[:, 1:].max(axis=1) > gains[is_current] + 1e-6
    return np.where(is_better, 1 + gains[:, 1:].argmax(axis=1), current).reshape(shape)[
        ()
    ]


def _side_gains(
    transitions: np.ndarray,
    is_current: np.ndarray,
    counts: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding a unit's ``counts`` to each transition column, reusing results for equal counts."""
    gains = _x_log_x_delta(row, counts[is_current][:, None])
    for source, source_row in enumerate(transitions):
        units = np.flatnonzero((counts[:, source] > 0) & ~is_current[:, source])
        unique_counts, inverse = np.unique(counts[units, source], return_inverse=True)
        gains[units] += _x_log_x_delta(source_row, unique_counts[:, None])[inverse]
    gains[is_current] = _x_log_x_delta(column, counts).sum(axis=1)
    return gains


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _group_bigrams_by_shard(
    shards: np.ndarray, first: np.ndarray, second: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Group bigram counts into one row of list columns per shard."""
    order = pc.sort_indices(shards).to_numpy()
    unique_shards, sizes = np.unique(shards, return_counts=True)
    columns = [first.astype(np.int32), second.astype(np.int32), counts]
    lists = [
        to_list_array(lengths_to_offsets(sizes), column[order]) for column in columns
    ]
    return pa.record_batch(
        [unique_shards.astype(np.int64), *lists],
        names=["shard", "first", "second", "counts"],
    )


def _flatten_bigrams(bigrams: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(bigrams[name]).to_numpy()
        for name in ("first", "second", "counts")
    ]


def _build_neighbour_blocks(paths: DataFrame, n_classes: int) -> DataFrame:
    """Build blocks of ``units`` with the bigram counts of all neighbours ``before`` and ``after`` them.

    Bigrams are aggregated by pair before the shuffle by unit, so a frequent unit has only one entry per neighbour.
    """
    n_tokens = paths.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = 1 + 2 * n_tokens // NEIGHBOUR_BATCH_SIZE

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in map(unpack, batch["path"]):
                pairs, counts = np.unique(
                    np.roll(path, 1).astype(np.int64) << 32 | path, return_counts=True
                )
                left, right = pairs >> 32, pairs.astype(np.int32)
                yield _group_bigrams_by_shard(
                    (left + right) % n_shards, left, right, counts
                )

    def sum_pairs(bigrams: pa.Table) -> pa.Table:
        left, right, counts = _flatten_bigrams(bigrams)
        pairs, inverse = np.unique(
            left.astype(np.int64) << 32 | right, return_inverse=True
        )
        left = pairs >> 32
        right = pairs.astype(np.int32)
        counts = np.bincount(inverse, counts).astype(np.int64)
        # Mark preceding neighbours with the bitwise complement of their id.
        units = np.concatenate([left, right])
        neighbour_ids = np.concatenate([right, ~left])
        return pa.table(
            _group_bigrams_by_shard(
                units % n_shards, units, neighbour_ids, np.tile(counts, 2)
            )
        )

    def make_blocks(bigrams: pa.Table) -> pa.Table:
        unit_ids, neighbour_ids, counts = _flatten_bigrams(bigrams)
        units, rows, lengths = np.unique(
            unit_ids, return_inverse=True, return_counts=True
        )

        def pack_side(span: slice, ids: np.ndarray) -> dict[str, bytes]:
            idx = np.flatnonzero((ids >= 0) & (rows >= span.start) & (rows < span.stop))
            block_rows = rows[idx] - span.start
            return {
                "counts": pack_array(counts[idx], np.int64),
                "others": pack_array(ids[idx]),
                "rows": pack_array(block_rows),
            }

        spans = slices(lengths + 2 * n_classes, NEIGHBOUR_BATCH_SIZE)
        return pa.Table.from_pylist(
            [
                {
                    "units": units[s],
                    "before": pack_side(s, ~neighbour_ids),
                    "after": pack_side(s, neighbour_ids),
                }
                for s in spans
            ]
        )

    side_schema = "struct<counts: binary, others: binary, rows: binary>"
    by_pair = (
        paths.select("path")
        .mapInArrow(count_pairs, SHARDED_BIGRAMS_SCHEMA)
        .groupBy("shard")
    )
    by_unit = by_pair.applyInArrow(sum_pairs, SHARDED_BIGRAMS_SCHEMA).groupBy("shard")
    return by_unit.applyInArrow(
        make_blocks, f"units array<int>, before {side_schema}, after {side_schema}"
    )


def _unpack_side(side: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit's index in the block, the neighbour id and the count for each bigram on one side of a block."""
    return (
        unpack(side["rows"]),
        unpack(side["others"]),
        unpack(side["counts"], np.int64),
    )


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_classes**2)
        for batch in batches:
            for units, after in zip(*batch.columns):
                rows, neighbour_ids, counts = _unpack_side(after)
                row_offsets = (
                    classes[units.values.to_numpy()].astype(np.int64) * n_classes
                )
                sums += np.bincount(
                    row_offsets[rows] + classes[neighbour_ids], counts, len(sums)
                )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums > 0]})

    partial_counts = neighbours.select("units", "after").mapInArrow(
        sum_by_class, "cell bigint, count double"
    )
    cells, counts = partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    transitions = np.zeros((n_classes, n_classes))
    transitions.flat[cells.to_numpy()] = counts.to_numpy()
    return transitions


def _run_exchange_step(
    neighbours: DataFrame,
    classes: np.ndarray,
    transitions: np.ndarray,
    step: int,
    fraction: float,
) -> np.ndarray:
    """Return the assignments after moving a fraction of the units, resampled each step, to their best classes."""
    n_classes = len(transitions)

    def count_by_class(units: np.ndarray, side: pa.StructScalar) -> list[np.ndarray]:
        rows, neighbour_ids, counts = _unpack_side(side)
        # Count self-loops in an extra trailing column.
        columns = np.where(
            neighbour_ids == units[rows], np.int64(n_classes), classes[neighbour_ids]
        )
        sums = np.bincount(
            rows * (n_classes + 1) + columns, counts, len(units) * (n_classes + 1)
        )
        return np.split(sums.reshape(len(units), -1), [n_classes], axis=1)

    def find_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                units, sampled = (
                    block[name].values.to_numpy(zero_copy_only=False)
                    for name in ("units", "due")
                )
                (before, self_loops), (after, _) = count_by_class(
                    units, block["before"]
                ), count_by_class(units, block["after"])
                current = classes[units[sampled]]
                best = best_class(
                    transitions,
                    current,
                    before[sampled],
                    after[sampled],
                    self_loops[sampled],
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "unit": units[sampled][best != current],
                        "class": best[best != current],
                    }
                )

    sampled = F.transform(
        "units",
        lambda unit: F.pmod(F.xxhash64(unit, F.lit(step)), F.lit(1 << 20))
        < fraction * (1 << 20),
    )
    units, targets = (
        neighbours.withColumn("due", sampled)
        .mapInArrow(find_moves, "unit int, class int")
        .toArrow()
        .columns
    )
    new_classes = classes.copy()
    new_classes[units.to_numpy()] = targets.to_numpy()
    return new_classes
