"""Size-balanced sharding that keeps groups together, using longest-processing-time (LPT) scheduling.

Groups are assigned in descending size order, each to the least loaded shard. Groups of equal size are interchangeable,
so the scheduler needs only the size histogram, which has fewer than sqrt(2 * total size) rows. A min-heap determines
each shard's quota of groups of each size. Spark then numbers the groups within each size and assigns them to shards
according to those quotas.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.joins import broadcast_if_small, salted_join
from sideline.llm.text import slices
from sideline.operators.ordering import Ordering
from sideline.sources.scratch import materialize

QUOTA_BATCH_SIZE = 1 << 18


class ShardLoadHeap:
    """A min-heap of ``(load, shard)`` pairs. Ties are broken by the lowest shard id."""

    def __init__(self, n_shards: int) -> None:
        self.heap = [(0, shard) for shard in range(n_shards)]

    def place(self, size: int, count: int) -> Counter[int]:
        """Assign each of ``count`` equal-sized groups to the least loaded shard, and return the count per shard."""
        if size == 0:
            return Counter({self.heap[0][1]: count})
        quotas = (
            self._fill_to_level(size, count)
            if count > 8 * len(self.heap)
            else Counter()
        )
        for _ in range(count - quotas.total()):
            load, shard = self.heap[0]
            heapq.heapreplace(self.heap, (load + size, shard))
            quotas[shard] += 1
        return quotas

    def _fill_to_level(self, size: int, count: int) -> Counter[int]:
        """Apply the greedy assignments in bulk, up to the highest minimum load reachable with ``count`` groups."""
        loads, shards = np.array(self.heap).T

        def count_groups_needed(level: int) -> np.ndarray:
            return np.maximum(-((loads - level) // size), 0)

        levels = range(self.heap[0][0], self.heap[0][0] + size * count + 1)
        quotas = count_groups_needed(
            levels[
                bisect_right(
                    levels, count, key=lambda level: count_groups_needed(level).sum()
                )
                - 1
            ]
        )
        self.heap = sorted(zip((loads + size * quotas).tolist(), shards.tolist()))
        return Counter(
            dict(zip(shards[quotas > 0].tolist(), quotas[quotas > 0].tolist()))
        )


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column, group_key: Column
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot``, a consecutive index within the shard in ``doc_id`` order.

    Rows with the same ``group_key``, including null, share a shard. So do duplicate rows, each in its own slot. Shard
    sizes differ by at most the size of the largest group. A null or negative ``size`` counts as 0, and null ids sort
    first. Existing ``shard`` and ``slot`` columns are replaced. All input columns are shuffled, so drop unneeded ones.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # A hash collision only places two groups in the same shard.
    rows = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        F.xxhash64(group_key).alias("group"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(rows, "shard-rows")
    groups = materialize(
        rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups"
    )
    assigned = materialize(
        salted_join(
            rows, _assign_groups_to_shards(groups, n_shards), "group", "serial"
        ),
        "placed-rows",
    )

    numbered = Ordering.balanced_on(
        assigned, ["shard"], ["doc_id", "group", "serial"]
    ).row_number(assigned, "slot")
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows to a new path as Parquet partitioned by shard. Within a shard, file name order matches slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load_heap = ShardLoadHeap(n_shards)
        for batch in batches:
            for row_slice in slices(
                np.minimum(batch["count"].to_numpy(), n_shards), QUOTA_BATCH_SIZE
            ):
                sizes, counts = batch[row_slice].columns
                quotas = list(
                    map(load_heap.place, sizes.to_pylist(), counts.to_pylist())
                )
                shards = pa.array(
                    [list(quota) for quota in quotas], pa.list_(pa.int32())
                )
                cumulative_quotas = [
                    list(accumulate(quota.values())) for quota in quotas
                ]
                yield pa.record_batch(
                    {"size": sizes, "shards": shards, "last_places": cumulative_quotas}
                )

    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    plan = histogram.mapInArrow(
        compute_quotas, "size bigint, shards array<int>, last_places array<bigint>"
    )
    plan = broadcast_if_small(
        materialize(plan, "shard-plan"), 64 + 12 * F.size("shards")
    )
    numbered = Ordering.balanced_on(groups, ["size"], ["group"]).row_number(
        groups, "place"
    )
    shard = F.get(
        "shards",
        F.size(
            F.filter("last_places", lambda upper_bound: upper_bound < F.col("place"))
        ),
    )
    return numbered.join(plan, "size").select("group", shard.alias("shard"))
