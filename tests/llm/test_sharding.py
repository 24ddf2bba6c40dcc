"""Test shard assignment against longest-processing-time-first (LPT) scheduling."""

import random
import zlib
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sideline.llm import queries
from sideline.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from sideline.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df


def reference_shard_loads(sizes, n_shards):
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def assert_scheduled(rows, n_shards):
    """Assert that (group, size, shard, slot) rows have LPT shard loads, one shard per group and contiguous slots."""
    group_sizes = Counter()
    loads = [0] * n_shards
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        group_sizes[group] += size
        loads[shard] += size
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == reference_shard_loads(group_sizes.values(), n_shards)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@given(
    st.dictionaries(st.integers(0, 400), st.integers(1, 150), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_batch_assignment_matches_sequential_assignment(histogram, n_shards):
    heap = ShardLoadHeap(n_shards)
    loads = [0] * n_shards
    for size, count in sorted(histogram.items(), reverse=True):
        quotas = heap.place(size, count)
        assert quotas.total() == count
        for shard, n_groups in quotas.items():
            loads[shard] += size * n_groups
    assert loads == reference_shard_loads(Counter(histogram).elements(), n_shards)


def test_query_assigns_duplicate_texts_to_same_shard(spark, medium_data):
    docs_df = read_table(spark, medium_data, "documents")
    rows = queries.balanced_shards(spark, medium_data).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 16,
            zlib.crc32(row.text.encode()),
        )
    assert_scheduled([(row.text, row.size, row.shard, row.slot) for row in rows], 40)


def test_assignment_matches_reference_with_skew_and_edge_cases(
    spark, tmp_path, tiny_slices, no_broadcasts
):
    rng = random.Random(0)
    texts = (
        ["copy"] * 100
        + [f"{i:05}" for i in range(100)]
        + ["x" * rng.randint(1, 90) for _ in range(100)]
    )
    rows = [(i, text, None, None) for i, text in enumerate(texts)] + EDGE_CASE_ROWS
    write_shards(
        assign_shards(
            make_documents_df(spark, rows), 7, F.octet_length("text"), F.col("text")
        ),
        str(tmp_path / "out"),
    )
    sharded_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(rows) and {
        row.size for row in sharded_rows
    } == {"extra"}
    assert_scheduled(
        [
            (row.text, len((row.text or "").encode()), row.shard, row.slot)
            for row in sharded_rows
        ],
        7,
    )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 3, F.lit(1), F.col("text")).isEmpty()
