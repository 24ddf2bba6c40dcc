"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so all exact copies form a single node. Distinct fingerprints are bucketed so that
any pair within the Hamming distance threshold shares a bucket. Each bucket is split into shards of bounded size, each
shard is indexed as a BK-tree, and the trees are joined to the fingerprints in their bucket for searching.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.bk_tree import build_trees, search_trees
from sideline.llm.components import find_connected_components
from sideline.llm.joins import broadcast_if_small, row_key, salted_join
from sideline.llm.text import to_list_array, map_texts, lengths_to_offsets, slices
from sideline.sources.scratch import materialize

MAX_VISITS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings. ``key_blocks`` and ``tree_size`` affect performance only, not the result.

    A bucket is keyed by ``key_blocks`` out of ``max_distance + key_blocks`` blocks of bits. More key blocks give
    smaller buckets but replicate each fingerprint to more of them. The default gives a few hundred fingerprints per
    bucket at ten billion texts.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    key_blocks: int = 2
    tree_size: int = 512


def fingerprint(settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text shorter than the shingle size is treated as one shingle. Null and blank
    texts have no shingles and get fingerprint 0.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[shift:]
                    for shift in range(min(settings.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(compute_simhash, texts.cast(pa.binary()).to_pylist())),
                np.int64,
            )
        )

    return map_texts(lambda: kernel, "bigint")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Duplicate rows are preserved. Rows with null ids are matched like any others, and a component with only null ids has
    a null ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    rows = _compute_fingerprints(docs, settings)
    nodes, representatives = _find_duplicate_groups(rows, settings)
    labels = nodes.join(representatives, "root").select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    return salted_join(rows, labels, "fingerprint", "split").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Null and blank texts form one group. Ties on id are broken by a content hash.
    """
    _, representatives = _find_duplicate_groups(
        _compute_fingerprints(docs, settings), settings
    )
    # An inner join on a plain key reuses the window's shuffle of the texts. A semi-join would be pushed down below it.
    keyed = docs.select(F.struct("*").alias("row"), F.to_json(row_key()).alias("key"))
    representative_keys = representatives.select(F.to_json("leader").alias("key"))
    # Spark also applies the window group limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("content_hash"))
    hashed = keyed.withColumn(
        "content_hash", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    return (
        hashed.withColumn("place", row_number)
        .filter("place = 1")
        .join(representative_keys, "key")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as the full set of near-duplicate pairs.

    The input's ``fingerprint`` values must be distinct.
    """
    trees = materialize(_build_shard_trees(fingerprints, settings), "trees")
    # Each shard probes its own tree and the next half of the shard ring, which covers all pairs and balances the load.
    target_shard = F.explode(
        F.sequence("shard", F.col("shard") + F.floor(F.col("shards") / 2))
    ).alias("asked")
    probes = trees.select(
        "bucket", "shards", F.col("members").alias("queries"), target_shard
    )
    probes = probes.select(
        "bucket", (F.col("asked") % F.col("shards")).alias("shard"), "queries"
    ).hint("rebalance")
    shard_pairs = probes.join(
        broadcast_if_small(trees, 64 + 12 * F.size("members")), ["bucket", "shard"]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, query_counts = (
                batch[name].value_lengths().to_numpy().astype(np.int64)
                for name in ("members", "queries")
            )
            for row_slice in slices(sizes * query_counts, MAX_VISITS_PER_BATCH):
                members, parents, queries = (
                    column.flatten().to_numpy() for column in batch[row_slice].columns
                )
                offsets = lengths_to_offsets(sizes[row_slice])
                tree_ids = np.repeat(
                    np.arange(len(sizes[row_slice])), query_counts[row_slice]
                )
                query_idx, member_idx = search_trees(
                    members, parents, offsets, queries, tree_ids, settings.max_distance
                )
                nodes, node_ids = np.unique(
                    np.concatenate([queries, members]), return_inverse=True
                )
                roots = nodes[
                    _find_local_roots(
                        len(nodes),
                        node_ids[query_idx],
                        node_ids[len(queries) + member_idx],
                    )
                ]
                yield pa.record_batch(
                    {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
                )

    return shard_pairs.select("members", "parents", "queries").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _bucket_masks(settings: SimHashSettings) -> list[int]:
    """Return a bit mask for each combination of ``key_blocks`` blocks.

    Fingerprints within ``max_distance`` bits have at least ``key_blocks`` identical blocks, so they match on some mask.
    """
    n_blocks = settings.max_distance + settings.key_blocks
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, settings.key_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Build one BK-tree row per bucket shard. Buckets with a single fingerprint have no matches and are skipped."""

    def build_parent_arrays(members: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(members.value_lengths().to_numpy())
        return to_list_array(
            offsets, build_trees(members.flatten().to_numpy(), offsets)
        )

    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _bucket_masks(settings)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    n_shards = F.ceil(F.col("count") / settings.tree_size)
    candidate_buckets = materialize(
        candidate_buckets.select("bucket", n_shards.alias("shards")), "buckets"
    )
    return (
        bucketed.join(candidate_buckets, "bucket")
        .withColumn("shard", F.pmod(F.xxhash64("fingerprint"), F.col("shards")))
        .repartition("bucket", "shard")
        .groupBy("bucket", "shard", "shards")
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn(
            "parents", F.arrow_udf(build_parent_arrays, "array<int>")("members")
        )
    )


def _find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within a task so that it emits one edge per fingerprint instead of every matching pair."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    columns = (
        row_key().alias("key"),
        fingerprint(settings).alias("fingerprint"),
        F.spark_partition_id().alias("split"),
    )
    return materialize(docs.select(*columns), "fingerprints")


def _find_duplicate_groups(
    rows: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the component ``root`` of each ``fingerprint``, and each component's smallest row key as ``leader``."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min("key").alias("key")),
        "distinct-fingerprints",
    )
    roots = find_connected_components(
        link_fingerprints(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    nodes = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nodes = materialize(nodes, "fingerprint-roots")
    return nodes, materialize(
        nodes.groupBy("root").agg(F.min("key").alias("leader")), "leaders"
    )
