"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force implementations."""

import random
from itertools import combinations
from posixpath import dirname

import numpy as np
import xxhash

from sideline.llm import queries
from sideline.llm.bk_tree import build_trees, search_trees
from sideline.llm.components import find_connected_components
from sideline.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from sideline.sources.files import list_child_names
from sideline.sources.scratch import new_scratch_path
from sideline.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, lower_ascii, words_of


def reference_fingerprint(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_near_duplicate(a: int, b: int) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= 3


def reference_groups(fingerprints: set[int]) -> dict[int, frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if is_near_duplicate(a, b) and b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups({value for _, value in fingerprints})
    return [
        (
            i,
            f,
            min(
                (j for j, g in fingerprints if g in groups[f] and j is not None),
                default=None,
            ),
        )
        for i, f in fingerprints
    ]


def generate_nearby_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints by flipping a few bits of earlier ones, forming chains, clusters and near misses."""
    rng = random.Random(0)
    fingerprints = [-1, 0x0F0F_1234_5678_0F0F]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    return list(dict.fromkeys(fingerprints))


def test_bk_tree_search_finds_all_values_within_radius():
    values = np.array(generate_nearby_fingerprints(300))
    offsets = np.array([0, 1, 120, len(values)])
    tree_ids = np.arange(len(values)) % 3
    matches = search_trees(
        values, build_trees(values, offsets), offsets, values, tree_ids, 3
    )
    candidate_pairs = [
        (q, v)
        for q, tree_id in enumerate(tree_ids)
        for v in range(offsets[tree_id], offsets[tree_id + 1])
    ]
    assert sorted(zip(*matches)) == [
        (q, v)
        for q, v in candidate_pairs
        if is_near_duplicate(int(values[q]), int(values[v]))
    ]


def test_splitting_large_buckets_across_trees_preserves_components(
    spark, no_broadcasts
):
    values = generate_nearby_fingerprints(500)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    roots_df = find_connected_components(
        link_fingerprints(fingerprints_df, SimHashSettings(tree_size=4))
    )
    assert to_multiset(roots_df) == to_multiset(
        (v, min(group))
        for v, group in reference_groups(set(values)).items()
        if v != min(group)
    )


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (500, 500), (502, 501)], "a bigint, b bigint"
    )
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(
        [*((node, 0) for node in range(1, 200)), (502, 501)]
    )


def test_connected_components_cleans_up_intermediate_tables(spark):
    scratch_dir = dirname(new_scratch_path(spark, "any"))
    tables_before = list_child_names(spark, scratch_dir)
    roots_df = find_connected_components(
        spark.range(6).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(list_child_names(spark, scratch_dir)) == len(tables_before) + 1
    assert to_multiset(roots_df) == to_multiset((node, 0) for node in range(1, 7))


def test_query_matches_brute_force(spark, small_data):
    expected = reference_components(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.simhash_groups(spark, small_data)) == to_multiset(
        (i, f"{f:016x}", c) for i, f, c in expected
    )


def test_edge_case_groups_match_brute_force(odd_docs):
    actual = near_duplicate_groups(odd_docs).collect()
    assert to_multiset((i, f % 2**64, c) for i, f, c in actual) == to_multiset(
        reference_components(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_unchanged_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in deduped_df.collect()) == to_multiset(
        EDGE_CASE_ROWS[i] for i in (0, 2, 3, 4, 7, 8, 9, 10, 13)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
