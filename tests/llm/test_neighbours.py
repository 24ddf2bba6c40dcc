"""Test the HNSW index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from sideline.llm import queries
from sideline.llm.hnsw import Graph
from sideline.llm.neighbours import (
    VectorIndex,
    build_index,
    find_exact_nearest,
    find_nearest,
    recall,
)
from sideline.sources.tables import read_table
from tests.llm.corpora import to_multiset

SCHEMA = "vec_id bigint, embedding array<float>, shard string, score string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


@pytest.mark.parametrize("shape", ["even", "uneven norms", "a third in one clump"])
def test_large_graph_reaches_90_percent_recall_after_serialization_round_trip(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, size=(3000, 1))
    if shape == "a third in one clump":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    original = Graph.build(vectors, 16, 64)
    restored = Graph.from_flat(vectors, 16, original.to_flat()[1])
    assert [len(layer) for layer in restored.layers] == [3000, 187, 11]
    assert all(np.array_equal(a, b) for a, b in zip(original.layers, restored.layers))
    exact = np.argsort(-vectors[-200:] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact, restored.search(vectors[-200:], 128))
            ]
        )
        >= 0.9
    )


def test_shard_widens_search_beam_to_reach_target_recall(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors_df, queries_df = (
        make_vectors_df(spark, enumerate(rng.normal(size=(count, 64)).tolist()))
        for count in (4000, 100)
    )
    index = build_index(vectors_df, str(tmp_path), min_shards=1, links=6)
    (shard,) = index.shard_report().collect()
    assert shard.nodes == 4000 and shard.search_beam > 128 and shard.recall >= 0.95
    exact_df = find_exact_nearest(index, queries_df, 20, exclude_own=False)
    assert (
        recall(
            find_nearest(index, queries_df, 20, beam=128, exclude_own=False), exact_df
        )
        < 0.9
    )
    assert recall(
        find_nearest(index, queries_df, 20, exclude_own=False), exact_df
    ) == pytest.approx(shard.recall, abs=0.025)


def test_query_has_high_recall_and_exact_scores(spark, large_data):
    rows = sorted(
        read_table(spark, large_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ids = [row.vec_id for row in rows]
    embeddings = np.array([row.embedding for row in rows])
    results = (
        queries.nearest_neighbours(spark, large_data)
        .orderBy("query_id", "rank")
        .collect()
    )
    hits = []
    for query_idx in (idx for idx, vec_id in enumerate(ids) if vec_id % 20 == 0):
        scores = {
            i: score
            for i, score in zip(ids, embeddings @ embeddings[query_idx])
            if i != ids[query_idx]
        }
        neighbours = [row for row in results if row.query_id == ids[query_idx]]
        assert [row.rank for row in neighbours] == list(range(1, 21))
        exact_scores = sorted((scores[row.vec_id] for row in neighbours), reverse=True)
        assert [row.score for row in neighbours] == pytest.approx(
            exact_scores, abs=1e-12
        )
        hits += [
            i in {row.vec_id for row in neighbours}
            for i in sorted(scores, key=scores.get)[-20:]
        ]
    assert np.mean(hits) >= 0.9


def test_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark, tmp_path):
    valid_rows = [(i, [1.0, 0.0]) for i in range(10, 60)] + [
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (1, [9.0, 9.0]),
    ]
    valid_rows += [(2, [-1.0, 3.0]), (3, [1.0, 1.0, 1.0]), (4, [0.0, 2.0, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_embeddings, 100), (None, [5.0, 5.0])]
    )
    build_index(vectors_df, str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id IN (2, 3, 10) OR vec_id >= 100")
    approx_df = find_nearest(index, queries_df, 3)
    exact_df = find_exact_nearest(index, queries_df, 3)
    expected = [(2, 1, 1, 1.0), (2, 2, 10, -1.0), (2, 3, 11, -1.0), (3, 1, 4, 2.0)]
    assert (
        to_multiset(approx_df)
        == to_multiset(exact_df)
        == to_multiset([*expected, (10, 1, 1, 2.0), (10, 2, 11, 1.0), (10, 3, 12, 1.0)])
    )
    assert recall(approx_df.filter("query_id != 3"), exact_df) == pytest.approx(6 / 7)
    assert index.members.count() == 54


def test_results_are_independent_of_query_block_size(spark, tmp_path):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(1).normal(size=(1100, 8)).tolist())
    )
    index = build_index(vectors_df, str(tmp_path))
    single_block_rows = to_multiset(find_nearest(index, vectors_df, 3))
    assert (
        len(single_block_rows) == 3300
        and to_multiset(find_nearest(index, vectors_df, 3, block_bytes=40_000))
        == single_block_rows
    )


def test_empty_index_returns_no_neighbours(spark, tmp_path):
    index = build_index(make_vectors_df(spark, []), str(tmp_path))
    assert find_nearest(index, make_vectors_df(spark, [(1, [1.0])]), 3).isEmpty()
