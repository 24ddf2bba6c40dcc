"""Test source targets against iterative redistribution, and copy counts against sampling rates."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from sideline.llm import queries
from sideline.llm.mixing import (
    sample_copy_counts,
    mix,
    compute_sampling_rates,
    source_sizes,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_documents_df, words_of


def reference_targets(sizes, weights, budget=1.0):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("budget", [1.0, 2.5, 4.0])
def test_redistributes_excess_budget_from_capped_sources(spark, tiny_slices, budget):
    rng = random.Random(0)
    sizes = {f"s{i}": rng.choice([0, 10, 10, 100, 300, 5000]) for i in range(25)} | {
        None: 40
    }
    weights = {source: rng.choice([5.0, 2.0, 1.0]) for source in sizes}
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = dict(
        compute_sampling_rates(sources_df, budget).select("source", "target").collect()
    )
    assert targets == pytest.approx(reference_targets(sizes, weights, budget))


def test_edge_cases_get_source_targets_and_integer_copy_counts(
    spark, odd_docs, tmp_path
):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS
    )
    sorted_sources = ["blank", "books", "web", "Äpfel", None]
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in sorted_sources
    }
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * row.copies <= 3 * row.size
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1


def test_mix_downsamples_dominant_source_and_is_independent_of_partitioning(
    spark, no_broadcasts
):
    rows = [(i, "one two", None, "hot" if i % 3 else "ab"[i % 2]) for i in range(6000)]
    docs_df = make_documents_df(spark, rows)
    rates_df = queries.source_rates(docs_df)
    mixed = mix(docs_df, rates_df).collect()
    assert mixed[0].__fields__ == docs_df.columns and to_multiset(mixed) == to_multiset(
        mix(make_documents_df(spark, rows[::-1], 5), rates_df)
    )
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 3000, "b": 2000, "hot": 1000}, rel=0.08
    )
    assert +Counter(
        dict(
            sample_copy_counts(docs_df, rates_df)
            .select("document.doc_id", "copies")
            .collect()
        )
    ) == Counter(row.doc_id for row in mixed)
    assert to_multiset(mix(docs_df, rates_df, seed=1)) != to_multiset(mixed)


def test_zero_weights_or_empty_input_return_no_rows(odd_docs, no_docs):
    zero_weight_df = source_sizes(odd_docs, F.lit(1)).withColumn(
        "weight", F.when(F.col("source") == "web", 0.0)
    )
    assert mix(odd_docs, compute_sampling_rates(zero_weight_df)).isEmpty()
    assert mix(no_docs, queries.source_rates(no_docs)).isEmpty()
