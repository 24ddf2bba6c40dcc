"""Test substring deduplication against reference SQL that compares words directly."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sideline.llm import queries
from sideline.llm.queries_sql import SUBSTRING_DEDUP_SQL
from sideline.llm.substring_dedup import _bucket_windows, remove_repeated_passages
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.substring_dedup(spark, small_data), SUBSTRING_DEDUP_SQL, small_data
    )


@pytest.mark.parametrize("empty", [False, True])
def test_edge_cases_and_frequent_passage_match_reference_sql(
    spark, tmp_path, no_broadcasts, empty
):
    rng = random.Random(0)
    texts = [
        f"{generate_text(i, 20)} {generate_text(0, rng.randint(10, 30))} {'la ' * rng.randint(0, 20)}"
        for i in range(20, 90)
    ]
    rows = rng.sample(list(enumerate(texts, 20)), len(texts)) + EDGE_CASE_ROWS
    make_documents_df(spark, [] if empty else rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(
        queries.substring_dedup(spark, str(tmp_path)),
        SUBSTRING_DEDUP_SQL,
        str(tmp_path),
    )


def test_merges_overlapping_and_adjacent_windows_and_preserves_whitespace(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b c d. e f g"),
            (2, "x\n\na  b c d. y\tz a b c e f g"),
            (3, "q r s q r s"),
        ],
    )
    rows = {
        row.doc_id: row for row in remove_repeated_passages(docs_df, window=3).collect()
    }
    assert (rows[2].text, rows[2].n_words, rows[2].n_removed) == ("x\n\ny\tz ", 13, 10)
    assert [tuple(interval) for interval in rows[2].removed] == [(1, 5), (7, 13)]
    assert (rows[1].text, rows[3].text, rows[3].removed) == (
        "a b c d. e f g",
        "q r s q r s",
        [],
    )


def test_window_shared_by_all_documents_does_not_skew_buckets():
    batches = [
        pa.record_batch({"doc_id": np.arange(50) + 50 * i, "text": ["a b c"] * 50})
        for i in range(200)
    ]
    bucket_sizes = np.bincount(
        np.concatenate([_bucket_windows(batch, 3, 16)[0] for batch in batches]),
        minlength=16,
    )
    assert bucket_sizes.max() < 2.5 * bucket_sizes.mean()
