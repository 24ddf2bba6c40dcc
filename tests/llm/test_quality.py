"""Test the compression-based quality classifier against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.llm import queries
from sideline.llm.quality import fit_quality, score_quality
from sideline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def generate_garbled_text(seed):
    """Generate synthetic garbled text to use as a low-quality example."""
    return generate_text(seed, 150).upper().replace(" ", "!! ")


def test_predicts_held_out_labels_with_calibrated_scores(spark, large_data):
    scored_df = queries.quality_scores(spark, large_data).join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    score, predicted, quality = np.array(
        scored_df.filter("held_out").select("score", "predicted", "quality").collect()
    ).T
    assert np.array_equal(predicted, score >= 0.7)
    assert (
        predicted[quality == 1].mean() > 0.97 and predicted[quality == 0].mean() < 0.1
    )
    assert (
        score.mean() == pytest.approx(quality.mean(), abs=0.02)
        and np.mean((score - quality) ** 2) < 0.03
    )


def test_detects_garbled_text_when_fit_on_capped_sample_with_edge_cases(spark):
    rows = [
        (i, generate_garbled_text(i) if i % 2 else generate_text(i, 150), None, None)
        for i in range(100, 200)
    ] + EDGE_CASE_ROWS
    labels = [(i, 1 - i % 2) for i in range(100, 180)]
    labels += [(1, 1), (1, 1), (2, 0), (2, 1), (4, None), (None, 1), (-8, 1), (999, 0)]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality(
        docs_df, make_labels_df(spark, labels), max_examples=60, sample_bytes=20_000
    )
    assert all(
        len(content) <= 20_000 for pair in model.dictionaries for content in pair
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert to_multiset(row[:4] for row in scored_rows) == to_multiset(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scored_rows
        if (row.doc_id or 0) >= 180
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize("marks", [[], [(1, 1), (10, 1)]])
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, no_docs, marks):
    model = fit_quality(odd_docs if marks else no_docs, make_labels_df(spark, marks))
    min_score, max_score = (
        score_quality(odd_docs, model).agg(F.min("score"), F.max("score")).first()
    )
    assert min_score == max_score and (min_score > 0.5 if marks else min_score == 0.5)
    assert score_quality(no_docs, model).isEmpty()
