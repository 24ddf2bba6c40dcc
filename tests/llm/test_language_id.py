"""Test lattice sums against enumerated segmentations, and language predictions against held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sideline.llm import queries
from sideline.llm.language_id import fit_languages, identify_language, keep_languages
from sideline.llm.lattice import Lattice, PieceTrie
from sideline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

PIECES = [
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" abab",
    "é".encode(),
    b" the",
    b"the",
    b"ing",
    b"sch",
    b"ung",
    b"keit",
]


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [i for i, piece in enumerate(pieces) if word.startswith(piece)]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in segmentations(word[len(pieces[i]) :], pieces)
    ]


def test_forward_backward_matches_brute_force_enumeration():
    pieces = sorted({*PIECES, *(bytes([b]) for b in range(256))})
    piece_probs = np.random.default_rng(0).dirichlet(np.full(len(pieces), 5.0))
    words = ["ababab", "a", "béaba", "xyz"]
    counts = np.array([3, 1, 2, 5])
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = segmentations(b" " + word.encode(), pieces)
        likelihoods.append(sum(piece_probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * piece_probs[path].prod() / likelihoods[-1],
            )

    lattice = Lattice(PieceTrie.of(PIECES), pa.array(words))
    arc_log_probs = np.log(piece_probs)[lattice.pieces]
    assert lattice.log_likelihoods(arc_log_probs) == pytest.approx(np.log(likelihoods))
    assert np.bincount(
        lattice.pieces, lattice.expected_uses(arc_log_probs, counts), len(pieces)
    ) == pytest.approx(expected_counts)


def test_predicts_language_of_held_out_documents(spark, medium_data):
    predictions_df = queries.language_id(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    is_correct = (F.col("lang_pred") == F.col("lang")).cast("int")
    accuracy, count = (
        predictions_df.filter("held_out").agg(F.avg(is_correct), F.count("*")).first()
    )
    assert count > 250 and accuracy > 0.97


def test_classifies_all_edge_cases_and_keeps_only_known_languages(spark, odd_docs):
    model = fit_languages(odd_docs, PIECES)
    predictions = identify_language(odd_docs, model).collect()
    assert to_multiset(row[:4] for row in predictions) == to_multiset(EDGE_CASE_ROWS)
    assert Counter(
        row.doc_id for row in predictions if row.lang_pred == "und"
    ) == Counter([3, 4, 5, 6, None])
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    assert all(
        row.lang_pred == row.lang
        for row in predictions
        if row.lang and row.lang_pred != "und"
    )

    test_df = make_documents_df(
        spark,
        [
            (1, generate_text(7, 20).upper()),
            (2, generate_text(8, 20, "bb")),
            (3, "42"),
            (4, "日本語"),
        ],
    )
    assert identify_language(test_df, model).filter("doc_id = 4").first().score < 0.01
    assert to_multiset(keep_languages(test_df, model)) == to_multiset(
        test_df.filter("doc_id <= 2")
    )
    assert to_multiset(keep_languages(test_df, model, ["bb"])) == to_multiset(
        test_df.filter("doc_id = 2")
    )
    assert math.isclose(np.exp(model.log_probs).sum(), 2, rel_tol=1e-5)


def test_empty_training_set_leaves_language_undetermined(odd_docs, no_docs):
    model = fit_languages(no_docs, PIECES)
    assert to_multiset(
        identify_language(odd_docs, model).select("lang_pred", "score")
    ) == {("und", 0.0): len(EDGE_CASE_ROWS)}
    assert (
        identify_language(no_docs, model).isEmpty()
        and keep_languages(odd_docs, model).isEmpty()
    )
