"""Test exchange clustering and class bigram scores against brute-force implementations."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from sideline.llm import queries
from sideline.llm.class_lm import _lookup_unit_ids, fit_class_model, score_texts
from sideline.llm.word_classes import best_class, log_likelihood
from sideline.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, lower_ascii, words_of

END_TOKEN = None


def tokenize(text):
    return [*words_of(lower_ascii(text)), END_TOKEN]


def compute_unigram_stats(tokens, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(tokens),
        sum(t in counts for t in tokens),
        sum(math.log10((counts[t] + 0.5) / total) for t in tokens),
    )


def count_class_bigrams(class_sequence, n_classes):
    matrix = np.zeros((n_classes, n_classes))
    np.add.at(matrix, (np.roll(class_sequence, 1), class_sequence), 1)
    return matrix


def test_best_class_maximizes_log_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 15, 400)
    classes = np.array([0, *rng.integers(1, 5, 14)])
    for unit in range(1, 15):
        predecessors, successors = (
            context[(units == unit) & (context != unit)]
            for context in (np.roll(units, 1), np.roll(units, -1))
        )
        context_counts = [
            np.bincount(classes[context], minlength=5)
            for context in (predecessors, successors)
        ]
        class_sequence, n_self_loops = classes[units], (units == unit).sum() - len(
            predecessors
        )
        selected_class = best_class(
            count_class_bigrams(class_sequence, 5),
            classes[unit],
            *context_counts,
            n_self_loops,
        )
        log_likelihoods = {
            c: log_likelihood(
                count_class_bigrams(np.where(units == unit, c, class_sequence), 5)
            )
            for c in range(1, 5)
        }
        assert log_likelihoods[selected_class] == pytest.approx(
            max(log_likelihoods.values()), abs=1e-6
        )


def test_words_with_same_context_share_a_class(spark):
    rng = random.Random(0)
    parts_of_speech = [
        ["the", "a", "no"],
        ["cat", "dog", "owl", "fox"],
        ["runs", "naps", "eats"],
    ]
    texts = [
        " ".join(rng.choice(words) for _ in range(5) for words in parts_of_speech)
        for _ in range(200)
    ]
    model = fit_class_model(
        make_documents_df(spark, list(enumerate(texts))), n_classes=4
    )
    assigned_classes = [
        set(model.classes[_lookup_unit_ids(pa.array(words), model.clustered)])
        for words in parts_of_speech
    ]
    assert sorted(map(sorted, assigned_classes)) == [[1], [2], [3]]
    test_df = make_documents_df(spark, [(1, "No owl naps"), (2, "naps owl no")])
    fluent, reordered = score_texts(test_df, model).sort("doc_id").collect()
    assert (
        fluent.base_score == pytest.approx(reordered.base_score)
        and fluent.perplexity < 5 < 100 < reordered.perplexity
    )


def test_edge_case_scores_match_reference_for_in_memory_and_joined_words(
    spark, odd_docs, no_broadcasts
):
    train_rows = [row for row in EDGE_CASE_ROWS if row[2] != "bb"]
    model = fit_class_model(
        make_documents_df(spark, train_rows),
        n_classes=6,
        steps=2,
        clustered_words=20,
        carried_words=100,
    )
    assert 0 < len(model.carried) <= 100 < model.vocabulary.count()
    assert model.transition_probabilities().sum(axis=1) == pytest.approx(1)

    distinct_words = sorted(
        {word for row in EDGE_CASE_ROWS for word in tokenize(row[1])[:-1]}
    )
    class_by_token = dict(
        zip(
            distinct_words,
            model.classes[_lookup_unit_ids(pa.array(distinct_words), model.clustered)],
        )
    ) | {END_TOKEN: 0}
    train_tokens = [token for row in train_rows for token in tokenize(row[1])]
    token_counts = Counter(train_tokens)
    class_counts = Counter(map(class_by_token.get, train_tokens))
    class_vocab_sizes = Counter(map(class_by_token.get, token_counts))
    transition_probs = model.transition_probabilities()
    assert np.array_equal(
        model.transitions,
        count_class_bigrams([class_by_token[token] for token in train_tokens], 6),
    )

    def compute_emission_prob(token):
        weight = (
            token_counts[token] - 0.5
            if token in token_counts
            else 0.5 * class_vocab_sizes[class_by_token[token]] + 1
        )
        return (
            1
            if token is END_TOKEN
            else weight / (class_counts[class_by_token[token]] + 1)
        )

    def compute_expected_stats(tokens):
        probs = (
            transition_probs[class_by_token[a], class_by_token[b]]
            * compute_emission_prob(b)
            for a, b in pairwise([END_TOKEN, *tokens])
        )
        return *compute_unigram_stats(tokens, token_counts), sum(map(math.log10, probs))

    scored_rows = score_texts(odd_docs, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    expected = sorted(
        compute_expected_stats(tokenize(row[1])) for row in EDGE_CASE_ROWS
    )
    assert np.array(sorted(row[1:5] for row in scored_rows)) == pytest.approx(
        np.array(expected)
    )


def test_frequent_words_are_clustered_individually_in_large_vocabulary(spark):
    # The synthetic words share a suffix, so grouping by suffix could not separate the two classes.
    texts = [
        f"{'the' if i % 2 else 'we'} w{i:05}xx {'is' if i % 2 else 'it'} " * 10
        for i in range(10_400)
    ]
    model = fit_class_model(
        make_documents_df(spark, list(enumerate(texts))), n_classes=9
    )
    test_rows = [
        (1, "we w10398xx it the w10399xx is"),
        (2, "we w10399xx it the w10398xx is"),
    ]
    fluent, swapped = (
        score_texts(make_documents_df(spark, test_rows), model).sort("doc_id").collect()
    )
    assert (
        fluent.base_score == pytest.approx(swapped.base_score)
        and fluent.score > swapped.score + 1
    )


def test_classes_and_scores_are_independent_of_in_memory_vocabulary_size(
    spark, no_broadcasts
):
    # Add a synthetic document with a frequent word that is too long for the in-memory vocabulary.
    rows = [*EDGE_CASE_ROWS, (11, f"the {'long' * 20} " * 12, "aa", "web")]
    train_rows = [row for row in rows if row[2] != "bb"]
    train_tokens = [token for row in train_rows for token in tokenize(row[1])]
    scores = []
    for max_in_memory_words in (0, 30, 100_000):
        model = fit_class_model(
            make_documents_df(spark, train_rows),
            n_classes=6,
            steps=2,
            carried_words=max_in_memory_words,
        )
        class_by_token = dict(model.vocabulary.select("word", "class").collect()) | {
            END_TOKEN: 0
        }
        assert np.array_equal(
            model.transitions,
            count_class_bigrams([class_by_token[token] for token in train_tokens], 6),
        )
        scores.append(
            np.array(
                sorted(
                    row[1:5]
                    for row in score_texts(
                        make_documents_df(spark, rows), model
                    ).collect()
                )
            )
        )
    assert scores[0] == pytest.approx(scores[2]) and scores[1] == pytest.approx(
        scores[2]
    )


def test_query_matches_unigram_stats_and_beats_baseline_on_held_out_text(
    spark, medium_data
):
    texts = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    token_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    rows = queries.class_lm_scores(spark, medium_data).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert {row.train_tokens for row in rows} == {token_counts.total()}
    for row in rows:
        expected = compute_unigram_stats(tokenize(texts[row.doc_id]), token_counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(odd_docs, no_docs):
    model = fit_class_model(no_docs, n_classes=10, steps=1)
    for row in score_texts(odd_docs, model).collect():
        assert (row.n_known, row.base_score, row.perplexity) == (
            0,
            pytest.approx(0, abs=1e-6),
            pytest.approx(10),
        )
    assert score_texts(no_docs, model).isEmpty()
