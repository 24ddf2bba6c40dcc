"""Tests for word splitting, n-gram hashing and chunking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from sideline.llm import text
from sideline.llm.text import WordCache, Words, slices
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab \t\n\v\x1c\u00a0é", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    decoded_words = words.distinct.take(words.ids).to_pylist()
    assert [decoded_words[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == [
        words_of(t) for t in texts
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_window_hashes_match_iff_words_match(texts, width):
    hashes, counts = Words.of(pa.array(texts, pa.string())).window_hashes(width)
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in map(words_of, texts)
    ]
    assert counts.tolist() == [len(doc_windows) for doc_windows in windows]
    all_windows = [window for doc_windows in windows for window in doc_windows]
    assert (
        len(set(zip(all_windows, hashes.tolist())))
        == len(set(all_windows))
        == len(set(hashes.tolist()))
    )


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    assert list(slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_word_cache_reuses_results_until_full(monkeypatch):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.utf8_upper(words)
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["A", "B"]
    assert cache(pa.array(["c", "a"])).to_pylist() == ["C", "A"]
    monkeypatch.setattr(text, "CACHE_BYTES", 0)
    assert cache(pa.array(["b"])).to_pylist() == ["B"]
    assert cache_misses == ["a", "b", "c", "b"]
