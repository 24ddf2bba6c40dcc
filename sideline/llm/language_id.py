"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own piece probabilities. A text's likelihood is summed over all segmentations, so no language is
favoured by a particular tokenizer's segmentation. Only lower-cased runs of letters are scored. Pieces never cross word
boundaries, so the sum factorises by word and each distinct word is scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.llm.lattice import Lattice, PieceTrie
from sideline.llm.text import Kernel, WordCache, Words, count_words, map_texts, slices
from sideline.sources.scratch import materialize

UNDETERMINED = "und"
MAX_PARAMETERS = 1 << 24
LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Per-language piece log probabilities, limited to ``MAX_PARAMETERS`` values in total."""

    trie: PieceTrie
    languages: list[str]
    log_probs: np.ndarray


def fit_languages(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` of all rows using expectation maximisation.

    The texts are scanned once to compute word counts. Rows with a null ``lang`` or no letters are ignored, and
    duplicate rows count each time. Each language is interpolated with a shared background distribution of weight
    ``smoothing``, so that a piece unseen in training favours no language.
    """
    word_counts = count_words(
        docs.filter(F.col("lang").isNotNull()), _normalize_texts, F.col("lang")
    )
    word_counts = materialize(word_counts, "language-words")
    trie = PieceTrie.of(pieces)
    max_languages = MAX_PARAMETERS // trie.n_pieces
    languages = sorted(
        row.label
        for row in word_counts.select("label")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"this vocabulary allows at most {max_languages} languages")

    model = LanguageModel(trie, languages, _uniform_log_probs(len(languages), trie))
    for _ in range(iterations if languages else 0):
        piece_counts = _expected_piece_counts(word_counts, model)
        probs = piece_counts / piece_counts.sum(axis=1, keepdims=True)
        background = (probs.mean(axis=0) + 1 / trie.n_pieces) / 2
        model = replace(
            model,
            log_probs=np.log((1 - smoothing) * probs + smoothing * background).astype(
                np.float32
            ),
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior under equal priors.

    The posterior includes a uniform baseline model, so text unlike any trained language scores near 0. Null texts,
    texts without letters and all texts under a model with no languages get ``und`` and 0. Ties go to the language that
    sorts first. All rows are kept, and existing columns with either name are overwritten.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` (default: all trained ones) with a score above ``min_score``."""
    prediction = _predict_language(model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] > min_score))


def _uniform_log_probs(n_models: int, trie: PieceTrie) -> np.ndarray:
    return np.full((n_models, trie.n_pieces), -np.log(trie.n_pieces), np.float32)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


def _iter_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slices(pc.binary_length(words).to_numpy(), LATTICE_BYTES):
        yield chunk, Lattice(trie, words[chunk])


def _expected_piece_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language from the word counts (the E-step)."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_probs = model.log_probs.ravel()
        counts = np.zeros(len(log_probs))
        for batch in batches:
            language_offsets = (
                pc.index_in(batch["label"], pa.array(model.languages)).to_numpy()
                * model.trie.n_pieces
            )
            for chunk, lattice in _iter_lattices(model.trie, batch["word"]):
                indices = language_offsets[chunk][lattice.arc_words] + lattice.pieces
                np.add.at(
                    counts,
                    indices,
                    lattice.expected_uses(
                        log_probs[indices], batch["count"][chunk].to_numpy()
                    ),
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = word_counts.mapInArrow(
        aggregate_partition, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    flat_counts = np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), model.log_probs.size
    )
    return flat_counts.reshape(model.log_probs.shape)


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    class_log_probs = np.vstack([model.log_probs, _uniform_log_probs(1, model.trie)])

    def score_words(words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), len(class_log_probs)))
        for chunk, lattice in _iter_lattices(model.trie, words):
            for class_index, log_probs in enumerate(class_log_probs):
                scores[chunk, class_index] = lattice.log_likelihoods(
                    log_probs[lattice.pieces]
                )
        return pa.FixedSizeListArray.from_arrays(
            pa.array(scores.ravel()), len(class_log_probs)
        )

    def make_kernel() -> Kernel:
        cache = WordCache(score_words)

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(_normalize_texts(texts))
            text_indices = words.owners
            scores = (
                cache(words.distinct)
                .flatten()
                .to_numpy()
                .reshape(-1, len(class_log_probs))
            )
            totals = np.stack(
                [
                    np.bincount(text_indices, column[words.ids], len(texts))
                    for column in scores.T
                ]
            )
            posterior = np.exp(
                totals[:-1].max(axis=0) - np.logaddexp.reduce(totals, axis=0)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL")
            labels = pc.if_else(
                has_letter,
                pa.array(model.languages).take(totals[:-1].argmax(axis=0)),
                UNDETERMINED,
            )
            return pa.StructArray.from_arrays(
                [labels, pc.if_else(has_letter, posterior, 0.0)], ["lang_pred", "score"]
            )

        return predict_batch

    return map_texts(make_kernel, "lang_pred string, score double")
