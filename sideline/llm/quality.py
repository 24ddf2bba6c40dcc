"""Compression-based text quality classifier.

Separate Zstandard dictionaries are trained on good and bad text. A text's margin is the number of bytes the good
dictionary saves over the bad one, per input byte, and Platt scaling converts it to a probability. A dictionary's own
training text compresses too well to be used for calibration, so each fold calibrates dictionaries trained on the other
folds. Predictions average the log odds across folds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.llm.text import Kernel, map_texts, sanitized_text
from sideline.sources.scratch import materialize

LEVEL = 3
PIECE_BYTES = 1024
SEGMENT_BYTES = 200
MIN_TRAINING_PIECES = 16


@dataclass(frozen=True)
class QualityModel:
    """Per-fold ``(bad, good)`` compression dictionaries and ``(slope, intercept)`` calibration coefficients."""

    dictionaries: list[tuple[bytes, bytes]]
    curves: list[tuple[float, float]]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 110 << 10,
    n_folds: int = 3,
) -> QualityModel:
    """Fit a quality model from ``labels``, which maps ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    Training uses a hash-based sample of at most ``max_examples`` labelled documents. The dictionaries are trained on
    whole texts from that sample, totalling at most ``sample_bytes`` per class. Null, invalid and conflicting labels are
    ignored, and duplicate ids keep the text that sorts first. If either class is missing, all texts get the same score.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample = (
        consistent_labels.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(materialize(sample, "ids")), "doc_id"
    )
    examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(n_folds))),
        "examples",
    )

    samples = _collect_dictionary_samples(examples, sample_bytes)
    dictionaries = [
        _train_dictionaries(
            [row for row in samples if row[0] != fold], dictionary_bytes
        )
        for fold in range(n_folds)
    ]

    def make_kernel() -> Kernel:
        scorers = [_make_margin_scorer(*pair) for pair in dictionaries]

        def compute_out_of_fold_margins(
            texts: pa.Array, text_folds: pa.Array
        ) -> pa.Array:
            pairs = zip(texts.cast(pa.binary()).to_pylist(), text_folds.to_pylist())
            return pa.array([scorers[fold](text) for text, fold in pairs], pa.float64())

        return compute_out_of_fold_margins

    margin = map_texts(make_kernel, "double", fold=F.col("fold"))
    fold_ids, margins, is_good = map(
        np.asarray, examples.select("fold", margin, "label").toArrow().columns
    )
    return QualityModel(
        dictionaries,
        [
            _fit_platt_scaling(margins[fold_ids == f], is_good[fold_ids == f])
            for f in range(n_folds)
        ],
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that each row's full text is of good quality.

    Null and empty texts are scored with a margin of 0.
    """

    def make_kernel() -> Kernel:
        scorers = [_make_margin_scorer(*pair) for pair in model.dictionaries]

        def score(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.binary()).to_pylist()
            margins = np.array([list(map(scorer, encoded)) for scorer in scorers])
            slopes, intercepts = np.array(model.curves).T
            return pa.array(
                _sigmoid((slopes @ margins + intercepts.sum()) / len(scorers))
            )

        return score

    return docs.withColumn("score", map_texts(make_kernel, "double"))


def _collect_dictionary_samples(
    examples: DataFrame, sample_bytes: int
) -> list[tuple[int, int, bytes]]:
    """Collect ``(fold, label, text)`` in hash order, skipping texts that exceed their class's remaining byte budget."""
    sizes = examples.select(
        F.xxhash64("doc_id"),
        "doc_id",
        F.col("label").cast("int"),
        F.octet_length("text"),
    )
    remaining_bytes = [sample_bytes, sample_bytes]
    selected_ids = []
    for _, doc_id, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    ids = examples.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    rows_by_id = {
        row.doc_id: row for row in examples.join(F.broadcast(ids), "doc_id").collect()
    }
    return [
        (row.fold, int(row.label), row.text.encode())
        for row in map(rows_by_id.get, selected_ids)
    ]


def _train_dictionaries(
    samples: Sequence[tuple[int, int, bytes]], dictionary_bytes: int
) -> tuple[bytes, bytes]:
    """Train ``(bad, good)`` dictionaries of equal size to avoid bias towards the class with more data.

    If there is too little text to train on, the raw text is used as the dictionary content.
    """
    class_texts = [
        b"".join(text for _, label, text in samples if label == class_label)
        for class_label in (0, 1)
    ]
    min_class_bytes = min(map(len, class_texts))
    if min_class_bytes < MIN_TRAINING_PIECES * PIECE_BYTES:
        return class_texts[0][:min_class_bytes], class_texts[1][:min_class_bytes]

    def train(text: bytes) -> bytes:
        pieces = [
            text[start : start + PIECE_BYTES]
            for start in range(0, len(text), PIECE_BYTES)
        ]
        size = min(dictionary_bytes, min_class_bytes)
        return zstandard.train_dictionary(
            size, pieces, k=SEGMENT_BYTES, d=8, split_point=1.0, level=LEVEL
        ).as_bytes()

    return train(class_texts[0]), train(class_texts[1])


def _make_margin_scorer(
    bad_dictionary: bytes, good_dictionary: bytes
) -> Callable[[bytes], float]:
    bad_compressor, good_compressor = (
        zstandard.ZstdCompressor(
            LEVEL, zstandard.ZstdCompressionDict(content), write_dict_id=False
        )
        for content in (bad_dictionary, good_dictionary)
    )
    return lambda text: (
        len(bad_compressor.compress(text)) - len(good_compressor.compress(text))
    ) / max(len(text), 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the coefficients finite on separable data."""
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features, coefs = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        ).sum()

    while True:
        probabilities = _sigmoid(features @ coefs)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        best_coefs = min(
            (coefs + step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(best_coefs) > loss(coefs) - 1e-9:
            return float(coefs[0]), float(coefs[1])
        coefs = best_coefs
