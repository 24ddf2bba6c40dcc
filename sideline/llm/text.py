"""Words, word windows and their hashes, computed on chunks of whole texts inside tasks.

A word is a run of characters other than ASCII white space. A null text counts as empty.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
CHUNK_BYTES = 4 << 20
CACHE_BYTES = 24 << 20
# Any large odd number serves as the base of a polynomial hash modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[..., pa.Array]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file on the submitting machine. The folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def sanitized_text() -> Column:
    """The ``text`` column, with null as empty and any invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count() -> Column:
    """The number of words in ``text``."""
    return F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)).cast("bigint")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list column over flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs of at most ``limit`` total weight. A heavier row is a run of its own."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column, which bounds the memory of the work on each."""
    for batch in batches:
        for part in slices(pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES):
            yield batch[part]
        # A worker outlives its task, and would otherwise sit idle on the most memory that it ever used.
        pa.default_memory_pool().release_unused()


def map_texts(
    make_kernel: Callable[[], Kernel], result_type: str, **others: Column
) -> Column:
    """A column computed from ``text``. Each task makes one kernel and calls it on chunks of texts and ``others``."""

    def on_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for chunk in iter_text_chunks(map(pa.RecordBatch.from_struct_array, batches)):
            kernel = kernel or make_kernel()
            yield kernel(*chunk.columns)

    inputs = {"text": sanitized_text(), **others}
    return F.arrow_udf(on_texts, result_type)(
        F.struct(*[value.alias(name) for name, value in inputs.items()])
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts. Text ``i`` reads ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of them null, at ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        pieces = lists.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def window_hashes(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The Rabin-Karp hash of every ``width`` consecutive words of a text, and how many each text has.

        A hash is the polynomial of the words' own hashes modulo 2**64. Horner's rule gives it for all positions at
        once, which is how a rolling hash is vectorised.
        """
        spellings = self.distinct.cast(pa.binary()).to_pylist()
        words = np.fromiter(
            (xxhash.xxh64_intdigest(word, seed) for word in spellings), np.uint64
        )[self.ids]
        hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for shift in range(width):
            hashes *= HASH_BASE
            hashes += words[shift : shift + len(hashes)]
        counts = np.maximum(self.lengths - width + 1, 0)
        return hashes[concat_ranges(self.offsets[:-1], counts)], counts


class WordCache:
    """Remembers a costly function of distinct words from chunk to chunk, and starts afresh when it is full."""

    def __init__(self, compute: Kernel) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > CACHE_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        places = pc.index_in(distinct, self._words).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        new = distinct.filter(is_new)
        places[is_new] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._values = pa.concat_arrays([self._values, self._compute(new)])
        return self._values.take(places)


def count_words(docs: DataFrame, normalise: Kernel, label: Column) -> DataFrame:
    """How often each word of the normalised texts occurs under each label: ``label``, ``word`` and ``count``.

    The label is a string that is never null. Words are counted within each task first, so no word is a hot key.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(normalise(chunk["text"]))
            labels = chunk["label"].dictionary_encode()
            n_labels = np.int64(len(labels.dictionary))
            keys, counts = np.unique(
                words.ids * n_labels + labels.indices.to_numpy()[words.owners],
                return_counts=True,
            )
            columns = [
                labels.dictionary.take(keys % n_labels),
                words.distinct.take(keys // n_labels),
                counts,
            ]
            yield pa.record_batch(columns, names=["label", "word", "count"])

    labelled = docs.select(label.alias("label"), sanitized_text().alias("text"))
    partial = labelled.mapInArrow(
        count_chunks, "label string, word string, count bigint"
    )
    return partial.groupBy("label", "word").agg(F.sum("count").alias("count"))
