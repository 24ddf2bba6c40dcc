"""Substring deduplication against earlier documents, using Rabin-Karp hashes of sliding word windows.

Windows are shuffled once, as arrays of hashes and document ids, and Spark counts the earlier occurrences of each. Only
duplicate hashes are joined back to their documents, where the windows are located and merged into maximal intervals.

A second, independent hash assigns each window to a bucket, and windows are only compared within a bucket. The collision
probability for a window is therefore the bucket size divided by 2**64, regardless of corpus size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.joins import materialize_and_release, shuffle_partitions
from sideline.llm.text import (
    HASH_BASE,
    IS_WHITESPACE,
    Words,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    iter_text_chunks,
    sanitized_text,
)

INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": INTERVALS_TYPE,
    }
)
RESULT_DDL = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, the remaining ``text`` with its original spacing, ``n_words`` before removal,
    ``n_removed``, and ``removed``: the maximal half-open intervals ``[start, end)`` of removed word positions.

    Windows are matched against the original input. Duplicates within a document or across rows with the same id are
    kept. Rows with null ids are excluded from matching. Null text is treated as empty, and other columns are ignored.
    """
    # Release the window shuffle before joining the texts so that the two large shuffles are not on disk at once.
    duplicates = materialize_and_release(
        _find_duplicate_windows(docs, window), "repeated-windows"
    )
    rows = docs.select("doc_id", "text")
    rows_with_id = rows.filter("doc_id IS NOT NULL").join(duplicates, "doc_id", "left")
    rows = rows_with_id.unionByName(
        rows.filter("doc_id IS NULL"), allowMissingColumns=True
    )

    def remove_passages(texts: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        hashes, counts = Words.of(
            texts.filter(duplicate_hashes.is_valid())
        ).window_hashes(window)
        hashes_by_text = iter(np.split(hashes.view(np.int64), np.cumsum(counts)))
        results = []
        for text, matches in zip(texts.cast(pa.binary()).to_pylist(), duplicate_hashes):
            is_duplicate = (
                np.isin(next(hashes_by_text), matches.values.to_numpy())
                if matches.is_valid
                else []
            )
            results.append(
                _remove_intervals(
                    text, _merge_windows(np.flatnonzero(is_duplicate), window)
                )
            )
        return pa.array(results, RESULT_TYPE)

    result = map_texts(lambda: remove_passages, RESULT_DDL, repeated=F.col("repeated"))
    return rows.select("doc_id", result.alias("outcome")).select("doc_id", "outcome.*")


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each ``doc_id`` with duplicates, and as ``repeated`` its window hashes also found under a smaller id."""
    n_buckets = shuffle_partitions(docs)

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            buckets, hashes, doc_ids = _bucket_windows(chunk, window, n_buckets)
            order = np.argsort(buckets, kind="stable")
            bucket_ids, sizes = np.unique(buckets, return_counts=True)
            lists = [
                to_list_array(lengths_to_offsets(sizes), values[order])
                for values in (hashes, doc_ids)
            ]
            yield pa.record_batch(
                [bucket_ids.astype(np.int32), *lists],
                names=["bucket", "hash", "doc_id"],
            )

    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    packed = texts.mapInArrow(
        pack_by_bucket, "bucket int, hash array<bigint>, doc_id array<bigint>"
    )
    windows = packed.repartitionById(n_buckets, "bucket").select(
        "bucket", F.inline(F.arrays_zip("hash", "doc_id"))
    )
    n_earlier = (
        F.rank().over(Window.partitionBy("hash", "bucket").orderBy("doc_id")) - 1
    )
    duplicates = windows.withColumn("earlier", n_earlier).filter("earlier > 0")
    return duplicates.groupBy("doc_id").agg(F.collect_set("hash").alias("repeated"))


def _bucket_windows(
    chunk: pa.RecordBatch, window: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets, hashes and document ids of a chunk's windows, salted to avoid skew from frequent passages.

    Only a window's earliest occurrence in the chunk goes to its unsalted bucket. If it occurs more than once, all
    occurrences, including the earliest, go to a bucket salted with the earliest id. Each can then still be matched to
    an earlier document if the chunk contains one.
    """
    words = Words.of(chunk["text"])
    hashes, counts = words.window_hashes(window)
    bucket_hashes, _ = words.window_hashes(window, seed=1)
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), counts)

    _, hash_ids, hash_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_unique = hash_counts[hash_ids] == 1
    duplicate_idx = np.flatnonzero(~is_unique)
    sorted_idx = duplicate_idx[np.argsort(doc_ids[duplicate_idx], kind="stable")]
    duplicate_hash_ids, first_idx = np.unique(hash_ids[sorted_idx], return_index=True)
    earliest_idx = sorted_idx[first_idx]
    salts = (
        doc_ids[earliest_idx][
            np.searchsorted(duplicate_hash_ids, hash_ids[duplicate_idx])
        ].view(np.uint64)
        * HASH_BASE
    )

    unsalted_idx = np.concatenate([np.flatnonzero(is_unique), earliest_idx])
    buckets = (
        np.concatenate(
            [bucket_hashes[unsalted_idx], bucket_hashes[duplicate_idx] + salts]
        )
        >> np.uint64(24)
    ) % np.uint64(n_buckets)
    output_idx = np.concatenate([unsalted_idx, duplicate_idx])
    return (
        buckets.astype(np.min_scalar_type(n_buckets)),
        hashes[output_idx].view(np.int64),
        doc_ids[output_idx],
    )


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be in ascending order."""
    if not len(starts):
        return []
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs]


def _remove_intervals(
    text: bytes, intervals: list[tuple[int, int]]
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove the words in each interval along with their trailing whitespace."""
    is_space = IS_WHITESPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[word_idx] for interval in intervals for word_idx in interval),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining_text,
        len(word_starts) - 1,
        sum(end - start for start, end in intervals),
        intervals,
    )
