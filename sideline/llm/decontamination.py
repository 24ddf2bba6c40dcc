"""Benchmark contamination detection using MinHash containment search followed by exact verification.

Containment is the fraction of an item's distinct word shingles that appear in a document. Unlike Jaccard similarity, it
does not decrease as the document grows, so the search is asymmetric: each item is reduced to a signature of its
smallest shingle hashes, which is matched against all document hashes small enough to be in a signature.

Items are bucketed by size, in powers of two. A bucket's upper bound determines the maximum number of shingles that a
matching document can be missing, and its signatures are made longer than that. Every match therefore overlaps the
signature, so the search has no false negatives. Case and punctuation are ignored.

An item shorter than the shingle width is treated as a single shingle of its own width. Documents are shingled at every
width that occurs among the items.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.joins import broadcast_if_small, row_key
from sideline.llm.text import Words, to_list_array, map_texts, lengths_to_offsets
from sideline.sources.scratch import materialize

EXTRA_SIGNATURE_HASHES = 3
TEMPLATE_ITEM_THRESHOLD = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document must contain at least ``threshold`` of an item's ``shingle_words``-word shingles."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``key``, ``item_id`` and ``containment`` for each benchmark item found in a document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``key.doc_id`` is the document id, which like ``item_id``
    may be null or duplicated. Duplicate items count once. An item shorter than a shingle matches every document that
    contains its words consecutively, however common they are. Null texts and texts without words match nothing.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.select("item_id", _item_shingles(rule).alias("parts")).select(
        "item_id", "parts.*"
    )
    items = materialize(
        items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items"
    )
    signatures = materialize(_build_signatures(items, rule.threshold), "signatures")

    max_hash_by_width = dict(
        signatures.groupBy("width").agg(F.max("hash")).collect()
    ) or {rule.shingle_words: 0}
    sketches = docs.select(
        row_key().alias("key"), _shingle_sketch(max_hash_by_width).alias("hashes")
    )
    # Use explode_outer so that Spark does not recompute the sketch just to filter out empty arrays.
    hits = sketches.select("key", F.explode_outer("hashes").alias("hash"))
    hits = hits.join(broadcast_if_small(signatures, F.lit(48)), "hash")
    hit_counts = hits.groupBy("key", "item", "needed").agg(
        F.count_distinct("hash").alias("hits")
    )
    candidates = (
        hit_counts.filter("hits >= needed")
        .groupBy("key")
        .agg(F.collect_list("item").alias("items"))
    )
    candidates = broadcast_if_small(
        materialize(candidates, "candidates"), 96 + 8 * F.size("items")
    )

    candidate_docs = docs.select(row_key().alias("key"), "text").join(candidates, "key")
    candidate_docs = candidate_docs.select(
        "key", _text_shingles(list(max_hash_by_width)).alias("present"), "items"
    )
    item_bytes = (
        64 + 16 * F.size("shingles") + F.octet_length(F.concat_ws("", "shingles"))
    )
    pairs = candidate_docs.withColumn("item", F.explode("items")).join(
        broadcast_if_small(items, item_bytes), "item"
    )
    containment = F.try_divide(
        F.size(F.array_intersect("present", "shingles")), F.size("shingles")
    )
    scored_pairs = pairs.select("key", "item_id", containment.alias("containment"))
    return materialize(scored_pairs, "containments").filter(
        F.col("containment") >= rule.threshold
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` for every input row.

    Duplicate rows are preserved. ``n_items`` counts the distinct matching item ids, including null. Uncontaminated rows
    have 0 for both ``n_items`` and ``containment``.
    """
    stats = find_benchmark_matches(docs, benchmark, rule).groupBy("key")
    stats = stats.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
    )
    joined = docs.select(row_key().alias("key")).join(
        _materialize_for_join(stats), "key", "left"
    )
    report = joined.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "containment",
    )
    return report.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. An empty benchmark keeps all rows."""
    matches = _materialize_for_join(
        find_benchmark_matches(docs, benchmark, rule).select("key").distinct()
    )
    return (
        docs.select(F.struct("*").alias("row"), row_key().alias("key"))
        .join(matches, "key", "anti")
        .select("row.*")
    )


def _materialize_for_join(matches: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(matches, "contaminated"), F.lit(96))


def _build_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``item`` and signature ``hash``, with ``needed``, the minimum hit count for a match.

    Shingles shared by many items, such as a question template, are ranked last. Otherwise every document containing the
    template would be paired with all of those items.
    """

    def allowed_misses(size: Column) -> Column:
        return size - F.ceil(size * threshold - 1e-9)

    sized_items = items.withColumn("size", F.size("shingles"))
    hashes = sized_items.select(
        "item", "width", "size", F.explode(F.array_distinct("hashes")).alias("hash")
    )
    template_hashes = (
        hashes.groupBy("hash").count().filter(F.col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    )
    bucket_upper_bound = F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("bigint")
    length = F.least(
        allowed_misses(bucket_upper_bound) + EXTRA_SIGNATURE_HASHES, F.col("size")
    )
    ranked = (
        hashes.join(template_hashes, "hash", "left")
        .withColumn("place", rank)
        .filter(F.col("place") <= length)
    )
    return ranked.select(
        "item",
        "width",
        "hash",
        (length - allowed_misses(F.col("size"))).alias("needed"),
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")


def _group_hashes_by_text(
    text_indices: list[np.ndarray], hashes: list[np.ndarray], n_texts: int
) -> pa.Array:
    """Group per-width hash arrays into one list per text, using the corresponding text indices."""
    flat_indices = np.concatenate(text_indices)
    offsets = lengths_to_offsets(np.bincount(flat_indices, minlength=n_texts))
    return to_list_array(
        offsets, np.concatenate(hashes)[np.argsort(flat_indices, kind="stable")]
    )


def _hash_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every sliding window of ``width`` words."""
    hashes, counts = words.window_hashes(width)
    return np.repeat(np.arange(len(counts)), counts), hashes.view(np.int64)


def _extract_shingles(text: str, widths: list[int]) -> list[str]:
    words = text.split()
    windows = (zip(*(words[shift:] for shift in range(width))) for width in widths)
    return list(dict.fromkeys(map(" ".join, chain.from_iterable(windows))))


def _item_shingles(rule: ContainmentRule) -> Column:
    """Return a struct column with each item's shingle ``width``, distinct ``shingles`` and all shingle ``hashes``."""

    def kernel(texts: pa.Array) -> pa.Array:
        normalized = _normalize_texts(texts)
        words = Words.of(normalized)
        text_indices = []
        hashes = []
        widths = np.minimum(words.lengths, rule.shingle_words)
        for width in range(1, rule.shingle_words + 1):
            window_text_indices, window_hashes = _hash_windows(words, width)
            matches_width = widths[window_text_indices] == width
            text_indices.append(window_text_indices[matches_width])
            hashes.append(window_hashes[matches_width])
        shingles = [
            _extract_shingles(text, [width])
            for text, width in zip(normalized.to_pylist(), widths)
        ]
        columns = [
            widths,
            pa.array(shingles, pa.list_(pa.string())),
            _group_hashes_by_text(text_indices, hashes, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, ["width", "shingles", "hashes"])

    return map_texts(
        lambda: kernel, "width bigint, shingles array<string>, hashes array<bigint>"
    )


def _shingle_sketch(max_hash_by_width: dict[int, int]) -> Column:
    """Return a column of each text's shingle hashes that do not exceed the maximum hash for their width."""

    def kernel(texts: pa.Array) -> pa.Array:
        words = Words.of(_normalize_texts(texts))
        text_indices = []
        hashes = []
        for width, max_hash in max_hash_by_width.items():
            window_text_indices, window_hashes = _hash_windows(words, width)
            in_range = window_hashes <= max_hash
            text_indices.append(window_text_indices[in_range])
            hashes.append(window_hashes[in_range])
        return _group_hashes_by_text(text_indices, hashes, len(texts))

    return map_texts(lambda: kernel, "array<bigint>")


def _text_shingles(widths: list[int]) -> Column:
    """Return a column of each text's distinct shingle strings for the given widths."""

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            (
                _extract_shingles(text, widths)
                for text in _normalize_texts(texts).to_pylist()
            ),
            pa.list_(pa.string()),
        )

    return map_texts(lambda: kernel, "array<string>")
