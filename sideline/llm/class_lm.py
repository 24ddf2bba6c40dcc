"""A Brown class bigram model: P(word | previous) = P(class | class of previous) * P(word | class).

Each text is tokenized into ASCII-lowercased words followed by an end token, which is also the context for the first
word. Every word that reaches a minimum count is its own clustering unit. Rarer words have too little context for that,
so they are bucketed by their last two bytes and each suffix bucket is clustered as one unit. This also gives
out-of-vocabulary (OOV) words a class. Counts and classes of the most frequent words are broadcast with the model; all
other words are looked up with a join.

Transitions are interpolated with class frequencies (Witten-Bell). Emissions use absolute discounting, with the
discounted probability mass assigned to OOV words in the class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.llm.joins import materialize_and_release
from sideline.llm.text import (
    Words,
    count_words,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    iter_text_chunks,
    sanitized_text,
)
from sideline.llm.word_classes import cluster_units, pack_array, unpack
from sideline.sources.scratch import materialize, release

N_SUFFIX_BUCKETS = 1021
DISCOUNT = 0.5
UNIGRAM_PRIOR = 0.5
MAX_BROADCAST_WORD_BYTES = 64
PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, log_counts double, score double, "
    "rare array<struct<word: string, bundle_class: int, before: int, after: int>>"
)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` holds every ``word`` with its ``count`` and ``class``; the rest is bounded in size.

    ``carried`` is a broadcast copy of the counts of the most frequent words, and ``clustered`` lists the broadcast words
    that have their own clustering unit. ``classes`` is indexed by unit id, up to the last word in ``clustered``.
    ``transitions`` and ``class_words`` (distinct word counts) are indexed by class.
    """

    vocabulary: DataFrame
    carried: pa.RecordBatch
    clustered: pa.Array
    classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.transitions.sum())

    @property
    def n_texts(self) -> int:
        """The number of training texts, equal to the number of end tokens."""
        return int(self.transitions[0].sum())

    def transition_probabilities(self) -> np.ndarray:
        """Return the smoothed transition matrix, indexed by previous class (row) and next class (column)."""
        class_counts = self.transitions.sum(axis=0)
        n_successors = np.maximum((self.transitions > 0).sum(axis=1, keepdims=True), 1)
        return (
            self.transitions
            + n_successors * (class_counts + 1) / (class_counts + 1).sum()
        ) / (class_counts[:, None] + n_successors)


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    steps: int = 8,
    clustered_words: int | None = None,
    min_count: int = 10,
    carried_words: int = 1 << 18,
) -> ClassModel:
    """Count the words and bigrams in all rows and cluster the words into classes.

    A null text counts as a single end token, and rows are not deduplicated. Words that occur at least ``min_count``
    times get their own clustering unit, up to ``clustered_words`` words if set. ``carried_words`` limits how many words
    are broadcast to every task; broadcasting reduces join work and does not affect scores.
    """
    if n_classes < 2:
        raise ValueError(
            "there must be a class for words besides the one for the end token"
        )
    word_counts = materialize_and_release(
        count_words(docs, pc.ascii_lower, F.lit("")).drop("label"), "word-counts"
    )
    top_words = _collect_top_words(word_counts, carried_words)
    clustered = top_words["word"].take(
        np.flatnonzero(top_words["count"].to_numpy() >= min_count)[:clustered_words]
    )
    n_broadcast_units = 1 + N_SUFFIX_BUCKETS + len(clustered)

    is_broadcast = (
        _is_short_word() & (F.col("count") >= top_words["count"][-1].as_py())
        if len(top_words)
        else F.lit(False)
    )
    needs_lookup = (F.col("count") >= min_count) & ~is_broadcast
    lookup_words = _assign_unit_ids(word_counts.filter(needs_lookup), n_broadcast_units)
    if clustered_words is not None:
        lookup_words = lookup_words.withColumn(
            "unit",
            F.when(F.col("unit") <= N_SUFFIX_BUCKETS + clustered_words, F.col("unit")),
        )
    unit_lookup = lookup_words.select("word", "unit").dropna()

    sequences = _build_unit_sequences(docs, clustered, unit_lookup)
    classes, transitions = cluster_units(
        sequences, n_broadcast_units + unit_lookup.count(), n_classes, steps
    )
    release(sequences)

    def classify(words: pa.Array, units: pa.Array) -> pa.Array:
        return pa.array(
            classes[
                pc.coalesce(
                    units, pa.array(_lookup_unit_ids(words, clustered))
                ).to_numpy()
            ],
            pa.int32(),
        )

    words = lookup_words.unionByName(
        word_counts.filter(~needs_lookup), allowMissingColumns=True
    )
    word_class = F.arrow_udf(classify, "int")("word", "unit")
    vocabulary = materialize(
        words.select("word", "count", word_class.alias("class")), "vocabulary"
    )
    release(word_counts)
    class_sizes = dict(vocabulary.groupBy("class").count().collect())
    class_words = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(n_classes)]
    )
    broadcast_classes = classes[:n_broadcast_units].astype(np.int64)
    return ClassModel(
        vocabulary, top_words, clustered, broadcast_classes, transitions, class_words
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each full text, returning one row per input row regardless of its id. Other columns are ignored.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability),
    ``perplexity``, and ``base_score`` (the log10 probability under a unigram baseline with add-0.5 smoothing). A null or
    blank text is scored as a single end token. A model fitted on empty input treats every token as OOV and all classes
    as equally likely.
    """
    partial = docs.select("doc_id", _score_broadcast_words(model).alias("part")).select(
        "doc_id", "part.*"
    )
    partial = materialize(
        partial.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )

    # One literal for the whole matrix is much quicker to build than one per cell.
    transition_scores = F.split(
        F.lit(",".join(map(str, _transition_scores(model).flat))), ","
    ).cast("array<double>")

    def score_transition(source: Column, target: Column) -> Column:
        return F.coalesce(
            F.get(transition_scores, source * len(model.transitions) + target),
            F.lit(0.0),
        )

    count = F.col("count")
    word_class = F.coalesce("class", "bundle_class")
    prev_class = F.coalesce(
        "before", F.lag("own").over(Window.partitionBy("row").orderBy("pos"))
    )
    transition_sum = score_transition(
        F.col("previous"), F.col("own")
    ) + score_transition(F.col("own"), F.col("after"))
    oov_weight = F.get(F.lit((DISCOUNT * model.class_words + 1).tolist()), "own")
    rare_words = partial.select("row", F.posexplode("rare")).select(
        "row", "pos", "col.*"
    )
    joined = (
        rare_words.join(model.vocabulary, "word", "left")
        .withColumn("own", word_class)
        .withColumn("previous", prev_class)
    )
    rare_scores = joined.groupBy("row").agg(
        F.count_if(count.isNull()).alias("n_unseen"),
        F.sum(F.log10(F.coalesce(count, F.lit(0)) + UNIGRAM_PRIOR)).alias(
            "rare_log_counts"
        ),
        F.sum(F.log10(F.coalesce(count - DISCOUNT, oov_weight)) + transition_sum).alias(
            "rare_score"
        ),
    )
    combined = (
        partial.drop("rare")
        .join(rare_scores, "row", "left")
        .fillna(0, rare_scores.drop("row").columns)
    )

    has_end_token = int(model.n_texts > 0)
    unigram_total = model.n_tokens + UNIGRAM_PRIOR * (
        model.class_words.sum() + has_end_token + 1
    )
    n_tokens = F.col("n_tokens")
    score = F.col("score") + F.col("rare_score")
    base_score = (
        F.col("log_counts")
        + F.col("rare_log_counts")
        - n_tokens * float(np.log10(unigram_total))
    )
    return combined.select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.col("n_unseen") - (1 - has_end_token)).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def _is_short_word() -> Column:
    return F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect up to ``limit`` short words, most frequent first. The cutoff comes from a small histogram of counts."""
    short_words = vocabulary.filter(_is_short_word())
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    cumulative = F.sum("words").over(Window.orderBy(F.desc("count")))
    cutoff = (
        histogram.withColumn("at_least", cumulative)
        .filter(F.col("at_least") <= limit)
        .agg(F.min("count"))
        .first()[0]
    )
    table = short_words.filter(F.col("count") >= F.lit(cutoff)).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _assign_unit_ids(words: DataFrame, start_id: int) -> DataFrame:
    """Assign consecutive ``unit`` ids from ``start_id``, continuing the sort order of the broadcast words."""
    ordered = words.sort(~_is_short_word(), F.desc("count"), "word")
    id_cols = {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
    ordered = materialize_and_release(ordered.withColumns(id_cols), "joined-words")
    partition_stats = ordered.groupBy("part").agg(
        F.count("*").alias("size"), F.min("id").alias("least")
    )
    offset = (
        start_id
        + F.sum("size").over(Window.orderBy("part"))
        - F.col("size")
        - F.col("least")
    )
    with_offsets = ordered.join(
        F.broadcast(partition_stats.select("part", offset.alias("shift"))), "part"
    )
    return with_offsets.select(
        "word", "count", (F.col("id") + F.col("shift")).cast("int").alias("unit")
    )


def _build_unit_sequences(
    docs: DataFrame, clustered: pa.Array, unit_lookup: DataFrame
) -> DataFrame:
    """Materialize each text chunk as a packed ``path`` of ``n_tokens`` unit ids. Words are looked up once per chunk."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            units = _lookup_unit_ids(words.distinct, clustered).astype(np.int32)
            pending = np.flatnonzero(units <= N_SUFFIX_BUCKETS)
            lookup_lists = [
                to_list_array([0, len(pending)], values.take(pending))
                for values in (words.distinct, units)
            ]
            # Until the join, a pending word's placeholder is the bitwise complement of its index in the lookup lists.
            units[pending] = ~np.arange(len(pending))
            packed = pack_array(np.insert(units[words.ids], words.offsets[1:], 0))
            yield pa.record_batch(
                [pa.array([packed]), *lookup_lists], names=["path", "words", "bundles"]
            )

    def resolve_placeholders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, buckets, chunk_matches in zip(*batch.columns):
                sequence = unpack(packed).copy()
                units = buckets.values.to_numpy().copy()
                if chunk_matches.is_valid:
                    indices, matched_units = (
                        column.to_numpy() for column in chunk_matches.values.flatten()
                    )
                    units[indices] = matched_units
                sequence[sequence < 0] = units[~sequence[sequence < 0]]
                yield pa.record_batch(
                    {"path": [pack_array(sequence)], "n_tokens": [len(sequence)]}
                )

    texts = docs.select(sanitized_text().alias("text"))
    chunks = texts.mapInArrow(
        encode_chunks, "path binary, words array<string>, bundles array<int>"
    )
    chunks = materialize(
        chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks"
    )
    matches = chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(
        unit_lookup, "word"
    )
    matches = matches.groupBy("chunk").agg(
        F.collect_list(F.struct("place", "unit")).alias("found")
    )
    joined = chunks.join(matches, "chunk", "left").select("path", "bundles", "found")
    sequences = materialize_and_release(
        joined.mapInArrow(resolve_placeholders, "path binary, n_tokens bigint"), "paths"
    )
    release(chunks)
    return sequences


def _lookup_unit_ids(words: pa.Array, clustered: pa.Array) -> np.ndarray:
    """Return each word's unit id, falling back to its suffix bucket if the word is not in ``clustered``.

    Unit 0 is the end token, followed by the suffix buckets and then the ``clustered`` words.
    """
    indices = pc.index_in(words, clustered).fill_null(-1).to_numpy().astype(np.int64)
    suffixes = pc.binary_slice(words.cast(pa.binary()), -2).dictionary_encode()
    buckets = np.array(
        [
            int.from_bytes(suffix) % N_SUFFIX_BUCKETS
            for suffix in suffixes.dictionary.to_pylist()
        ],
        np.int64,
    )
    return 1 + np.where(
        indices < 0, buckets[suffixes.indices.to_numpy()], N_SUFFIX_BUCKETS + indices
    )


def _transition_scores(model: ClassModel) -> np.ndarray:
    """Return log10(transition probability / emission denominator of the target class) for each pair of classes.

    The end token is the only member of its class, so its denominator is 1.
    """
    emission_totals = np.concatenate([[1], model.transitions.sum(axis=0)[1:] + 1])
    return np.log10(model.transition_probabilities() / emission_totals)


def _score_broadcast_words(model: ClassModel) -> Column:
    """Compute each text's partial score, excluding the counts of non-broadcast words and transitions to and from them.

    Those words are returned in ``rare`` with the classes ``before`` and ``after`` them. A neighbour's class is null if
    it is also a non-broadcast word.
    """
    top_words = model.carried
    clustered = model.clustered
    classes = model.classes
    end_log_count = np.log10(model.n_texts + UNIGRAM_PRIOR)
    transition_scores = _transition_scores(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        word_classes = classes[_lookup_unit_ids(words.distinct, clustered)].astype(
            np.int32
        )
        counts = (
            top_words["count"]
            .take(pc.index_in(words.distinct, top_words["word"]))
            .fill_null(0)
            .to_numpy()
        )
        sequence = np.insert(word_classes[words.ids], words.offsets[1:], 0)
        is_rare = counts[words.ids] == 0
        is_pending = np.insert(is_rare, words.offsets[1:], False)
        resolved_scores = np.where(
            is_pending | np.roll(is_pending, 1),
            0,
            transition_scores[np.roll(sequence, 1), sequence],
        )
        transition_sums = np.add.reduceat(
            resolved_scores, lengths_to_offsets(words.lengths + 1)[:-1]
        )

        def sum_log_counts(adjustment: float) -> np.ndarray:
            return np.bincount(
                words.owners,
                np.log10(np.where(counts, counts + adjustment, 1))[words.ids],
                len(texts),
            )

        rare_ids = words.ids[is_rare]
        positions = np.flatnonzero(is_pending)
        adjacent_classes = [
            pa.array(sequence[idx], mask=is_pending[idx])
            for idx in (positions - 1, positions + 1)
        ]
        columns = [
            words.distinct.take(rare_ids),
            word_classes[rare_ids],
            *adjacent_classes,
        ]
        rare_words = pa.StructArray.from_arrays(
            columns, ["word", "bundle_class", "before", "after"]
        )
        fields = {
            "n_tokens": words.lengths + 1,
            "log_counts": sum_log_counts(UNIGRAM_PRIOR) + end_log_count,
            "score": sum_log_counts(-DISCOUNT) + transition_sums,
            "rare": to_list_array(
                lengths_to_offsets(is_rare)[words.offsets], rare_words
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return map_texts(lambda: score_batch, PARTIAL_SCORE_SCHEMA)
