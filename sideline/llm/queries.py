"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm.class_lm import fit_class_model, score_texts
from sideline.llm.decontamination import contamination_report
from sideline.llm.language_id import fit_languages, identify_language
from sideline.llm.lattice import read_pieces
from sideline.llm.mixing import (
    sample_copy_counts,
    compute_sampling_rates,
    source_sizes,
    with_cycled_weights,
)
from sideline.llm.neighbours import build_index, find_nearest
from sideline.llm.quality import fit_quality, score_quality
from sideline.llm.sharding import assign_shards
from sideline.llm.simhash import near_duplicate_groups
from sideline.llm.substring_dedup import remove_repeated_passages
from sideline.llm.text import vocabulary_path, sanitized_text, word_count
from sideline.llm.token_files import read_tokens, tokens_checksum, write_tokens
from sideline.sources.scratch import new_scratch_path
from sideline.sources.tables import read_table, repartition_small_scan

LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
GOOD_QUALITY_THRESHOLD = 0.7


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is in the holdout fold, by the CRC-32 of ``doc_id`` as a string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def source_rates(docs: DataFrame) -> DataFrame:
    """Compute sampling rates that preserve the word count, cycling source weights 5, 2, 1 and upsampling at most 3x."""
    return compute_sampling_rates(
        with_cycled_weights(source_sizes(docs, word_count()), SOURCE_WEIGHTS)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(3, 1)
    model = fit_languages(
        docs.filter(~is_held_out), read_pieces(vocabulary_path(LANGUAGE_PIECES))
    )
    return identify_language(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read them back and return each one's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        vocabulary_path(TOKENIZER),
        END_ID,
    )
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", tokens_checksum().alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = build_index(vectors, new_scratch_path(spark, "vector-index"))
    return find_nearest(
        index, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), N_NEIGHBOURS
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, co-locating identical texts."""
    text = sanitized_text()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = assign_shards(docs, N_SHARDS, F.col("size"), F.col("text_hash"))
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, holding out a quarter of the labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(4, 2)
    scored = score_quality(
        docs,
        fit_quality(docs, read_table(spark, data_dir, "labels").filter(~is_held_out)),
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document to meet the target source weights, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    sampled = sample_copy_counts(
        docs.withColumn("size", word_count()), source_rates(docs)
    )
    n_sampled_words = (F.col("document.size") * F.col("copies")).alias("taken")
    return sampled.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and containment score."""
    return contamination_report(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def class_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = held_out(5, 1)
    model = fit_class_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
