"""Corpus pipeline: language filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns, regardless
of their names, and every stage returns an empty result for empty input.

    spark-submit corpus_pipeline.py --data-dir data --output out/corpus
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sideline.llm.decontamination import drop_contaminated
from sideline.llm.language_id import fit_languages, keep_languages
from sideline.llm.lattice import read_pieces
from sideline.llm.mixing import mix
from sideline.llm.queries import END_ID, LANGUAGE_PIECES, TOKENIZER, source_rates
from sideline.llm.simhash import drop_near_duplicates
from sideline.llm.text import vocabulary_path
from sideline.llm.token_files import read_tokens, write_tokens
from sideline.session import build_session
from sideline.sources.files import exists, published_at_once, write_atomically
from sideline.sources.scratch import new_scratch_path, scratch_scope
from sideline.sources.tables import read_table, repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on rows with a ``lang`` label and keep the documents it identifies confidently.

    Rows whose text is null or has no letters are dropped. If no row has a ``lang``, the result is empty.
    """
    docs = repartition_small_scan(docs)
    return keep_languages(
        docs, fit_languages(docs, read_pieces(vocabulary_path(LANGUAGE_PIECES)))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) in each SimHash group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``sf_dir``. Matching ignores ids."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Duplicated rows keep their id."""
    return mix(docs, source_rates(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for every row, including duplicates, and read them back.

    The result has the columns ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.
    """
    path = new_scratch_path(spark, "tokens")
    _write_token_table(docs, path)
    return read_tokens(spark, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results to the shared scratch directory."""
    return encode_tokens(
        spark,
        _run_text_stages(spark, sf_dir, new_scratch_path(spark, "corpus")),
        sf_dir,
    )


def prepare_corpus(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Write each stage's result to ``<output>/<stage name>`` and return the row count per stage.

    The last stage writes a token table. Writes are atomic and stages with existing output are skipped, so a failed
    job resumes where it stopped. Use a new ``output`` when the input documents change.
    """
    docs = _run_text_stages(spark, data_dir, output)
    *text_stages, token_stage = dict(STAGES)
    if not exists(spark, f"{output}/{token_stage}"):
        with published_at_once(spark, output, token_stage) as staging_path:
            _write_token_table(docs, staging_path)
    row_counts = {
        name: spark.read.parquet(f"{output}/{name}").count() for name in text_stages
    }
    return row_counts | {
        token_stage: read_tokens(spark, f"{output}/{token_stage}").count()
    }


def _run_text_stages(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run the stages before tokenization, skipping those that already have output in ``folder``.

    Each stage's scratch tables are deleted once its output is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        if not exists(spark, f"{folder}/{name}"):
            with scratch_scope():
                write_atomically(stage(spark, docs, data_dir), folder, name)
        docs = spark.read.schema(docs.schema).parquet(f"{folder}/{name}")
    return docs


def _write_token_table(docs: DataFrame, path: str) -> None:
    write_tokens(docs, path, vocabulary_path(TOKENIZER), END_ID)


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`prepare_corpus` from the command line and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids, resuming after a failure."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets one table per stage"
    )
    args = parser.parse_args(argv)
    for name, row_count in prepare_corpus(
        build_session(), args.data_dir, args.output
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
