"""End-to-end corpus pipeline tests on sample, edge-case and empty inputs."""

from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sideline.llm.queries import END_ID, TOKENIZER
from sideline.llm.text import vocabulary_path
from sideline.llm.token_files import read_tokens, write_tokens
from sideline.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(4, 25))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_rows(spark, folder):
    clean_rows = [
        (i, generate_text(i, 40, lang), lang, "web")
        for i, lang in enumerate(["aa", "bb"] * 20, 100)
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + clean_rows)
    rows_by_stage = {}
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        rows_by_stage[name] = docs_df.collect()

    def count_edge_case_ids(stage_name):
        return Counter(row.doc_id for row in rows_by_stage[stage_name]) - Counter(
            row[0] for row in clean_rows
        )

    assert count_edge_case_ids("language_id") == Counter(
        [1, 1, 2, 2, 7, -8, 9, 10, None, None]
    )
    assert count_edge_case_ids("simhash_near_dedup") == Counter(
        [1, 2, 2, 7, -8, 9, None]
    )
    assert count_edge_case_ids("decontamination") == Counter([1, 2, 2, 7, 9, None])
    assert to_multiset(clean_rows) <= to_multiset(
        row[:4] for row in rows_by_stage["decontamination"]
    )
    assert (
        set(rows_by_stage["source_mixing"]) <= set(rows_by_stage["decontamination"])
        and count_edge_case_ids("source_mixing")[7] == 3
    )
    decode = Tokenizer.from_file(vocabulary_path(TOKENIZER)).decode
    decoded_rows = to_multiset(
        (row.doc_id, decode(row.tokens[:-1]), row.tokens[-1])
        for row in rows_by_stage["token_ids"]
    )
    assert decoded_rows == to_multiset(
        (row.doc_id, row.text, END_ID) for row in rows_by_stage["source_mixing"]
    )


def test_resumes_after_tokenization_failure_without_rerunning_stages(
    spark, folder, monkeypatch
):
    clean_rows = [
        (i, generate_text(i, 40, lang), lang, "web")
        for i, lang in enumerate(["aa", "bb"] * 10, 100)
    ]
    rejected_rows = [
        (200, "12 345", "aa", "web"),
        (201, *clean_rows[0][1:]),
        (202, generate_text(4, 60), "aa", "web"),
    ]
    make_documents_df(spark, clean_rows + rejected_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    output_dir = Path(folder) / "corpus"

    def write_then_fail(*args):
        write_tokens(*args)
        raise OSError("the job died before publishing its tokens")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="died"):
        patch.setattr(corpus_pipeline, "write_tokens", write_then_fail)
        corpus_pipeline.prepare_corpus(spark, folder, str(output_dir))
    assert not (output_dir / "token_ids").exists()

    stage_names = list(dict(corpus_pipeline.STAGES))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, lambda *_: pytest.fail("run twice")) for name in stage_names],
    )
    for _ in range(2):
        assert corpus_pipeline.prepare_corpus(spark, folder, str(output_dir)) == dict(
            zip(stage_names, [22, 21, 20, 20, 20])
        )
    decode = Tokenizer.from_file(vocabulary_path(TOKENIZER)).decode
    token_rows = read_tokens(spark, str(output_dir / "token_ids")).collect()
    assert to_multiset(
        (row.doc_id, decode(row.tokens[:-1])) for row in token_rows
    ) == to_multiset(row[:2] for row in clean_rows)


def test_empty_input_produces_no_tokens(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "tokens"]
        and result_df.isEmpty()
    )
