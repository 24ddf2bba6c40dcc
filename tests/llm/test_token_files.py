"""Tests for token tables: parity with the reference tokenizer and Parquet file layout."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from sideline.llm import queries
from sideline.llm.text import vocabulary_path
from sideline.llm.token_files import (
    TokenFileLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from sideline.llm.tokenizing import Encoder, read_tokenizer
from sideline.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "a",
    "é",
    "'s",
    "'",
    "7",
    ".",
    "\u00a0",
    "\u0085",
    "\u2029",
    "語",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(queries.TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def several_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(read_tokenizer(vocabulary_path(name)))
    tokenizer = Tokenizer.from_file(vocabulary_path(name))

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder(pa.array(texts)).to_pylist() == expected

    assert_ids_match()


def test_token_ids_query_returns_offset_and_checksum_per_document(
    spark, small_data, plain_ids, several_files
):
    docs = sorted(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    ids = [plain_ids(doc.text) for doc in docs]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (d.doc_id, s, len(t), zlib.crc32(struct.pack(f"<{len(t)}I", *t)))
        for d, s, t in zip(docs, offsets, ids)
    ]
    assert to_multiset(queries.token_ids(spark, small_data)) == to_multiset(expected)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd_docs, tmp_path, tokenizer_path, plain_ids, several_files
):
    write_tokens(
        odd_docs, str(tmp_path), tokenizer_path, 2, metadata=["source", "tokens"]
    )
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        -8,
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        10,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    expected = [
        (i, (source, "extra"), *plain_ids(text))
        for i, text, _, source in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.metadata), *row.tokens) for row in rows
    ) == to_multiset(expected)

    all_tokens = [token for row in rows for token in row.tokens]
    end = len(all_tokens)
    for start, stop in [
        (3, 9),
        (rows[1].start - 2, rows[-2].start + 5),
        (end - 1, end + 9),
        (10**9, 10**10),
    ]:
        range_rows = (
            read_token_range(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for row in range_rows for token in row.tokens] == all_tokens[
            start:stop
        ]


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_files_use_configured_encoding_row_groups_and_page_indexes(
    spark, tmp_path, tokenizer_path, encoding
):
    parquet_encoding = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        encoding
    ]
    docs_df = make_documents_df(spark, [(i, generate_text(i, 300)) for i in range(300)])
    write_tokens(
        docs_df,
        str(tmp_path),
        tokenizer_path,
        2,
        layout=TokenFileLayout(encoding, 32 << 10, 4 << 10, 16),
    )
    footers = [
        pq.read_metadata(file) for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    column_chunks = [
        {
            group.column(i).path_in_schema: group.column(i)
            for i in range(group.num_columns)
        }
        for group in row_groups
    ]
    assert len(row_groups) > len(footers)
    assert all(
        parquet_encoding in group["tokens.list.element"].encodings
        for group in column_chunks
    )
    assert all(
        group["tokens.list.element"].has_offset_index
        and group["doc_id"].has_column_index
        for group in column_chunks
    )
    bounds = [
        bound
        for group in column_chunks
        for bound in (group["doc_id"].statistics.min, group["doc_id"].statistics.max)
    ]
    assert bounds == sorted(bounds)

    lengths_df = (
        read_tokens(spark, str(tmp_path)).filter("doc_id = 7").select("n_tokens")
    )
    plan = lengths_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,7)" in plan and "tokens:array" not in plan


def test_empty_input_writes_empty_table_and_rejects_overwrite(
    spark, no_docs, tmp_path, tokenizer_path
):
    write_tokens(no_docs, str(tmp_path), tokenizer_path, 2)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(no_docs, str(tmp_path), tokenizer_path, 2)
