"""Test containment search against reference SQL that compares all shingles."""

import random

from sideline.llm import queries
from sideline.llm.decontamination import contamination_report, drop_contaminated
from sideline.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.benchmark_contamination(spark, medium_data),
        BENCHMARK_CONTAMINATION_SQL,
        medium_data,
    )


def test_partial_overlaps_around_threshold_match_reference_sql(
    spark, tmp_path, no_broadcasts
):
    rng = random.Random(0)
    template = "Which of the following is true, and why?"
    items = [
        (i, f"{template * (i % 2)} {generate_text(100 + i, rng.randint(5, 140))}")
        for i in range(40)
    ]
    rows = []
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        excerpt = words[
            rng.randint(0, len(words) // 5) : len(words)
            - rng.randint(0, len(words) // 5)
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 500, 80)} {template} {rng.choice([' ', ', ']).join(excerpt).upper()}",
            )
        )
    items += [
        items[0],
        (0, generate_text(4, 20)),
        (None, generate_text(3, 40)),
        (50, None),
        (51, "?!"),
        (52, "12, 345"),
        (53, "the"),
    ]
    make_documents_df(spark, rows + EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(report_df, BENCHMARK_CONTAMINATION_SQL, str(tmp_path))
    assert report_df.filter("contaminated AND doc_id >= 100").count() == len(rows)

    # The last item is a template word, so it matches every generated document. Drop it to exercise the threshold.
    spark.createDataFrame(items[:-1], ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet", mode="overwrite"
    )
    report_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(report_df, BENCHMARK_CONTAMINATION_SQL, str(tmp_path))
    assert 50 < report_df.filter("contaminated").count() < 270


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark):
    # The benchmark items and documents are synthetic.
    texts = [
        "Quokka",
        "blue moon",
        "to be continued",
        "one two three four",
        "a b c d e f",
    ]
    items_df = spark.createDataFrame(list(enumerate(texts)), ITEMS_SCHEMA)
    rows = [
        (i, f"{generate_text(i, 20)} {text.upper()}, {generate_text(i + 9, 20)}")
        for i, text in enumerate(texts)
    ]
    rows += [
        (5, "quokka: blue moon"),
        (6, "quokkas see a moon blue"),
        (7, "moon one two three and four"),
        (8, None),
    ]
    docs_df = make_documents_df(spark, rows, partitions=1)
    actual = {
        row.doc_id: (row.n_items, row.containment)
        for row in contamination_report(docs_df, items_df).collect()
    }
    assert actual == dict.fromkeys(range(5), (1, 1)) | {5: (2, 1)} | dict.fromkeys(
        (6, 7, 8), (0, 0)
    )
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items_df).collect()
    ) == [6, 7, 8]


def test_drops_only_rows_containing_a_benchmark_item(spark, odd_docs):
    clean_df = drop_contaminated(
        odd_docs,
        spark.createDataFrame(
            [(1, generate_text(2, 20, "bb")), (2, generate_text(4, 9))], ITEMS_SCHEMA
        ),
    )
    assert clean_df.columns == odd_docs.columns
    assert to_multiset(row[:4] for row in clean_df.collect()) == to_multiset(
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (2, 9, 12)
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, odd_docs, no_docs):
    assert to_multiset(
        drop_contaminated(odd_docs, spark.createDataFrame([], ITEMS_SCHEMA))
    ) == to_multiset(odd_docs)
    assert contamination_report(
        no_docs, spark.createDataFrame([(1, generate_text(1, 9))], ITEMS_SCHEMA)
    ).isEmpty()
