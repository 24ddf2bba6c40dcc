"""Tests for the KeyedTable streaming sink: upserts, deletes, replays and compaction, checked against a reference dict."""

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.sources import keyed_table
from sideline.sources.keyed_table import COMPACTION_FACTOR, KeyedTable
from sideline.sources.tables import create_small_dataframe
from tests.builders import land_records, collect_rows

SCHEMA = {"game": "string", "play": "int", "count": "bigint"}


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["game", "play"])


def rows(table: KeyedTable, *values: tuple) -> DataFrame:
    return create_small_dataframe(
        table.spark, [dict(zip(SCHEMA, row)) for row in values], SCHEMA
    )


def summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("game", "play").agg(F.sum("count").alias("count"))


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == list(SCHEMA.items()) and table.read().isEmpty()


def test_compaction_preserves_random_upserts_and_deletes(table):
    rng, expected = random.Random(1), {}
    for batch_id in range(COMPACTION_FACTOR + 2):
        *upserted_keys, deleted_key = [
            ("g", play_id) for play_id in rng.sample(range(9), 3)
        ]
        table.commit(
            batch_id,
            rows(table, *[(*key, batch_id) for key in upserted_keys]),
            rows(table, deleted_key),
        )
        expected |= dict.fromkeys(upserted_keys, batch_id)
        expected.pop(deleted_key, None)
        assert collect_rows(table.read(), *SCHEMA) == sorted(
            (*key, count) for key, count in expected.items()
        )

    scanned_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_folders = {Path(folder).name for folder in table.superseded_folders()}
    assert scanned_folders == {"batch=7", "batch=8", "batch=9"}
    assert superseded_folders == {f"batch={batch_id}" for batch_id in range(7)}


def test_merge_is_idempotent_on_batch_replay(table):
    table.merge(0, rows(table, ("g", 1, 1), ("g", 1, 1), ("h", 1, 1)), summed)
    for _ in range(2):
        table.merge(1, rows(table, ("g", 1, 5), ("g", 2, 1)), summed)
        assert collect_rows(table.read(), *SCHEMA) == [
            ("g", 1, 7),
            ("g", 2, 1),
            ("h", 1, 1),
        ]


def test_read_ignores_uncommitted_batch(spark, table):
    table.commit(0, rows(table, ("g", 1, 1)))
    uncommitted_record = {
        "game": "g",
        "play": 1,
        "count": 9,
        "_batch": 1,
        "_deleted": False,
    }
    land_records(
        spark,
        Path(table.path) / "batch=1",
        [uncommitted_record],
        SCHEMA | {"_batch": "bigint", "_deleted": "boolean"},
    )
    assert collect_rows(table.read(), *SCHEMA) == [("g", 1, 1)]


@pytest.mark.parametrize("listed_values", [1, keyed_table.MAX_LISTED_VALUES])
def test_replace_groups_deletes_stale_rows(table, monkeypatch, listed_values):
    monkeypatch.setattr(keyed_table, "MAX_LISTED_VALUES", listed_values)
    table.commit(0, rows(table, ("g", 1, 0), ("g", 2, 0), ("h", 1, 0), ("i", 1, 0)))
    table.replace_groups(
        1,
        rows(table, ("g",), ("i",)).select("game"),
        rows(table, ("g", 2, 1), ("g", 3, 1)),
    )
    assert collect_rows(table.read(), *SCHEMA) == [
        ("g", 2, 1),
        ("g", 3, 1),
        ("h", 1, 0),
    ]


def test_stream_with_new_checkpoint_cannot_overwrite_table(table):
    for batch_id in range(2):
        table.commit(batch_id, rows(table, ("g", batch_id, 0)))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        table.commit(0, rows(table))
