"""Tests for the overwrite behavior and reporting of jobs that build tables from historical plays."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sideline.functions.splits import assign_fold, is_held_out, assign_subset
from sideline.jobs import history
from sideline.plans.history import split_by_game
from sideline.schemas import ALL_SEASONS_SCHEMA, PLAYS_SCHEMA
from tests.builders import (
    land_records,
    make_play,
    make_plays_df,
    collect_rows,
    collect_values,
)

LEGACY_SCHEMA = {
    "season": "int",
    "down": "double",
    "play_id": "double",
    "weather": "string",
    "game_id": "string",
}


def get_file_mtimes(directory: Path) -> dict[str, int]:
    return {path.name: path.stat().st_mtime_ns for path in directory.glob("*.parquet")}


def test_seasons_with_different_schemas_are_unioned_by_name_and_cast(spark, tmp_path):
    downs = [2.0, 2.5, math.nan, 2.0**31, math.inf]
    common_fields = {"season": 1999, "game_id": "g", "weather": " é"}
    legacy_records = [
        common_fields | {"play_id": float(play_id), "down": down}
        for play_id, down in enumerate(downs)
    ]
    season_paths = [
        land_records(spark, tmp_path / "old", legacy_records, LEGACY_SCHEMA),
        land_records(spark, tmp_path / "new", [make_play(9)], PLAYS_SCHEMA),
    ]
    stored_df = history.store_seasons(
        spark, [*season_paths, str(tmp_path / "unpublished")], str(tmp_path / "all")
    )
    assert stored_df.dtypes == list(ALL_SEASONS_SCHEMA.items())
    assert collect_values(stored_df, "down", by="play_id") == [
        2,
        None,
        None,
        None,
        None,
        1,
    ]
    assert collect_values(stored_df, "weather", by="play_id") == [" é"] * 5 + [None]
    assert spark.read.parquet(str(tmp_path / "all" / "season=1999")).count() == 5

    assert (
        history.store_seasons(spark, season_paths[1:], str(tmp_path / "all")).count()
        == 1
    )


def test_seasons_are_compacted_to_one_file_per_partition(spark, tmp_path):
    for play_id in range(4):
        plays_path = land_records(
            spark,
            tmp_path / "plays",
            [make_play(play_id, season=season) for season in (2006, 2007)],
            PLAYS_SCHEMA,
        )
    assert (
        history.store_seasons(spark, [plays_path], str(tmp_path / "all")).count() == 8
    )
    assert [
        len(get_file_mtimes(tmp_path / "all" / f"season={season}"))
        for season in (2006, 2007)
    ] == [1, 1]


def test_loading_fails_if_no_season_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        history.store_seasons(
            spark, [str(tmp_path / "unpublished")], str(tmp_path / "all")
        )


def test_feature_job_counts_dropped_rows_and_is_idempotent(spark, tmp_path):
    records = [
        make_play(1),
        make_play(2, down=None),
        make_play(3, down=None, time="--"),
        make_play(4, time="--"),
    ]
    plays_path = land_records(spark, tmp_path / "plays", records, PLAYS_SCHEMA)
    for _ in range(2):
        report = history.store_features(spark, plays_path, str(tmp_path / "features"))
        assert (report.plays_read, report.missing_inputs, report.bad_clocks) == (
            4,
            2,
            1,
        )
        assert collect_rows(report.table, "play_id") == [(1,)]


def test_strict_mode_failure_preserves_existing_features(spark, tmp_path):
    plays_path = land_records(
        spark, tmp_path / "plays", [make_play(1), make_play(2, time="--")], PLAYS_SCHEMA
    )
    output_path = str(tmp_path / "features")
    history.store_features(spark, plays_path, output_path)
    with pytest.raises(SparkRuntimeException, match="bad clock"):
        history.store_features(spark, plays_path, output_path, strict=True)
    assert spark.read.parquet(output_path).count() == 1


def test_directory_with_unrelated_contents_is_not_overwritten(spark, tmp_path):
    plays_path = land_records(spark, tmp_path / "plays", [make_play()], PLAYS_SCHEMA)
    for job in (history.store_labels, history.publish_plays):
        with pytest.raises(FileExistsError, match="plays is no part of a table"):
            job(spark, plays_path, str(tmp_path))
    assert spark.read.parquet(plays_path).count() == 1


def test_retry_overwrites_partial_output_of_failed_write(spark, tmp_path):
    output_path = land_records(spark, tmp_path / "labels", [make_play(9)], PLAYS_SCHEMA)
    (tmp_path / "labels" / "_temporary").mkdir()
    stored_df = history.store_labels(
        spark,
        land_records(spark, tmp_path / "plays", [make_play(1)], PLAYS_SCHEMA),
        output_path,
    )
    assert collect_rows(stored_df, "play_id") == [(1,)]


def test_label_job_applies_given_rule(spark, tmp_path):
    plays_path = land_records(
        spark, tmp_path / "plays", [make_play(posteam="ELK", result=-3)], PLAYS_SCHEMA
    )
    for rule, expected_win in [("possession", 1), ("as_written", 0)]:
        assert collect_rows(
            history.store_labels(spark, plays_path, str(tmp_path / "labels"), rule),
            "win",
        ) == [(expected_win,)]


def test_refresh_overwrites_only_incoming_season_partitions(spark, tmp_path):
    table_path = tmp_path / "features"
    history.overwrite_season_features(
        make_plays_df(spark, make_play(1, season=2019), make_play(2), make_play(3)),
        str(table_path),
        load_number=1,
    )
    original_mtimes = get_file_mtimes(table_path / "season=2019")
    incoming_path = land_records(
        spark, tmp_path / "delivery", [make_play(3), make_play(4)], PLAYS_SCHEMA
    )
    for _ in range(2):
        stored_df = history.refresh_seasons(
            spark, incoming_path, str(table_path), load_number=2
        )
        assert collect_rows(stored_df, "play_id", "season", "load_number") == [
            (1, 2019, 1),
            (3, 2020, 2),
            (4, 2020, 2),
        ]
    assert get_file_mtimes(table_path / "season=2019") == original_mtimes


def test_overwrite_clears_season_partition_with_no_valid_plays(spark, tmp_path):
    history.overwrite_season_features(
        make_plays_df(spark, make_play(1, season=2019), make_play(2)),
        str(tmp_path),
        load_number=1,
    )
    stored_df = history.overwrite_season_features(
        make_plays_df(spark, make_play(2, down=None)), str(tmp_path), load_number=2
    )
    assert collect_rows(stored_df, "play_id", "season") == [(1, 2019)]


def test_published_messages_are_ordered_by_game_and_play(spark, tmp_path):
    keys = [
        (game_id, play_id) for play_id in (300, 20, 1000, 20) for game_id in ("b", "a")
    ]
    plays_path = land_records(
        spark,
        tmp_path / "plays",
        [make_play(play_id, game_id=game_id) for game_id, play_id in keys],
        PLAYS_SCHEMA,
    )
    history.publish_plays(spark, plays_path, str(tmp_path / "topic"))
    files = sorted((tmp_path / "topic").glob("*.parquet"))
    messages = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert [
        (row["key"].decode(), json.loads(row["value"])["play_id"]) for row in messages
    ] == sorted(keys)
    assert [row["message_id"] for row in messages] == sorted(
        {row["message_id"] for row in messages}
    )


def test_splits_have_expected_proportions(spark):
    num_games = 40_000
    keys = spark.range(num_games).select(
        F.format_string("2020_01_%d", "id").alias("game_id")
    )
    assignments = keys.select(
        assign_subset("game_id").alias("subset"),
        is_held_out("game_id").alias("held_out"),
    )
    counts = assignments.groupBy("subset", "held_out").count().collect()
    proportions = {
        (subset, held_out): count / num_games for subset, held_out, count in counts
    }
    expected = {
        ("test", True): 0.2,
        ("validation", False): 0.16,
        ("train", False): 0.64,
    }
    assert proportions == pytest.approx(expected, abs=2 / math.sqrt(num_games))
    fold_counts = dict(keys.groupBy(assign_fold("game_id", folds=3)).count().collect())
    assert fold_counts == pytest.approx(
        dict.fromkeys(range(3), num_games / 3), rel=0.03
    )


def test_subset_assignment_is_independent_of_other_games(spark, medium_data, tmp_path):
    subset_by_game = dict(
        split_by_game(spark, medium_data).select("game_id", "subset").collect()
    )
    sampled_game_ids = sorted(subset_by_game)[::2]
    plays_path = land_records(
        spark,
        tmp_path / "plays",
        [make_play(game_id=game_id) for game_id in sampled_game_ids * 2],
        PLAYS_SCHEMA,
    )
    history.store_split(spark, plays_path, str(tmp_path / "split"))
    for subset in ("train", "validation", "test"):
        subset_games = (
            spark.read.parquet(str(tmp_path / "split" / f"subset={subset}"))
            .select("game_id")
            .distinct()
        )
        assert collect_rows(subset_games, "game_id") == [
            (game_id,)
            for game_id in sampled_game_ids
            if subset_by_game[game_id] == subset
        ]
