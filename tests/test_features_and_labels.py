"""Tests for features, labels and the training set, using synthetic plays that cover each rule."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from sideline.operators.features import build_features
from sideline.operators.labels import build_labels, label_column
from sideline.operators.repeats import audit_play_keys, merge_duplicate_plays
from sideline.operators.training_set import (
    COPIES_COLUMN,
    COPIES_PER_CHUNK,
    expand_copies,
    training_rows,
)
from sideline.schemas import FEATURE_TABLE_SCHEMA, PLAY_INPUTS, MissingColumnsError
from sideline.sources.tables import create_small_dataframe
from tests.builders import make_play, make_plays_df, collect_rows, collect_values


def test_feature_table_matches_declared_schema(spark):
    assert build_features(make_plays_df(spark, make_play())).dtypes == list(
        FEATURE_TABLE_SCHEMA.items()
    )


def test_scores_are_relative_to_possession_team(spark):
    plays = make_plays_df(
        spark,
        make_play(1),
        make_play(2, posteam="ELK"),
        make_play(3, posteam="owl"),
        make_play(4, posteam=""),
    )
    assert collect_rows(
        build_features(plays),
        "play_id",
        "posteam_is_home",
        "posteam_score",
        "score_diff",
    ) == [
        (1, True, 10, 3),
        (2, False, 7, -3),
        (3, False, 7, -3),
        (4, False, 7, -3),
    ]


def test_time_remaining_includes_later_quarters_except_in_overtime(spark):
    clocks = [
        (1, "15:00"),
        (2, "0:07"),
        (4, "00:00"),
        (5, "10:00"),
        (3, " 7:05 "),
        (0, "1:99"),
    ]
    plays = make_plays_df(
        spark,
        *[
            make_play(play_id, qtr=qtr, time=clock)
            for play_id, (qtr, clock) in enumerate(clocks)
        ]
    )
    assert collect_values(
        build_features(plays), "time_seconds_total", by="play_id"
    ) == [3600, 1807, 0, 600, 1325, 3759]


def test_plays_with_invalid_clock_are_dropped(spark):
    clocks = [
        "15",
        "ab:cd",
        "00:14:30",
        "",
        ":",
        "12345:00",
        "7:05\n",
        "\t7:05",
        "7: 05",
        "-1:00",
        "٧:٠٥",
    ]
    assert (
        build_features(
            make_plays_df(spark, *[make_play(time=clock) for clock in clocks])
        ).count()
        == 0
    )


def test_game_clock_overflow_does_not_fail_job(spark):
    plays = make_plays_df(
        spark, make_play(1, qtr=-(2**31)), make_play(2, qtr=2**31 - 1)
    )
    assert collect_rows(build_features(plays), "play_id", "time_seconds_total") == [
        (2, 900)
    ]


def test_strict_mode_raises_on_invalid_clock_only_for_complete_plays(spark):
    assert (
        build_features(
            make_plays_df(spark, make_play(1), make_play(2, time="--", down=None)),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(
        SparkRuntimeException, match="bad clock '--' in game 2020_01_ELK_OWL, play 2"
    ):
        build_features(
            make_plays_df(spark, make_play(1), make_play(2, time="--")), strict=True
        ).collect()


def test_plays_with_any_missing_input_are_dropped(spark):
    incomplete_plays = [make_play() | {name: None} for name in PLAY_INPUTS] + [
        make_play(ydstogo=math.nan)
    ]
    assert collect_rows(
        build_features(
            make_plays_df(spark, *incomplete_plays, make_play(9, result=None))
        ),
        "play_id",
    ) == [(9,)]


def test_missing_columns_error_lists_column_names(spark):
    plays = make_plays_df(spark, make_play())
    with pytest.raises(MissingColumnsError, match="down, location"):
        build_features(plays.drop("down", "location"))
    with pytest.raises(MissingColumnsError, match="result"):
        build_labels(plays.drop("result"))


def test_label_rules_differ_only_for_away_wins(spark):
    cases = [
        (3, "OWL"),
        (3, "ELK"),
        (0, "OWL"),
        (0, "ELK"),
        (-3, "OWL"),
        (-3, "ELK"),
        (None, "OWL"),
        (3, None),
    ]
    plays = [
        make_play(play_id, result=result, posteam=team)
        for play_id, (result, team) in enumerate(cases)
    ]
    labels = build_labels(make_plays_df(spark, *plays))
    assert collect_values(labels, "win", by="play_id") == [1, 0, 0.5, 0.5, 0, 1]
    assert collect_values(labels, "win_as_written", by="play_id") == [
        1,
        0,
        0.5,
        0.5,
        0,
        0,
    ]


def test_unknown_label_rule_raises():
    with pytest.raises(ValueError, match="possession, as_written"):
        label_column("home")


def test_duplicate_join_keys_fan_out_in_training_set(spark):
    duplicate_plays = [
        make_play(1),
        make_play(1),
        make_play(1, down=None, posteam="ELK"),
    ]
    unmatched_plays = [
        make_play(2, result=None),
        make_play(3, down=None),
        make_play(1, game_id="other", result=None),
    ]
    training_df = expand_copies(
        training_rows(make_plays_df(spark, *duplicate_plays, *unmatched_plays))
    )
    assert collect_rows(training_df, "play_id", "win") == [(1, 0)] * 2 + [(1, 1)] * 4


def test_compact_training_set_grows_linearly_with_duplicates(spark):
    assert (
        collect_rows(
            training_rows(make_plays_df(spark, *[make_play()] * 300)), COPIES_COLUMN
        )
        == [(300,)] * 300
    )


def test_expand_copies_is_exact_across_chunk_boundaries(spark):
    counts = [1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 2 * COPIES_PER_CHUNK + 7]
    compact_df = create_small_dataframe(
        spark,
        [{"id": count, COPIES_COLUMN: count} for count in counts],
        {"id": "int", COPIES_COLUMN: "bigint"},
    )
    assert (
        collect_values(
            expand_copies(compact_df).groupBy("id").count(), "count", by="id"
        )
        == counts
    )


def test_merge_duplicates_takes_max_per_column_and_is_idempotent(spark):
    duplicate_plays = [
        make_play(epa=math.nan, yards_gained=4.0, passer_id=""),
        make_play(epa=-1.0, yards_gained=2.0, posteam="owl"),
    ]
    merged_df = merge_duplicate_plays(
        make_plays_df(spark, *duplicate_plays, make_play(2, epa=math.nan))
    )
    columns = ["play_id", "epa", "yards_gained", "passer_id", "posteam"]
    assert collect_rows(merged_df, *columns) == [
        (1, -1, 4, "", "owl"),
        (2, None, None, None, "OWL"),
    ]
    assert collect_rows(
        merge_duplicate_plays(merged_df), *merged_df.columns
    ) == collect_rows(merged_df, *merged_df.columns)


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(spark):
    plays = make_plays_df(
        spark,
        make_play(1, epa=None),
        make_play(1, epa=math.nan),
        make_play(2),
        make_play(2, down=None),
        make_play(3),
    )
    audit = audit_play_keys(plays)
    assert collect_rows(
        audit, "play_id", "row_count", "version_count", "training_rows"
    ) == [(1, 2, 1, 4), (2, 2, 2, 2)]
