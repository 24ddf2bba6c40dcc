"""Tests for pregame features: point-in-time team form, normalized game conditions and blending with live predictions."""

import math

import pytest
from pyspark.sql import functions as F

from sideline.models.registry import Choice
from sideline.operators.context import build_game_context
from sideline.operators.feature_store import (
    compute_form_at_kickoff,
    build_game_features,
    with_store_features,
)
from sideline.operators.features import build_features
from sideline.schemas import MESSAGES_SCHEMA
from sideline.sources.tables import replace_table, create_small_dataframe
from sideline.streaming.enriched import add_blended_scores, score_messages_enriched
from sideline.streaming.runner import Pace, append_batch
from tests.builders import (
    GAMES_SCHEMA,
    make_game,
    land_records,
    make_message,
    make_play,
    make_plays_df,
    collect_rows,
    make_stump,
    collect_values,
)


@pytest.fixture
def store(spark):
    games_df = create_small_dataframe(
        spark,
        [
            make_game("g1", "OWL", "ELK", 3),
            make_game("g2", "OWL", "ELK", None, spread_line=4.0),
        ],
        GAMES_SCHEMA,
    )
    ratings_df = games_df.select(
        "game_id",
        F.lit(1600.0).alias("home_rating"),
        F.lit(1400.0).alias("away_rating"),
    )
    pregame_df = games_df.select("game_id", F.lit(0.6).alias("pregame_prob"))
    form_df = compute_form_at_kickoff(
        make_plays_df(spark, make_play(game_id="g1", epa=2.0)), games_df
    )
    return build_game_features(games_df, form_df, ratings_df, pregame_df)


@pytest.mark.usefixtures("tiny_slices")
def test_form_aggregates_previous_three_games_with_play_data(spark):
    games_df = create_small_dataframe(
        spark,
        [make_game(f"g{i}", "OWL", "ELK", None) for i in range(1, 8)],
        GAMES_SCHEMA,
    )
    epa_by_game = {"g1": [1.0], "g2": [2.0, 6.0], "g4": [3.0], "g5": [9.0]}
    plays = [
        make_play(i, game_id=game_id, epa=epa)
        for game_id in epa_by_game
        for i, epa in enumerate(epa_by_game[game_id])
    ]
    form_df = compute_form_at_kickoff(make_plays_df(spark, *plays), games_df)
    expected = [None, 1, 3, 3, 3, 5, 5]
    assert (
        collect_values(form_df.filter("team = 'OWL'"), "form.offense_epa", by="game_id")
        == expected
    )
    assert (
        collect_values(
            form_df.filter("team = 'ELK'"), "form.defense_epa_allowed", by="game_id"
        )
        == expected
    )


def test_store_features_are_relative_to_possession_team(spark, store):
    plays_df = make_plays_df(
        spark,
        make_play(1, game_id="g2"),
        make_play(2, game_id="g2", posteam="ELK"),
        make_play(3, game_id="unknown"),
    )
    columns = [
        "play_id",
        "posteam_rating",
        "posteam_spread",
        "posteam_offense_epa",
        "defteam_offense_epa",
    ]
    assert collect_rows(
        with_store_features(build_features(plays_df), store), *columns
    ) == [
        (1, 1600, 4, 2, None),
        (2, 1400, -4, None, 2),
        (3, None, None, None, None),
    ]


def test_pregame_probability_weight_decays_over_first_quarter(spark, store):
    game_clocks = [
        ("g2", 1, "20:00"),
        ("g2", 1, "05:00"),
        ("g2", 2, "15:00"),
        ("g2", 5, "10:00"),
        ("unknown", 1, "15:00"),
    ]
    plays = [
        make_play(i, game_id=game_id, qtr=qtr, time=clock)
        for i, (game_id, qtr, clock) in enumerate(game_clocks)
    ]
    scored_df = add_blended_scores(
        make_stump(), store, build_features(make_plays_df(spark, *plays))
    )
    assert collect_values(scored_df, "blended_prob", by="play_id") == pytest.approx(
        [0.6, 0.7, 0.75, 0.75, 0.5]
    )


def test_game_conditions_are_normalized_without_imputation(spark):
    dirty_game = make_game(
        "g1",
        "OWL",
        "ELK",
        3,
        location=" NEUTRAL",
        roof="Closed ",
        surface=" Turf",
        weather="Light SHOWERS",
    )
    blank_game = make_game(
        "g2", "OWL", "ELK", 3, location=" ", surface="", weather="  ", temp=math.nan
    )
    context_df = build_game_context(
        create_small_dataframe(spark, [dirty_game, blank_game], GAMES_SCHEMA)
    )
    assert collect_rows(
        context_df,
        "game_id",
        "neutral_site",
        "indoors",
        "surface",
        "precipitation",
        "temp",
    ) == [
        ("g1", True, True, "turf", True, None),
        ("g2", None, None, None, None, None),
    ]


def test_overwriting_store_does_not_affect_running_stream(
    spark, store, stump_registry, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    replace_table(store, store_path)
    for i in range(2):
        source = land_records(
            spark,
            tmp_path / "topic",
            [make_message(i, make_play(i, game_id="g2"))],
            MESSAGES_SCHEMA,
        )

    def append_and_overwrite_store(*args):
        append_batch(*args)
        replace_table(store.withColumn("pregame_prob", F.lit(0.9)), store_path)

    monkeypatch.setattr(
        "sideline.streaming.enriched.append_batch", append_and_overwrite_store
    )
    options = {"choice": Choice(), "pace": Pace(max_cycles=1, files_per_batch=1)}
    scored_df = score_messages_enriched(
        spark, source, store_path, stump_registry, str(tmp_path / "output"), **options
    )
    assert collect_rows(scored_df, "play_id", "pregame_prob") == [(0, 0.6), (1, 0.6)]
