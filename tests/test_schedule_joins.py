"""Tests that game-level tables are never broadcast in joins, regardless of estimated size. All games are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from sideline.jobs.studies import compare_enrichment
from sideline.jobs.training import split_by_game
from sideline.models.growing import ForestSettings
from sideline.models.pregame import build_pregame_features
from sideline.operators.context import build_enriched_features
from sideline.operators.feature_store import build_game_features
from sideline.sources.tables import create_small_dataframe
from tests.builders import (
    GAMES_SCHEMA,
    make_game,
    make_play,
    make_plays_df,
    collect_rows,
)


@pytest.fixture
def games(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(
        spark,
        [
            make_game("a", "OWL", "ELK", 3, spread_line=2.5),
            make_game("b", "OWL", "ELK", None),
        ],
        GAMES_SCHEMA,
    )


@pytest.fixture
def ratings(spark: SparkSession) -> DataFrame:
    schema = {"game_id": "string", "home_rating": "double", "away_rating": "double"}
    return create_small_dataframe(
        spark, [{"game_id": "a", "home_rating": 1510.0, "away_rating": 1490.0}], schema
    )


@pytest.fixture
def plays(spark: SparkSession) -> DataFrame:
    null_down_play = make_play(1, game_id="a", play_type="pass", down=None)
    return make_plays_df(
        spark, null_down_play, *[make_play(2, game_id=game_id) for game_id in "abc"]
    )


def test_enriched_features_do_not_broadcast_games_or_ratings(
    plays, games, ratings, capsys
):
    enriched_df = build_enriched_features(plays, games, ratings)
    enriched_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    # One shuffle each for deduplication and the passer, offense and defense features, two for the join, none for play mix.
    assert plan.count("Exchange") == 6
    assert collect_rows(
        enriched_df, "game_id", "posteam_rating", "posteam_spread", "pass_rate"
    ) == [
        ("a", 1510.0, 2.5, 1.0),
        ("b", None, None, None),
        ("c", None, None, None),
    ]


def test_pregame_features_and_feature_store_avoid_broadcast_joins(
    games, ratings, capsys
):
    form_df = games.selectExpr(
        "game_id", "explode(array(home_team, away_team)) as team", "0.1d as form"
    )
    game_features_df = build_game_features(
        games, form_df, ratings, games.selectExpr("game_id", "0.6d as pregame_prob")
    )
    pregame_df = build_pregame_features(games, ratings)
    for joined_df in (pregame_df, game_features_df):
        joined_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert collect_rows(pregame_df, "game_id", "rating_lead", "win") == [
        ("a", 20.0, 1.0)
    ]
    assert collect_rows(
        game_features_df, "game_id", "home_rating", "away_form", "pregame_prob"
    ) == [("a", 1510.0, 0.1, 0.6)]


def test_enriched_model_training_data_avoids_broadcast_joins(
    spark, plays, games, tmp_path, capsys
):
    paths = [str(tmp_path / name) for name in ("plays", "games", "registry")]
    for df, path in zip((plays, games), paths):
        df.write.parquet(path)
    with patch("sideline.jobs.studies.split_by_game", wraps=split_by_game) as split_spy:
        predictions_df = compare_enrichment(
            spark, *paths, settings=ForestSettings(trees=1, max_depth=1)
        )
    split_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert collect_rows(predictions_df.dropna(), "game_id", "win") == [
        (game_id, 1.0) for game_id in "abc"
    ]
