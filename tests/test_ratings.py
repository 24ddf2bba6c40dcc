"""Tests that team ratings match their mathematical definitions."""

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from sideline.ratings.elo import compute_elo_ratings
from sideline.ratings.glicko import compute_glicko_ratings
from sideline.ratings.strength import compute_adjusted_strength
from sideline.sources.scratch import materialize
from sideline.sources.tables import create_small_dataframe
from tests.builders import GAMES_SCHEMA, Record, make_game, collect_rows


def generate_schedule() -> list[Record]:
    """Generate games covering key skew (one team in a third of games), skipped seasons, ties, null results and self-matches."""
    rng, games = random.Random(5), []
    for season, teams, games_per_week in [
        (2010, "ABCDa", {1: 4, 2: 4, 10: 14}),
        (2011, "AB", {1: 3}),
        (2015, "ACEF", {3: 13}),
    ]:
        for week, game_count in games_per_week.items():
            for _ in range(game_count):
                home, away = rng.choices(["HOT", "HOT", *teams], k=2)
                result = rng.choice([None, 0, 3, -7, 21, -1])
                games.append(
                    make_game(
                        f"g{len(games):02d}",
                        home,
                        away,
                        result,
                        season=season,
                        week=week,
                    )
                )
    return games


SCHEDULE = generate_schedule()


@pytest.fixture
def games(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, SCHEDULE, GAMES_SCHEMA)


def iter_periods(
    *period_columns: str,
) -> Iterator[tuple[list[Record], dict[str, list[tuple[str, int]]]]]:
    """Yield each rating period's games and a mapping from team to the (opponent, margin) pairs of its rated games."""
    for period in sorted(
        {tuple(game[name] for name in period_columns) for game in SCHEDULE}
    ):
        period_games = [
            game
            for game in SCHEDULE
            if tuple(game[name] for name in period_columns) == period
        ]
        matchups_by_team = defaultdict(list)
        for game in period_games:
            if game["result"] is not None and game["home_team"] != game["away_team"]:
                matchups_by_team[game["home_team"]].append(
                    (game["away_team"], game["result"])
                )
                matchups_by_team[game["away_team"]].append(
                    (game["home_team"], -game["result"])
                )
        yield period_games, matchups_by_team


def outcome(margin: int) -> float:
    return (np.sign(margin) + 1) / 2


def test_elo_matches_reference_implementation(games):
    ratings, expected = defaultdict(lambda: 1500.0), []

    def compute_win_prob(team: str, opponent: str) -> float:
        return 1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))

    for period_games, matchups_by_team in iter_periods("season", "week"):
        for game in period_games:
            home, away = game["home_team"], game["away_team"]
            expected.append(
                (
                    game["game_id"],
                    ratings[home],
                    ratings[away],
                    compute_win_prob(home, away),
                )
            )
        ratings |= {
            team: ratings[team]
            + 20
            * np.mean(
                [
                    outcome(margin) - compute_win_prob(team, opponent)
                    for opponent, margin in matchups
                ]
            )
            for team, matchups in matchups_by_team.items()
        }
    ratings_df = compute_elo_ratings(games)
    assert collect_rows(ratings_df, *ratings_df.columns) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_glicko_matches_reference_implementation(games):
    q = math.log(10) / 400
    latest_ratings = {}
    expected = []
    for period_games, matchups_by_team in iter_periods("season"):
        season = period_games[0]["season"]
        preseason_ratings = defaultdict(lambda: (1500, 350))
        preseason_ratings |= {
            team: (r, min(350, math.sqrt(rd**2 + 2500 * (season - t))))
            for team, (t, r, rd) in latest_ratings.items()
        }
        for team, matchups in sorted(matchups_by_team.items()):
            rating, deviation = preseason_ratings[team]
            opponent_ratings, opponent_deviations = np.array(
                [preseason_ratings[opponent] for opponent, _ in matchups]
            ).T
            g = 1 / np.sqrt(1 + 3 * (q * opponent_deviations / math.pi) ** 2)
            win_probs = 1 / (1 + 10 ** (-g * (rating - opponent_ratings) / 400))
            precision = 1 / deviation**2 + q**2 * np.sum(
                g**2 * win_probs * (1 - win_probs)
            )
            rating_delta = (
                q
                * np.sum(g * ([outcome(margin) for _, margin in matchups] - win_probs))
                / precision
            )
            latest_ratings[team] = (
                season,
                rating + rating_delta,
                1 / math.sqrt(precision),
            )
            expected.append((season, team, len(matchups), *latest_ratings[team][1:]))
    ratings_df = compute_glicko_ratings(games)
    assert collect_rows(ratings_df, *ratings_df.columns) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_adjusted_strengths_satisfy_linear_system(games):
    strengths = {
        (row.season, row.team): row
        for row in compute_adjusted_strength(games).collect()
    }
    matchups_by_season = {
        period_games[0]["season"]: matchups_by_team
        for period_games, matchups_by_team in iter_periods("season")
    }
    assert set(strengths) == {
        (season, team)
        for season, matchups_by_team in matchups_by_season.items()
        for team in matchups_by_team
    }
    for (season, team), row in strengths.items():
        matchups = matchups_by_season[season][team]
        total_adjusted_margin = sum(
            margin + strengths[season, opponent].strength - 100
            for opponent, margin in matchups
        )
        assert row.game_count == len(matchups)
        assert row.strength - 100 == pytest.approx(
            total_adjusted_margin / (len(matchups) + 1), abs=1e-5
        )


def test_schedule_without_results_leaves_teams_unrated(spark):
    unplayed_df = create_small_dataframe(
        spark, [make_game("g", "OWL", "ELK", None)], GAMES_SCHEMA
    )
    assert tuple(compute_elo_ratings(unplayed_df).first()) == ("g", 1500, 1500, 0.5)
    assert compute_glicko_ratings(unplayed_df).isEmpty()
    assert compute_adjusted_strength(unplayed_df).isEmpty()


def test_elo_iterations_do_not_broadcast_ratings(games, capsys):
    def explain_and_materialize(df: DataFrame, label: str) -> DataFrame:
        df.explain()
        return materialize(df, label)

    with patch("sideline.ratings.elo.materialize", explain_and_materialize):
        compute_elo_ratings(games).explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_each_elo_iteration_uses_one_shuffle_and_no_joins(games, capsys):
    with patch(
        "sideline.ratings.elo.materialize", wraps=materialize
    ) as materialize_spy:
        compute_elo_ratings(games)
    materialize_spy.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan
    assert plan.count("Exchange") == plan.count("Generate") > 1
