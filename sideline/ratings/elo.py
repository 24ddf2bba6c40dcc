"""Elo ratings: after each week a rating moves by a fixed step times the team's mean surprise in that week.

Stepping through the calendar would take a job for each of hundreds of weeks, with only that week's games to share out.
Instead all weeks are solved together, by waveform relaxation. A sweep takes the opponents' ratings from the sweep
before and works out every team's whole history against them. Two sweeps make at least one more week exact, and as an
opponent moves a rating but little, a few dozen sweeps leave nothing but rounding error.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.ratings.matchups import aggregate_matchups
from sideline.sources.scratch import materialize, release

WEEK_KEY = ["season", "week"]
INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
LOG_ODDS_PER_POINT = math.log(10) / RATING_SCALE
K_FACTOR = 20.0
TOLERANCE = 1e-10
ITERATIONS_PER_CHECK = 4


def expected_score(rating_lead: Column) -> Column:
    """The expected outcome of a team that is rated this much above its opponent."""
    return 1 / (1 + 10 ** (-rating_lead / RATING_SCALE))


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """For every game, both teams' Elo ratings at the start of its week and the home team's expected outcome."""
    weekly = _compute_weekly_ratings(
        materialize(aggregate_matchups(games, WEEK_KEY), "fixtures")
    )
    rated = games.select("game_id", *WEEK_KEY, "home_team", "away_team")
    for side in ("home", "away"):
        names = {"team": f"{side}_team", "rating": f"{side}_rating"}
        rated = rated.join(
            _hint_shuffle_join(weekly.withColumnsRenamed(names)),
            [*WEEK_KEY, f"{side}_team"],
        )
    home_expectation = expected_score(F.col("home_rating") - F.col("away_rating"))
    return rated.select(
        "game_id",
        "home_rating",
        "away_rating",
        home_expectation.alias("home_expectation"),
    )


def _hint_shuffle_join(ratings: DataFrame) -> DataFrame:
    """Ratings grow with the schedule but look small on disk. A broadcast would take them through the driver."""
    return ratings.hint("merge")


def _compute_weekly_ratings(fixtures: DataFrame) -> DataFrame:
    """Each team's ``rating`` at the start of every week in which it is scheduled."""
    guesses = fixtures.dropna().withColumns(
        dict.fromkeys(["rating", "opponent_rating"], F.lit(INITIAL_RATING))
    )
    weeks = _refine_ratings(guesses)
    for _ in range(
        0, 2 * fixtures.select(*WEEK_KEY).distinct().count(), ITERATIONS_PER_CHECK
    ):
        previous = weeks
        for _ in range(ITERATIONS_PER_CHECK):
            weeks = _refine_ratings(_to_opponent_fixtures(weeks))
        weeks = materialize(weeks, "elo")
        release(previous)
        if weeks.filter(F.abs("change") > TOLERANCE).isEmpty():
            break
    return weeks.select(*WEEK_KEY, "team", "rating")


def _to_opponent_fixtures(weeks: DataFrame) -> DataFrame:
    """Every fixture as the opponent sees it. It takes the new rating along, so no rating has to be looked up."""
    return weeks.select(*WEEK_KEY, "team", "rating", F.inline_outer("fixtures")).select(
        *WEEK_KEY,
        F.col("opponent").alias("team"),
        F.col("team").alias("opponent"),
        "games",
        (F.col("games") - F.col("wins")).alias("wins"),
        F.col("opponent_rating").alias("rating"),
        F.col("rating").alias("opponent_rating"),
    )


def _refine_ratings(guesses: DataFrame) -> DataFrame:
    """For each team and week a better rating, its ``change`` from the guessed one, and the week's ``fixtures``.

    One shuffle brings a team its fixtures. However often it plays, it has at most one per week and opponent.
    """
    rating, games = F.col("rating"), F.col("games")
    expected = expected_score(rating - F.col("opponent_rating"))
    step = K_FACTOR / F.greatest(F.sum(games), F.lit(1))
    weeks = (
        guesses.repartition("team")
        .groupBy("team", *WEEK_KEY)
        .agg(
            F.max(rating).alias("rating"),
            (step * F.sum(F.col("wins") - games * expected)).alias("move"),
            F.log1p(
                -step * LOG_ODDS_PER_POINT * F.sum(games * expected * (1 - expected))
            ).alias("fading"),
            F.collect_list(
                F.struct("opponent", "games", "wins", "opponent_rating")
            ).alias("fixtures"),
        )
    )
    # Where a week's guess and move miss the next week's guess, the gap is carried into all later weeks. It fades on the
    # way, because a team that is rated higher gains less from the same results.
    history = Window.partitionBy("team").orderBy(*WEEK_KEY)
    so_far, earlier = (
        history.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1)
    )
    gap = rating + F.col("move") - F.lead(rating).over(history)
    weeks = weeks.withColumn("unfaded_gap", gap * F.exp(-F.sum("fading").over(so_far)))
    change = F.coalesce(
        F.sum("unfaded_gap").over(earlier) * F.exp(F.sum("fading").over(earlier)),
        F.lit(0.0),
    )
    return weeks.select(
        *WEEK_KEY,
        "team",
        (rating + change).alias("rating"),
        change.alias("change"),
        "fixtures",
    )
