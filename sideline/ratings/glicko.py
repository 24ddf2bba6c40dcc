"""Glicko ratings: each season's update is scaled by the rating deviation, which shrinks with play and grows when idle.

This follows Glickman, "Parameter estimation in large dynamic paired comparison experiments" (1999). Seasons are rated
sequentially, each with two joins and an aggregation materialized to shared storage, so losing an executor only
requires recomputing the current season.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.ratings.elo import LOG_ODDS_PER_POINT, INITIAL_RATING, expected_score
from sideline.ratings.matchups import is_rated, aggregate_matchups
from sideline.sources.scratch import materialize
from sideline.sources.tables import create_small_dataframe

INITIAL_DEVIATION = 350.0
VARIANCE_PER_IDLE_SEASON = 2500.0
RATINGS_SCHEMA = {
    "season": "int",
    "team": "string",
    "game_count": "bigint",
    "rating": "double",
    "deviation": "double",
}


def compute_glicko_ratings(games: DataFrame) -> DataFrame:
    """Compute each team's Glicko rating and deviation after every season in which it played a rated game."""
    fixtures = materialize(
        aggregate_matchups(games.filter(is_rated()), ["season"]),
        "fixtures",
        partition_by=["season"],
    )
    latest_ratings = create_small_dataframe(games.sparkSession, [], RATINGS_SCHEMA)
    season_ratings = [latest_ratings]
    for (season,) in sorted(fixtures.select("season").distinct().collect()):
        in_season = F.col("season") == season
        idle_ratings = latest_ratings.join(
            fixtures.filter(in_season).select("team").distinct(), "team", "left_anti"
        )
        latest_ratings = materialize(
            _rate_season(fixtures.filter(in_season), latest_ratings).unionByName(
                idle_ratings
            ),
            "glicko",
        )
        season_ratings.append(latest_ratings.filter(in_season))
    return reduce(DataFrame.unionByName, season_ratings)


def _rate_season(fixtures: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Apply one season's update. A team has at most one row per opponent, partially aggregated before the shuffle."""

    def select_latest_ratings(role: str) -> DataFrame:
        return latest_ratings.select(
            F.col("team").alias(role),
            F.struct("season", "rating", "deviation").alias(f"{role}_last"),
        )

    def get_prior(role: str) -> tuple[Column, Column]:
        previous = F.col(f"{role}_last")
        variance = previous["deviation"] ** 2 + VARIANCE_PER_IDLE_SEASON * (
            F.col("season").cast("double") - previous["season"]
        )
        return F.coalesce(previous["rating"], F.lit(INITIAL_RATING)), F.least(
            variance, F.lit(INITIAL_DEVIATION**2)
        )

    (rating, variance), (opponent_rating, opponent_variance) = get_prior(
        "team"
    ), get_prior("opponent")
    slope = LOG_ODDS_PER_POINT / F.sqrt(
        1 + 3 * opponent_variance * (LOG_ODDS_PER_POINT / math.pi) ** 2
    )
    games = F.col("games")
    expected = expected_score(slope / LOG_ODDS_PER_POINT * (rating - opponent_rating))
    precision = 1 / F.col("variance") + F.sum(
        games * slope**2 * expected * (1 - expected)
    )
    # Join on opponent last so the aggregation does not reuse a join's partitioning and Spark can split a skewed team.
    return (
        fixtures.join(select_latest_ratings("team"), "team", "left")
        .join(select_latest_ratings("opponent"), "opponent", "left")
        .withColumns({"entering": rating, "variance": variance})
        .groupBy("season", "team", "entering", "variance")
        .agg(
            F.sum(games).alias("game_count"),
            (
                F.col("entering")
                + F.sum(slope * (F.col("wins") - games * expected)) / precision
            ).alias("rating"),
            (precision**-0.5).alias("deviation"),
        )
        .select(*RATINGS_SCHEMA)
    )
