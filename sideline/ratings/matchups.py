"""Aggregate the schedule into the team-versus-opponent results used to compute ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import home_outcome


def is_rated() -> Column:
    """Return whether a game counts towards ratings: it has a result and two different teams."""
    return F.col("result").isNotNull() & (F.col("home_team") != F.col("away_team"))


def aggregate_matchups(games: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return rated game totals grouped by ``group_cols``, ``team`` and ``opponent``.

    ``games`` counts rated games, ``wins`` sums the team's outcomes and ``margin`` sums its final margins. Each game
    is counted from both teams' perspectives. A team has at most one row per opponent in each group.
    """
    margin = F.when(is_rated(), F.col("result").cast("bigint"))

    def build_side(team_col: str, opponent_col: str, team_margin: Column) -> Column:
        return F.struct(
            F.col(team_col).alias("team"),
            F.col(opponent_col).alias("opponent"),
            team_margin.alias("margin"),
        )

    sides = F.array(
        build_side("home_team", "away_team", margin),
        build_side("away_team", "home_team", -margin),
    )
    return (
        games.select(*group_cols, F.inline(sides))
        .groupBy(*group_cols, "team", "opponent")
        .agg(
            F.count("margin").alias("games"),
            F.coalesce(F.sum(home_outcome(F.col("margin"))), F.lit(0.0)).alias("wins"),
            F.coalesce(F.sum("margin"), F.lit(0)).alias("margin"),
        )
    )
