"""Opponent-adjusted team strength, in points.

Within a season, ``(games + 1) * rating = margin + sum of the opponents' ratings`` for every team. The added 1 is a
regularization term that shrinks teams with few games towards zero and makes the system positive definite, so the
conjugate gradient method applies. Each iteration updates all seasons together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.ratings.matchups import is_rated, aggregate_matchups
from sideline.sources.scratch import materialize, release
from sideline.sources.tables import create_small_dataframe

AVERAGE_STRENGTH = 100.0

# The maximum residual bounds every rating's error, because the system is diagonally dominant by 1.
TOLERANCE = 1e-5
MAX_ITERATIONS = 2_000


def compute_adjusted_strength(games: DataFrame) -> DataFrame:
    """Compute each team's ``strength``, centered on 100, for every season in which it played a rated game."""
    matchups = materialize(
        aggregate_matchups(games.filter(is_rated()), ["season"]).drop("wins"),
        "matchups",
    )
    ratings = _solve(matchups)
    return ratings.select(
        "season",
        "team",
        "game_count",
        (F.col("rating") + AVERAGE_STRENGTH).alias("strength"),
    )


def _solve(matchups: DataFrame) -> DataFrame:
    """Solve by conjugate gradient. Each iteration joins and aggregates, collecting only a few sums per season."""
    diagonal = F.col("game_count") + 1
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    state = (
        matchups.groupBy("season", "team")
        .agg(
            F.sum("games").alias("game_count"),
            F.sum("margin").cast("double").alias("residual"),
        )
        .withColumns({"rating": F.lit(0.0), "direction": residual / diagonal})
    )
    state = materialize(_with_matrix_vector_product(state, matchups), "strength")
    for _ in range(MAX_ITERATIONS):
        season_stats = state.groupBy("season").agg(
            F.max(F.abs(residual)).alias("worst"),
            F.sum(residual * residual / diagonal).alias("size"),
            F.sum(direction * product).alias("curvature"),
            F.sum(residual * product / diagonal).alias("overlap"),
            F.sum(product * product / diagonal).alias("reach"),
        )
        updates = []
        for stats in season_stats.filter(F.col("worst") > TOLERANCE).collect():
            step_size = stats.size / stats.curvature
            next_norm_sq = (
                stats.size - 2 * step_size * stats.overlap + step_size**2 * stats.reach
            )
            updates.append(
                {
                    "season": stats.season,
                    "step": step_size,
                    "momentum": max(next_norm_sq, 0.0) / stats.size,
                }
            )
        if not updates:
            return state.select("season", "team", "game_count", "rating")
        updates_df = create_small_dataframe(
            state.sparkSession,
            updates,
            {"season": "int", "step": "double", "momentum": "double"},
        )
        next_state = (
            state.join(updates_df, "season", "left")
            .fillna(0.0, ["step", "momentum"])
            .withColumn("rating", F.col("rating") + F.col("step") * direction)
            .withColumn("residual", residual - F.col("step") * product)
            .withColumn(
                "direction", residual / diagonal + F.col("momentum") * direction
            )
            .drop("product", "step", "momentum")
        )
        previous_state = state
        state = materialize(
            _with_matrix_vector_product(next_state, matchups), "strength"
        )
        release(previous_state)
    raise ArithmeticError(
        f"team strengths did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_matrix_vector_product(state: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add a ``product`` column holding the system matrix multiplied by the search ``direction``."""
    opponents = state.select("season", F.col("team").alias("opponent"), "direction")
    opponent_sums = (
        matchups.join(opponents, ["season", "opponent"])
        .groupBy("season", "team")
        .agg(F.sum(F.col("games") * F.col("direction")).alias("pull"))
    )
    product = (F.col("game_count") + 1) * F.col("direction") - F.col("pull")
    return (
        state.join(opponent_sums, ["season", "team"])
        .withColumn("product", product)
        .drop("pull")
    )
