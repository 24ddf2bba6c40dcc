"""Plans for the models in a data directory's registry: selection, evaluation, scoring and promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs import scoring
from sideline.models.importance import permutation_importance
from sideline.models.registry import Registry
from sideline.models.selection import build_leaderboard
from sideline.models.training import score_with_models
from sideline.operators.context import (
    build_game_context,
    spread_implied_probability,
    with_blended_probability,
)
from sideline.operators.evaluation import compute_accuracy_by_time
from sideline.operators.training_set import COPIES_COLUMN, expand_copies, training_rows
from sideline.schemas import PLAY_KEY
from sideline.sources.scratch import materialize, new_scratch_path
from sideline.sources.tables import read_table, table_path


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-scoring run per experiment and metric, and whether each has a saved model."""
    return Registry(spark, data_dir).top_runs()


def evaluate_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the serving model on its saved holdout set."""
    return scoring.evaluate_best_run(spark, data_dir)


def serving_accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's holdout accuracy in 20 bins of game time remaining."""
    registry = Registry(spark, data_dir)
    run, model = registry.load_best()
    scored_df = score_with_models(
        "run_id",
        {run.run_id: model},
        registry.held_out(run.run_id),
        ["time_seconds_total"],
    )
    return compute_accuracy_by_time(scored_df, weight=COPIES_COLUMN)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for the serving model on its holdout set."""
    registry = Registry(spark, data_dir)
    run, model = registry.load_best()
    return permutation_importance(model, expand_copies(registry.held_out(run.run_id)))


def stored_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved forest models on the same historical plays."""
    training_df = materialize(
        training_rows(read_table(spark, data_dir, "plays")).drop(*PLAY_KEY),
        "training-rows",
    )
    return build_leaderboard(Registry(spark, data_dir), training_df)


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best candidate model in a copy of the registry and return each run's old and new stage."""
    return scoring.promote_best_run(
        spark, data_dir, copy=new_scratch_path(spark, "registry")
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all historical plays with the serving model, then write and return the win probabilities."""
    return scoring.score_history(
        spark,
        table_path(data_dir, "plays"),
        data_dir,
        new_scratch_path(spark, "scores"),
    )


def blended_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each play's home win probability, shifting weight from the betting line to the serving model over time."""
    scored_df = scoring.score_historical_plays(
        spark, table_path(data_dir, "plays"), data_dir
    )
    spreads_df = build_game_context(read_table(spark, data_dir, "games")).select(
        "game_id", "spread_line"
    )
    probability_columns = {
        "pregame_prob": spread_implied_probability(F.col("spread_line")),
        "ingame_prob": F.col("home_win_prob"),
    }
    blended_df = with_blended_probability(
        scored_df.join(spreads_df, "game_id", "left").withColumns(probability_columns)
    )
    return blended_df.select(
        *PLAY_KEY, *probability_columns, "pregame_weight", "blended_prob"
    )
