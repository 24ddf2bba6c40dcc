"""Jobs that populate the feature store and train the model that uses it for enriched live scoring."""

from pyspark.sql import DataFrame, SparkSession

from sideline.jobs.training import (
    BY_GAME,
    TrainingResult,
    register_pregame,
    split_by_game,
)
from sideline.models.encoding import Encoding
from sideline.models.growing import (
    GAME_INPUT_FOREST_SETTINGS,
    ForestSettings,
    fit_random_forest,
)
from sideline.models.registry import Registry, Run
from sideline.models.training import register_model, subset
from sideline.operators.feature_store import (
    STORE_FEATURES,
    compute_form_at_kickoff,
    build_game_features,
    with_store_features,
)
from sideline.operators.repeats import merge_duplicate_plays
from sideline.operators.training_set import training_rows
from sideline.ratings.elo import compute_elo_ratings
from sideline.schemas import FEATURES
from sideline.session import run_concurrently
from sideline.sources.tables import replace_table

ENRICHED_EXPERIMENT = "live_enriched"


def fill_feature_store(
    spark: SparkSession, plays: str, games: str, registry: str, store: str
) -> DataFrame:
    """Overwrite the feature store, retraining and registering the model that supplies its pregame probabilities."""
    games_df = spark.read.parquet(games)
    plays_df = merge_duplicate_plays(spark.read.parquet(plays))
    ratings_df, form_df = run_concurrently(
        spark,
        lambda: compute_elo_ratings(games_df),
        lambda: compute_form_at_kickoff(plays_df, games_df),
    )
    training_result = register_pregame(games_df, ratings_df, Registry(spark, registry))
    pregame_df = training_result.model.score(
        training_result.rows, "pregame_prob"
    ).select("game_id", "pregame_prob")
    return replace_table(
        build_game_features(games_df, form_df, ratings_df, pregame_df), store
    )


def train_on_feature_store(
    spark: SparkSession,
    plays: str,
    store: str,
    registry: str,
    experiment: str = ENRICHED_EXPERIMENT,
    settings: ForestSettings = GAME_INPUT_FOREST_SETTINGS,
) -> TrainingResult:
    """Train a random forest on game state and stored features, evaluate it on held-out games, and register the run."""
    run = Run(experiment, settings.params() | BY_GAME)
    enriched_df = with_store_features(
        training_rows(spark.read.parquet(plays)), spark.read.parquet(store)
    )
    split_df = split_by_game(enriched_df, settings.seed)
    feature_columns = [*FEATURES, *STORE_FEATURES]
    train_df = subset(split_df, "train")
    forest = fit_random_forest(
        train_df,
        Encoding.learn(train_df, feature_columns).filling_from(train_df),
        settings,
    )
    return TrainingResult(
        *register_model(
            Registry(spark, registry),
            run,
            forest,
            feature_columns,
            train_df,
            subset(split_df, "test"),
        ),
        split_df
    )
