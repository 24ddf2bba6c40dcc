"""Plans that train new models on the plays in a data directory. Runs are recorded in a new model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs import retraining, studies, training
from sideline.jobs.history import store_features, store_labels
from sideline.schemas import PLAY_KEY
from sideline.session import run_concurrently
from sideline.sources.scratch import new_scratch_path
from sideline.sources.seasons import get_season_paths
from sideline.sources.tables import table_path


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on an 80/20 split and return predictions for all rows with the test R-squared."""
    features_path = new_scratch_path(spark, "features")
    labels_path = new_scratch_path(spark, "labels")
    plays_path = _plays(data_dir)
    run_concurrently(
        spark,
        lambda: store_features(spark, plays_path, features_path),
        lambda: store_labels(spark, plays_path, labels_path),
    )
    trained = training.train_forest(
        spark, features_path, labels_path, _new_registry_path(spark)
    )
    test_r2 = F.lit(trained.run.metrics["r2"]).cast("double")
    return trained.predictions().select(
        *PLAY_KEY, "win", "is_test", "win_prob", test_r2.alias("test_r2")
    )


def forest_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table for a random forest trained on all archived and current seasons."""
    return studies.study_forest(
        spark, get_season_paths(data_dir), new_scratch_path(spark, "study")
    )


def network_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis table for the dense network, for play-by-play comparison with :func:`forest_study`."""
    return studies.study_network(
        spark, get_season_paths(data_dir), new_scratch_path(spark, "study")
    )


def study_game_curves(
    spark: SparkSession, data_dir: str, pattern: str = "_(VOR|KEL)_"
) -> DataFrame:
    """Return win probability curves from a newly trained forest and network, flagging games matching ``pattern``."""
    return studies.store_game_curves(
        spark, get_season_paths(data_dir), new_scratch_path(spark, "curves"), pattern
    )


def retrain_on_live_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest live season with the serving forest and with one also trained on earlier live games."""
    table_paths = (
        table_path(data_dir, name)
        for name in ("plays", "games", "play_messages", "feed_snapshots")
    )
    return retraining.retrain_on_live_games(
        spark, *table_paths, data_dir, new_scratch_path(spark, "retraining")
    )


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the dense network on all seasons and return predictions for the training, validation and test sets."""
    trained = training.train_network(
        spark, get_season_paths(data_dir), _new_registry_path(spark)
    )
    return trained.predictions().select(*PLAY_KEY, "win", "subset", "win_prob")


def network_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's per-epoch loss, accuracy and AUC on the training and validation sets."""
    return studies.track_network_epochs(spark, get_season_paths(data_dir))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return per-play predictions for the training, validation and test games."""
    trained = training.train_boosted_trees(
        spark, _plays(data_dir), _new_registry_path(spark)
    )
    return trained.predictions().select(*PLAY_KEY, "win", "subset", "win_prob")


def forest_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for six combinations of forest size and depth, flagging the best."""
    return studies.search_forest_settings(
        spark, _plays(data_dir), _new_registry_path(spark)
    )


def compare_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the forest, network, boosted trees and a constant baseline on the same held-out games."""
    return studies.compare_architectures(
        spark, _plays(data_dir), _new_registry_path(spark)
    )


def feature_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from adding each feature group to a forest, starting from the score difference alone."""
    return studies.climb_feature_ladder(spark, _plays(data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward predictions from forests retrained every three seasons on prior data only."""
    return studies.backtest_forest(
        spark, _plays(data_dir), new_scratch_path(spark, "backtest")
    )


def train_enriched_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions from game state features alone with those from the wide feature table."""
    return studies.compare_enrichment(
        spark,
        _plays(data_dir),
        table_path(data_dir, "games"),
        _new_registry_path(spark),
    )


def pregame_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's pregame home win probability from team strength, betting lines, venue and weather."""
    predictions = training.train_pregame(
        spark, table_path(data_dir, "games"), _new_registry_path(spark)
    ).predictions()
    column_renames = {"win": "home_win", "win_prob": "home_win_prob"}
    return predictions.select("game_id", "is_test", *column_renames).withColumnsRenamed(
        column_renames
    )


def pregame_from_kickoff_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's pregame home win probability with an in-game forest that uses the betting line."""
    return studies.predict_from_kickoff(
        spark, _plays(data_dir), table_path(data_dir, "games")
    )


def _plays(data_dir: str) -> str:
    return table_path(data_dir, "plays")


def _new_registry_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "registry")
