"""Queries that evaluate logged model predictions against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs.calibration import correct_predictions, learn_corrections
from sideline.operators import auc, curves, evaluation, predictions
from sideline.sources.scratch import new_scratch_path
from sideline.sources.tables import read_table, table_path

PREDICTION_LOG_TABLE = "prediction_log"


def predictions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest valid prediction per play, joined to the play's features and outcome."""
    return predictions.join_predictions_with_truth(
        read_table(spark, data_dir, PREDICTION_LOG_TABLE),
        read_table(spark, data_dir, "plays"),
    )


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return R-squared, mean squared error, log loss and accuracy for each logged model."""
    return evaluation.compute_run_metrics(_load_decided_predictions(spark, data_dir))


def prediction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact area under the ROC curve (AUC) for each logged model."""
    return auc.compute_exact_auc(_load_decided_predictions(spark, data_dir), ["run_id"])


def approx_auc_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's AUC per season in a single pass."""
    return auc.compute_approx_auc(
        _load_decided_predictions(spark, data_dir), ["run_id", "season"]
    )


def accuracy_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy by game time remaining, in 20 bins."""
    return evaluation.compute_accuracy_by_time(
        _load_decided_predictions(spark, data_dir)
    )


def calibration_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed win rates by quarter."""
    return evaluation.compute_calibration_by_quarter(
        _load_decided_predictions(spark, data_dir)
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's error overall and by season, quarter, down, home/away possession and location."""
    return evaluation.compute_error_by_segment(
        _load_decided_predictions(spark, data_dir)
    )


def metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each logged model's MSE with a game-level bootstrap."""
    return evaluation.bootstrap_mse(_load_decided_predictions(spark, data_dir))


def compare_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged models pairwise, using only the plays that both models scored."""
    return evaluation.compare_runs(_load_decided_predictions(spark, data_dir))


def recalibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's distinct predictions with their observed win rates and calibrated values."""
    log_path = table_path(data_dir, PREDICTION_LOG_TABLE)
    plays_path = table_path(data_dir, "plays")
    return learn_corrections(
        spark, log_path, plays_path, new_scratch_path(spark, "corrections")
    ).fit_by_prediction()


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full prediction log with calibrated probabilities added, including games with no result yet."""
    log_path = table_path(data_dir, PREDICTION_LOG_TABLE)
    corrections_path = new_scratch_path(spark, "corrections")
    learn_corrections(spark, log_path, table_path(data_dir, "plays"), corrections_path)
    return correct_predictions(
        spark, log_path, corrections_path, new_scratch_path(spark, "calibrated")
    )


def team_games(spark: SparkSession, data_dir: str, team: str = "VOR") -> DataFrame:
    """List the games in the prediction log whose ID contains the team code, in game ID order."""
    return predictions.list_team_games(
        read_table(spark, data_dir, PREDICTION_LOG_TABLE), team
    )


def game_trajectory(
    spark: SparkSession, data_dir: str, game_id: str | None = None
) -> DataFrame:
    """Return win probability curves for all games or a single game. The game filter is pushed down to both scans."""
    game_filter = F.lit(True) if game_id is None else F.col("game_id") == game_id
    ordering = curves.curve_order(
        read_table(spark, data_dir, PREDICTION_LOG_TABLE).filter(game_filter)
    )
    return curves.build_trajectories(
        predictions_with_truth(spark, data_dir).filter(game_filter), ordering
    )


def top_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten plays with the largest change in home win probability for each model and season."""
    ordering = curves.curve_order(read_table(spark, data_dir, PREDICTION_LOG_TABLE))
    return curves.find_top_swings(predictions_with_truth(spark, data_dir), ordering)


def game_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each curve's total movement, number of favourite changes and the winner's minimum win probability."""
    ordering = curves.curve_order(read_table(spark, data_dir, PREDICTION_LOG_TABLE))
    return curves.summarize_curves(predictions_with_truth(spark, data_dir), ordering)


def _load_decided_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_decided_games(predictions_with_truth(spark, data_dir))
