"""Join logged predictions with their plays and actual outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import to_home_probability, possession_outcome
from sideline.functions.metrics import is_correct
from sideline.operators.features import build_features
from sideline.operators.ordering import Ordering
from sideline.operators.picking import last_per_key
from sideline.operators.repeats import merge_duplicate_plays
from sideline.schemas import FEATURES, PLAY_KEY


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return the latest prediction for each run and play, ignoring values that are not in [0, 1]."""
    valid_df = prediction_log.filter(F.col("win_prob").between(0, 1))
    latest_df = last_per_key(
        valid_df, ["run_id", *PLAY_KEY], ["predicted_at", "win_prob"]
    )
    return latest_df.select("run_id", *PLAY_KEY, F.col("win_prob").alias("prediction"))


def with_correctness(df: DataFrame) -> DataFrame:
    """Add the home team's win probability and a flag for whether ``prediction`` agrees with the ``actual`` outcome."""
    return df.withColumns(
        {
            "prediction_home": to_home_probability(
                F.col("posteam_is_home"), F.col("prediction")
            ),
            "correct": is_correct(F.col("prediction"), F.col("actual")),
        }
    )


def join_predictions_with_truth(
    prediction_log: DataFrame, plays: DataFrame
) -> DataFrame:
    """Build the analysis table: one row per run and scorable play, with features, prediction and outcome, if known."""
    features = build_features(merge_duplicate_plays(plays), keep=["season", "result"])
    joined_df = get_latest_predictions(prediction_log).join(features, PLAY_KEY)
    evaluated_df = with_correctness(
        joined_df.withColumn(
            "actual", possession_outcome(F.col("result"), F.col("posteam_is_home"))
        )
    )
    return evaluated_df.select(
        "run_id",
        *PLAY_KEY,
        "season",
        *FEATURES,
        "prediction",
        "prediction_home",
        "actual",
        "correct"
    )


def filter_decided_games(analysis_df: DataFrame) -> DataFrame:
    """Return the rows of an analysis table whose game has a result."""
    return analysis_df.filter(F.col("actual").isNotNull())


def filter_unseen_plays(plays: DataFrame, seen_plays: DataFrame) -> DataFrame:
    """Return the rows of ``plays`` whose play key is not in ``seen_plays``."""
    return plays.join(seen_plays.select(*PLAY_KEY).distinct(), PLAY_KEY, "left_anti")


def list_team_games(df: DataFrame, team_code: str) -> DataFrame:
    """Return the distinct games whose id contains ``team_code``, numbered in id order."""
    games = df.select("game_id").filter(F.col("game_id").contains(team_code)).distinct()
    return Ordering.balanced_on(games, [], ["game_id"]).row_number(games, "position")
