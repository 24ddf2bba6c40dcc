"""Jobs that fit an isotonic calibration for each logged model and apply it to predictions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators.calibration import (
    POINT_KEY,
    apply_calibration,
    fit_isotonic_calibration,
    aggregate_outcomes_by_prediction,
)
from sideline.operators.predictions import (
    filter_decided_games,
    join_predictions_with_truth,
)
from sideline.sources.scratch import materialize
from sideline.sources.tables import replace_table


@dataclass(frozen=True)
class CalibrationResult:
    """The stored calibration table and its training points: outcomes aggregated by run and distinct prediction."""

    corrections: DataFrame
    points: DataFrame

    def fit_by_prediction(self) -> DataFrame:
        """Return the observed win rate and calibrated probability for each distinct prediction."""
        win_rate = (F.col("wins") / F.col("row_count")).alias("win_rate")
        return apply_calibration(self.points, self.corrections).select(
            *POINT_KEY, "row_count", win_rate, "calibrated"
        )


def learn_corrections(
    spark: SparkSession, predictions: str, plays: str, corrections: str
) -> CalibrationResult:
    """Fit an isotonic calibration for each logged model on decided games and overwrite the ``corrections`` table."""
    labeled_df = join_predictions_with_truth(
        spark.read.parquet(predictions), spark.read.parquet(plays)
    )
    points_df = materialize(
        aggregate_outcomes_by_prediction(filter_decided_games(labeled_df)), "points"
    )
    return CalibrationResult(
        replace_table(fit_isotonic_calibration(points_df), corrections), points_df
    )


def correct_predictions(
    spark: SparkSession, predictions: str, corrections: str, output: str
) -> DataFrame:
    """Write predictions with a ``calibrated`` column, applying each run's stored calibration to ``win_prob``."""
    df = spark.read.parquet(predictions).withColumn("prediction", F.col("win_prob"))
    return replace_table(
        apply_calibration(df, spark.read.parquet(corrections)).drop("prediction"),
        output,
    )
