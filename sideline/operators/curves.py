"""Win probability curves: one run's predictions over the course of one game."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.game_state import to_home_probability
from sideline.functions.metrics import weighted_mean
from sideline.operators.ordering import Ordering
from sideline.operators.training_set import COPIES_COLUMN
from sideline.sources.scratch import materialize

CURVE_KEY = ["run_id", "game_id"]
DECIMALS = 6
TOP_SWINGS = 10

SWING_THRESHOLD = 0.1
# Prevents floating-point error from triggering an alert when a swing equals the threshold.
SWING_TOLERANCE = 1e-9


def curve_order(predictions: DataFrame) -> Ordering:
    """Return an ordering partitioned by curve and sorted by ``play_id``."""
    return Ordering.balanced_on(predictions, CURVE_KEY, ["play_id"])


def build_trajectories(analysis: DataFrame, ordering: Ordering) -> DataFrame:
    """Number each curve's points by descending time remaining (``position``) and by play order (``play_position``).

    The two differ in overtime, where time remaining uses only the overtime clock and overlaps the fourth quarter.
    """
    value_cols = ["qtr", "time_seconds_total", "prediction", "prediction_home"]
    points = analysis.select(*CURVE_KEY, "play_id", *value_cols).withColumn(
        "countdown", -F.col("time_seconds_total")
    )
    by_play = ordering.row_number(ordering.cluster(points), "play_position")
    numbered = ordering.reordered(by_play, ["countdown", "play_id"]).row_number(
        by_play, "position"
    )
    return numbered.select(
        *CURVE_KEY,
        "play_id",
        F.col("position").cast("int"),
        F.col("play_position").cast("int"),
        *value_cols,
    )


def build_model_curves(scored: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each game's distinct points, numbered by descending time remaining.

    Each point has the weighted mean ``<model>_prob`` from both the possession and home team perspectives.
    """
    group_cols = [
        "game_id",
        "play_id",
        "time_seconds_total",
        "posteam_is_home",
        "is_test",
    ]
    mean_probs = [
        weighted_mean(F.col(f"{name}_prob"), F.col(COPIES_COLUMN)).alias(f"{name}_prob")
        for name in models
    ]
    points = (
        scored.groupBy(*group_cols)
        .agg(*mean_probs)
        .withColumn("countdown", -F.col("time_seconds_total"))
    )
    points = materialize(points, "curve-points")
    ordering = Ordering.balanced_on(
        points, ["game_id"], ["countdown", "play_id", "posteam_is_home"]
    )
    home_probs = {
        f"{name}_home_prob": to_home_probability(
            F.col("posteam_is_home"), F.col(f"{name}_prob")
        )
        for name in models
    }
    # Range partitioning by game_id before numbering lets the output be sorted without another shuffle.
    partitioned = points if ordering.cuts else points.repartitionByRange("game_id")
    numbered = ordering.row_number(partitioned, "position").drop("countdown")
    return numbered.withColumns(
        home_probs | {"position": F.col("position").cast("int")}
    )


def find_top_swings(
    analysis: DataFrame, ordering: Ordering, top_n: int = TOP_SWINGS
) -> DataFrame:
    """Return the plays followed by the largest changes in home win probability, per run and season."""
    points = analysis.select(*CURVE_KEY, "play_id", "season", "prediction_home")
    lagged = ordering.previous(
        points, start=F.struct("play_id", "season", "prediction_home")
    )
    swings = lagged.filter(F.col("start").isNotNull()).select(
        *CURVE_KEY,
        "start.season",
        "start.play_id",
        F.col("start.prediction_home").alias("home_prob_before"),
        F.col("prediction_home").alias("home_prob_after"),
        F.round(
            F.col("prediction_home") - F.col("start.prediction_home"), DECIMALS
        ).alias("swing"),
    )
    # Spark also applies the row_number limit before the shuffle, so no single task receives a whole season's plays.
    rank_window = Window.partitionBy("run_id", "season").orderBy(
        F.abs("swing").desc(), "game_id", "play_id"
    )
    return (
        swings.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "run_id",
            "season",
            "place",
            "game_id",
            "play_id",
            "home_prob_before",
            "home_prob_after",
            "swing",
        )
    )


def summarize_curves(analysis: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute each curve's total movement, number of favourite changes and the winner's minimum win probability."""
    points = analysis.select(
        *CURVE_KEY, "play_id", "prediction", "prediction_home", "actual"
    )
    current_prob = F.col("prediction_home")
    previous_prob = F.col("before")
    actual = F.col("actual")
    prediction = F.col("prediction")
    winner_prob = F.when(actual == 1, prediction).when(actual == 0, 1 - prediction)
    return (
        ordering.previous(points, before=current_prob)
        .groupBy(*CURVE_KEY)
        .agg(
            F.count("*").alias("play_count"),
            F.round(
                F.coalesce(F.sum(F.abs(current_prob - previous_prob)), F.lit(0.0)),
                DECIMALS,
            ).alias("total_movement"),
            F.count_if((current_prob >= 0.5) != (previous_prob >= 0.5)).alias(
                "favourite_changes"
            ),
            F.min(winner_prob).alias("winner_low"),
        )
    )


def detect_swing_alerts(
    plays: DataFrame, ordering: Ordering, threshold: float = SWING_THRESHOLD
) -> DataFrame:
    """Return plays whose ``home_win_prob`` changed by more than ``threshold`` since the game's previous play."""
    points = plays.select("game_id", "play_id", "home_win_prob")
    lagged = ordering.previous(
        points, previous_play_id="play_id", previous_home_win_prob="home_win_prob"
    )
    exceeds_threshold = (
        F.abs(F.col("home_win_prob") - F.col("previous_home_win_prob"))
        > threshold + SWING_TOLERANCE
    )
    alerts = lagged.filter(exceeds_threshold)
    return alerts.select(
        "game_id",
        "play_id",
        "previous_play_id",
        "previous_home_win_prob",
        "home_win_prob",
    )
