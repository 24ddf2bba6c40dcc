"""Pregame home win probability, from a dedicated model or from an in-game model scored on the opening state."""

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import QUARTER_SECONDS, QUARTERS, home_outcome
from sideline.functions.timeouts import TIMEOUTS_PER_HALF
from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.model import EVEN_CHANCE, Model
from sideline.models.network import Network
from sideline.operators.context import (
    build_game_context,
    possession_spread,
    join_context_with_ratings,
)
from sideline.operators.training_set import COPIES_COLUMN
from sideline.schemas import FEATURES

log = logging.getLogger(__name__)

PREGAME_FEATURES = [
    "rating_lead",
    "spread_line",
    "total_line",
    "temp",
    "wind",
    "neutral_site",
    "indoors",
    "surface",
    "precipitation",
]
# Most game conditions are weak predictors, so use an L1 penalty to drop the uninformative ones.
LASSO_STRENGTH = 0.5
MAX_ITERATIONS = 100

LINE_AWARE_FEATURES = [*FEATURES, "posteam_spread"]

# First and ten after a touchback, with the score at 0-0 and a full game clock.
OPENING_STATE = {
    "qtr": 1,
    "time_seconds": QUARTER_SECONDS,
    "time_seconds_total": QUARTERS * QUARTER_SECONDS,
    "posteam_score": 0.0,
    "defteam_score": 0.0,
    "score_diff": 0.0,
    "down": 1,
    "ydstogo": 10.0,
    "yardline_100": 75.0,
    "posteam_timeouts_remaining": TIMEOUTS_PER_HALF,
    "defteam_timeouts_remaining": TIMEOUTS_PER_HALF,
}


def build_pregame_features(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each game's pregame features and ``season``, with the home outcome as ``win`` for completed games."""
    rating_lead = F.col("home_rating") - F.col("away_rating")
    return (
        join_context_with_ratings(games, ratings, "season", "result")
        .withColumns({"rating_lead": rating_lead, "win": home_outcome(F.col("result"))})
        .withColumn(COPIES_COLUMN, F.lit(1).cast("bigint"))
        .select("game_id", "season", *PREGAME_FEATURES, "win", COPIES_COLUMN)
    )


def fit_pregame(train_df: DataFrame) -> Model:
    """Fit a logistic regression of ``win`` on the pregame features. A tie counts as half a win and half a loss."""
    row_count, win_rate = train_df.agg(F.count("*"), F.avg("win")).first()
    if win_rate in (None, 0, 1):
        return Forest.constant(EVEN_CHANCE if win_rate is None else win_rate)
    encoding = Encoding.learn(train_df, PREGAME_FEATURES).filling_from(train_df)
    weighted_df = train_df.select(
        array_to_vector(F.array(*encoding.values())).alias("features"),
        F.posexplode(F.array(1 - F.col("win"), "win")).alias("label", "weight"),
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        elasticNetParam=1.0,
        regParam=LASSO_STRENGTH / row_count**0.5,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    ).fit(weighted_df.filter(F.col("weight") > 0))
    if lr_model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the pregame model had not converged after %d iterations", MAX_ITERATIONS
        )
    return Network(
        encoding,
        [(lr_model.coefficients.toArray()[:, None], np.array([lr_model.intercept]))],
    )


def with_spread_line(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Add ``posteam_spread`` to plays, defaulting to 0 when the line or the game is missing."""
    spread_lines = build_game_context(games).select("game_id", "spread_line")
    return _with_possession_spread(plays.join(spread_lines, "game_id", "left")).drop(
        "spread_line"
    )


def _with_possession_spread(df: DataFrame) -> DataFrame:
    return df.withColumn("posteam_spread", F.coalesce(possession_spread(), F.lit(0.0)))


def kickoff_probabilities(games: DataFrame, model: Model) -> DataFrame:
    """Score each game's opening state with each team in possession, and average the two home win probabilities."""
    states = build_game_context(games, "location").fillna("Home", ["location"])
    states = states.withColumns(
        {name: F.lit(value) for name, value in OPENING_STATE.items()}
    )
    for name, is_home in (("home_ball_prob", True), ("away_ball_prob", False)):
        states = model.score(
            _with_possession_spread(
                states.withColumn("posteam_is_home", F.lit(is_home))
            ),
            name,
        )
    home_win_prob = (F.col("home_ball_prob") + 1 - F.col("away_ball_prob")) / 2
    return states.select(
        "game_id",
        "home_ball_prob",
        "away_ball_prob",
        home_win_prob.alias("home_win_prob"),
    )
