"""Join pregame context (betting lines, venue, weather, team ratings) to plays.

The schedule grows with the data, so its join with the ratings always uses a shuffle to avoid collecting it on the
driver. When the schedule is joined alone, Spark broadcasts it while it is small enough. In shuffle joins, adaptive
query execution (AQE) splits the partitions of skewed games.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import QUARTER_SECONDS, to_possession_pair
from sideline.functions.missing import nan_to_null, empty_to_null
from sideline.operators.features import build_features
from sideline.operators.tendencies import RollingForm, is_scrimmage_play
from sideline.schemas import FEATURE_TABLE_SCHEMA, PLAY_INPUTS
from sideline.sources.scratch import materialize

INDOOR_ROOFS = ["dome", "closed"]
PRECIPITATION_PATTERN = "rain|snow|shower"

# Point spread equivalent to one unit of win log-odds.
POINTS_PER_LOGIT = 7.5

ROLLING_FEATURES = [
    "pass_rate",
    "completion_rate",
    "offense_epa",
    "defense_epa_allowed",
]
PREGAME_FEATURES = [
    "posteam_rating",
    "defteam_rating",
    "posteam_spread",
    "indoors",
    "surface",
    "temp",
    "wind",
]


def build_game_context(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Return cleaned betting lines and conditions per game, excluding the result. Missing values stay null."""

    def normalize_text(name: str) -> Column:
        return empty_to_null(F.lower(F.trim(name)))

    return games.select(
        "game_id",
        nan_to_null("spread_line").alias("spread_line"),
        nan_to_null("total_line").alias("total_line"),
        (normalize_text("location") == "neutral").alias("neutral_site"),
        normalize_text("roof").isin(INDOOR_ROOFS).alias("indoors"),
        normalize_text("surface").alias("surface"),
        nan_to_null("temp").alias("temp"),
        nan_to_null("wind").alias("wind"),
        normalize_text("weather").rlike(PRECIPITATION_PATTERN).alias("precipitation"),
        *extra_cols,
    )


def join_context_with_ratings(
    games: DataFrame, ratings: DataFrame, *extra_cols: str, how: str = "inner"
) -> DataFrame:
    """Join game context with team ratings. Both have one row per game, so neither is broadcast."""
    return build_game_context(games, *extra_cols).join(
        ratings.hint("merge"), "game_id", how
    )


def possession_spread() -> Column:
    """Convert the home team's ``spread_line`` to the possession team's expected margin."""
    return F.when(F.col("posteam_is_home"), F.col("spread_line")).otherwise(
        0 - F.col("spread_line")
    )


def with_context(features: DataFrame, games: DataFrame) -> DataFrame:
    """Add game context to each play, with the spread as ``posteam_spread``. Unmatched plays get nulls."""
    joined = features.join(build_game_context(games), "game_id", "left")
    return joined.withColumn("spread_line", possession_spread()).withColumnRenamed(
        "spread_line", "posteam_spread"
    )


def build_enriched_features(
    plays: DataFrame, games: DataFrame, ratings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the wide feature table for run and pass plays: game state, ratings, spread, conditions and rolling form.

    Rolling features are added sequentially to the same rows to avoid joins. They are computed before the game state
    features because their windows also include unscorable plays.
    """
    form = RollingForm(plays)
    required_cols = [
        *PLAY_INPUTS,
        "defteam",
        "play_type",
        "passer_id",
        "complete_pass",
        "epa",
        *extra_cols,
    ]
    # A pass counts toward the passer's completion rate even if the team is unknown.
    df = form.with_completion_rate(form.runs_and_passes.select(*required_cols)).filter(
        is_scrimmage_play()
    )
    df = form.with_defense_epa(form.with_offense_epa(df))
    # AQE only splits skewed partitions when both join sides are shuffled, so this side must not be pre-partitioned.
    pregame = materialize(
        join_context_with_ratings(games, ratings, how="left"), "pregame"
    )
    # The play mix is computed within each game, so its window reuses this join's shuffle.
    df = form.with_play_mix(df.join(pregame.hint("shuffle_hash"), "game_id", "left"))
    posteam_rating, defteam_rating = to_possession_pair(
        F.col("posteam_is_home"), F.col("home_rating"), F.col("away_rating")
    )
    return (
        build_features(
            df, keep=[*pregame.drop("game_id").columns, *ROLLING_FEATURES, *extra_cols]
        )
        .withColumns(
            {
                "posteam_rating": posteam_rating,
                "defteam_rating": defteam_rating,
                "posteam_spread": possession_spread(),
            }
        )
        .select(
            *FEATURE_TABLE_SCHEMA, *PREGAME_FEATURES, *ROLLING_FEATURES, *extra_cols
        )
    )


def spread_implied_probability(spread_line: Column) -> Column:
    """Return the home win probability implied by the point spread, or 0.5 if the spread is null."""
    return 1 / (1 + F.exp(-F.coalesce(spread_line, F.lit(0.0)) / POINTS_PER_LOGIT))


def with_blended_probability(df: DataFrame) -> DataFrame:
    """Add ``blended_prob``, interpolating linearly from ``pregame_prob`` to ``ingame_prob`` over the first quarter."""
    weight = F.when(
        F.col("qtr") == 1, F.least(F.col("time_seconds") / QUARTER_SECONDS, F.lit(1.0))
    ).otherwise(0.0)
    blended = weight * F.col("pregame_prob") + (1 - weight) * F.col("ingame_prob")
    return df.withColumns({"pregame_weight": weight, "blended_prob": blended})
