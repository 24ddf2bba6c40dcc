"""Feature store with one row per game, holding the features available at kickoff.

Live plays contain only the game state. Training and serving both read the remaining features through the same join,
which prevents training-serving skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import to_possession_pair
from sideline.operators.context import (
    PREGAME_FEATURES,
    possession_spread,
    join_context_with_ratings,
)
from sideline.operators.ordering import Ordering
from sideline.operators.tendencies import (
    EXPLOSIVE_YARDS,
    FORM_WINDOW_GAMES,
    is_scrimmage_play,
)
from sideline.sources.scratch import materialize

TEAM_GAME_KEY = ["team", "game_id"]
ROLES = ["posteam", "defteam"]

FORM_FEATURES = ["pass_rate", "explosive_rate", "offense_epa", "defense_epa_allowed"]
STORE_FEATURES = [
    *PREGAME_FEATURES,
    *(f"{role}_{name}" for role in ROLES for name in FORM_FEATURES),
]


def compute_form_at_kickoff(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute both teams' ``form`` for each scheduled game from their most recent prior games with play data."""
    totals = materialize(_aggregate_game_totals(plays), "team-games")
    ordering = Ordering.balanced_on(totals, ["team"], ["game_id"])
    agg_cols = [f"{name}_{stat}" for name in FORM_FEATURES for stat in ("sum", "count")]
    trailing_totals = ordering.trailing(
        totals,
        FORM_WINDOW_GAMES - 1,
        **{f"earlier_{name}": F.sum(name) for name in agg_cols},
    )
    window_totals = {
        name: F.col(name) + F.coalesce(f"earlier_{name}", F.lit(0)) for name in agg_cols
    }
    form = F.struct(
        *[
            F.try_divide(
                window_totals[f"{name}_sum"], window_totals[f"{name}_count"]
            ).alias(name)
            for name in FORM_FEATURES
        ]
    )
    postgame_form = trailing_totals.select(*TEAM_GAME_KEY, form.alias("form_after"))

    scheduled = games.select(
        F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"),
        "game_id",
    )
    timeline = scheduled.join(postgame_form, TEAM_GAME_KEY, "full")
    ordering = Ordering.balanced_on(
        scheduled.unionByName(totals.select(*TEAM_GAME_KEY)), ["team"], ["game_id"]
    )
    return materialize(
        ordering.running(timeline, latest={"form": F.col("form_after")}).select(
            *TEAM_GAME_KEY, "form"
        ),
        "form",
    )


def _aggregate_game_totals(plays: DataFrame) -> DataFrame:
    on_offense = F.col("role") == "posteam"
    feature_exprs = {
        "pass_rate": F.when(on_offense, (F.col("play_type") == "pass").cast("double")),
        "explosive_rate": F.when(
            on_offense, (F.col("yards_gained") >= EXPLOSIVE_YARDS).cast("double")
        ),
        "offense_epa": F.when(on_offense, F.col("epa")),
        "defense_epa_allowed": F.when(~on_offense, F.col("epa")),
    }
    return (
        plays.filter(is_scrimmage_play())
        .unpivot(["game_id", "play_type", "yards_gained", "epa"], ROLES, "role", "team")
        .filter(F.col("team") != "")
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            *[
                F.coalesce(F.sum(expr), F.lit(0.0)).alias(f"{name}_sum")
                for name, expr in feature_exprs.items()
            ],
            *[
                F.count(expr).alias(f"{name}_count")
                for name, expr in feature_exprs.items()
            ],
        )
    )


def build_game_features(
    games: DataFrame, form: DataFrame, ratings: DataFrame, pregame: DataFrame
) -> DataFrame:
    """Build the feature store rows: conditions, betting lines, both teams' ratings and form, and ``pregame_prob``."""
    store = join_context_with_ratings(
        games, ratings, "feed_id", "home_team", "away_team"
    ).join(pregame.hint("merge"), "game_id")
    for side in ("home", "away"):
        renames = {"team": f"{side}_team", "form": f"{side}_form"}
        store = store.join(
            form.withColumnsRenamed(renames).hint("merge"), ["game_id", f"{side}_team"]
        )
    return store


def with_store_features(plays: DataFrame, store: DataFrame) -> DataFrame:
    """Add stored features from the possession team's perspective, plus ``pregame_prob``. Unmatched plays get nulls."""
    is_home = F.col("posteam_is_home")
    feature_pairs = {
        "rating": to_possession_pair(
            is_home, F.col("home_rating"), F.col("away_rating")
        )
    }
    feature_pairs |= {
        name: to_possession_pair(
            is_home, F.col("home_form")[name], F.col("away_form")[name]
        )
        for name in FORM_FEATURES
    }
    columns = {
        f"{role}_{name}": value
        for name, pair in feature_pairs.items()
        for role, value in zip(ROLES, pair)
    }
    joined = plays.join(store, "game_id", "left").withColumns(
        columns | {"posteam_spread": possession_spread()}
    )
    return joined.select(*plays.columns, *STORE_FEATURES, "pregame_prob")
