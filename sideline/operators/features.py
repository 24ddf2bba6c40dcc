"""Build the 13 play-level features from the possession team's perspective.

Training and both live paths share these functions, so features are consistent across sources. All transformations
are row-wise: they need no shuffle and support streaming input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import (
    to_possession_pair,
    clock_seconds,
    game_seconds,
    is_home_possession,
    is_valid_clock,
)
from sideline.functions.missing import all_present
from sideline.schemas import FEATURE_TABLE_SCHEMA, PLAY_INPUTS, require_columns


def has_inputs(plays: DataFrame) -> Column:
    """Return whether a play has all 14 inputs. Raises if an input column is missing from the schema."""
    require_columns(plays, PLAY_INPUTS, "building features")
    return all_present(plays, PLAY_INPUTS)


def has_game_clock() -> Column:
    """Return whether time remaining can be derived from the clock and period, assuming both are present."""
    return is_valid_clock(F.col("time")) & (
        (F.col("qtr") > 0) | _game_seconds().isNotNull()
    )


def is_scorable(plays: DataFrame) -> Column:
    """Return whether features can be built for a play. The result is never null."""
    return has_inputs(plays) & has_game_clock()


def with_features(plays: DataFrame) -> DataFrame:
    """Add the derived feature columns to every row. Values are valid only where :func:`is_scorable` is true."""
    is_home = is_home_possession(F.col("posteam"), F.col("home_team"))
    posteam_score, defteam_score = to_possession_pair(
        is_home, F.col("total_home_score"), F.col("total_away_score")
    )
    return plays.withColumns(
        {
            "posteam_is_home": is_home,
            "posteam_score": posteam_score,
            "defteam_score": defteam_score,
            "score_diff": posteam_score - defteam_score,
            "time_seconds": clock_seconds(F.col("time")),
            "time_seconds_total": _game_seconds(),
        }
    )


def build_features(
    plays: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return the play key, the 13 features and the ``keep`` columns for each scorable play.

    Plays with a missing input are dropped, never imputed. Plays with an invalid clock are also dropped, unless
    ``strict`` is set, in which case they fail the job.
    """
    scorable = is_scorable(plays)
    if strict:
        error_message = F.format_string(
            "bad clock '%s' in game %s, play %s", "time", "game_id", "play_id"
        )
        scorable = F.when(scorable, True).when(
            has_inputs(plays), F.raise_error(error_message)
        )
    return with_features(plays.filter(scorable)).select(*FEATURE_TABLE_SCHEMA, *keep)


def _game_seconds() -> Column:
    return game_seconds(F.col("qtr"), clock_seconds(F.col("time")))
