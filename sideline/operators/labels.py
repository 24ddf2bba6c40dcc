"""Label each play with the game outcome for the possession team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import (
    is_home_possession,
    legacy_outcome,
    possession_outcome,
)
from sideline.functions.missing import all_present
from sideline.schemas import LABEL_INPUTS, PLAY_KEY, require_columns

# Maps each labelling rule to its label column.
LABEL_RULES = {"possession": "win", "as_written": "win_as_written"}
LABELS = list(LABEL_RULES.values())


def label_column(rule: str) -> str:
    """Return the label column name for the given rule."""
    if rule not in LABEL_RULES:
        raise ValueError(
            f"unknown label rule {rule!r}; choose from {', '.join(LABEL_RULES)}"
        )
    return LABEL_RULES[rule]


def build_labels(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the play key, both labels and the ``keep`` columns for each play with both teams and a result.

    ``win`` is the actual outcome for the possession team; ``win_as_written`` follows the legacy rule, which
    never labels an away win. ``keep`` may include ``posteam_is_home``.
    """
    require_columns(plays, LABEL_INPUTS, "building labels")
    is_home = is_home_possession(F.col("posteam"), F.col("home_team"))
    result = F.col("result")
    labelled = plays.filter(all_present(plays, LABEL_INPUTS)).withColumns(
        {
            "posteam_is_home": is_home,
            "win": possession_outcome(result, is_home),
            "win_as_written": legacy_outcome(result, is_home),
        }
    )
    return labelled.select(*PLAY_KEY, *LABELS, *keep)
