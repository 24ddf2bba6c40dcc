"""Column expressions for the game state at each play: clock, possession and outcome."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regulation time: four quarters of fifteen minutes.
QUARTERS = 4
QUARTER_SECONDS = 900

CLOCK_PATTERN = r"^ *[0-9]{1,4}:[0-9]{1,4} *\z"


def is_valid_clock(clock: Column) -> Column:
    """Check that the clock has the format ``minutes:seconds``. Leading and trailing spaces are allowed."""
    return clock.rlike(CLOCK_PATTERN)


def clock_seconds(clock: Column) -> Column:
    """Return the seconds remaining in the period for a clock that passes :func:`is_valid_clock`."""
    minutes, seconds = (
        F.substring_index(clock, ":", index).try_cast("smallint").cast("int")
        for index in (1, -1)
    )
    return minutes * 60 + seconds


def game_seconds(qtr: Column, period_seconds: Column) -> Column:
    """Return the seconds remaining in the game, or in the current period during overtime.

    The result is null if a large negative ``qtr`` causes an integer overflow.
    """
    remaining_quarters = F.when(qtr >= QUARTERS, 0).otherwise(
        QUARTERS - qtr.cast("bigint")
    )
    return (remaining_quarters * QUARTER_SECONDS + period_seconds).try_cast("int")


def is_home_possession(posteam: Column, home_team: Column) -> Column:
    """Check whether the home team has possession. Nulls and anything but an exact match count as the away team."""
    return F.coalesce(posteam == home_team, F.lit(False))


def to_possession_pair(
    is_home: Column, home: Column, away: Column
) -> tuple[Column, Column]:
    """Convert a (home, away) pair to an (offense, defense) pair."""
    return F.when(is_home, home).otherwise(away), F.when(is_home, away).otherwise(home)


def to_home_probability(is_home: Column, probability: Column) -> Column:
    """Convert the possession team's win probability to the home team's. The conversion is its own inverse."""
    return F.when(is_home, probability).otherwise(1 - probability)


def home_outcome(home_margin: Column) -> Column:
    """Map the final home margin to 1, 0.5 or 0 for a home win, tie or loss. A null margin returns null."""
    return (F.signum(home_margin) + 1) / 2


def possession_outcome(home_margin: Column, is_home: Column) -> Column:
    """Return 1, 0.5 or 0 for a win, tie or loss by the possession team. A null margin returns null."""
    return to_home_probability(is_home, home_outcome(home_margin))


def legacy_outcome(home_margin: Column, is_home: Column) -> Column:
    """Apply the legacy label rule, which never labels an away win. Retained to reproduce older models."""
    return (
        F.when(home_margin == 0, 0.5)
        .when((home_margin > 0) & is_home, 1.0)
        .when(home_margin.isNotNull(), 0.0)
    )
