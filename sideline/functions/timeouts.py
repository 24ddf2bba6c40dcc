"""Column expressions for parsing timeouts from play descriptions and tracking how many remain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timeouts per team in each half, and the first period of each half.
TIMEOUTS_PER_HALF = 3
FIRST_PERIOD = 1
SECOND_HALF_PERIOD = 3

# The characters with Unicode's White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches team timeouts, such as "Timeout #1 by OWL at 07:12." Official timeouts use a different format.
TEAM_TIMEOUT_PATTERN = r"(?i)^(?U:\s*)Timeout(?U:\s+)#[0-9]+(?U:\s+)by(?U:\s+)([A-Z]{2,4})(?![\p{L}\p{N}_])"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone would leave tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_team_timeout(text: Column) -> Column:
    """Check whether a play description records a timeout charged to a team."""
    # Checking for "#" first skips the regex for nearly all plays.
    return text.contains("#") & text.rlike(TEAM_TIMEOUT_PATTERN)


def timeout_team(text: Column) -> Column:
    """Extract the uppercase team code from a team timeout, or return null for any other play."""
    return F.when(
        is_team_timeout(text), F.upper(F.regexp_extract(text, TEAM_TIMEOUT_PATTERN, 1))
    )


def team_side(team: Column, home_team: Column, away_team: Column) -> Column:
    """Return ``home`` or ``away`` for the team, or null if it matches neither."""
    return F.when(team == home_team, "home").when(team == away_team, "away")


def is_timeout_reset(previous_period: Column, period: Column) -> Column:
    """Check whether this play starts the second half. Timeouts do not reset in overtime."""
    return (previous_period < SECOND_HALF_PERIOD) & (period >= SECOND_HALF_PERIOD)


def timeouts_left(
    timeouts_used: Column, max_timeouts: int = TIMEOUTS_PER_HALF
) -> Column:
    """Return the number of timeouts remaining, clamped at zero."""
    return F.greatest(max_timeouts - timeouts_used, F.lit(0)).cast("int")
