"""Parse raw polls of the live game feed and flatten them into plays.

Each poll is one row whose payload is a full snapshot of the game so far. All play attributes, including order and
timeouts remaining, are derived from that row with array expressions. There is no shuffle, so frequently polled games
do not cause skew, and streaming input is supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import to_possession_pair
from sideline.functions.missing import empty_to_null
from sideline.functions.strict_json import parse_json_columns
from sideline.functions.timeouts import (
    FIRST_PERIOD,
    TIMEOUTS_PER_HALF,
    is_team_timeout,
    is_timeout_reset,
    team_side,
    strip_whitespace,
    timeout_team,
    timeouts_left,
)

POLL_COLUMNS = ["poll_id", "game_id", "fetched_at"]
POLL_ORDER = ["fetched_at", "poll_id"]

# Schemas for the subset of the feed's game document that is parsed.
PLAY_SCHEMA = """struct<
    id string, sequenceNumber string, period struct<number int>, clock struct<displayValue string>,
    homeScore int, awayScore int, start struct<team struct<id string>, down int, distance int, yardLine int>,
    text string, description string, shortDescription string>"""
COMPETITOR_SCHEMA = (
    "struct<homeAway string, team struct<id string, abbreviation string>>"
)
DOCUMENT_SCHEMA_TEMPLATE = """gamepackageJSON struct<
    header struct<competitions array<struct<competitors array<{competitor}>>>>,
    drives struct<`all` array<struct<plays array<{play}>>>, previous array<struct<plays array<{play}>>>>>"""
MINIMAL_PLAY_SCHEMA = "struct<id string>"

MIN_HTTP_ERROR_STATUS = 400
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
PLAY_ID_PATTERN = r"^[0-9]{1,18}\z"


def parse_polls(snapshots: DataFrame, outline: bool = False) -> DataFrame:
    """Add each poll's ``competitors`` and ``plays`` in document order, and a ``reject_reason`` if it is unusable.

    Only rejected polls keep their payload. With ``outline``, only the ID of each play is parsed, which is much faster.
    """
    is_http_ok = F.coalesce(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.lit(False))

    def extract_fields(document: Column) -> dict[str, Column]:
        game = document["gamepackageJSON"]
        raw_competitors = F.get(game["header"]["competitions"], 0)["competitors"]
        competitors = F.filter(raw_competitors, lambda c: c["team"]["id"].isNotNull())
        has_home, has_away = (
            F.array_contains(competitors["homeAway"], side) for side in ("home", "away")
        )
        drives = F.coalesce(game["drives"]["all"], game["drives"]["previous"])
        plays = F.array_compact(F.flatten(F.array_compact(drives["plays"])))
        reason = (
            F.when(~is_http_ok, "http_error")
            .when(document.isNull(), "bad_json")
            .when(~F.coalesce(has_home & has_away, F.lit(False)), "no_teams")
            .when(drives.isNull(), "no_drives")
            .when(F.size(plays) == 0, "no_plays")
        )
        return {"reject_reason": reason, "competitors": competitors, "plays": plays}

    schema = DOCUMENT_SCHEMA_TEMPLATE.format(
        competitor=COMPETITOR_SCHEMA,
        play=MINIMAL_PLAY_SCHEMA if outline else PLAY_SCHEMA,
    )
    parsed = snapshots.select(
        "*",
        parse_json_columns(
            F.when(is_http_ok, F.col("payload")), schema, extract_fields
        ),
    )
    return parsed.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )


def filter_rejected_polls(polls: DataFrame) -> DataFrame:
    """Return the parsed polls that yield no plays, with their raw columns and ``reject_reason``."""
    return polls.filter(F.col("reject_reason").isNotNull()).drop("competitors", "plays")


def filter_usable_polls(polls: DataFrame) -> DataFrame:
    """Return the parsed polls that have both teams and at least one play."""
    return polls.filter(F.col("reject_reason").isNull()).select(
        *POLL_COLUMNS, "competitors", "plays"
    )


def with_teams(usable_polls: DataFrame) -> DataFrame:
    """Add home and away IDs and abbreviations, plus a team lookup as parallel arrays ``codes`` and ``code_ids``.

    If a side or abbreviation is duplicated, the last competitor takes precedence. The arrays are in reverse order of
    first appearance, so looking up an ID with several abbreviations returns the one introduced last.
    """
    competitors = F.col("competitors")

    def get_code(competitor: Column) -> Column:
        return F.upper(competitor["team"]["abbreviation"])

    def get_last_id(matches: Column) -> Column:
        return _last_element(matches)["team"]["id"]

    codes = F.reverse(
        F.array_distinct(
            F.filter(F.transform(competitors, get_code), lambda code: code != "")
        )
    )
    with_ids = usable_polls.withColumns(
        {
            "home_id": get_last_id(
                F.filter(competitors, lambda c: c["homeAway"] == "home")
            ),
            "away_id": get_last_id(
                F.filter(competitors, lambda c: c["homeAway"] == "away")
            ),
            "codes": codes,
            "code_ids": F.transform(
                codes,
                lambda code: get_last_id(
                    F.filter(competitors, lambda c: get_code(c) == code)
                ),
            ),
        }
    )
    team_cols = {
        f"{side}_team": F.coalesce(_team_code(F.col(f"{side}_id")), F.lit(""))
        for side in ("home", "away")
    }
    return with_ids.withColumns(team_cols).drop("competitors")


def extract_poll_teams(usable_polls: DataFrame) -> DataFrame:
    """Return each poll's home and away teams, with its lookup formatted as sorted ``ABBREVIATION=id`` entries."""
    entries = F.zip_with(
        "codes", "code_ids", lambda code, team_id: F.concat(code, F.lit("="), team_id)
    )
    return with_teams(usable_polls).select(
        "poll_id",
        "game_id",
        "home_id",
        "away_id",
        "home_team",
        "away_team",
        F.sort_array(entries).alias("lookup"),
    )


def flatten_plays(
    usable_polls: DataFrame, timeouts_per_half: int = TIMEOUTS_PER_HALF
) -> DataFrame:
    """Explode polls into one row per play in sequence order, with the 14 play inputs and intermediate columns.

    The feed does not report timeouts remaining, so they are reconstructed from the play text. Counts reflect the state
    before the play. Columns that the caller does not select are pruned and never computed.
    """
    polls = _with_states(
        with_teams(usable_polls).withColumn("plays", _sort_by_sequence(F.col("plays"))),
        timeouts_per_half,
    )
    # Usable polls always have plays. With an inner explode, Catalyst would add a non-empty check that repeats the sort.
    exploded = polls.select("*", F.posexplode_outer("plays").alias("index", "play"))

    play = F.col("play")
    state = F.get("states", F.col("index"))
    team_id = play["start"]["team"]["id"]
    is_home = team_id == F.col("home_id")
    posteam_timeouts, defteam_timeouts = to_possession_pair(
        is_home, state["home"], state["away"]
    )
    return exploded.select(
        *POLL_COLUMNS,
        (F.col("index") + 1).alias("position"),
        play["id"].alias("source_play_id"),
        play["sequenceNumber"].alias("sequence_number"),
        play["text"].alias("text"),
        strip_whitespace(_first_nonempty_text(play)).alias("description"),
        state["period"].alias("period"),
        timeout_team(_first_nonempty_text(play)).alias("timeout_team"),
        _charged_side(play).alias("charged_side"),
        state["home"].alias("home_timeouts_remaining"),
        state["away"].alias("away_timeouts_remaining"),
        F.when(play["id"].rlike(PLAY_ID_PATTERN), play["id"].try_cast("bigint")).alias(
            "play_id"
        ),
        play["period"]["number"].alias("qtr"),
        play["clock"]["displayValue"].alias("time"),
        play["homeScore"].cast("double").alias("total_home_score"),
        play["awayScore"].cast("double").alias("total_away_score"),
        "home_team",
        _team_code(team_id).alias("posteam"),
        play["start"]["down"].alias("down"),
        play["start"]["distance"].cast("double").alias("ydstogo"),
        play["start"]["yardLine"].cast("double").alias("yardline_100"),
        posteam_timeouts.alias("posteam_timeouts_remaining"),
        defteam_timeouts.alias("defteam_timeouts_remaining"),
        F.when(is_home, "Home").otherwise("Away").alias("location"),
    )


def extract_feed_plays(snapshots: DataFrame) -> DataFrame:
    """Parse raw snapshots and return the flattened plays of every usable poll."""
    return flatten_plays(filter_usable_polls(parse_polls(snapshots)))


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns in the given order, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.select(
        *[name for name in dict.fromkeys(columns) if name in existing_cols]
    )


def _last_element(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def _look_up(key: Column, among: str, giving: str) -> Column:
    return F.get(giving, (F.array_position(among, key) - 1).cast("int"))


def _team_code(team_id: Column) -> Column:
    return _look_up(team_id, among="code_ids", giving="codes")


def _first_nonempty_text(play: Column) -> Column:
    """Return the first non-empty text field. Whitespace-only text counts as non-empty."""
    return F.coalesce(
        empty_to_null(play["text"]),
        empty_to_null(play["description"]),
        play["shortDescription"],
        F.lit(""),
    )


def _charged_side(play: Column) -> Column:
    """Return the side charged with a team timeout: the named team, or the possession team if the name is unknown."""
    text = _first_nonempty_text(play)
    timeout_team_id = _look_up(timeout_team(text), among="codes", giving="code_ids")
    side = team_side(
        F.coalesce(timeout_team_id, play["start"]["team"]["id"]),
        F.col("home_id"),
        F.col("away_id"),
    )
    return F.when(is_team_timeout(text), side)


def _sort_by_sequence(plays: Column) -> Column:
    """Sort plays numerically by sequence number, preserving document order for ties."""

    def sort_key(play: Column, index: Column) -> Column:
        text = play["sequenceNumber"]
        number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).otherwise(
            0.0
        )
        return F.struct(
            number.alias("number"), index.alias("index"), play.alias("play")
        )

    return F.sort_array(F.transform(plays, sort_key))["play"]


def _with_states(polls: DataFrame, timeouts_per_half: int) -> DataFrame:
    """Add ``states``, an array parallel to ``plays`` with the period and both sides' timeouts before each play.

    The state changes only about a dozen times per game, at period changes and after timeouts. It is computed at those
    indices and forward-filled for the plays in between.
    """

    def fill_segment(start: Column, pos: Column) -> Column:
        end = F.coalesce(F.get("starts", pos + 1), F.size("plays"))
        return F.array_repeat(_state_at(start, timeouts_per_half), end - start)

    post_timeout_indices = F.transform("calls", lambda timeout: timeout["index"] + 1)
    return (
        _with_state_changes(polls)
        .withColumn(
            "starts",
            F.sort_array(
                F.concat(
                    F.array(F.lit(0)), F.col("turns")["index"], post_timeout_indices
                )
            ),
        )
        .select(
            *polls.columns,
            F.flatten(F.transform("starts", fill_segment)).alias("states"),
        )
    )


def _with_state_changes(polls: DataFrame) -> DataFrame:
    """Add arrays of the plays that change the state, identified by ``index``.

    ``calls`` holds timeouts, with the charged side as ``value``. ``turns`` holds period changes, with the new period
    as ``value``. ``refills`` holds the play indices of the period changes that reset the timeouts.
    """

    def enumerate_non_null(values: Column) -> Column:
        pairs = F.transform(
            values,
            lambda value, index: F.struct(index.alias("index"), value.alias("value")),
        )
        return F.filter(pairs, lambda pair: pair["value"].isNotNull())

    def get_previous_period(periods_col: str, pos: Column) -> Column:
        return F.coalesce(F.get(periods_col, pos - 1)["value"], F.lit(FIRST_PERIOD))

    period_changes = F.filter(
        "stated",
        lambda period, pos: period["value"] != get_previous_period("stated", pos),
    )
    timeout_resets = F.filter(
        "turns",
        lambda change, pos: is_timeout_reset(
            get_previous_period("turns", pos), change["value"]
        ),
    )
    return (
        polls.withColumn(
            "calls", enumerate_non_null(F.transform("plays", _charged_side))
        )
        .withColumn("stated", enumerate_non_null(F.col("plays.period.number")))
        .withColumn("turns", period_changes)
        .withColumn("refills", timeout_resets["index"])
    )


def _state_at(index: Column, timeouts_per_half: int) -> Column:
    """Return the period and each side's timeouts remaining at ``index``, counting those used since the last reset."""
    period = F.coalesce(
        _last_element(F.filter("turns", lambda change: change["index"] <= index))[
            "value"
        ],
        F.lit(FIRST_PERIOD),
    )
    half_start = F.coalesce(
        _last_element(F.filter("refills", lambda reset_index: reset_index <= index)),
        F.lit(0),
    )
    half_timeouts = F.filter(
        "calls", lambda timeout: timeout["index"].between(half_start, index - 1)
    )

    def count_remaining(side: str) -> Column:
        used = F.size(F.filter(half_timeouts, lambda timeout: timeout["value"] == side))
        return timeouts_left(used, timeouts_per_half).alias(side)

    return F.struct(
        period.alias("period"), count_remaining("home"), count_remaining("away")
    )
