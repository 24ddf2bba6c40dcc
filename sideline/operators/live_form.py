"""Point-in-time team form features for live plays, computed without leaking future data into training.

Messages and polls do not include a play's outcome. It arrives later in a report and is only used from that time on.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.game_state import to_possession_pair
from sideline.functions.missing import nan_to_null
from sideline.operators.feed import extract_feed_plays
from sideline.operators.messages import decode_messages, build_message_features
from sideline.operators.ordering import Ordering
from sideline.operators.picking import first_per_key
from sideline.operators.polls import get_first_scorable_features
from sideline.operators.repeats import merge_duplicate_plays
from sideline.operators.tendencies import (
    FORM_WINDOW_PLAYS,
    PLAY_MIX_WINDOW,
    is_scrimmage_play,
)
from sideline.schemas import PLAY_KEY
from sideline.sources.scratch import materialize

TIMELINE_ORDER = ["moment", "history_game", "serial"]
HISTORY_TIME_SENTINEL = -(2**63)
# Maps the grouping columns of known plays to their names in live plays.
ROLES = {"posteam": "offense", "defteam": "defense", "game_id": "schedule_id"}


def live_plays(
    messages: DataFrame, snapshots: DataFrame, games: DataFrame
) -> DataFrame:
    """Return every play scored by a live job, with its ``seen_at`` time, scheduled game, offense and defense."""

    def join_schedule(
        source: str,
        features: DataFrame,
        source_id_col: str,
        seen_at_col: str,
        join_key: str,
    ) -> DataFrame:
        game = F.struct(F.col("game_id").alias("id"), "home_team", "away_team")
        schedule = games.groupBy(F.col(join_key).alias("live_id")).agg(
            F.min(game).alias("game")
        )
        offense, defense = to_possession_pair(
            F.col("posteam_is_home"), F.col("game.home_team"), F.col("game.away_team")
        )
        return features.join(
            schedule, F.col("game_id") == F.col("live_id"), "left"
        ).select(
            F.lit(source).alias("source"),
            F.col(source_id_col).alias("source_id"),
            *PLAY_KEY,
            F.col(seen_at_col).alias("seen_at"),
            F.col("game.id").alias("schedule_id"),
            offense.alias("offense"),
            defense.alias("defense"),
        )

    topic_plays = join_schedule(
        "messages",
        build_message_features(decode_messages(messages)),
        "message_id",
        "sent_at",
        "game_id",
    )
    feed_plays = join_schedule(
        "feed",
        get_first_scorable_features(extract_feed_plays(snapshots)),
        "poll_id",
        "fetched_at",
        "feed_id",
    )
    return topic_plays.unionByName(feed_plays)


def known_plays(plays: DataFrame, reports: DataFrame) -> DataFrame:
    """Union historical runs and passes with those from each live play's first report.

    The timeline columns sort historical plays first, in play order, followed by reported plays in arrival order.
    """
    history_order = F.lit(HISTORY_TIME_SENTINEL), F.col("game_id"), F.col("play_id")
    report_order = F.unix_micros("reported_at"), F.lit(""), F.col("report_id")
    first_reports = first_per_key(reports, PLAY_KEY, ["reported_at", "report_id"])
    play_cols = (
        "game_id",
        "posteam",
        "defteam",
        "play_type",
        nan_to_null(F.col("epa")).alias("epa"),
    )
    history, reported = (
        df.filter(is_scrimmage_play()).select(
            *play_cols, *(expr.alias(name) for expr, name in zip(order, TIMELINE_ORDER))
        )
        for df, order in (
            (merge_duplicate_plays(plays), history_order),
            (first_reports, report_order),
        )
    )
    return history.unionByName(reported)


def with_point_in_time_form(live_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Replace the team columns with form features computed from plays known strictly before ``seen_at``."""
    live_df = materialize(
        live_df.withColumn("moment", F.unix_micros("seen_at")), "live-plays"
    )
    known_df = materialize(known_df, "known-plays").withColumnsRenamed(ROLES)
    team_order, game_order = _timeline_orders(live_df, known_df)
    is_pass = (F.col("play_type") == "pass").cast("double")
    feature_specs = {
        "pass_rate": ("offense", game_order, is_pass, PLAY_MIX_WINDOW),
        "offense_epa": ("offense", team_order, F.col("epa"), FORM_WINDOW_PLAYS),
        "defense_epa_allowed": ("defense", team_order, F.col("epa"), FORM_WINDOW_PLAYS),
    }
    result = live_df
    for name, (team_col, order, value, size) in feature_specs.items():
        team_live_df, team_known_df = (
            df.withColumnRenamed(team_col, "team") for df in (live_df, known_df)
        )
        means = _rolling_means_as_of(
            team_live_df, team_known_df, order, value, size
        ).withColumnsRenamed({"team": team_col, "mean": name})
        result = result.join(means, means.drop(name).columns, "left")
    return result.select(
        *live_df.drop("offense", "defense", "moment").columns, *feature_specs
    )


def _timeline_orders(
    live_df: DataFrame, known_df: DataFrame
) -> tuple[Ordering, Ordering]:
    """Build two orderings: plays per ``team`` on offense or defense, and offensive plays per team and game.

    All windows share these two. History is excluded from the skew estimate, as only a few of its plays enter each group.
    """
    reported = known_df.filter(F.col("moment") > HISTORY_TIME_SENTINEL)
    events = reported.unionByName(live_df, allowMissingColumns=True)
    team_events = events.withColumn("team", F.explode(F.array("offense", "defense")))
    offense_events = events.withColumnRenamed("offense", "team")
    return tuple(
        Ordering.balanced_on(df.dropna(subset=keys), keys, TIMELINE_ORDER)
        for df, keys in (
            (team_events, ["team"]),
            (offense_events, ["team", "schedule_id"]),
        )
    )


def _rolling_means_as_of(
    live_df: DataFrame, known_df: DataFrame, order: Ordering, value: Column, size: int
) -> DataFrame:
    """Compute each group's ``mean`` over its last ``size`` known plays as of each live play's ``moment``.

    Computes an inclusive rolling mean for every known play, then unions in the live timestamps and forward-fills the
    preceding play's mean. Both windows are split into slices when the data is skewed toward one team.
    """
    keys = list(order.keys)
    event_time = F.col("moment")
    plays = known_df.select(*keys, *TIMELINE_ORDER, value.alias("value")).dropna(
        subset=keys
    )
    row_number_desc = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, TIMELINE_ORDER))
    )
    history = plays.filter(event_time == HISTORY_TIME_SENTINEL).withColumn(
        "from_end", row_number_desc
    )
    recent_plays = (
        history.filter(F.col("from_end") <= size)
        .drop("from_end")
        .union(plays.filter(event_time > HISTORY_TIME_SENTINEL))
    )

    trailing_df = order.trailing(
        recent_plays, size - 1, total=F.sum("value"), counted=F.count("value")
    )
    value_sum = F.zeroifnull("total") + F.zeroifnull("value")
    value_count = F.col("counted") + F.isnotnull("value").cast("int")
    means = trailing_df.select(
        *keys,
        *TIMELINE_ORDER,
        F.struct(F.try_divide(value_sum, value_count).alias("mean")).alias("form"),
    )

    # Live timestamps get a null serial, so they sort before any report with the same timestamp.
    live_timestamps = live_df.select(*keys, "moment").dropna().distinct()
    filled_df = order.running(
        means.unionByName(live_timestamps, allowMissingColumns=True),
        latest={"known_form": F.col("form")},
    )
    return filled_df.filter(F.col("form").isNull()).select(
        *keys, "moment", "known_form.mean"
    )
