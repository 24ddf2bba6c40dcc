"""Cumulative state for historical games: timeouts used and time of possession.

These functions process each game in play order, so they require uniquely keyed plays and a per-game ordering.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.game_state import to_possession_pair, is_home_possession
from sideline.functions.missing import all_present
from sideline.functions.timeouts import (
    FIRST_PERIOD,
    TIMEOUTS_PER_HALF,
    is_timeout_reset,
    team_side,
    timeout_team,
    timeouts_left,
)
from sideline.operators.features import build_features
from sideline.operators.ordering import Ordering
from sideline.schemas import PLAY_KEY

SIDES = ("home", "away")
RECORDED_TIMEOUTS = ["posteam_timeouts_remaining", "defteam_timeouts_remaining"]


def rebuild_timeouts(
    plays: DataFrame, ordering: Ordering, timeouts_per_half: int = TIMEOUTS_PER_HALF
) -> DataFrame:
    """Derive the period and each side's timeouts remaining using the live feed's rules, and drop ``play_text``."""
    home = F.col("home_team")
    away = F.col("away_team")
    team_code = timeout_team(F.col("play_text"))
    charged_side = F.when(
        team_code.isNotNull(),
        F.coalesce(
            team_side(team_code, home, away), team_side(F.col("posteam"), home, away)
        ),
    )
    with_counts = ordering.running(
        plays.withColumn("charged_side", charged_side).drop("play_text"),
        totals={
            f"{side}_calls": (F.col("charged_side") == side).cast("int")
            for side in SIDES
        },
        latest={"previous_qtr": F.col("qtr")},
    )
    previous_period = F.coalesce("previous_qtr", F.lit(FIRST_PERIOD))
    period = F.coalesce("qtr", previous_period)
    # Exclude timeouts called before the latest reset.
    count_at_reset = {
        side: F.when(is_timeout_reset(previous_period, period), F.col(f"{side}_calls"))
        for side in SIDES
    }
    with_resets = ordering.running(
        with_counts, latest={f"{side}_forgiven": count_at_reset[side] for side in SIDES}
    )
    remaining = {
        f"{side}_timeouts_remaining": timeouts_left(
            F.col(f"{side}_calls")
            - F.coalesce(count_at_reset[side], f"{side}_forgiven", F.lit(0)),
            timeouts_per_half,
        )
        for side in SIDES
    }
    passthrough_cols = [name for name in plays.columns if name != "play_text"]
    return with_resets.withColumns({"period": period, **remaining}).select(
        *passthrough_cols, "period", "charged_side", *remaining
    )


def backtest_timeout_rules(plays: DataFrame, ordering: Ordering) -> DataFrame:
    """Count mismatches between recorded timeouts and those rebuilt from the play text, by season and period."""
    required_cols = [
        *PLAY_KEY,
        "season",
        "qtr",
        "home_team",
        "away_team",
        "posteam",
        "play_text",
        *RECORDED_TIMEOUTS,
    ]
    rebuilt = rebuild_timeouts(plays.select(*required_cols), ordering)
    posteam_timeouts, defteam_timeouts = to_possession_pair(
        is_home_possession(F.col("posteam"), F.col("home_team")),
        F.col("home_timeouts_remaining"),
        F.col("away_timeouts_remaining"),
    )
    mismatch = (F.col("posteam_timeouts_remaining") != posteam_timeouts) | (
        F.col("defteam_timeouts_remaining") != defteam_timeouts
    )
    return (
        rebuilt.filter(
            all_present(rebuilt, ["posteam", "home_team", *RECORDED_TIMEOUTS])
        )
        .groupBy("season", "period")
        .agg(
            F.count("*").alias("compared_rows"),
            F.count_if(mismatch).alias("mismatched_rows"),
        )
    )


def compute_possession_time(plays: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute cumulative time of possession for the possession and defending teams at each scorable play."""
    features = build_features(plays).select(
        *PLAY_KEY, "qtr", "time_seconds", "posteam_is_home"
    )
    lagged = ordering.previous(
        features,
        last_qtr="qtr",
        last_seconds="time_seconds",
        last_was_home="posteam_is_home",
    )
    clock_after = F.when(
        F.col("qtr") == F.col("last_qtr"), F.col("time_seconds")
    ).otherwise(0)
    previous_duration = F.greatest(F.col("last_seconds") - clock_after, F.lit(0))
    increments = {
        "home_held": F.when(F.col("last_was_home"), previous_duration).otherwise(0),
        "away_held": F.when(~F.col("last_was_home"), previous_duration).otherwise(0),
    }
    cumulative_seconds = [F.col(name) + seconds for name, seconds in increments.items()]
    posteam_seconds, defteam_seconds = to_possession_pair(
        F.col("posteam_is_home"), *cumulative_seconds
    )
    return ordering.running(lagged, totals=increments).select(
        *PLAY_KEY,
        "posteam_is_home",
        posteam_seconds.alias("posteam_seconds"),
        defteam_seconds.alias("defteam_seconds"),
        F.try_divide(posteam_seconds, posteam_seconds + defteam_seconds).alias(
            "possession_share"
        ),
    )
