"""Derive each game's latest state, first play occurrences, revisions and outages from its feed polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.game_state import possession_outcome
from sideline.operators.features import build_features, is_scorable
from sideline.operators.feed import (
    POLL_COLUMNS,
    POLL_ORDER,
    flatten_plays,
    parse_polls,
    select_existing,
    filter_usable_polls,
)
from sideline.operators.ordering import Ordering
from sideline.operators.picking import first_per_key, last_per_key
from sideline.schemas import FEATURES, PLAY_INPUTS, PLAY_KEY
from sideline.sources.scratch import materialize

LISTING_ORDER = [*POLL_ORDER, "position"]
MICROS_PER_SECOND = 1e6

PREVIEW_PLAYS = 60
PREVIEW_COLUMNS = (
    "sequence_number",
    "qtr",
    "clock",
    "text",
    "home_timeouts_remaining",
    "away_timeouts_remaining",
)

REVISABLE_COLUMNS = [
    "description",
    "down",
    "posteam",
    "qtr",
    "time",
    "total_away_score",
    "total_home_score",
    "yardline_100",
    "ydstogo",
]


def poll_order(polls: DataFrame) -> Ordering:
    """Return the ordering of polls by fetch time within each game."""
    return Ordering.balanced_on(polls, ["game_id"], POLL_ORDER)


def get_latest_polls(snapshots: DataFrame) -> DataFrame:
    """Return each game's latest usable poll, parsed and deduplicated.

    Polls are selected using an outline parse, so only the latest ones are fully parsed and sorted.
    """
    usable_polls = filter_usable_polls(parse_polls(snapshots, outline=True)).select(
        *POLL_COLUMNS
    )
    # Materialize the keys so that Spark knows their size and can decide whether to broadcast them.
    latest_keys = materialize(
        last_per_key(usable_polls, ["game_id"], POLL_ORDER), "latest-polls"
    )
    return last_per_key(
        filter_usable_polls(
            parse_polls(snapshots.join(latest_keys, POLL_COLUMNS, "left_semi"))
        ),
        ["game_id"],
        POLL_ORDER,
    )


def preview_plays(
    latest_polls: DataFrame,
    columns: Sequence[str] = PREVIEW_COLUMNS,
    max_plays: int = PREVIEW_PLAYS,
) -> DataFrame:
    """Return the first ``max_plays`` plays of each poll, ignoring any ``columns`` that the flattened plays lack."""
    return select_existing(
        flatten_plays(latest_polls).filter(F.col("position") <= max_plays),
        ["game_id", "position", *columns],
    )


def get_current_plays(latest_polls: DataFrame) -> DataFrame:
    """Return one row per play in each game's latest poll. Incomplete plays are kept unless ``play_id`` is null."""
    listed = (
        flatten_plays(latest_polls)
        .filter(F.col("play_id").isNotNull())
        .select(*PLAY_INPUTS, "poll_id", "position")
    )
    return first_per_key(listed, PLAY_KEY, ["position"])


def first_sightings(listed: DataFrame) -> DataFrame:
    """Return the first occurrence of each play, by earliest poll and then lowest position."""
    return first_per_key(listed, PLAY_KEY, LISTING_ORDER)


def get_first_scorable_features(feed_plays: DataFrame) -> DataFrame:
    """Return each play's features from the first poll in which it was scorable, along with that poll and position."""
    return first_sightings(build_features(feed_plays, keep=LISTING_ORDER))


def label_feed_plays(current_plays: DataFrame, games: DataFrame) -> DataFrame:
    """Build training rows from the current feed plays of finished games, keyed by the schedule's game id."""
    features = build_features(current_plays).withColumnRenamed("game_id", "feed_id")
    finished_games = games.filter(F.col("result").isNotNull()).select(
        "game_id", "feed_id", "result"
    )
    win = possession_outcome(F.col("result"), F.col("posteam_is_home"))
    return features.join(finished_games, "feed_id").select(
        *PLAY_KEY, "feed_id", *FEATURES, win.alias("win")
    )


def compute_poll_progress(
    snapshots: DataFrame, feed_plays: DataFrame, scored_plays: DataFrame
) -> DataFrame:
    """Count each poll's listed, skipped, newly scored and cumulative tracked plays, and add its latest new prediction.

    ``feed_plays`` holds the polls' flattened plays, and ``scored_plays`` holds their
    :func:`get_first_scorable_features` output with a ``win_prob`` column.
    """
    listing_counts = feed_plays.groupBy("poll_id").agg(
        F.count("*").alias("listed_plays"),
        F.count_if(~is_scorable(feed_plays)).alias("skipped_plays"),
    )
    prediction_cols = ["qtr", "time_seconds", "win_prob"]
    new_play_stats = scored_plays.groupBy("poll_id").agg(
        F.count("*").alias("new_plays"),
        *[
            F.max_by(name, "position").alias(f"latest_{name}")
            for name in prediction_cols
        ],
    )
    count_cols = ["listed_plays", "skipped_plays", "new_plays"]
    polls = (
        snapshots.select(*POLL_COLUMNS)
        .join(listing_counts, "poll_id", "left")
        .join(new_play_stats, "poll_id", "left")
        .fillna(0, count_cols)
    )
    cumulative_df = poll_order(snapshots).running(
        polls, totals={"tracked_before": F.col("new_plays")}
    )
    return cumulative_df.select(
        "poll_id",
        "game_id",
        *count_cols,
        (F.col("tracked_before") + F.col("new_plays")).alias("tracked_plays"),
        *[f"latest_{name}" for name in prediction_cols],
    )


def compute_scoring_delays(feed_plays: DataFrame) -> DataFrame:
    """Count each game's plays that were not scorable when first listed, and summarize the delay until they were."""
    fetched_micros = F.unix_micros("fetched_at")
    delay_seconds = (
        F.min(F.when(is_scorable(feed_plays), fetched_micros)) - F.min(fetched_micros)
    ) / MICROS_PER_SECOND
    play_delays = (
        feed_plays.filter(F.col("play_id").isNotNull())
        .groupBy(*PLAY_KEY)
        .agg(delay_seconds.alias("delay"))
    )
    delay = F.col("delay")
    return play_delays.groupBy("game_id").agg(
        F.count("*").alias("listed_plays"),
        F.count_if(delay > 0).alias("delayed_plays"),
        F.count_if(delay.isNull()).alias("unscored_plays"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def detect_revisions(feed_plays: DataFrame) -> DataFrame:
    """Find plays that were edited or withdrawn between consecutive usable polls of a game.

    Polls are paired using only their metadata. A play is withdrawn if it is missing from the following poll.
    ``feed_plays`` is scanned three times and should be materialized.
    """
    polls = feed_plays.filter(F.col("position") == 1).select(*POLL_COLUMNS)
    poll_key = F.struct(*POLL_ORDER)
    poll_pairs = (
        poll_order(polls)
        .previous(polls, previous=poll_key)
        .filter(F.col("previous") != poll_key)
    )
    join_conditions = [
        F.col("listed_game") == F.col("game_id"),
        F.equal_null("listed_at", "previous.fetched_at"),
        F.col("listed_in") == F.col("previous.poll_id"),
    ]
    joined_df = _find_next_listings(feed_plays).join(poll_pairs, join_conditions)
    is_still_listed = F.coalesce(
        F.col("next_listed_in") == F.col("poll_id"), F.lit(False)
    )
    return joined_df.filter(~is_still_listed | F.col("differing").isNotNull()).select(
        "poll_id",
        "source_play_id",
        "game_id",
        F.col("listed_in").alias("previous_poll_id"),
        F.when(is_still_listed, "edited").otherwise("withdrawn").alias("change"),
        F.when(is_still_listed, F.col("differing"))
        .otherwise(F.array())
        .alias("changed_columns"),
    )


def _find_next_listings(feed_plays: DataFrame) -> DataFrame:
    """For each poll and play, find the next poll listing the play and the changed columns (``differing``, null if none).

    This is the only shuffle of the play contents. The window is partitioned by play, so a game with many polls is
    spread over one group per play.
    """
    play_window = Window.partitionBy("game_id", "source_play_id").orderBy(
        *LISTING_ORDER
    )
    same_time, same_id = (
        F.equal_null(F.lag(name).over(play_window), name) for name in POLL_ORDER
    )
    versions = (
        feed_plays.filter(F.col("source_play_id").isNotNull())
        .withColumn("is_repeat", same_time & same_id)
        .filter(~F.col("is_repeat"))
        .withColumn("before", F.struct(*REVISABLE_COLUMNS))
        .withColumns(
            {
                "next_listed_in": F.lead("poll_id").over(play_window),
                "after": F.lead("before").over(play_window),
            }
        )
    )
    before, after = F.col("before"), F.col("after")
    changed_cols = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in REVISABLE_COLUMNS
    ]
    return versions.select(
        "source_play_id",
        F.col("game_id").alias("listed_game"),
        F.col("fetched_at").alias("listed_at"),
        F.col("poll_id").alias("listed_in"),
        "next_listed_in",
        F.when(before != after, F.array_compact(F.array(*changed_cols))).alias(
            "differing"
        ),
    )


def detect_outages(polls: DataFrame, order: Ordering) -> DataFrame:
    """Find runs of consecutive failed polls per game. A poll without plays is normal before kickoff, not a failure."""
    is_failure = F.coalesce(F.col("reject_reason") != "no_plays", F.lit(False))
    # Gaps and islands: consecutive failures and the poll that ends them share the same count of preceding successes.
    cumulative_df = order.running(
        polls.select(*POLL_COLUMNS, "reject_reason"),
        totals={"successes": (~is_failure).cast("int")},
    )
    runs = cumulative_df.groupBy("game_id", "successes").agg(
        F.min(F.struct(*POLL_ORDER)).alias("first"),
        F.count_if(is_failure).alias("failed_polls"),
        F.sort_array(F.collect_set(F.when(is_failure, F.col("reject_reason")))).alias(
            "reasons"
        ),
        F.max(F.when(~is_failure, F.col("fetched_at"))).alias("recovered_at"),
    )
    return runs.filter(F.col("failed_polls") > 0).select(
        F.col("first.poll_id").alias("first_poll_id"),
        "game_id",
        F.col("first.fetched_at").alias("started_at"),
        "failed_polls",
        "reasons",
        "recovered_at",
    )
