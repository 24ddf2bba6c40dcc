"""Batch queries over the ingested polls of the live game feed."""

from pyspark.sql import DataFrame, SparkSession

from sideline.jobs.feed import preview_feed, store_feed_plays, store_rejected_polls
from sideline.models.registry import Registry
from sideline.operators import polls
from sideline.operators.feed import (
    POLL_COLUMNS,
    extract_feed_plays,
    parse_polls,
    extract_poll_teams,
    filter_usable_polls,
)
from sideline.operators.game_flow import backtest_timeout_rules
from sideline.operators.ordering import play_order
from sideline.operators.repeats import merge_duplicate_plays
from sideline.schemas import PLAY_INPUTS
from sideline.sources.scratch import materialize, new_scratch_path
from sideline.sources.tables import read_table, repartition_small_scan, table_path

SNAPSHOTS_TABLE = "feed_snapshots"


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls from which no plays can be parsed, with the rejection reason."""
    rejected_polls = store_rejected_polls(
        spark, table_path(data_dir, SNAPSHOTS_TABLE), new_scratch_path(spark, "rejects")
    )
    return rejected_polls.select(*POLL_COLUMNS, "reject_reason")


def feed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team, away team and abbreviation lookup for each usable poll."""
    return extract_poll_teams(
        filter_usable_polls(parse_polls(_read_snapshots(spark, data_dir), outline=True))
    )


def feed_play_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable poll's plays in sequence order, with one description per play."""
    plays = extract_feed_plays(_read_snapshots(spark, data_dir))
    return plays.select(
        "poll_id",
        "game_id",
        "position",
        "source_play_id",
        "sequence_number",
        "description",
    )


def feed_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side charged with each team timeout and both teams' remaining timeouts before each play."""
    timeout_columns = ["home_timeouts_remaining", "away_timeouts_remaining"]
    plays = extract_feed_plays(_read_snapshots(spark, data_dir))
    return plays.select(
        "poll_id",
        "position",
        "period",
        "timeout_team",
        "charged_side",
        *timeout_columns
    )


def feed_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flattened play table, with the 14 input columns for each play of each usable poll."""
    output_path = new_scratch_path(spark, "feed-plays")
    rejects_path = new_scratch_path(spark, "rejects")
    return store_feed_plays(
        spark, table_path(data_dir, SNAPSHOTS_TABLE), output_path, rejects_path
    )


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 60 plays of each game's latest usable poll, with reconstructed timeout counts."""
    return preview_feed(spark, table_path(data_dir, SNAPSHOTS_TABLE))


def feed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled training rows for finished games from the latest revision of the feed's plays."""
    current_plays = polls.get_current_plays(
        polls.get_latest_polls(_read_snapshots(spark, data_dir))
    )
    return polls.label_feed_plays(current_plays, read_table(spark, data_dir, "games"))


def poll_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's progress per poll: plays skipped, newly scored and tracked, and the latest prediction."""
    _, model = Registry(spark, data_dir).load_best()
    plays = materialize(
        extract_feed_plays(_read_snapshots(spark, data_dir)).select(
            *polls.LISTING_ORDER, *PLAY_INPUTS
        ),
        "flat",
    )
    return polls.compute_poll_progress(
        read_table(spark, data_dir, SNAPSHOTS_TABLE),
        plays,
        model.score(polls.get_first_scorable_features(plays)),
    )


def feed_scoring_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-game delays between a play first appearing in the feed and becoming complete enough to score."""
    return polls.compute_scoring_delays(
        extract_feed_plays(_read_snapshots(spark, data_dir))
    )


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays updated or deleted between polls. The live job scores each play once and misses these changes."""
    plays = extract_feed_plays(_read_snapshots(spark, data_dir))
    return polls.detect_revisions(
        materialize(
            plays.select(
                *POLL_COLUMNS, "position", "source_play_id", *polls.REVISABLE_COLUMNS
            ),
            "flat",
        )
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's periods of consecutive failed polls, during which its live predictions were stale."""
    ordering = polls.poll_order(read_table(spark, data_dir, SNAPSHOTS_TABLE))
    return polls.detect_outages(
        parse_polls(_read_snapshots(spark, data_dir), outline=True), ordering
    )


def timeout_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between timeouts reconstructed by the feed's rules and the recorded values used in training."""
    plays = read_table(spark, data_dir, "plays")
    ordering = play_order(plays)
    return backtest_timeout_rules(
        merge_duplicate_plays(ordering.cluster(plays)), ordering
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, SNAPSHOTS_TABLE))
