"""Batch jobs that process ingested polls of the live game feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sideline.operators.feed import (
    extract_feed_plays,
    parse_polls,
    filter_rejected_polls,
)
from sideline.operators.polls import (
    PREVIEW_COLUMNS,
    PREVIEW_PLAYS,
    get_latest_polls,
    preview_plays,
)
from sideline.schemas import PLAY_INPUTS
from sideline.session import run_concurrently
from sideline.sources.tables import replace_table, repartition_small_scan


def store_rejected_polls(
    spark: SparkSession, snapshots: str, rejects: str
) -> DataFrame:
    """Overwrite the rejects table with the payload and reason for each poll that cannot be parsed into plays."""
    polls_df = parse_polls(
        repartition_small_scan(spark.read.parquet(snapshots)), outline=True
    )
    return replace_table(filter_rejected_polls(polls_df), rejects)


def store_feed_plays(
    spark: SparkSession, snapshots: str, output: str, rejects: str
) -> DataFrame:
    """Overwrite the flattened plays table and the rejected polls table.

    Each write scans the source directly, so nothing is cached. The rejects table only parses the outer structure.
    """
    plays_df = extract_feed_plays(repartition_small_scan(spark.read.parquet(snapshots)))
    output_df, _ = run_concurrently(
        spark,
        lambda: replace_table(
            plays_df.select("poll_id", "position", "source_play_id", *PLAY_INPUTS),
            output,
        ),
        lambda: store_rejected_polls(spark, snapshots, rejects),
    )
    return output_df


def preview_feed(
    spark: SparkSession,
    snapshots: str,
    columns: Sequence[str] = PREVIEW_COLUMNS,
    plays: int = PREVIEW_PLAYS,
) -> DataFrame:
    """Return the first plays of each game's latest valid poll, ignoring requested columns that do not exist."""
    return preview_plays(
        get_latest_polls(repartition_small_scan(spark.read.parquet(snapshots))),
        columns,
        plays,
    )
