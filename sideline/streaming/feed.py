"""Streaming jobs that read polls of the live game feed from their landing directory.

Each poll is a full snapshot of its game so far, so a batch can rebuild plays and timeouts without state. Any state the
jobs do need, such as which plays have been processed, is persisted in their tables.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.utc import format_utc_timestamp
from sideline.models.registry import Choice, Registry
from sideline.operators.features import build_features, has_inputs
from sideline.operators.feed import (
    POLL_ORDER,
    extract_feed_plays,
    flatten_plays,
    parse_polls,
    filter_rejected_polls,
    filter_usable_polls,
)
from sideline.operators.messages import encode_messages
from sideline.operators.picking import first_per_key
from sideline.operators.polls import (
    LISTING_ORDER,
    get_current_plays,
    first_sightings,
    get_latest_polls,
)
from sideline.operators.predictions import filter_unseen_plays
from sideline.schemas import (
    FEATURE_TABLE_SCHEMA,
    PLAY_INPUTS,
    PLAY_KEY,
    SNAPSHOTS_SCHEMA,
)
from sideline.session import run_concurrently
from sideline.sources.channels import resolve_channel
from sideline.sources.keyed_table import KeyedTable
from sideline.sources.scratch import cached
from sideline.sources.tables import (
    create_small_dataframe,
    repartition_small_scan,
    stream_table,
)
from sideline.streaming.runner import (
    Pace,
    append_batch,
    resolve_checkpoint_path,
    run_batches,
)
from sideline.streaming.topic import Scorer

log = logging.getLogger(__name__)

POLL_ORDER_COLUMNS = {"fetched_at": "timestamp", "poll_id": "bigint"}
LISTING_ORDER_COLUMNS = POLL_ORDER_COLUMNS | {"position": "int"}
CURRENT_PLAYS_SCHEMA = PLAY_INPUTS | {"poll_id": "bigint", "position": "int"}
PUBLISHED_PLAYS_SCHEMA = PLAY_INPUTS | {"poll_id": "bigint"}
PROGRESS_SCHEMA = dict.fromkeys(
    ["batch_id", "rejected_polls", "skipped_plays", "new_plays", "tracked_plays"],
    "bigint",
)
LATEST_PLAY_COLUMNS = {
    "poll_id": "bigint",
    "play_id": "bigint",
    "qtr": "int",
    "time_seconds": "int",
    "win_prob": "double",
}
STATUS_SCHEMA = {"game_id": "string", "poll_count": "bigint", "tracked_plays": "bigint"}
STATUS_SCHEMA |= {
    f"latest_{name}": dtype for name, dtype in LATEST_PLAY_COLUMNS.items()
}
RELEASES = {"release": "bigint", "batches_read": "bigint"}


def read_poll_stream(
    spark: SparkSession, snapshots: str, games: Sequence[str], pace: Pace
) -> DataFrame:
    """Stream the landed polls for the given games, or for all games if ``games`` is empty."""
    polls = stream_table(spark, snapshots, SNAPSHOTS_SCHEMA, pace.files_per_batch)
    return polls.filter(F.col("game_id").isin(*games)) if games else polls


def progress_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of per-batch progress metrics written by :func:`score_feed`."""
    return KeyedTable(spark, f"{output}/progress", PROGRESS_SCHEMA, ["batch_id"])


def status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the per-game status table written by :func:`score_feed`: poll count, scored play count and latest play."""
    return KeyedTable(spark, f"{output}/status", STATUS_SCHEMA, ["game_id"])


def score_feed(
    spark: SparkSession,
    snapshots: str,
    registry: str,
    output: str,
    games: Sequence[str] = (),
    checkpoint: str | None = None,
    choice: Choice = Choice(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each play once, as of the first poll in which it is complete, using the best model at startup.

    Writes ``predictions``, ``rejects`` (invalid polls), ``progress`` (per batch) and ``status`` (per game) under
    ``output``.
    """
    run, model = Registry(spark, registry).load_best(choice)
    log.info("scoring %s with run %s", snapshots, run.run_id)
    return serve_feed(
        read_poll_stream(spark, snapshots, games, pace),
        model.score,
        output,
        checkpoint,
        pace,
    )


def serve_feed(
    polls: DataFrame, scorer: Scorer, output: str, checkpoint: str | None, pace: Pace
) -> DataFrame:
    """Score and upsert each play's first complete occurrence. An earlier poll that arrives late replaces the row."""
    spark = polls.sparkSession

    def score_with_timestamp(features: DataFrame) -> DataFrame:
        return scorer(features).withColumn(
            "prediction_timestamp", format_utc_timestamp(F.col("fetched_at"))
        )

    schema = dict(
        score_with_timestamp(
            create_small_dataframe(
                spark, [], FEATURE_TABLE_SCHEMA | LISTING_ORDER_COLUMNS
            )
        ).dtypes
    )
    predictions = KeyedTable(spark, f"{output}/predictions", schema, PLAY_KEY)
    progress = progress_table(spark, output)
    status = status_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = repartition_small_scan(batch_df)
        with cached(_validate_polls(batch_df)) as validated_polls, cached(
            _get_first_listings(parse_polls(batch_df))
        ) as plays:
            existing = predictions.matching(plays, PLAY_KEY, batch_id)
            joined_plays = plays.join(
                existing.select(
                    *PLAY_KEY, F.struct(*LISTING_ORDER_COLUMNS).alias("stored")
                ),
                PLAY_KEY,
                "left",
            )
            to_score = joined_plays.filter(
                F.col("stored").isNull()
                | (F.struct(*LISTING_ORDER_COLUMNS) < F.col("stored"))
            )
            predictions.commit(
                batch_id,
                score_with_timestamp(
                    to_score.select(*FEATURE_TABLE_SCHEMA, *LISTING_ORDER_COLUMNS)
                ),
            )
            run_concurrently(
                spark,
                lambda: append_batch(
                    filter_rejected_polls(validated_polls).drop("listed"),
                    f"{output}/rejects",
                    batch_id,
                ),
                lambda: _record_progress(
                    progress, batch_id, validated_polls, joined_plays
                ),
                lambda: _record_status(status, batch_id, validated_polls, predictions),
            )

    run_batches(polls, process_batch, resolve_checkpoint_path(output, checkpoint), pace)
    return predictions.read().drop(*LISTING_ORDER_COLUMNS)


def _validate_polls(polls: DataFrame) -> DataFrame:
    """Return each poll with its ``reject_reason`` and play count (``listed``).

    Each poll repeats its game so far, so parsed plays are many times larger than the landed files. Parsing the
    outline in a separate pass avoids caching them.
    """
    return (
        parse_polls(polls, outline=True)
        .withColumn("listed", F.size("plays"))
        .drop("competitors", "plays")
    )


def _get_first_listings(parsed_polls: DataFrame) -> DataFrame:
    """Return each play's first complete occurrence in the batch, with its count of complete occurrences (``listings``)."""
    features = build_features(
        flatten_plays(filter_usable_polls(parsed_polls)), keep=LISTING_ORDER
    )
    return first_per_key(
        features.withColumn("listings", F.lit(1)),
        PLAY_KEY,
        LISTING_ORDER,
        summing=["listings"],
    )


def _record_progress(
    progress: KeyedTable,
    batch_id: int,
    validated_polls: DataFrame,
    joined_plays: DataFrame,
) -> None:
    """Record progress with one aggregation over polls, plays and the last report. Unlike observed metrics, it is retry-safe."""
    is_valid = F.col("reject_reason").isNull()
    is_new = F.col("stored").isNull().cast("int")
    # Skipped plays are all occurrences minus the complete ones.
    listed_count = F.when(is_valid, F.col("listed"))
    negated_complete_count = -F.col("listings")
    poll_counts = validated_polls.select(
        (~is_valid).cast("int").alias("rejected_polls"),
        listed_count.alias("skipped_plays"),
    )
    play_counts = joined_plays.select(
        negated_complete_count.alias("skipped_plays"),
        is_new.alias("new_plays"),
        is_new.alias("tracked_plays"),
    )
    previous = (
        progress.before(batch_id)
        .filter(F.col("batch_id") == batch_id - 1)
        .select("tracked_plays")
    )
    counts = poll_counts.unionByName(play_counts, allowMissingColumns=True).unionByName(
        previous, allowMissingColumns=True
    )
    totals = counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns]
    ).first()
    report = {"batch_id": batch_id} | totals.asDict()
    progress.commit(
        batch_id, create_small_dataframe(progress.spark, [report], PROGRESS_SCHEMA)
    )
    log.info("feed progress: %s", report)


def _record_status(
    status: KeyedTable,
    batch_id: int,
    validated_polls: DataFrame,
    predictions: KeyedTable,
) -> None:
    """Upsert each polled game's status. The latest play is recomputed, as a late poll can replace a newer poll's row."""
    batch_polls = validated_polls.select("game_id", F.lit(1).alias("poll_count"))
    previous_counts = status.matching(batch_polls, ["game_id"], batch_id).select(
        *batch_polls.columns
    )
    poll_counts = (
        batch_polls.union(previous_counts)
        .groupBy("game_id")
        .agg(F.sum("poll_count").alias("poll_count"))
    )
    play_struct = F.struct(
        *[F.col(name).alias(f"latest_{name}") for name in LATEST_PLAY_COLUMNS]
    )
    plays = predictions.matching(batch_polls, ["game_id"], batch_id + 1).groupBy(
        "game_id"
    )
    plays = plays.agg(
        F.count("*").alias("tracked_plays"),
        F.max_by(play_struct, F.struct(*LISTING_ORDER_COLUMNS)).alias("latest"),
    )
    status.commit(
        batch_id,
        poll_counts.join(plays, "game_id", "left")
        .select("*", "latest.*")
        .fillna(0, ["tracked_plays"]),
    )


def mirror_feed(
    spark: SparkSession,
    snapshots: str,
    output: str,
    games: Sequence[str] = (),
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sync the ``plays`` table with each game's latest valid poll, applying inserts, updates and deletes."""
    polls_table = KeyedTable(
        spark,
        f"{output}/polls",
        {"game_id": "string"} | POLL_ORDER_COLUMNS,
        ["game_id"],
    )
    plays_table = KeyedTable(spark, f"{output}/plays", CURRENT_PLAYS_SCHEMA, PLAY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_polls(repartition_small_scan(batch_df))) as latest_polls:
            sort_key = F.struct(*POLL_ORDER)
            existing = polls_table.matching(latest_polls, ["game_id"], batch_id).select(
                "game_id", sort_key.alias("shown")
            )
            is_newer = F.col("shown").isNull() | (sort_key > F.col("shown"))
            newer_polls = (
                latest_polls.join(existing, "game_id", "left")
                .filter(is_newer)
                .drop("shown")
            )
            plays_table.replace_groups(
                batch_id, newer_polls.select("game_id"), get_current_plays(newer_polls)
            )
            polls_table.commit(batch_id, newer_polls)

    run_batches(
        read_poll_stream(spark, snapshots, games, pace),
        process_batch,
        resolve_checkpoint_path(output, checkpoint),
        pace,
    )
    return plays_table.read()


def bridge_feed(
    spark: SparkSession,
    snapshots: str,
    destination: str,
    ledger: str,
    games: Sequence[str] = (),
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish each play once, as soon as it has all inputs, to a folder or a ``kafka://servers/topic``.

    Polls may lie in any order, and a message cannot be taken back. So each cycle first reads all waiting polls, in
    batches of any size, and keeps every play's earliest complete listing. Only then are the new plays entered in the
    ``ledger`` and sent, as one release. A release that a failure cut short is finished at the next start. Returns the
    published plays.
    """
    channel = resolve_channel(destination)
    staging_table = KeyedTable(
        spark, f"{ledger}/sighted", PLAY_INPUTS | LISTING_ORDER_COLUMNS, PLAY_KEY
    )
    published_table = KeyedTable(
        spark, f"{ledger}/published", PUBLISHED_PLAYS_SCHEMA, PLAY_KEY
    )
    releases_table = KeyedTable(spark, f"{ledger}/releases", RELEASES, ["release"])

    def stage_plays(batch_df: DataFrame, batch_id: int) -> None:
        plays = extract_feed_plays(repartition_small_scan(batch_df)).select(
            *staging_table.schema
        )
        staging_table.merge(batch_id, plays.filter(has_inputs(plays)), first_sightings)

    def prepare_release() -> None:
        release_id = releases_table.next_batch()
        batches_read = (
            releases_table.written_by(release_id - 1).first().batches_read
            if release_id
            else 0
        )
        if staging_table.next_batch() > batches_read:
            changed = staging_table.changed_since(batches_read)
            published_table.commit(
                release_id,
                filter_unseen_plays(
                    changed, published_table.matching(changed, PLAY_KEY, release_id)
                ),
            )

    def publish_pending_release() -> None:
        release_id = releases_table.next_batch()
        if published_table.next_batch() > release_id:
            channel.publish_batch(
                encode_messages(
                    channel.arrange(published_table.written_by(release_id))
                ),
                release_id,
            )
            release_record = {
                "release": release_id,
                "batches_read": staging_table.next_batch(),
            }
            releases_table.commit(
                release_id, create_small_dataframe(spark, [release_record], RELEASES)
            )

    publish_pending_release()
    polls = read_poll_stream(spark, snapshots, games, pace)
    for _ in pace.cycles():
        run_batches(
            polls,
            stage_plays,
            resolve_checkpoint_path(ledger, checkpoint),
            replace(pace, max_cycles=1),
        )
        prepare_release()
        publish_pending_release()
    return published_table.read()
