"""Jobs that follow the live topic. Their ``source`` is a message folder or a ``kafka://servers/topic``.

Messages may come twice, late or broken. None of that stops a job, and what a job has stored in the end does not
depend on the order of arrival or on where batches were cut. Each returns its table when its stream ends.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from sideline.functions.game_state import to_home_probability
from sideline.models.registry import Choice, Registry
from sideline.operators.curves import SWING_THRESHOLD, detect_swing_alerts
from sideline.operators.messages import (
    decode_messages,
    build_message_features,
    scoring_count_aggs,
)
from sideline.operators.ordering import play_order
from sideline.operators.picking import first_per_key, last_per_key
from sideline.schemas import (
    FEATURE_TABLE_SCHEMA,
    MESSAGES_SCHEMA,
    PLAY_INPUTS,
    PLAY_KEY,
)
from sideline.sources.channels import resolve_channel
from sideline.sources.keyed_table import KeyedTable
from sideline.sources.scratch import cached
from sideline.sources.tables import read_table_recursive
from sideline.streaming.runner import (
    Pace,
    append_batch,
    resolve_checkpoint_path,
    run_batches,
    run_stream,
)

log = logging.getLogger(__name__)

Scorer = Callable[[DataFrame], DataFrame]

KEY = {"game_id": "string", "play_id": "bigint"}
ARRIVAL_ORDER_COLUMNS = {"sent_at": "timestamp", "message_id": "bigint"}

DECODED_MESSAGES_SCHEMA = {
    "message_id": "bigint",
    "message_key": "string",
    "sent_at": "timestamp",
    "corrupt": "boolean",
} | PLAY_INPUTS
LIVE_FEATURES_SCHEMA = FEATURE_TABLE_SCHEMA | {
    "message_id": "bigint",
    "updated_at": "timestamp",
    "message_count": "bigint",
}
SCOREBOARD_COUNT_COLUMNS = {"scored_messages": "bigint", "tracked_plays": "bigint"}
SCOREBOARD_SCHEMA = (
    KEY
    | {
        "qtr": "int",
        "time_seconds": "int",
        "win_prob": "double",
        "home_win_prob": "double",
    }
    | SCOREBOARD_COUNT_COLUMNS
)
CURVE_POINTS_SCHEMA = KEY | {"home_win_prob": "double"} | ARRIVAL_ORDER_COLUMNS
ALERTS_SCHEMA = KEY | {
    "previous_play_id": "bigint",
    "previous_home_win_prob": "double",
    "home_win_prob": "double",
}


def read_decoded_stream(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    """Stream the topic from the beginning and decode its messages into typed plays."""
    return decode_messages(
        resolve_channel(source).stream(
            spark, pace.files_per_batch, pace.messages_per_batch
        )
    )


def build_scored_stream(
    spark: SparkSession, source: str, registry: str, choice: Choice, pace: Pace
) -> DataFrame:
    """Stream scorable messages with ``win_prob`` and ``home_win_prob`` added. The model is selected once, at call time."""
    _, model = Registry(spark, registry).load_best(choice)
    scored = model.score(
        build_message_features(read_decoded_stream(spark, source, pace))
    )
    return scored.withColumn(
        "home_win_prob",
        to_home_probability(F.col("posteam_is_home"), F.col("win_prob")),
    )


def land_messages(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append every message to the typed ``decoded`` table, and raw corrupt messages to the ``corrupt`` table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        corrupt_record = F.when(F.col("corrupt"), F.col("original"))
        decoded = decode_messages(
            batch_df, keep=[F.struct(*MESSAGES_SCHEMA).alias("original")]
        ).withColumn("original", corrupt_record)
        with cached(decoded):
            append_batch(
                decoded.select(*DECODED_MESSAGES_SCHEMA), f"{output}/decoded", batch_id
            )
            append_batch(
                decoded.filter("corrupt").select("original.*"),
                f"{output}/corrupt",
                batch_id,
            )

    messages = resolve_channel(source).stream(
        spark, pace.files_per_batch, pace.messages_per_batch
    )
    run_batches(
        messages, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return read_table_recursive(spark, f"{output}/decoded", DECODED_MESSAGES_SCHEMA)


def score_messages(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    checkpoint: str | None = None,
    choice: Choice = Choice(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Score every valid message with the best registered model, selected at startup, and append the predictions."""
    run, model = Registry(spark, registry).load_best(choice)
    log.info("scoring %s with run %s", source, run.run_id)
    return serve_messages(spark, source, model.score, output, checkpoint, pace)


def serve_messages(
    spark: SparkSession,
    source: str,
    scorer: Scorer,
    output: str,
    checkpoint: str | None,
    pace: Pace,
) -> DataFrame:
    """Score each valid message and append the result, using a single stateless query with an exactly-once sink."""
    decoded = read_decoded_stream(spark, source, pace).select(
        "message_id", "sent_at", "corrupt", *PLAY_INPUTS
    )
    features = build_message_features(
        decoded.observe("messages", *scoring_count_aggs(decoded))
    )
    predictions = scorer(features.select("message_id", *FEATURE_TABLE_SCHEMA))
    writer = predictions.writeStream.format("parquet").option("path", output)
    run_stream(
        writer, resolve_checkpoint_path(output, checkpoint), pace, _log_skipped_messages
    )
    return spark.read.schema(predictions.schema).parquet(output)


def _log_skipped_messages(progress: StreamingQueryProgress) -> None:
    if counts := progress.observedMetrics.get("messages"):
        log.info(
            "batch %d: scored %d of %d messages; skipped %d corrupt, %d incomplete, %d with a bad clock",
            progress.batchId,
            counts.scorable_count,
            counts.message_count,
            counts.corrupt_count,
            counts.incomplete_count,
            counts.bad_clock_count,
        )


def upsert_plays(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each play's latest message into a feature table, along with its total message count."""
    table = KeyedTable(spark, output, LIVE_FEATURES_SCHEMA, PLAY_KEY)

    def get_latest_per_play(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, PLAY_KEY, ["updated_at", "message_id"], summing=["message_count"]
        )

    features = build_message_features(
        read_decoded_stream(spark, source, pace)
    ).withColumnRenamed("sent_at", "updated_at")
    run_batches(
        features.withColumn("message_count", F.lit(1)),
        lambda batch_df, batch_id: table.merge(batch_id, batch_df, get_latest_per_play),
        resolve_checkpoint_path(output, checkpoint),
        pace,
    )
    return table.read()


def keep_game_board(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    checkpoint: str | None = None,
    choice: Choice = Choice(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each game's latest play and home win probability in ``board``. Replayed older plays never overwrite it."""
    seen_table = KeyedTable(spark, f"{output}/seen", KEY, PLAY_KEY)
    scoreboard_table = KeyedTable(
        spark, f"{output}/board", SCOREBOARD_SCHEMA | ARRIVAL_ORDER_COLUMNS, ["game_id"]
    )

    def get_latest_per_game(df: DataFrame) -> DataFrame:
        return last_per_key(
            df,
            ["game_id"],
            ["play_id", *ARRIVAL_ORDER_COLUMNS],
            summing=list(SCOREBOARD_COUNT_COLUMNS),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.withColumn("scored_messages", F.lit(1))
        with cached(
            last_per_key(
                messages,
                PLAY_KEY,
                list(ARRIVAL_ORDER_COLUMNS),
                summing=["scored_messages"],
            )
        ) as plays:
            seen_plays = seen_table.matching(plays, PLAY_KEY, batch_id).withColumn(
                "tracked_plays", F.lit(0)
            )
            plays_with_counts = plays.join(seen_plays, PLAY_KEY, "left").fillna(
                1, ["tracked_plays"]
            )
            seen_table.commit(
                batch_id, plays_with_counts.filter(F.col("tracked_plays") == 1)
            )
            scoreboard_table.merge(batch_id, plays_with_counts, get_latest_per_game)

    input_columns = [
        name for name in scoreboard_table.schema if name not in SCOREBOARD_COUNT_COLUMNS
    ]
    scored = build_scored_stream(spark, source, registry, choice, pace).select(
        *input_columns
    )
    run_batches(
        scored, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return scoreboard_table.read().select(*SCOREBOARD_SCHEMA)


def keep_swing_alerts(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    threshold: float = SWING_THRESHOLD,
    checkpoint: str | None = None,
    choice: Choice = Choice(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain an ``alerts`` table of plays with a large swing in home win probability.

    A late play changes which plays are consecutive, so alerts are recomputed for every game in the batch.
    """
    points_table = KeyedTable(spark, f"{output}/points", CURVE_POINTS_SCHEMA, PLAY_KEY)
    alerts_table = KeyedTable(spark, f"{output}/alerts", ALERTS_SCHEMA, PLAY_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        points_table.merge(
            batch_id,
            batch_df,
            lambda df: first_per_key(df, PLAY_KEY, list(ARRIVAL_ORDER_COLUMNS)),
        )
        affected_games = points_table.written_by(batch_id).select("game_id")
        with cached(
            points_table.matching(affected_games, ["game_id"], batch_id + 1)
        ) as curves:
            alerts_table.replace_groups(
                batch_id,
                affected_games,
                detect_swing_alerts(curves, play_order(curves), threshold),
            )

    scored = build_scored_stream(spark, source, registry, choice, pace).select(
        *CURVE_POINTS_SCHEMA
    )
    run_batches(
        scored, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return alerts_table.read()
