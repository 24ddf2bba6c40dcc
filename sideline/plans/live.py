"""Plans for live data. Each runs a job over all available input in a data directory and returns its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs import workflow
from sideline.jobs.feature_store import fill_feature_store, train_on_feature_store
from sideline.jobs.scoring import catch_up_predictions
from sideline.models.registry import Choice
from sideline.operators import messages
from sideline.operators.feature_store import STORE_FEATURES
from sideline.schemas import PLAY_INPUTS, PLAY_KEY
from sideline.session import run_concurrently
from sideline.sources.channels import MessageFolder
from sideline.sources.scratch import new_scratch_path
from sideline.sources.tables import read_table, replace_table, table_path
from sideline.streaming import accuracy, enriched, feed, monitors, tendencies, topic
from sideline.streaming.runner import CATCH_UP


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the live topic into a typed table of plays, flagging messages that cannot be parsed."""
    return topic.land_messages(
        spark,
        _messages_path(data_dir),
        new_scratch_path(spark, "landed"),
        pace=CATCH_UP,
    )


def live_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and a win probability for every scorable message."""
    return topic.score_messages(
        spark,
        _messages_path(data_dir),
        data_dir,
        new_scratch_path(spark, "predictions"),
        pace=CATCH_UP,
    )


def stream_play_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feature row for each live play, deduplicating messages and applying corrections."""
    return topic.upsert_plays(
        spark,
        _messages_path(data_dir),
        new_scratch_path(spark, "live-features"),
        pace=CATCH_UP,
    )


def stream_game_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest play and current home win probability for each live game."""
    return topic.keep_game_board(
        spark,
        _messages_path(data_dir),
        data_dir,
        new_scratch_path(spark, "board"),
        pace=CATCH_UP,
    )


def stream_swing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live plays where the home win probability changed by more than 0.1."""
    return topic.keep_swing_alerts(
        spark,
        _messages_path(data_dir),
        data_dir,
        new_scratch_path(spark, "alerts"),
        pace=CATCH_UP,
    )


def message_scoring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of scorable messages and of skipped messages by reason."""
    return monitors.count_messages(
        spark,
        _messages_path(data_dir),
        new_scratch_path(spark, "counts"),
        pace=CATCH_UP,
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's weekly error on live plays."""
    games_path = table_path(data_dir, "games")
    output_path = new_scratch_path(spark, "accuracy")
    return accuracy.monitor_accuracy(
        spark,
        _messages_path(data_dir),
        games_path,
        data_dir,
        output_path,
        pace=CATCH_UP,
    )


def approx_tracked_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct play counts on the topic."""
    return monitors.estimate_tracked_plays(
        spark,
        _messages_path(data_dir),
        new_scratch_path(spark, "sketches"),
        pace=CATCH_UP,
    )


def stream_team_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling run rate, pass rate and expected points added as of its latest play."""
    plays_path = table_path(data_dir, "plays")
    return tendencies.keep_team_tendencies(
        spark, plays_path, new_scratch_path(spark, "tendencies"), pace=CATCH_UP
    )


def live_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed play once, using the first poll in which it was complete."""
    return feed.score_feed(
        spark,
        _snapshots_path(data_dir),
        data_dir,
        new_scratch_path(spark, "feed-scores"),
        pace=CATCH_UP,
    )


def live_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's feed status: poll count, scored play count, and the latest play's clock and win probability."""
    output_path = new_scratch_path(spark, "feed-scores")
    feed.score_feed(
        spark, _snapshots_path(data_dir), data_dir, output_path, pace=CATCH_UP
    )
    return feed.status_table(spark, output_path).read()


def feed_current_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's plays from its latest valid feed snapshot."""
    return feed.mirror_feed(
        spark,
        _snapshots_path(data_dir),
        new_scratch_path(spark, "mirror"),
        pace=CATCH_UP,
    )


def feed_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed plays and return the decoded messages, each with its source ``poll_id``."""
    folder = MessageFolder(new_scratch_path(spark, "messages"))
    ledger_df = feed.bridge_feed(
        spark,
        _snapshots_path(data_dir),
        folder.path,
        new_scratch_path(spark, "ledger"),
        pace=CATCH_UP,
    )
    published_df = messages.decode_messages(
        folder.read(spark), keep=[F.col("value").cast("string")]
    )
    joined_df = published_df.join(ledger_df.select(*PLAY_KEY, "poll_id"), PLAY_KEY)
    return joined_df.select("message_key", "poll_id", "value", *PLAY_INPUTS)


def accumulate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the prediction log and backfill the copy with predictions for missing live plays."""
    log_path = new_scratch_path(spark, "prediction-log")
    replace_table(read_table(spark, data_dir, "prediction_log"), log_path)
    return catch_up_predictions(spark, _messages_path(data_dir), data_dir, log_path)


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two forests and score the live topic with the better one, adding its max depth and test R-squared."""
    plays_path = table_path(data_dir, "plays")
    workspace = new_scratch_path(spark, "workspace")
    result = workflow.retrain_and_serve(
        spark, plays_path, _messages_path(data_dir), workspace, pace=CATCH_UP
    )
    return result.predictions.select(
        "message_id",
        *PLAY_KEY,
        F.lit(int(result.run.params["max_depth"])).alias("max_depth"),
        F.lit(result.run.metrics["r2"]).cast("double").alias("test_r2"),
        "win_prob",
    )


def live_enriched_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home win probabilities for plays from both live sources using the feature store and pregame model."""
    plays_path = table_path(data_dir, "plays")
    workspace = new_scratch_path(spark, "workspace")
    store_path = f"{workspace}/store"
    registry_path = f"{workspace}/registry"
    fill_feature_store(
        spark, plays_path, table_path(data_dir, "games"), registry_path, store_path
    )
    run = train_on_feature_store(spark, plays_path, store_path, registry_path).run
    options = {"choice": Choice(run.experiment, run_id=run.run_id), "pace": CATCH_UP}
    topic_df, feed_df = run_concurrently(
        spark,
        lambda: enriched.score_messages_enriched(
            spark,
            _messages_path(data_dir),
            store_path,
            registry_path,
            f"{workspace}/topic",
            **options,
        ),
        lambda: enriched.score_feed_enriched(
            spark,
            _snapshots_path(data_dir),
            store_path,
            registry_path,
            f"{workspace}/feed",
            **options,
        ),
    )
    combined_df = topic_df.withColumn("source", F.lit("messages")).unionByName(
        feed_df.withColumn("source", F.lit("feed")), allowMissingColumns=True
    )
    game_state_columns = ["qtr", "time_seconds", "score_diff", "posteam_is_home"]
    probability_columns = [
        "win_prob",
        "ingame_prob",
        "pregame_prob",
        "pregame_weight",
        "blended_prob",
    ]
    return combined_df.select(
        "source",
        "message_id",
        *PLAY_KEY,
        *game_state_columns,
        *STORE_FEATURES,
        *probability_columns,
    )


def _messages_path(data_dir: str) -> str:
    return table_path(data_dir, "play_messages")


def _snapshots_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_snapshots")
