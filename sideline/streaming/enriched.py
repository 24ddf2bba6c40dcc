"""Live scoring that enriches the game state from the feature store and weights the pregame model more early in a game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.game_state import to_home_probability
from sideline.jobs.feature_store import ENRICHED_EXPERIMENT
from sideline.models.model import EVEN_CHANCE, Model
from sideline.models.registry import Choice, Registry
from sideline.operators.context import with_blended_probability
from sideline.operators.feature_store import with_store_features
from sideline.operators.messages import build_message_features
from sideline.operators.picking import last_per_key
from sideline.schemas import FEATURE_TABLE_SCHEMA
from sideline.sources.keyed_table import filter_by_keys
from sideline.sources.scratch import cached, materialize
from sideline.sources.tables import read_table_recursive, create_small_dataframe
from sideline.streaming.feed import read_poll_stream, serve_feed
from sideline.streaming.runner import (
    Pace,
    append_batch,
    resolve_checkpoint_path,
    run_batches,
)
from sideline.streaming.topic import Scorer, read_decoded_stream

BEST_ENRICHED = Choice(ENRICHED_EXPERIMENT)


def add_blended_scores(
    model: Model, store: DataFrame, features: DataFrame
) -> DataFrame:
    """Add the home team's in-game, pregame and blended win probabilities. Games missing from the store are still scored.

    The output includes the store features so that predictions remain explainable after the store is refreshed.
    """
    scored = model.score(with_store_features(features, store))
    probability_columns = {
        "pregame_prob": F.coalesce("pregame_prob", F.lit(EVEN_CHANCE)),
        "ingame_prob": to_home_probability(F.col("posteam_is_home"), F.col("win_prob")),
    }
    return with_blended_probability(scored.withColumns(probability_columns))


def _build_batch_scorer(model: Model, store: DataFrame) -> Scorer:
    """Build a scorer on a store snapshot, which allows concurrent refreshes. Sorting lets a batch read only its own games."""
    store_snapshot = materialize(store.orderBy("game_id"), "feature-store")
    return lambda features: add_blended_scores(
        model, filter_by_keys(store_snapshot, features, ["game_id"]), features
    )


def score_messages_enriched(
    spark: SparkSession,
    source: str,
    store: str,
    registry: str,
    output: str,
    checkpoint: str | None = None,
    choice: Choice = BEST_ENRICHED,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score every valid message on the topic using a feature store snapshot taken at startup."""
    _, model = Registry(spark, registry).load_best(choice)
    scorer = _build_batch_scorer(model, spark.read.parquet(store))
    input_schema = {"message_id": "bigint"} | FEATURE_TABLE_SCHEMA

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(scorer(batch_df), output, batch_id)

    features = build_message_features(read_decoded_stream(spark, source, pace)).select(
        *input_schema
    )
    run_batches(
        features, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return read_table_recursive(
        spark,
        output,
        dict(scorer(create_small_dataframe(spark, [], input_schema)).dtypes),
    )


def score_feed_enriched(
    spark: SparkSession,
    snapshots: str,
    store: str,
    registry: str,
    output: str,
    checkpoint: str | None = None,
    choice: Choice = BEST_ENRICHED,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each play in the polled feed once using the feature store. A duplicate feed ID resolves to the later game."""
    _, model = Registry(spark, registry).load_best(choice)
    games_with_feed_id = spark.read.parquet(store).filter(F.col("feed_id").isNotNull())
    store_by_feed_id = last_per_key(
        games_with_feed_id, ["feed_id"], ["game_id"]
    ).withColumn("game_id", F.col("feed_id"))
    scorer = _build_batch_scorer(model, store_by_feed_id)
    return serve_feed(
        read_poll_stream(spark, snapshots, (), pace), scorer, output, checkpoint, pace
    )
