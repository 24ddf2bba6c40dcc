"""Model retraining on live data from completed games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.game_state import possession_outcome
from sideline.models.encoding import Encoding
from sideline.models.growing import ForestSettings, fit_random_forest
from sideline.models.model import Model
from sideline.models.registry import Choice, Registry, Run
from sideline.models.training import evaluate_model, register_model, materialize_rows
from sideline.operators.messages import decode_messages, build_message_features
from sideline.operators.picking import last_per_key
from sideline.operators.polls import (
    get_current_plays,
    label_feed_plays,
    get_latest_polls,
)
from sideline.operators.training_set import COPIES_COLUMN, training_rows
from sideline.schemas import FEATURE_TABLE_SCHEMA, FEATURES, PLAY_KEY
from sideline.sources.channels import resolve_channel
from sideline.sources.scratch import materialize
from sideline.sources.tables import replace_table, repartition_small_scan

EXAMPLE_COLUMNS = [*FEATURE_TABLE_SCHEMA, "win", COPIES_COLUMN]


def labelled_live_plays(
    messages: DataFrame, snapshots: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the latest version of each live play from completed games, with its ``source``, ``season`` and label."""
    latest_df = last_per_key(
        build_message_features(decode_messages(messages)),
        PLAY_KEY,
        ["sent_at", "message_id"],
    )
    topic_df = latest_df.join(games.select("game_id", "result").dropna(), "game_id")
    topic_df = topic_df.withColumn(
        "win", possession_outcome(F.col("result"), F.col("posteam_is_home"))
    )
    feed_df = label_feed_plays(get_current_plays(get_latest_polls(snapshots)), games)
    topic_df, feed_df = (
        df.withColumn(COPIES_COLUMN, F.lit(1).cast("bigint")).select(
            F.lit(source).alias("source"), *EXAMPLE_COLUMNS
        )
        for source, df in (("messages", topic_df), ("feed", feed_df))
    )
    return topic_df.unionByName(feed_df).join(
        games.select("game_id", "season"), "game_id"
    )


def exclude_test_games(examples_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Drop examples from games that appear in the test set.

    The test game ids are materialized first so that Spark knows their size and can broadcast them if they are small,
    avoiding a shuffle of the full history.
    """
    return examples_df.join(
        materialize(test_df.select("game_id").distinct(), "test-games"),
        "game_id",
        "left_anti",
    )


def retrain_on_live_games(
    spark: SparkSession,
    plays: str,
    games: str,
    source: str,
    snapshots: str,
    registry: str,
    output: str,
    choice: Choice = Choice(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain a random forest and stage it if it outperforms the serving model on the latest season.

    Trains on historical plays and earlier live games. Under ``output``, overwrites the labeled ``live_plays`` table
    and adds the run to a copy of the ``registry``. Returns the test plays with both models' predictions. If there are
    no training rows, no run is registered and the result is empty.
    """
    messages_df = repartition_small_scan(resolve_channel(source).read(spark))
    polls_df = repartition_small_scan(spark.read.parquet(snapshots))
    live_df = replace_table(
        labelled_live_plays(messages_df, polls_df, spark.read.parquet(games)),
        f"{output}/live_plays",
    )
    test_df = live_df.filter(
        F.col("season") == F.lit(live_df.agg(F.max("season")).first()[0])
    )
    examples_df = (
        training_rows(spark.read.parquet(plays))
        .select(*EXAMPLE_COLUMNS)
        .union(live_df.select(*EXAMPLE_COLUMNS))
    )
    train_df = materialize_rows(exclude_test_games(examples_df, test_df))
    train_row_count = train_df.agg(F.sum(COPIES_COLUMN)).first()[0] or 0

    model_registry = Registry(spark, registry)
    serving_run, serving_model = model_registry.load_best(choice)
    if not train_row_count:
        return _build_model_comparison(
            test_df.limit(0),
            serving_model,
            serving_model,
            train_row_count,
            staged=False,
        )
    serving_mse = evaluate_model(serving_model, test_df, ["mse"]).first().mse
    params = settings.params() | {
        "train_rows": train_row_count,
        "compared_with": serving_run.run_id,
    }
    forest = fit_random_forest(train_df, Encoding.learn(train_df, FEATURES), settings)
    registry_copy = model_registry.copy_runs_to(f"{output}/registry")
    run = Run(choice.experiment, params, {"serving_mse": serving_mse})
    run, new_model = register_model(
        registry_copy, run, forest, FEATURES, train_df, test_df
    )
    staged = serving_mse is not None and run.metrics["mse"] < serving_mse
    if staged:
        registry_copy.set_stages({run.run_id: "staging"})
    return _build_model_comparison(
        repartition_small_scan(test_df),
        serving_model,
        new_model,
        train_row_count,
        staged,
    )


def _build_model_comparison(
    test_df: DataFrame,
    serving_model: Model,
    new_model: Model,
    train_row_count: int,
    staged: bool,
) -> DataFrame:
    scored_df = new_model.score(
        serving_model.score(test_df, "serving_prob"), "new_prob"
    )
    scored_df = scored_df.withColumns(
        {"train_rows": F.lit(train_row_count).cast("bigint"), "staged": F.lit(staged)}
    )
    return scored_df.select(
        "source", *PLAY_KEY, "win", "train_rows", "serving_prob", "new_prob", "staged"
    )
