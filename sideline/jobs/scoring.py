"""Jobs that use the model registry: prediction backfills, model evaluation and promotion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.game_state import to_home_probability
from sideline.models.registry import DEFAULT_EXPERIMENT, Choice, Registry
from sideline.models.selection import rank_production_candidates, promote_run
from sideline.models.training import evaluate_model
from sideline.operators.features import build_features
from sideline.operators.messages import decode_messages, build_message_features
from sideline.operators.picking import first_per_key
from sideline.operators.predictions import filter_unseen_plays
from sideline.schemas import PLAY_KEY, PREDICTION_LOG_SCHEMA
from sideline.sources.channels import resolve_channel
from sideline.sources.tables import (
    read_table_recursive,
    replace_table,
    create_small_dataframe,
    repartition_small_scan,
)

log = logging.getLogger(__name__)

CATCH_UP_LOG_SCHEMA = PREDICTION_LOG_SCHEMA | {"is_new": "boolean"}


def score_historical_plays(
    spark: SparkSession, plays: str, registry: str, choice: Choice = Choice()
) -> DataFrame:
    """Return the features of all scorable plays with the best model's ``win_prob`` and ``home_win_prob``."""
    _, model = Registry(spark, registry).load_best(choice)
    scored_df = model.score(
        repartition_small_scan(build_features(spark.read.parquet(plays)))
    )
    return scored_df.withColumn(
        "home_win_prob",
        to_home_probability(F.col("posteam_is_home"), F.col("win_prob")),
    )


def score_history(
    spark: SparkSession,
    plays: str,
    registry: str,
    output: str,
    choice: Choice = Choice(),
) -> DataFrame:
    """Score historical plays with the best registered model and overwrite the win probability table."""
    return replace_table(score_historical_plays(spark, plays, registry, choice), output)


def evaluate_best_run(
    spark: SparkSession, registry: str, choice: Choice = Choice()
) -> DataFrame:
    """Re-evaluate the best run's model on its saved holdout set and return the metrics with its recorded R-squared."""
    model_registry = Registry(spark, registry)
    run, model = model_registry.load_best(choice)
    return evaluate_model(
        model, model_registry.held_out(run.run_id), ["row_count", "r2", "mse"]
    ).select(
        F.lit(run.run_id).alias("run_id"),
        F.lit(run.metrics.get("r2")).cast("double").alias("recorded_r2"),
        "*",
    )


def catch_up_predictions(
    spark: SparkSession,
    source: str,
    registry: str,
    store: str,
    choice: Choice = Choice(),
) -> DataFrame:
    """Score live plays missing from the prediction log, append them with ``is_new`` set, and return the log.

    The job is idempotent: the log itself tracks progress, so a retry appends only the rows a failed attempt missed.
    """
    run, model = Registry(spark, registry).load_best(choice)
    features_df = build_message_features(
        decode_messages(repartition_small_scan(resolve_channel(source).read(spark)))
    )
    deduplicated_df = first_per_key(features_df, PLAY_KEY, ["sent_at", "message_id"])
    scored_df = model.score(
        filter_unseen_plays(
            deduplicated_df, read_table_recursive(spark, store, CATCH_UP_LOG_SCHEMA)
        )
    )
    new_df = scored_df.withColumns(
        {
            "run_id": F.lit(run.run_id),
            "predicted_at": F.col("sent_at"),
            "is_new": F.lit(True),
        }
    )
    new_df.select(*CATCH_UP_LOG_SCHEMA).write.mode("append").parquet(store)
    return read_table_recursive(spark, store, CATCH_UP_LOG_SCHEMA).fillna(
        False, ["is_new"]
    )


def promote_best_run(
    spark: SparkSession,
    registry: str,
    experiment: str = DEFAULT_EXPERIMENT,
    copy: str | None = None,
) -> DataFrame:
    """Promote the staged or serving model with the lowest error on all held-out rows to production.

    If ``copy`` is set, stages are updated in a copy of the runs at that path and the original registry is unchanged.
    Returns every run with its old and new stage, and its MSE if it was a candidate.
    """
    model_registry = Registry(spark, registry)
    mse_by_run = rank_production_candidates(model_registry, experiment)
    target_registry = model_registry.copy_runs_to(copy) if copy else model_registry
    # Spark lists files when a scan is defined, so this DataFrame does not see the promotion below.
    old_stages_df = target_registry.runs().select(
        "run_id", F.col("stage").alias("old_stage")
    )
    if mse_by_run:
        best_run_id = next(iter(mse_by_run))
        promote_run(target_registry, experiment, best_run_id)
        log.info("run %s is in production for %s", best_run_id, experiment)
    records = [{"run_id": run_id, "mse": mse} for run_id, mse in mse_by_run.items()]
    return (
        target_registry.runs()
        .join(old_stages_df, "run_id")
        .join(
            create_small_dataframe(
                spark, records, {"run_id": "string", "mse": "double"}
            ),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "experiment",
            "old_stage",
            F.col("stage").alias("new_stage"),
            "mse",
        )
    )
