"""Accuracy monitoring for the serving model on live plays, whose labels are known only after the game ends.

The stream stores each game's metrics for all three possible outcomes, and a join with the schedule selects the actual
one. A late or corrected result therefore applies to all of the game's plays, and each game contributes only three rows
to the join regardless of its message count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.game_state import home_outcome, to_home_probability
from sideline.functions.metrics import metric_aggregates, pooled_metric_aggregates
from sideline.models.registry import Choice
from sideline.sources.files import get_file_versions
from sideline.sources.keyed_table import KeyedTable, filter_by_keys
from sideline.sources.scratch import cached
from sideline.streaming.runner import Pace, resolve_checkpoint_path, run_batches
from sideline.streaming.topic import build_scored_stream

HOME_OUTCOMES = [0.0, 0.5, 1.0]
SCENARIO_KEY = {"game_id": "string", "home_outcome": "double"}
WEEK_KEY = {"season": "int", "week": "int"}
METRIC_COLUMNS = {"row_count": "bigint", "mse": "double", "accuracy": "double"}


def monitor_accuracy(
    spark: SparkSession,
    source: str,
    games: str,
    registry: str,
    output: str,
    checkpoint: str | None = None,
    choice: Choice = Choice(),
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the serving model's weekly metrics in ``weeks``, using the results in ``games`` as of each batch.

    Each batch recomputes only the weeks its games belong to. All weeks are recomputed on startup and when ``games`` changes.
    """
    scenario_table = KeyedTable(
        spark, f"{output}/scenarios", SCENARIO_KEY | METRIC_COLUMNS, list(SCENARIO_KEY)
    )
    weekly_table = KeyedTable(
        spark, f"{output}/weeks", WEEK_KEY | METRIC_COLUMNS, list(WEEK_KEY)
    )
    last_file_versions = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_file_versions
        scenario_table.merge(
            batch_id,
            _compute_metrics_by_scenario(batch_df),
            lambda df: _aggregate_metrics(df, *SCENARIO_KEY),
        )
        file_versions = get_file_versions(spark, games)
        results = spark.read.parquet(games).withColumn(
            "home_outcome", home_outcome(F.col("result"))
        )
        if file_versions == last_file_versions:
            affected_games = filter_by_keys(
                results,
                filter_by_keys(
                    results, scenario_table.written_by(batch_id), ["game_id"]
                ),
                list(WEEK_KEY),
            )
            metrics = scenario_table.matching(affected_games, ["game_id"], batch_id + 1)
            weekly_table.commit(
                batch_id,
                _aggregate_metrics(
                    metrics.join(affected_games, list(SCENARIO_KEY)), *WEEK_KEY
                ),
            )
        else:
            with cached(
                _aggregate_metrics(
                    scenario_table.before(batch_id + 1).join(
                        results, list(SCENARIO_KEY)
                    ),
                    *WEEK_KEY,
                )
            ) as weekly_df:
                weekly_table.commit(
                    batch_id,
                    weekly_df,
                    weekly_table.before(batch_id).join(
                        weekly_df, list(WEEK_KEY), "left_anti"
                    ),
                )
        last_file_versions = file_versions

    scored = build_scored_stream(spark, source, registry, choice, pace).select(
        "game_id", "posteam_is_home", "win_prob"
    )
    run_batches(
        scored, process_batch, resolve_checkpoint_path(output, checkpoint), pace
    )
    return weekly_table.read()


def _compute_metrics_by_scenario(scored: DataFrame) -> DataFrame:
    return (
        scored.withColumn("home_outcome", F.explode(F.lit(HOME_OUTCOMES)))
        .withColumn(
            "actual",
            to_home_probability(F.col("posteam_is_home"), F.col("home_outcome")),
        )
        .groupBy(*SCENARIO_KEY)
        .agg(*metric_aggregates(*METRIC_COLUMNS, prediction="win_prob"))
    )


def _aggregate_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    return metrics.groupBy(*keys).agg(*pooled_metric_aggregates("mse", "accuracy"))
