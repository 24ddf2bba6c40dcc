"""Compare stored models on a common evaluation set, since their recorded metrics come from different test sets."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.metrics import metric_aggregates
from sideline.models.growing import MAX_FOREST_NODES
from sideline.models.registry import Registry, newest_first
from sideline.models.training import score_with_models
from sideline.operators.training_set import COPIES_COLUMN
from sideline.sources.tables import create_small_dataframe

PRODUCTION = "production"
STAGING = "staging"
ARCHIVED = "archived"
METRICS_SCHEMA = {
    "row_count": "bigint",
    "r2": "double",
    "mse": "double",
    "accuracy": "double",
}


def evaluate_runs(
    registry: Registry,
    runs: DataFrame,
    eval_df: DataFrame,
    max_nodes: int = MAX_FOREST_NODES,
) -> DataFrame:
    """Add each run's metrics on ``eval_df``. Models are scored in batches that fit in a task, one pass per batch."""
    metric_rows = []
    for batch in _batch_runs_by_size(
        runs.select("run_id").join(registry.forest_sizes(), "run_id", "left"), max_nodes
    ):
        predictions = score_with_models("run_id", registry.load_models(batch), eval_df)
        metric_rows += (
            predictions.groupBy("run_id")
            .agg(*metric_aggregates(*METRICS_SCHEMA, weight=COPIES_COLUMN))
            .collect()
        )
    metrics_df = create_small_dataframe(
        registry.spark,
        [row.asDict() for row in metric_rows],
        {"run_id": "string", **METRICS_SCHEMA},
    )
    return runs.join(metrics_df, "run_id", "left").fillna(0, ["row_count"])


def _batch_runs_by_size(model_sizes: DataFrame, max_nodes: int) -> Iterator[list[str]]:
    batch, node_count = [], 0
    for run in model_sizes.fillna(0, ["node_count"]).collect():
        if batch and node_count + run.node_count > max_nodes:
            yield batch
            batch, node_count = [], 0
        batch.append(run.run_id)
        node_count += run.node_count
    if batch:
        yield batch


def build_leaderboard(registry: Registry, eval_df: DataFrame) -> DataFrame:
    """Rank all stored forests by mean squared error on ``eval_df``."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("mse"), "run_id"))
    metrics_df = evaluate_runs(registry, registry.forest_sizes(), eval_df)
    return metrics_df.select(
        "run_id", rank.alias("place"), "tree_count", *METRICS_SCHEMA
    )


def rank_production_candidates(
    registry: Registry, experiment: str
) -> dict[str, float | None]:
    """Return the MSE of an experiment's staging and production models on all held-out plays, best first.

    A challenger must be strictly better than the production model to rank above it.
    """
    is_candidate = (F.col("experiment") == experiment) & F.col("stage").isin(
        PRODUCTION, STAGING
    )
    candidates = registry.loadable(registry.runs().filter(is_candidate))
    ranked_df = evaluate_runs(registry, candidates, registry.all_held_out()).orderBy(
        F.asc_nulls_last("mse"), F.col("stage") != PRODUCTION, *newest_first()
    )
    return dict(ranked_df.select("run_id", "mse").collect())


def promote_run(registry: Registry, experiment: str, run_id: str) -> None:
    """Promote a run to production and archive the experiment's other production runs."""
    production_runs = registry.runs().filter(
        (F.col("experiment") == experiment) & (F.col("stage") == PRODUCTION)
    )
    production_ids = [run.run_id for run in production_runs.select("run_id").collect()]
    if production_ids != [run_id]:
        registry.set_stages(
            dict.fromkeys(production_ids, ARCHIVED) | {run_id: PRODUCTION}
        )
