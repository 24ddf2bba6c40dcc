"""End-to-end pipeline from historical plays to live predictions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sideline.jobs.history import store_features, store_labels
from sideline.jobs.training import train_forests
from sideline.models.growing import ForestSettings
from sideline.models.registry import Choice, Registry, Run
from sideline.models.training import evaluate_model
from sideline.sources.files import is_complete, write_with_success_marker
from sideline.sources.tables import create_small_dataframe
from sideline.streaming.runner import Pace
from sideline.streaming.topic import serve_messages

CANDIDATE_DEPTHS = (3, 8)


@dataclass(frozen=True)
class ServingResult:
    """The selected run and the predictions written before its stream stopped."""

    run: Run
    predictions: DataFrame = field(repr=False)


def retrain_and_serve(
    spark: SparkSession,
    plays: str,
    source: str,
    workspace: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    pace: Pace = Pace(),
) -> ServingResult:
    """Build features and labels, register a forest per depth, and score the live topic with the best run.

    All output is written under ``workspace``. A rerun resumes the stream with the previously selected run, so an output
    never mixes predictions from two models. Use a new workspace to retrain.
    """
    registry = Registry(spark, f"{workspace}/registry")
    selection_path = f"{workspace}/chosen"
    if not is_complete(spark, selection_path):
        run_id = _train_and_select_run(registry, plays, workspace, depths).run_id
        write_with_success_marker(
            create_small_dataframe(spark, [{"run_id": run_id}], {"run_id": "string"}),
            selection_path,
        )
    run, model = registry.load_best(
        Choice(run_id=spark.read.parquet(selection_path).first().run_id)
    )
    _validate_recorded_r2(
        run, evaluate_model(model, registry.held_out(run.run_id), ["r2"]).first().r2
    )
    return ServingResult(
        run,
        serve_messages(
            spark, source, model.score, f"{workspace}/predictions", None, pace
        ),
    )


def _train_and_select_run(
    registry: Registry, plays: str, workspace: str, depths: Sequence[int]
) -> Run:
    spark = registry.spark
    features = f"{workspace}/features"
    labels = f"{workspace}/labels"
    store_features(spark, plays, features)
    store_labels(spark, plays, labels)
    results = train_forests(
        spark,
        features,
        labels,
        registry.folder,
        [ForestSettings(max_depth=depth) for depth in depths],
    )
    # R-squared is undefined when all test rows have the same label, so fall back to the last run.
    return (
        results[-1].run
        if results[-1].run.metrics["r2"] is None
        else registry.best_run()
    )


def _validate_recorded_r2(run: Run, measured: float | None) -> None:
    recorded = run.metrics["r2"]
    matches = (
        measured == recorded
        if None in (measured, recorded)
        else math.isclose(measured, recorded, abs_tol=1e-9)
    )
    if not matches:
        raise RuntimeError(
            f"run {run.run_id} recorded an r2 of {recorded}, but its saved model gives {measured}"
        )
