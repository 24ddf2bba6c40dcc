"""Steps shared by all training jobs: materializing training data, evaluating a model and registering it."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.metrics import metric_aggregates
from sideline.models.model import Model
from sideline.models.registry import Registry, Run
from sideline.operators.training_set import COPIES_COLUMN
from sideline.session import run_concurrently
from sideline.sources.scratch import materialize
from sideline.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)

METRICS = ("r2", "mse", "log_loss", "accuracy")

Evaluator = Callable[[Model, DataFrame], Mapping[str, float | None]]


def materialize_rows(df: DataFrame) -> DataFrame:
    """Materialize the training data so that fitting, evaluation and scoring do not each recompute it."""
    return materialize(df, "training-rows")


def subset(df: DataFrame, name: str) -> DataFrame:
    """Filter to the named ``subset``: ``train``, ``validation`` or ``test``."""
    return df.filter(F.col("subset") == name)


def score_with_models(
    model_col: str, models: Mapping[str, Model], df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score materialized data with several models in one pass. ``model_col`` identifies each output row's model."""
    df = repartition_small_scan(df).withColumnRenamed("win", "actual")
    prediction_cols = {name: f"prediction_{index}" for index, name in enumerate(models)}
    for name, model in models.items():
        df = model.score(df, prediction_cols[name])
    prediction_structs = [
        F.struct(
            F.lit(name).alias(model_col),
            F.col(prediction_cols[name]).alias("prediction"),
        )
        for name in models
    ]
    return df.select(
        *keep, "actual", COPIES_COLUMN, F.inline(F.array(*prediction_structs))
    )


def evaluate_model(
    model: Model, df: DataFrame, metric_names: Sequence[str] = METRICS
) -> DataFrame:
    """Evaluate a model on materialized data and return the requested metrics as a single row."""
    return model.score(repartition_small_scan(df), "prediction").agg(
        *metric_aggregates(*metric_names, actual="win", weight=COPIES_COLUMN)
    )


def held_out_metrics(model: Model, held_out: DataFrame) -> dict[str, float | None]:
    """Compute the standard held-out metrics recorded for every run."""
    return evaluate_model(model, held_out).first().asDict()


def register_model(
    registry: Registry,
    run: Run,
    model: Model,
    feature_cols: Iterable[str],
    train_df: DataFrame,
    test_df: DataFrame,
    evaluator: Evaluator = held_out_metrics,
) -> tuple[Run, Model]:
    """Save a model and its held-out rows, run ``evaluator`` on the saved artifacts, and only then record the run.

    Returns the recorded run and the reloaded model, which is what the scoring jobs will use. The run's
    ``non_finite_rows`` parameter is the number of training rows excluded from the fit.
    """

    def save_and_reload() -> Model:
        registry.save_model(run.run_id, model, train_df.select(*feature_cols))
        return registry.load_model(run.run_id)

    reloaded_model, non_finite_count, _ = run_concurrently(
        registry.spark,
        save_and_reload,
        lambda: train_df.filter(~model.encoding.is_finite())
        .agg(F.sum(COPIES_COLUMN))
        .first()[0]
        or 0,
        lambda: registry.save_held_out(run.run_id, test_df),
    )
    test_metrics = evaluator(reloaded_model, registry.held_out(run.run_id))
    run = replace(
        run,
        params={**run.params, "non_finite_rows": non_finite_count},
        metrics={**run.metrics, **test_metrics},
    )
    registry.record([run])
    log.info("recorded run %s of %s: %s", run.run_id, run.experiment, run.metrics)
    return run, reloaded_model
