"""Exact metrics for multiple models on the same dataset, without shuffling one row per prediction.

An exact AUC requires sorting each model's predictions. Tasks shuffle them as arrays, one per value range, at about
eight bytes per prediction. Each range is ranked independently, then offset by the negatives in all lower ranges.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.metrics import metric_aggregates, pooled_metric_aggregates
from sideline.models.model import Model
from sideline.operators.auc import OUTCOMES, outcome_count_aggs
from sideline.operators.training_set import COPIES_COLUMN
from sideline.schemas import require_columns
from sideline.session import choose_task_count
from sideline.sources.tables import repartition_small_scan

ROWS_PER_CHUNK = 200_000
# Each range is ranked in memory. Range boundaries only affect load balancing; results are exact for any boundaries.
ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 64
MIN_PREDICTIONS_PER_TASK = 250_000
MAX_PREDICTIONS_PER_TASK = 5_000_000

PACKED_SCHEMA = f"model bigint, subset string, range bigint, actual double, prediction array<double>, {COPIES_COLUMN} array<bigint>"
RANKED_SCHEMA = f"model bigint, subset string, range bigint, actual double, prediction double, {COPIES_COLUMN} bigint, beaten double"


def ranked_metrics(
    models: Sequence[Model], df: DataFrame, mean_metrics: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, the ``mean_metrics`` and ``auc`` per ``subset`` and ``model`` (a zero-based index)."""
    row_count = df.count()
    group_cols = ["model", "subset"]
    num_tasks = choose_task_count(
        df.sparkSession,
        row_count * len(models),
        MIN_PREDICTIONS_PER_TASK,
        MAX_PREDICTIONS_PER_TASK,
    )
    packed = packed_predictions(models, df, row_count).repartition(
        num_tasks, *group_cols, "range"
    )
    concordant_pairs = F.sum(
        F.when(
            F.col("actual") == OUTCOMES["positives"],
            F.col(COPIES_COLUMN) * F.col("beaten"),
        ).otherwise(0)
    )
    range_metrics = (
        packed.groupBy(*group_cols, "range")
        .applyInArrow(_rank_predictions, RANKED_SCHEMA)
        .groupBy(*group_cols, "range")
        .agg(
            *metric_aggregates("row_count", *mean_metrics, weight=COPIES_COLUMN),
            *outcome_count_aggs(COPIES_COLUMN),
            concordant_pairs.alias("pairs_won"),
        )
    )
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_pairs = F.col("pairs_won") + F.col("positives").cast(
        "double"
    ) * F.zeroifnull(F.sum("negatives").over(preceding_ranges))
    auc = F.try_divide(
        F.sum("pairs_won"), F.sum("positives").cast("double") * F.sum("negatives")
    )
    return (
        range_metrics.withColumn("pairs_won", adjusted_pairs)
        .groupBy(*group_cols)
        .agg(*pooled_metric_aggregates(*mean_metrics), auc.alias("auc"))
    )


def packed_predictions(
    models: Sequence[Model], df: DataFrame, row_count: int
) -> DataFrame:
    """Pack each model's distinct predictions and their counts into arrays per chunk, subset, outcome and range."""
    encodings, input_cols, input_slices = [], [], []
    for model in models:
        if model.encoding not in encodings:
            require_columns(df, model.encoding.columns, "the model")
            encodings.append(model.encoding)
            input_slices.append(
                slice(len(input_cols), len(input_cols) + len(model.encoding.inputs))
            )
            input_cols += model.encoding.values()
    input_cols = [
        column.alias(f"input_{index}") for index, column in enumerate(input_cols)
    ]

    def predict(table: pa.Table) -> Iterator[np.ndarray]:
        inputs = np.stack(
            [column.to_numpy() for column in table.drop_columns("subset").columns]
        )
        return (
            model.predict(inputs[input_slices[encodings.index(model.encoding)]])
            for model in models
        )

    encoded_df = df.select(
        *input_cols,
        F.col("win").cast("double"),
        F.col(COPIES_COLUMN).cast("bigint"),
        "subset",
    )
    num_ranges, bounds = math.ceil(row_count / ROWS_PER_RANGE), [np.empty(0)] * len(
        models
    )
    if num_ranges > 1:
        sample = encoded_df.sample(
            fraction=min(1.0, num_ranges * SAMPLES_PER_RANGE / row_count), seed=0
        ).toArrow()
        bounds = [
            np.quantile(predictions, np.arange(1, num_ranges) / num_ranges)
            for predictions in predict(sample)
        ]

    def score_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            weights = chunk[COPIES_COLUMN].to_numpy()
            indices_by_group = (
                chunk.select(["subset", "win"])
                .to_pandas()
                .groupby(["subset", "win"])
                .indices
            )
            for model_index, predictions in enumerate(predict(chunk)):
                for (subset, actual), indices in indices_by_group.items():
                    yield _pack_prediction_counts(
                        model_index,
                        subset,
                        actual,
                        predictions[indices],
                        weights[indices],
                        bounds[model_index],
                    )

    return repartition_small_scan(encoded_df).mapInArrow(score_and_pack, PACKED_SCHEMA)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _pack_prediction_counts(
    model_index: int,
    subset: str,
    actual: float,
    predictions: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    """Pack predictions into one row per range, pre-aggregating duplicates because no boundary can split them."""
    unique_predictions, inverse_indices = np.unique(predictions, return_inverse=True)
    range_ids, offsets = np.unique(
        bounds.searchsorted(unique_predictions), return_index=True
    )
    to_list_array = partial(
        pa.ListArray.from_arrays,
        np.append(offsets, len(unique_predictions)).astype(np.int32),
    )
    return pa.record_batch(
        {
            "model": pa.repeat(model_index, len(range_ids)),
            "subset": pa.repeat(subset, len(range_ids)),
            "range": range_ids,
            "actual": pa.repeat(actual, len(range_ids)),
            "prediction": to_list_array(unique_predictions),
            COPIES_COLUMN: to_list_array(
                np.bincount(inverse_indices, weights).astype(np.int64)
            ),
        }
    )


def _rank_predictions(packed: pa.Table) -> pa.Table:
    """Unpack a range and add ``beaten``, the count of its negatives below each prediction. Equal scores count half."""
    predictions, weights = (
        packed[name].combine_chunks() for name in ("prediction", COPIES_COLUMN)
    )
    unpacked = packed.drop_columns(["prediction", COPIES_COLUMN]).take(
        predictions.value_parent_indices()
    )
    predictions = predictions.flatten()
    weights = weights.flatten()
    _, inverse_indices = np.unique(predictions.to_numpy(), return_inverse=True)
    negative_counts = np.bincount(
        inverse_indices,
        weights.to_numpy() * (unpacked["actual"].to_numpy() == OUTCOMES["negatives"]),
    )
    negatives_below = pa.array(
        (negative_counts.cumsum() - negative_counts / 2)[inverse_indices]
    )
    return (
        unpacked.append_column("prediction", predictions)
        .append_column(COPIES_COLUMN, weights)
        .append_column("beaten", negatives_below)
    )
