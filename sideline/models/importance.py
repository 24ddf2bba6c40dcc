"""Permutation importance: the increase in a model's error when one feature's values are permuted across rows."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.splits import SEED
from sideline.models.model import Model, as_matrix
from sideline.schemas import FEATURES
from sideline.session import choose_task_count

MIN_ROWS_PER_TASK = 1_000
MAX_ROWS_PER_TASK = 1_000_000


def permutation_importance(
    model: Model,
    df: DataFrame,
    features: Sequence[str] = tuple(FEATURES),
    seed: int = SEED,
) -> DataFrame:
    """Compute the model's mean squared error against ``win`` before and after permuting each feature.

    A single shuffle puts the rows in random order. Each row then takes the feature value of the adjacent row, which is
    equally likely to be any other row. This permutes the whole column, and all features are evaluated in one pass.
    """
    task_count = choose_task_count(
        df.sparkSession, df.count(), MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    # Random keys follow scan order, so task retries reproduce them. Hashing the values would keep duplicates adjacent.
    keyed_df = df.select("win", *model.encoding.values(), F.rand(seed).alias("draw"))
    shuffled_df = (
        keyed_df.repartition(task_count, "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
    )
    errors_df = shuffled_df.mapInArrow(
        partial(_squared_errors, model, features),
        "feature string, size bigint, base double, shuffled double",
    )
    return (
        errors_df.groupBy("feature")
        .agg(
            F.sum("size").alias("row_count"),
            (F.sum("base") / F.sum("size")).alias("base_mse"),
            (F.sum("shuffled") / F.sum("size")).alias("shuffled_mse"),
        )
        .withColumn("importance", F.col("shuffled_mse") - F.col("base_mse"))
    )


def _squared_errors(
    model: Model, features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    source_columns = np.array(model.encoding.sources, dtype=str)
    for batch in batches:
        matrix = as_matrix(batch.columns)
        labels, inputs = matrix[0], matrix[1:]
        permuted = np.roll(inputs, 1, axis=1)
        base_error = np.sum((labels - model.predict(inputs)) ** 2)
        permuted_errors = [
            np.sum(
                (
                    labels
                    - model.predict(
                        np.where((source_columns == feature)[:, None], permuted, inputs)
                    )
                )
                ** 2
            )
            for feature in features
        ]
        count = len(features)
        yield pa.record_batch(
            {
                "feature": list(features),
                "size": [batch.num_rows] * count,
                "base": [base_error] * count,
                "shuffled": permuted_errors,
            }
        )
