"""Isotonic calibration: a non-decreasing mapping per run from predicted probabilities to observed win rates.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each bounded slice of a run's
predictions is therefore pooled in its own task, and the few remaining steps are merged in a tree reduction.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.operators.ordering import SLICE_COLUMN, Ordering
from sideline.sources.scratch import materialize

POINT_KEY = ["run_id", "prediction"]
MAX_SLICE_POINTS = 1_000_000
SLICES_PER_MERGE = 16
PROBABILITY_SENTINEL = -1.0


def aggregate_outcomes_by_prediction(df: DataFrame) -> DataFrame:
    """Return ``row_count`` and the sum of outcomes as ``wins`` for each run and distinct prediction."""
    return df.groupBy(*POINT_KEY).agg(
        F.count("*").alias("row_count"), F.sum("actual").alias("wins")
    )


def fit_isotonic_calibration(points: DataFrame) -> DataFrame:
    """Fit a step function per run. Each step maps values from ``prediction`` up to the next step to ``calibrated``."""
    ordering = Ordering.balanced_on(
        points, ["run_id"], ["prediction"], MAX_SLICE_POINTS
    )
    steps = ordering.with_slice(points.select(*POINT_KEY, "row_count", "wins"))
    schema = steps.schema
    max_slice_id = len(ordering.cuts)
    steps = steps.groupBy("run_id", SLICE_COLUMN).applyInPandas(
        _pool_adjacent_violators, schema
    )
    while max_slice_id:
        max_slice_id //= SLICES_PER_MERGE
        steps = steps.withColumn(
            SLICE_COLUMN, F.floor(F.col(SLICE_COLUMN) / SLICES_PER_MERGE).cast("int")
        )
        steps = steps.groupBy("run_id", SLICE_COLUMN).applyInPandas(
            _pool_adjacent_violators, schema
        )
    return steps.select(
        *POINT_KEY, (F.col("wins") / F.col("row_count")).alias("calibrated")
    )


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks with non-increasing win rates in vectorized passes until the rates strictly increase."""
    points = points.sort_values("prediction", ignore_index=True)
    block_starts = points.index.to_numpy()
    row_counts = points["row_count"].to_numpy()
    wins = points["wins"].to_numpy()
    while len(
        boundaries := np.flatnonzero(
            np.diff(wins / row_counts, prepend=PROBABILITY_SENTINEL) > 0
        )
    ) < len(block_starts):
        block_starts = block_starts[boundaries]
        row_counts = np.add.reduceat(row_counts, boundaries)
        wins = np.add.reduceat(wins, boundaries)
    return points.iloc[block_starts].assign(row_count=row_counts, wins=wins)


def apply_calibration(df: DataFrame, calibration_df: DataFrame) -> DataFrame:
    """Add the ``calibrated`` value of each row's ``prediction``, or null if its run has no calibration.

    The distinct predictions are merged with the steps in sorted order and forward-filled from the last step at or
    below each one. Predictions below the first step take that step's value.
    """
    min_calibrated = calibration_df.groupBy("run_id").agg(
        F.min("calibrated").alias("calibrated")
    )
    steps = calibration_df.unionByName(
        min_calibrated.withColumn("prediction", F.lit(PROBABILITY_SENTINEL))
    )
    distinct_predictions = (
        df.filter(F.col("prediction").between(0, 1)).select(*POINT_KEY).distinct()
    )
    merged_df = materialize(
        distinct_predictions.join(steps, POINT_KEY, "full"), "steps"
    )
    ordering = Ordering.balanced_on(merged_df, ["run_id"], ["prediction"])
    lookup_df = (
        ordering.running(merged_df, latest={"step_below": F.col("calibrated")})
        .filter(F.col("prediction") > PROBABILITY_SENTINEL)
        .select(*POINT_KEY, F.coalesce("calibrated", "step_below").alias("calibrated"))
    )
    return df.join(lookup_df, POINT_KEY, "left").select(*df.columns, "calibrated")
