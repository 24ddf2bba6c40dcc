"""Model evaluation metrics. Every function expects ``run_id``, ``prediction`` and a non-null ``actual``.

The data may be heavily skewed toward one run, so each metric first reduces it with a partial aggregation.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.metrics import (
    TIME_BUCKETS,
    metric_aggregates,
    pooled_metric_aggregates,
    squared_error,
    time_bucket,
    weighted_mean,
)
from sideline.functions.splits import SEED, hash_to_uniform

SEGMENTS = ("season", "qtr", "down", "posteam_is_home", "location")
PROBABILITY_BINS = 10
RESAMPLES = 1_000

# Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
POISSON_CDF = list(
    itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(18))
)

PAIR_TOTALS = ["plays", "error_a", "error_b", "gap", "only_a", "only_b"]


def compute_run_metrics(predictions: DataFrame) -> DataFrame:
    """Compute R-squared, mean squared error, log loss and accuracy for each run."""
    return predictions.groupBy("run_id").agg(
        *metric_aggregates("row_count", "r2", "mse", "log_loss", "accuracy")
    )


def compute_accuracy_by_time(
    predictions: DataFrame, weight: str | None = None, num_buckets: int = TIME_BUCKETS
) -> DataFrame:
    """Compute each run's accuracy in equal-width buckets over its range of time remaining, including empty buckets."""
    per_second = predictions.groupBy("run_id", "time_seconds_total").agg(
        *metric_aggregates("row_count", "accuracy", weight=weight)
    )
    run_window = Window.partitionBy("run_id")
    seconds = F.col("time_seconds_total")
    with_bounds = per_second.withColumns(
        {
            "low": F.min(seconds).over(run_window),
            "high": F.max(seconds).over(run_window),
        }
    )
    low = F.col("low")
    high = F.col("high")
    bucket = F.col("time_bucket")
    assigned_bucket = time_bucket(seconds, low, high, num_buckets)
    # Replicate each run's minimum-time row into every other bucket with zero weight so that empty buckets appear.
    target_buckets = F.when(seconds == low, F.lit(list(range(num_buckets)))).otherwise(
        F.array(assigned_bucket)
    )
    row_weight = F.when(bucket == assigned_bucket, F.col("row_count")).otherwise(0)
    bucketed = (
        with_bounds.withColumn("time_bucket", F.explode(target_buckets))
        .groupBy("run_id", "time_bucket", "low", "high")
        .agg(
            F.sum(row_weight).alias("row_count"),
            weighted_mean(F.col("accuracy"), row_weight).alias("accuracy"),
        )
    )
    time_range = high.cast("double") - low
    return bucketed.select(
        "run_id",
        "time_bucket",
        (low + bucket * time_range / num_buckets).alias("lower_edge"),
        (low + (bucket + 1) * time_range / num_buckets).alias("upper_edge"),
        "row_count",
        "accuracy",
    )


def compute_calibration_by_quarter(
    predictions: DataFrame, num_bins: int = PROBABILITY_BINS
) -> DataFrame:
    """Compute the mean predicted probability and observed win rate by run, quarter and probability bin."""
    probability_bin = F.least(
        F.floor(F.col("prediction") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return predictions.groupBy(
        "run_id", "qtr", probability_bin.alias("probability_bin")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("game_id").alias("game_count"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("actual").alias("win_rate"),
    )


def compute_error_by_segment(
    predictions: DataFrame, dimensions: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute each run's MSE and accuracy per dimension value and overall, rolled up from a single aggregation."""
    base_metrics = predictions.groupBy("run_id", *dimensions).agg(
        *metric_aggregates("row_count", "mse", "accuracy")
    )
    return (
        base_metrics.withColumns(
            {name: F.col(name).cast("string") for name in dimensions}
            | {"all": F.lit("all")}
        )
        .unpivot(
            ["run_id", "row_count", "mse", "accuracy"],
            [*dimensions, "all"],
            "dimension",
            "segment",
        )
        .groupBy("run_id", "dimension", "segment")
        .agg(*pooled_metric_aggregates("mse", "accuracy"))
    )


def bootstrap_mse(
    predictions: DataFrame, num_resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Compute each run's MSE with a bootstrap standard error and 95% confidence interval.

    Whole games are resampled because plays in a game share an outcome. The Poisson bootstrap draws each game's weight
    in each resample independently, so it needs no coordination between tasks.
    """
    game_totals = predictions.groupBy("run_id", "game_id").agg(
        F.count("*").alias("plays"),
        F.sum(squared_error(F.col("prediction"), F.col("actual"))).alias("error"),
    )
    is_original = F.col("resample") == 0
    sample_weight = F.when(is_original, 1)
    for k, cumulative_prob in enumerate(POISSON_CDF):
        sample_weight = sample_weight.when(F.col("draw") < cumulative_prob, k)
    resample_metrics = (
        game_totals.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("draw", hash_to_uniform("game_id", "resample", seed=seed))
        .withColumn("times", sample_weight.otherwise(len(POISSON_CDF)))
        .groupBy("run_id", "resample")
        .agg(
            F.count("*").alias("games"),
            weighted_mean(
                F.col("error") / F.col("plays"), F.col("times") * F.col("plays")
            ).alias("mse"),
        )
    )
    original_mse = F.max(F.when(is_original, F.col("mse")))
    resampled_mse = F.when(~is_original, F.col("mse"))
    return resample_metrics.groupBy("run_id").agg(
        F.max("games").alias("game_count"),
        original_mse.alias("mse"),
        F.stddev_pop(resampled_mse).alias("std_error"),
        F.percentile(resampled_mse, 0.025).alias("mse_low"),
        F.percentile(resampled_mse, 0.975).alias("mse_high"),
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compare each pair of runs on only the plays that both predicted.

    Each play's predictions (at most one per run) form one row of a play-by-run matrix. Tasks aggregate pairwise
    comparisons of its columns, which avoids generating a row for each pair of predictions.
    """
    plays = predictions.groupBy("game_id", "play_id", "actual").agg(
        F.collect_list(F.struct("run_id", "prediction", "correct")).alias("runs")
    )
    schema = ", ".join(
        ["run_a string", "run_b string", *(f"{name} double" for name in PAIR_TOTALS)]
    )
    totals = (
        plays.filter(F.size("runs") > 1)
        .select("actual", "runs")
        .mapInArrow(_compute_pair_totals, schema)
    )

    def mean_per_play(name: str) -> Column:
        return F.sum(name) / F.sum("plays")

    return totals.groupBy("run_a", "run_b").agg(
        F.sum("plays").cast("bigint").alias("shared_plays"),
        mean_per_play("error_a").alias("mse_a"),
        mean_per_play("error_b").alias("mse_b"),
        mean_per_play("gap").alias("mean_gap"),
        F.sum("only_a").cast("bigint").alias("only_a_correct"),
        F.sum("only_b").cast("bigint").alias("only_b_correct"),
    )


def _compute_pair_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["runs"].flatten()
        run_ids = entries.field("run_id").unique().sort()
        indices = (
            batch["runs"].value_parent_indices().to_numpy(),
            pc.index_in(entries.field("run_id"), run_ids).to_numpy(),
        )
        prediction, correct = np.full((2, batch.num_rows, len(run_ids)), np.nan)
        prediction[indices], correct[indices] = (
            entries.field("prediction").to_numpy(),
            entries.field("correct").to_numpy(),
        )
        error = (prediction - batch["actual"].to_numpy()[:, None]) ** 2
        for i in range(len(run_ids) - 1):
            a, b = np.s_[:, i : i + 1], np.s_[:, i + 1 :]
            abs_diff = np.abs(prediction[a] - prediction[b])
            shared_mask = ~np.isnan(abs_diff)
            terms = [
                1.0,
                error[a],
                error[b],
                abs_diff,
                correct[a] > correct[b],
                correct[a] < correct[b],
            ]
            sums = [np.where(shared_mask, term, 0.0).sum(axis=0) for term in terms]
            run_b_ids = run_ids[i + 1 :]
            columns = [pa.repeat(run_ids[i], len(run_b_ids)), run_b_ids, *sums]
            pairs = pa.record_batch(columns, ["run_a", "run_b", *PAIR_TOTALS])
            yield pairs.filter(shared_mask.any(axis=0))
