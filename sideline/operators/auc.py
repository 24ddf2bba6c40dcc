"""Area under the ROC curve (AUC): the probability that a win is scored higher than a loss. Tied games are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.operators.ordering import Ordering
from sideline.sources.scratch import materialize

OUTCOMES = {"positives": 1.0, "negatives": 0.0, "ties": 0.5}

SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def outcome_count_aggs(weight: str | None = None) -> list[Column]:
    """Return aggregates that count the wins, losses and ties in ``actual``, optionally weighted."""
    row_weight = F.col(weight) if weight else F.lit(1)
    return [
        F.sum(F.when(F.col("actual") == value, row_weight).otherwise(0)).alias(name)
        for name, value in OUTCOMES.items()
    ]


def compute_auc_from_counts(
    counts: DataFrame, ordering: Ordering, *extra_aggs: Column
) -> DataFrame:
    """Compute ``auc`` and ``extra_aggs`` for each ``ordering`` group from ``positives`` and ``negatives`` per score."""
    cumulative_counts = ordering.running(
        counts, totals={"negatives_below": F.col("negatives")}
    )
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_counts.groupBy(*ordering.keys).agg(
        *extra_aggs, F.try_divide(concordant_pairs, total_pairs).alias("auc")
    )


def compute_exact_auc(
    df: DataFrame, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute each group's outcome counts and exact AUC. The AUC is null unless the group has both wins and losses."""
    counts = materialize(
        df.groupBy(*group_cols, "prediction").agg(*outcome_count_aggs(weight)), "scores"
    )
    ordering = Ordering.balanced_on(counts, group_cols, ["prediction"])
    return compute_auc_from_counts(
        counts, ordering, *[F.sum(name).alias(name) for name in OUTCOMES]
    )


def compute_approx_auc(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact class counts and its AUC to within 0.003, in one pass with bounded state.

    The AUC is computed from a sketch of evenly spaced quantiles per class. Each sketch has a relative rank error of
    at most ``1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY``, regardless of how the predictions are distributed,
    and the AUC error is bounded by the sum of the two sketches' errors.
    """
    quantile_levels = [(index + 0.5) / SKETCH_POINTS for index in range(SKETCH_POINTS)]
    class_sketches = (
        df.filter(F.col("actual").isin(0.0, 1.0))
        .groupBy(*group_cols, "actual")
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("prediction", quantile_levels, SKETCH_ACCURACY).alias(
                "summary"
            ),
        )
    )
    quantiles = class_sketches.withColumn("prediction", F.explode("summary"))
    counts = quantiles.groupBy(*group_cols, "prediction").agg(
        *outcome_count_aggs("size")
    )
    class_count_aggs = [
        F.expr(f"sum({name}) div {SKETCH_POINTS}").alias(name)
        for name in ("positives", "negatives")
    ]
    return compute_auc_from_counts(
        counts, Ordering(tuple(group_cols), ("prediction",)), *class_count_aggs
    )
