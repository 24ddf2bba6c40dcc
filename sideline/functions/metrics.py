"""Evaluation metrics for predicted probabilities, with partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epsilon that avoids log(0) in log loss, and the number of game-time buckets for accuracy reports.
LOG_LOSS_EPSILON = 1e-15
TIME_BUCKETS = 20


def is_correct(prediction: Column, actual: Column) -> Column:
    """Return 1 if prediction and label agree at a 0.5 threshold, else 0. Exactly 0.5 (e.g. a tie) counts as a win."""
    return ((prediction >= 0.5) == (actual >= 0.5)).cast("int")


def squared_error(prediction: Column, actual: Column) -> Column:
    """Return the squared error for each row."""
    return (actual - prediction) * (actual - prediction)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of ``value``, or null for empty input."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def metric_aggregates(
    *metric_names: str,
    prediction: str = "prediction",
    actual: str = "actual",
    weight: str | None = None
) -> list[Column]:
    """Build aggregates for the requested metrics: ``row_count``, ``mse``, ``r2``, ``log_loss`` or ``accuracy``.

    ``weight`` names a column of frequency weights. R-squared is null when the label is constant. Log loss adds an
    epsilon inside its logarithms so that it stays finite for predictions of 0 and 1.
    """
    p, y = F.col(prediction), F.col(actual)
    w = F.col(weight) if weight else F.lit(1)
    mse = weighted_mean(squared_error(p, y), w)
    variance = F.when(
        F.min(y) < F.max(y), weighted_mean(y * y, w) - weighted_mean(y, w) ** 2
    )
    log_likelihood = y * F.log(p + LOG_LOSS_EPSILON) + (1 - y) * F.log(
        (1 - p) + LOG_LOSS_EPSILON
    )
    aggregates = {
        "row_count": F.coalesce(F.sum(w), F.lit(0)),
        "mse": mse,
        "r2": 1 - F.try_divide(mse, variance),
        "log_loss": -weighted_mean(log_likelihood, w),
        "accuracy": weighted_mean(is_correct(p, y), w),
    }
    return [aggregates[name].alias(name) for name in metric_names]


def pooled_metric_aggregates(*metric_names: str) -> list[Column]:
    """Roll up the groups from :func:`metric_aggregates`: sum ``row_count`` and weight the named means by it."""
    count = F.col("row_count")
    return [
        F.sum(count).alias("row_count"),
        *[weighted_mean(F.col(name), count).alias(name) for name in metric_names],
    ]


def time_bucket(
    seconds: Column, low: Column, high: Column, num_buckets: int = TIME_BUCKETS
) -> Column:
    """Return the bucket index of an integer value, using equal-width, right-closed buckets over ``low..high``.

    ``low`` maps to bucket 0, and a zero-width range maps to the middle bucket. ``width_bucket`` is not used because
    it is left-closed, which would shift every boundary value.
    """
    offset = seconds.cast("bigint") - low
    width = high.cast("bigint") - low
    index = F.greatest(F.ceil(F.try_divide(offset * num_buckets, width)), F.lit(1)) - 1
    return F.when(width == 0, (num_buckets - 1) // 2).otherwise(index).cast("int")
