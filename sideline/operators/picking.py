"""Deduplicate rows by key. Unlike a ranking window, these functions partially aggregate hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summing: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key by ``order``. Columns in ``summing`` are summed over all rows with that key."""
    return _deduplicate_by_key(df, keys, F.min_by, order, summing)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    summing: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key by ``order``. Columns in ``summing`` are summed over all rows with that key."""
    return _deduplicate_by_key(df, keys, F.max_by, order, summing)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[Column | str],
    summing: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *summing)]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("chosen")
    totals = [F.sum(name).alias(name) for name in summing]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *totals)
        .select(*keys, "chosen.*", *summing)
        .select(*df.columns)
    )
