"""Missing value handling. Null and NaN count as missing; empty strings do not."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOAT_TYPES = ("float", "double")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype in FLOAT_TYPES}
    )


def all_present(df: DataFrame, columns: Iterable[str]) -> Column:
    """Check that none of the columns is null or NaN, in a form that lets the null checks push down to Parquet."""
    dtypes = dict(df.dtypes)
    predicates = [
        (
            F.col(name).isNotNull() & ~F.isnan(name)
            if dtypes[name] in FLOAT_TYPES
            else F.col(name).isNotNull()
        )
        for name in columns
    ]
    return reduce(operator.and_, predicates)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
