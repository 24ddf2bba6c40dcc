"""Encoding of feature columns as numeric model inputs."""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL_TYPES = ("string", "boolean")
MAX_INDICATORS = 10_000
# Dividing by a power of two is exact, and prevents overflow when summing very large doubles.
SUM_SCALE = 2.0**64


@dataclass(frozen=True)
class Encoding:
    """A model's inputs, in order.

    An input is the name of a numeric column, or a one-hot indicator ``column=value``, which is 1 where the column has
    exactly that value and 0 otherwise. ``fills`` holds the imputation values for missing or infinite numbers.
    """

    inputs: Sequence[str]
    fills: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def learn(cls, df: DataFrame, columns: Iterable[str]) -> "Encoding":
        """Fit an encoding: numeric columns unchanged, followed by one-hot encoded string and boolean columns."""
        dtypes = dict(df.select(*columns).dtypes)
        categorical = [
            name for name, dtype in dtypes.items() if dtype in CATEGORICAL_TYPES
        ]
        numeric = [name for name in dtypes if name not in categorical]
        return cls([*numeric, *_collect_indicator_names(df, categorical)])

    @classmethod
    def joint(cls, encodings: Iterable["Encoding"]) -> "Encoding":
        """Merge the encodings into one with deduplicated inputs and no imputation values."""
        return cls(
            list(
                dict.fromkeys(
                    name for encoding in encodings for name in encoding.inputs
                )
            )
        )

    def places_in(self, superset: "Encoding") -> list[int]:
        """Return the index of each input in the ``superset`` encoding."""
        return [superset.inputs.index(name) for name in self.inputs]

    def filling_from(self, df: DataFrame) -> "Encoding":
        """Return a copy that imputes each numeric column's missing values with its mean in ``df``."""
        means = [
            (F.avg(_finite_or_null(self._value(name)) / SUM_SCALE) * SUM_SCALE).alias(
                name
            )
            for name in self.numeric
        ]
        return replace(self, fills=df.agg(*means).fillna(0.0).first().asDict())

    @property
    def numeric(self) -> list[str]:
        """The inputs that are not one-hot indicators."""
        return [name for name in self.inputs if "=" not in name]

    @property
    def sources(self) -> list[str]:
        """The source column of each input."""
        return [name.partition("=")[0] for name in self.inputs]

    @property
    def columns(self) -> list[str]:
        """The distinct source columns required by the encoding."""
        return list(dict.fromkeys(self.sources))

    def values(self) -> list[Column]:
        """Return one double column per input, aliased by index because a category may not be a valid column name."""
        return [
            self._value(name).alias(f"input_{index}")
            for index, name in enumerate(self.inputs)
        ]

    def is_finite(self) -> Column:
        """Return whether all of a row's inputs are finite, however large. Imputed inputs do not need to be read."""
        # Zero times a non-finite value is NaN or null. The sum generates much less code than a check per input,
        # which matters because the JVM does not JIT-compile long methods.
        zeros = [
            self._value(name) * 0.0
            for name in self.numeric
            if not math.isfinite(self.fills.get(name, math.nan))
        ]
        return reduce(operator.add, zeros, F.lit(0.0)).eqNullSafe(0.0)

    def learnable(self, df: DataFrame) -> DataFrame:
        """Filter to rows with finite inputs. Other rows can be scored, but cannot be scaled or binned for training."""
        return df.filter(self.is_finite())

    def _value(self, name: str) -> Column:
        column, is_indicator, category = name.partition("=")
        if is_indicator:
            return F.col(column).cast("string").eqNullSafe(category).cast("double")
        value = F.col(column).cast("double")
        return (
            F.coalesce(_finite_or_null(value), F.lit(self.fills[name]))
            if name in self.fills
            else value
        )


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def _collect_indicator_names(df: DataFrame, columns: Sequence[str]) -> list[str]:
    if not columns:
        return []
    distinct_df = (
        df.select(
            F.posexplode(F.array(*[F.col(name).cast("string") for name in columns]))
        )
        .dropna()
        .distinct()
    )
    categories = distinct_df.limit(MAX_INDICATORS + 1).collect()
    if len(categories) > MAX_INDICATORS:
        raise ValueError(
            f"{', '.join(columns)} have over {MAX_INDICATORS} values, too many to give each an input"
        )
    return [f"{columns[index]}={value}" for index, value in sorted(categories)]
