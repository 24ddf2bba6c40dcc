"""Base class and shared helpers for fitted models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.models.encoding import Encoding
from sideline.schemas import require_columns

EVEN_CHANCE = 0.5


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted model. Its size depends on its settings, not the data, so it is sent to the executors for scoring."""

    encoding: Encoding

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict probabilities for a matrix of shape (input count, row count)."""
        raise NotImplementedError

    def score(self, df: DataFrame, output_column: str = "win_prob") -> DataFrame:
        """Add predictions to a batch or streaming DataFrame without a shuffle. Fails on missing required columns."""
        require_columns(df, self.encoding.columns, "the model")

        @F.arrow_udf("double")
        def win_probability(*inputs: pa.Array) -> pa.Array:
            return pa.array(self.predict(as_matrix(inputs)))

        # A model without inputs still needs a placeholder column so the UDF knows the row count.
        return df.withColumn(
            output_column, win_probability(*(self.encoding.values() or [F.lit(0.0)]))
        )


def as_matrix(columns: tuple[pa.Array, ...] | list[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a NumPy matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
