"""Build the training set by joining features to labels on the play key.

A key with m feature rows and n label rows represents m * n training rows. To avoid this join explosion, identical
labels are counted first, and each joined row carries its weight in ``copies``. Fitting, scoring and metrics use
these weighted rows, so their cost stays linear even if a play is duplicated millions of times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.metrics import weighted_mean
from sideline.operators.features import build_features
from sideline.operators.labels import build_labels
from sideline.schemas import PLAY_KEY

COPIES_COLUMN = "copies"
COPIES_PER_CHUNK = 100


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each feature row to each distinct label of its play, with the label's count in ``copies``.

    A hot key's labels aggregate to at most four rows before the shuffle, and AQE splits its skewed feature partition.
    """
    label_counts = labels.groupBy(*labels.columns).agg(
        F.count("*").alias(COPIES_COLUMN)
    )
    return features.join(label_counts, PLAY_KEY)


def training_rows(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the weighted training set from raw plays. Columns in ``keep`` come from the feature side of the join."""
    return join_labels(build_features(plays, keep), build_labels(plays))


def expand_copies(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times.

    AQE sees only the unexpanded rows, so rows with many copies are first split into chunks and repartitioned across
    all tasks. The remaining rows are exploded without a shuffle.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    needs_chunking = F.col(COPIES_COLUMN) > COPIES_PER_CHUNK
    remaining_copies = F.explode(
        F.sequence(COPIES_COLUMN, F.lit(1), F.lit(-COPIES_PER_CHUNK))
    )
    chunks = (
        df.filter(needs_chunking)
        .repartition(num_partitions)
        .withColumn(COPIES_COLUMN, remaining_copies)
        .repartition(num_partitions)
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(COPIES_COLUMN, F.lit(COPIES_PER_CHUNK)))
    )
    return (
        df.filter(~needs_chunking)
        .unionByName(chunks)
        .withColumn(COPIES_COLUMN, copy_index)
        .drop(COPIES_COLUMN)
    )


def compute_win_rate_by_situation(training_rows: DataFrame) -> DataFrame:
    """Compute the possession team's win rate by quarter and score state (leading, trailing or level)."""
    margin = F.col("score_diff")
    score_state = (
        F.when(margin > 0, "leading").when(margin < 0, "trailing").otherwise("level")
    )
    return training_rows.groupBy("qtr", score_state.alias("standing")).agg(
        F.sum(COPIES_COLUMN).alias("row_count"),
        F.count_distinct("game_id").alias("game_count"),
        weighted_mean(F.col("win"), F.col(COPIES_COLUMN)).alias("win_rate"),
    )
