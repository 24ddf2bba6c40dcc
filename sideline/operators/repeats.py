"""Audit and merge rows with duplicate play keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.missing import all_present, replace_nan_with_null
from sideline.operators.features import is_scorable
from sideline.schemas import LABEL_INPUTS, PLAY_KEY
from sideline.sources.scratch import materialize


def merge_duplicate_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate by play key, taking the maximum of each column across all versions of the play.

    The data does not indicate which version is newer, so the merge is unaffected by duplicates, row order and reruns.
    """
    max_aggs = [
        F.max(name).alias(name) for name in plays.columns if name not in PLAY_KEY
    ]
    return replace_nan_with_null(plays).groupBy(*PLAY_KEY).agg(*max_aggs)


def audit_play_keys(plays: DataFrame) -> DataFrame:
    """Count the rows, distinct versions and training rows produced by join fan-out for each duplicate play key.

    Duplicates are detected from the key columns alone; only their rows are compared in full. The keys are materialized
    first, so that Spark knows their size and can avoid shuffling the whole table when there are few.
    """
    duplicate_keys = materialize(
        plays.groupBy(*PLAY_KEY).count().filter(F.col("count") > 1), "repeated-keys"
    )
    duplicate_plays = replace_nan_with_null(
        plays.join(duplicate_keys, PLAY_KEY, "left_semi")
    )
    # Group by a struct: separate columns would reuse the join's partitioning and prevent Spark from splitting hot keys.
    version_counts = duplicate_plays.groupBy(
        F.struct(*plays.columns).alias("version")
    ).agg(F.count("*").alias("copies"))
    versions = version_counts.select("version.*", "copies")
    feature_row_count = F.sum(F.when(is_scorable(plays), F.col("copies")).otherwise(0))
    label_row_count = F.sum(
        F.when(all_present(plays, LABEL_INPUTS), F.col("copies")).otherwise(0)
    )
    return versions.groupBy(*PLAY_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        (feature_row_count * label_row_count).alias("training_rows"),
    )
