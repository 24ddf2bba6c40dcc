"""Join utilities for large tables and skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.sideline.maxBroadcastBytes"
BROADCAST_BYTES = 32 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> Column:
    """Build a join key from the document id and text hash that handles null and duplicate ids. Null ids sort last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint if the total of ``row_bytes`` is within the limit. Larger tables use a shuffle join.

    ``df`` should be materialized, since it is scanned to estimate its size.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    return (
        F.broadcast(df)
        if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
        else df
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Join the materialized ``df`` to ``lookup_df``, which has one row per key, salting the key to avoid skew.

    Each key's rows are split by a hash of ``salt_by``, and its lookup row is replicated only for the salt values that
    occur.
    """
    salted = df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(df)))
    )
    replicated_lookup = (
        salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted.join(replicated_lookup, [join_key, "salt"]).drop("salt")


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files immediately, without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
