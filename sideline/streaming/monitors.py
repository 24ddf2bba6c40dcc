"""Running metrics for the live topic, computed with streaming aggregations.

There is no watermark because a message must count toward its event-time window however late it arrives. State still
stays small: one fixed-size row per hour or day. Each batch writes only the rows it changed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sideline.functions.utc import utc_date
from sideline.operators.messages import scoring_count_aggs
from sideline.schemas import PLAY_KEY
from sideline.sources.keyed_table import KeyedTable
from sideline.streaming.runner import Pace, resolve_checkpoint_path, run_batches
from sideline.streaming.topic import read_decoded_stream

# 2**14 registers give a standard error of 0.8% and use about 16 KB.
SKETCH_BITS = 14


def count_messages(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain counts per UTC hour of scorable messages and of skipped messages by reason."""
    decoded = read_decoded_stream(spark, source, pace)
    counts = decoded.groupBy(F.window("sent_at", "1 hour")).agg(
        *scoring_count_aggs(decoded)
    )
    hourly_counts = counts.select(
        F.col("window.start").alias("hour_start"), *counts.drop("window").columns
    )
    return _upsert_aggregates(hourly_counts, ["hour_start"], output, checkpoint, pace)


def estimate_tracked_plays(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a HyperLogLog sketch per UTC day and estimate the daily and cumulative distinct play counts."""
    daily_sketches = (
        read_decoded_stream(spark, source, pace)
        .dropna(subset=PLAY_KEY)
        .groupBy(utc_date(F.col("sent_at")).alias("sent_on"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg(F.xxhash64(*PLAY_KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("sent_on").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _upsert_aggregates(
        daily_sketches, ["sent_on"], output, checkpoint, pace
    ).select(
        "sent_on",
        "message_count",
        F.hll_sketch_estimate("sketch").alias("daily_plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "tracked_plays"
        ),
    )


def _upsert_aggregates(
    agg_df: DataFrame, keys: list[str], output: str, checkpoint: str | None, pace: Pace
) -> DataFrame:
    table = KeyedTable(agg_df.sparkSession, output, dict(agg_df.dtypes), keys)
    run_batches(
        agg_df,
        lambda batch_df, batch_id: table.commit(batch_id, batch_df),
        resolve_checkpoint_path(output, checkpoint),
        pace,
    )
    return table.read()
