"""Plans for model inputs: feature distributions, drift between sources, and numeric encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.models.encoding import Encoding
from sideline.operators import quality
from sideline.operators.features import build_features
from sideline.operators.feed import extract_feed_plays
from sideline.operators.messages import decode_messages, build_message_features
from sideline.operators.polls import get_first_scorable_features
from sideline.schemas import FEATURE_TABLE_SCHEMA, FEATURES, PLAY_KEY
from sideline.sources.tables import read_table, repartition_small_scan


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every numeric feature, per season and overall."""
    return quality.compute_feature_quantiles(
        repartition_small_scan(
            build_features(read_table(spark, data_dir, "plays"), ["season"])
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features from both live sources with the historical baseline to detect training-serving skew."""
    sources = {
        "history": build_features(read_table(spark, data_dir, "plays")),
        "messages": _load_live_features(spark, data_dir),
        "feed": get_first_scorable_features(
            extract_feed_plays(
                repartition_small_scan(read_table(spark, data_dir, "feed_snapshots"))
            )
        ),
    }
    return quality.compute_feature_drift(sources, baseline="history")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode historical and live plays as numeric model ``inputs``, using categories learned from historical data."""
    history_df = build_features(read_table(spark, data_dir, "plays")).withColumn(
        "source", F.lit("history")
    )
    live_df = _load_live_features(spark, data_dir).select(
        *FEATURE_TABLE_SCHEMA, F.lit("live").alias("source")
    )
    inputs = F.array(*Encoding.learn(history_df, FEATURES).values())
    return history_df.unionByName(live_df).select(
        "source", *PLAY_KEY, inputs.alias("inputs")
    )


def _load_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_message_features(
        decode_messages(
            repartition_small_scan(read_table(spark, data_dir, "play_messages"))
        )
    )
