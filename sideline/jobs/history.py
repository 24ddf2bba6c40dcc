"""Jobs that transform historical plays into tables and messages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sideline.functions.splits import SEED, assign_subset
from sideline.operators.context import build_enriched_features
from sideline.operators.features import (
    build_features,
    has_game_clock,
    has_inputs,
    is_scorable,
)
from sideline.operators.labels import build_labels, label_column
from sideline.operators.messages import encode_messages
from sideline.operators.repeats import merge_duplicate_plays
from sideline.ratings.elo import compute_elo_ratings
from sideline.schemas import PLAY_INPUTS
from sideline.sources.channels import resolve_channel
from sideline.sources.seasons import read_seasons
from sideline.sources.tables import replace_partitions, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureReport:
    """The stored feature table, with counts of the plays read and dropped."""

    table: DataFrame = field(repr=False)
    plays_read: int
    missing_inputs: int
    bad_clocks: int


def store_seasons(
    spark: SparkSession, seasons: Sequence[str], output: str
) -> DataFrame:
    """Combine season tables with varying schemas into one typed table, partitioned by season."""
    # Rebalance so that tasks do not each write a small file for every season they hold. Large seasons are split.
    rebalanced_df = read_seasons(spark, seasons).hint("rebalance", "season")
    return replace_table(rebalanced_df, output, partition_by=["season"])


def store_features(
    spark: SparkSession, plays: str, output: str, strict: bool = False
) -> FeatureReport:
    """Overwrite the feature table, counting dropped plays in the same pass. ``strict`` fails on an invalid clock."""
    plays_df = spark.read.parquet(plays)
    observation = Observation()
    is_complete = has_inputs(plays_df)
    if strict:
        # Overwriting deletes the existing data first, so validate clocks before the write starts.
        build_features(plays_df, strict=True).count()
    observed_df = plays_df.select(*PLAY_INPUTS).observe(
        observation,
        F.count("*").alias("plays_read"),
        F.count(F.when(~is_complete, 1)).alias("missing_inputs"),
        F.count(F.when(is_complete & ~has_game_clock(), 1)).alias("bad_clocks"),
    )
    report = FeatureReport(
        replace_table(build_features(observed_df), output), **observation.get
    )
    log.info("stored features at %s: %s", output, report)
    return report


def store_labels(
    spark: SparkSession, plays: str, output: str, rule: str = "possession"
) -> DataFrame:
    """Overwrite the label table. ``win`` follows the given rule, ``possession`` or ``as_written``."""
    labels_df = build_labels(spark.read.parquet(plays))
    return replace_table(labels_df.withColumn("win", F.col(label_column(rule))), output)


def refresh_seasons(
    spark: SparkSession, plays: str, output: str, load_number: int
) -> DataFrame:
    """Rebuild the feature table partitions for the input seasons, leaving other partitions unchanged."""
    return overwrite_season_features(spark.read.parquet(plays), output, load_number)


def overwrite_season_features(
    plays: DataFrame, output: str, load_number: int
) -> DataFrame:
    """Overwrite the feature partition of every season in ``plays``, tagging the rows with ``load_number``."""
    features_df = build_features(plays, keep=["season"]).withColumn(
        "load_number", F.lit(load_number)
    )
    # An input season with no scorable plays writes no partition, so its partition must be cleared explicitly.
    empty_seasons_df = (
        plays.groupBy("season")
        .agg(F.bool_or(is_scorable(plays)).alias("usable"))
        .filter(~F.col("usable"))
    )
    for row in empty_seasons_df.collect():
        replace_table(
            features_df.drop("season").limit(0), f"{output}/season={row.season}"
        )
    return replace_partitions(features_df, output, ["season"])


def store_merged_plays(spark: SparkSession, plays: str, output: str) -> DataFrame:
    """Merge duplicate plays into one row per play key and overwrite the output table."""
    return replace_table(merge_duplicate_plays(spark.read.parquet(plays)), output)


def store_split(
    spark: SparkSession, plays: str, output: str, seed: int = SEED
) -> DataFrame:
    """Split plays by game into train, validation and test sets, and write them partitioned by ``subset``."""
    split_df = spark.read.parquet(plays).withColumn(
        "subset", assign_subset("game_id", seed=seed)
    )
    return replace_table(split_df, output, partition_by=["subset"])


def store_enriched_features(
    spark: SparkSession, plays: str, games: str, output: str
) -> DataFrame:
    """Overwrite the wide feature table, which adds team strength, betting line, conditions and rolling form."""
    games_df = spark.read.parquet(games)
    return replace_table(
        build_enriched_features(
            spark.read.parquet(plays), games_df, compute_elo_ratings(games_df)
        ),
        output,
    )


def publish_plays(spark: SparkSession, plays: str, destination: str) -> None:
    """Export complete plays as messages, each game in play order, to a folder or a ``kafka://servers/topic``."""
    channel = resolve_channel(destination)
    plays_df = spark.read.parquet(plays)
    channel.publish(
        encode_messages(
            channel.arrange(plays_df.filter(has_inputs(plays_df)).select(*PLAY_INPUTS))
        )
    )
