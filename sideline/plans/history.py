"""Plans for historical plays: ingestion, feature and label generation, and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.jobs import history
from sideline.operators import labels, quality, repeats
from sideline.operators import training_set as training
from sideline.operators.messages import decode_messages
from sideline.operators.ordering import play_order
from sideline.schemas import FEATURE_TABLE_SCHEMA, PLAY_INPUTS
from sideline.sources.channels import MessageFolder
from sideline.sources.scratch import new_scratch_path
from sideline.sources.seasons import read_seasons, get_season_paths
from sideline.sources.tables import read_table, table_path


def load_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays from both source schemas into one typed table, partitioned by season."""
    return history.store_seasons(
        spark, get_season_paths(data_dir), new_scratch_path(spark, "seasons")
    )


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's rows and games, and the rows usable for features and labels."""
    return quality.season_counts(read_seasons(spark, get_season_paths(data_dir)))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: the play key and 13 features from the possession team's perspective."""
    return history.store_features(
        spark, table_path(data_dir, "plays"), new_scratch_path(spark, "features")
    ).table


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the label table, applying both label rules."""
    return history.store_labels(
        spark, table_path(data_dir, "plays"), new_scratch_path(spark, "labels")
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many join of feature rows and label rows on the play key."""
    training_df = training.training_rows(read_table(spark, data_dir, "plays"))
    return training.expand_copies(training_df).select(
        *FEATURE_TABLE_SCHEMA, *labels.LABELS
    )


def win_rate_by_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the possession team's win rate by quarter and by whether it is leading, trailing or tied."""
    return training.compute_win_rate_by_situation(
        training.training_rows(read_table(spark, data_dir, "plays"))
    )


def split_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train/validation/test split and return each game's row count and subset."""
    split_df = history.store_split(
        spark, table_path(data_dir, "plays"), new_scratch_path(spark, "split")
    )
    counts_df = split_df.groupBy("game_id", "subset").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select("game_id", "row_count", "subset")


def merge_repeated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate plays into one row per play key, then write and return the table."""
    return history.store_merged_plays(
        spark, table_path(data_dir, "plays"), new_scratch_path(spark, "merged")
    )


def play_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate play keys, whether their rows are identical or conflicting, and their training join fan-out."""
    return repeats.audit_play_keys(read_table(spark, data_dir, "plays"))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values in each required input column, by season."""
    return quality.audit_input_quality(read_table(spark, data_dir, "plays"))


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the original label rule differs from actual game outcomes."""
    return quality.audit_label_rules(read_table(spark, data_dir, "plays"))


def publish_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish complete plays and return the decoded messages, each with its ``position`` within the game."""
    folder = MessageFolder(new_scratch_path(spark, "messages"))
    history.publish_plays(spark, table_path(data_dir, "plays"), folder.path)
    published_df = decode_messages(
        folder.read(spark), keep=[F.col("value").cast("string")]
    )
    order = play_order(read_table(spark, data_dir, "plays"))
    ranked_df = order.rank(
        published_df.select("message_key", "value", *PLAY_INPUTS), "position"
    )
    return ranked_df.select("message_key", "position", "value", *PLAY_INPUTS)
