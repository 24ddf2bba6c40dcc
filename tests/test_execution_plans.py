"""Tests for properties that affect cluster performance: scan pruning, shuffle counts and shared scratch storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.jobs.retraining import exclude_test_games
from sideline.operators.curves import build_model_curves
from sideline.operators.features import build_features
from sideline.operators.feed import extract_feed_plays
from sideline.operators.labels import build_labels
from sideline.operators.messages import decode_messages, build_message_features
from sideline.operators.training_set import expand_copies
from sideline.plans import enrichment, evaluation, feed
from sideline.schemas import LABEL_INPUTS, PLAY_INPUTS
from sideline.sources.files import exists
from sideline.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from sideline.sources.tables import read_table, repartition_small_scan
from tests.builders import make_stump


@pytest.fixture
def plan_of(capsys: pytest.CaptureFixture):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct(.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("build", "inputs"), [(build_features, PLAY_INPUTS), (build_labels, LABEL_INPUTS)]
)
def test_features_and_labels_use_single_pruned_scan(
    spark, small_data, plan_of, build, inputs
):
    plan = plan_of(build(read_table(spark, small_data, "plays")))
    assert columns_read(plan) == set(inputs)
    assert all(f"IsNotNull({name})" in plan for name in inputs)
    assert steps(plan, "Exchange") == 0 and "Python" not in plan


def test_feed_plays_parse_each_payload_once_without_shuffle(spark, small_data, plan_of):
    plan = plan_of(
        build_features(
            extract_feed_plays(read_table(spark, small_data, "feed_snapshots"))
        )
    )
    assert steps(plan, "Exchange") == 0 and "Python" not in plan
    assert plan.count("from_json(") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_feed_revisions_shuffle_play_content_once_by_play_key(
    spark, small_data, plan_of
):
    plan = plan_of(feed.feed_revisions(spark, small_data))
    assert (steps(plan, "Exchange"), steps(plan, "SortMergeJoin")) == (4, 1)
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)\nArguments: (.*)", plan, re.MULTILINE
    )
    content_shuffle_keys = [
        keys
        for columns, keys in exchanges
        if re.search(r"\b(description|before|after)#", columns)
    ]
    assert [re.findall(r"(\w+)#", keys) for keys in content_shuffle_keys] == [
        ["game_id", "source_play_id"]
    ]


def test_messages_are_parsed_once_and_scored_in_arrow_batches_without_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(
        make_stump().score(
            build_message_features(
                decode_messages(read_table(spark, small_data, "play_messages"))
            )
        )
    )
    assert (
        steps(plan, "Exchange"),
        steps(plan, "ArrowEvalPython"),
        plan.count("from_json("),
    ) == (0, 1, 1)


def test_rolling_epa_reads_only_required_columns(spark, small_data, plan_of):
    plan = plan_of(enrichment.rolling_epa(spark, small_data))
    assert columns_read(plan) == {
        "game_id",
        "play_id",
        "posteam",
        "defteam",
        "play_type",
        "epa",
    }


def test_possession_time_deduplication_and_window_share_one_shuffle(
    spark, small_data, plan_of
):
    assert (
        steps(plan_of(enrichment.possession_time(spark, small_data)), "Exchange") == 1
    )


def test_game_trajectory_pushes_game_filter_down_to_both_scans(
    spark, small_data, plan_of
):
    game_id = evaluation.game_trajectory(spark, small_data).first().game_id
    curve_df = evaluation.game_trajectory(spark, small_data, game_id)
    assert plan_of(curve_df).count(f"EqualTo(game_id,{game_id})") == 2
    assert {row.game_id for row in curve_df.collect()} == {game_id}


def test_curve_row_numbering_and_sort_share_one_shuffle(spark, plan_of):
    play_columns = {
        "game_id": (F.col("id") % 5).cast("string"),
        "play_id": F.col("id"),
        "time_seconds_total": -F.col("id"),
    }
    constants = {
        "posteam_is_home": True,
        "is_test": False,
        "copies": 1,
        "forest_prob": 0.5,
    }
    scored_df = spark.range(50).withColumns(
        play_columns | {name: F.lit(value) for name, value in constants.items()}
    )
    curves_df = (
        build_model_curves(scored_df, ["forest"])
        .orderBy("game_id", "position")
        .select("game_id", "position", "play_id")
    )
    assert steps(plan_of(curves_df), "Exchange") == 1
    assert curves_df.collect() == [
        (str(game), index + 1, game + 5 * index)
        for game in range(5)
        for index in range(10)
    ]


def test_excluding_few_large_test_games_does_not_shuffle_history(spark, plan_of):
    test_df = spark.range(2_000_000).select(
        (F.col("id") % 3).cast("string").alias("game_id")
    )
    history_df = spark.range(2_000_000).select(
        (F.col("id") % 10).cast("string").alias("game_id")
    )
    train_df = exclude_test_games(history_df, test_df)
    assert steps(plan_of(train_df), "Exchange") == 0
    assert train_df.count() == 1_400_000


def test_top_swings_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(evaluation.top_swings(spark, small_data)),
    )


def test_scan_is_repartitioned_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_expand_copies_balances_rows_across_partitions(spark):
    weighted_df = spark.range(3_000, numPartitions=1).withColumn(
        "copies", F.when(F.col("id") < 5, 100).otherwise(3_001)
    )
    partition_sizes = [
        row["count"]
        for row in expand_copies(weighted_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 5 * 100 + 2_995 * 3_001
    assert max(partition_sizes) < 2 * sum(partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_scratch_scope_releases_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_files = materialize(outer_df, "inner").inputFiles()
    release(spark.read.parquet(*outer_df.inputFiles()))
    assert outer_df.count() == 3 and not any(
        exists(spark, file) for file in inner_files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
