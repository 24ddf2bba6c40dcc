"""Tests that sliced window functions match a sequential scan of each group, regardless of slice boundaries."""

import json
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sideline.operators.ordering import SLICE_COLUMN, Ordering
from sideline.operators.picking import first_per_key, last_per_key
from sideline.sources.tables import create_small_dataframe
from tests.builders import collect_rows

SCHEMA = {"team": "string", "step": "int", "value": "int"}
LOOKBACK_ROWS = 4

_rng = random.Random(3)
RECORDS = [
    {"team": team, "step": step, "value": _rng.choice([None, None, 0, 1, 5, -7])}
    for team, row_count in [(None, 3), ("", 2), ("hot", 40), ("lone", 1), ("warm", 12)]
    for step in range(0, 2 * row_count, 2)
]

SLICE_BOUNDARIES = {
    "none": [],
    "halves": [("hot", 40)],
    "slices shorter than the reach": [("hot", step) for step in range(0, 80, 2)],
    "empty slices": [
        ("hot", -5),
        ("hot", 10),
        ("hot", 11),
        ("hot", 12),
        ("hot", 500),
        ("warm", 7),
        ("gone", 1),
    ],
}


@pytest.fixture(params=SLICE_BOUNDARIES.values(), ids=SLICE_BOUNDARIES)
def order(request: pytest.FixtureRequest) -> Ordering:
    boundaries = [
        Row(team=team, point=json.dumps({"team": team, "step": step}))
        for team, step in request.param
    ]
    return Ordering(("team",), ("step",), tuple(boundaries))


def get_preceding_values(record: dict) -> list[int | None]:
    team_records = [
        other
        for other in RECORDS
        if record["team"] is not None and other["team"] == record["team"]
    ]
    return [other["value"] for other in team_records if other["step"] < record["step"]]


def drop_nulls(values: list[int | None]) -> list[int]:
    return [value for value in values if value is not None]


def test_trailing_aggregates(spark, order):
    df = order.trailing(
        create_small_dataframe(spark, RECORDS, SCHEMA),
        LOOKBACK_ROWS,
        size=F.count("*"),
        top=F.max("value"),
    )
    windows = [get_preceding_values(record)[-LOOKBACK_ROWS:] for record in RECORDS]
    expected = [
        (len(window), max(drop_nulls(window), default=None)) for window in windows
    ]
    assert [
        row[2:] for row in collect_rows(df, "team", "step", "size", "top")
    ] == expected


def test_trailing_counts(spark, order):
    df = order.trailing_counts(
        create_small_dataframe(spark, RECORDS, SCHEMA),
        LOOKBACK_ROWS,
        gains=F.col("value") > 0,
    )
    expected = [
        sum(
            value > 0
            for value in drop_nulls(get_preceding_values(record)[-LOOKBACK_ROWS:])
        )
        for record in RECORDS
    ]
    assert [row[2] for row in collect_rows(df, "team", "step", "gains")] == expected


def test_previous_row(spark, order):
    df = order.previous(create_small_dataframe(spark, RECORDS, SCHEMA), before="value")
    expected = [[None, *get_preceding_values(record)][-1] for record in RECORDS]
    assert [row[2] for row in collect_rows(df, "team", "step", "before")] == expected


def test_running_totals_and_latest_values(spark, order):
    value_col = F.col("value")
    df = order.running(
        create_small_dataframe(spark, RECORDS, SCHEMA),
        totals={"total": value_col},
        latest={"latest": value_col},
    )
    preceding_non_nulls = [
        drop_nulls(get_preceding_values(record)) for record in RECORDS
    ]
    expected = [(sum(values), [None, *values][-1]) for values in preceding_non_nulls]
    assert [
        row[2:] for row in collect_rows(df, "team", "step", "total", "latest")
    ] == expected


def test_tied_rows_share_a_rank(spark, order):
    steps = [1, 1, 1, 11, 40, 40, 41]
    df = order.rank(
        create_small_dataframe(
            spark, [{"team": "hot", "step": step} for step in steps], SCHEMA
        ),
        "rank",
    )
    assert collect_rows(df, "step", "rank") == [
        (step, steps.index(step) + 1) for step in steps
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_skewed_group_is_split_into_small_slices(spark):
    row_count = 30_000
    df = spark.range(row_count).withColumn(
        "team", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    order = Ordering.balanced_on(df, ["team"], ["id"])
    max_slice_size = (
        order.with_slice(df)
        .groupBy("team", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert {boundary.team for boundary in order.cuts} == {-1}
    assert max_slice_size < row_count / 8


@pytest.mark.usefixtures("tiny_slices")
def test_balanced_groups_and_empty_tables_are_not_sliced(spark):
    df = spark.range(30_000).withColumn("team", F.col("id") % 50)
    assert not Ordering.balanced_on(df, ["team"], ["id"]).cuts
    assert not Ordering.balanced_on(df.limit(0), ["team"], ["id"]).cuts


def test_deduplication_by_key_preserves_nulls_and_sums_requested_columns(spark):
    records = [
        {"team": "a", "step": step, "value": value}
        for step, value in [(2, 5), (1, None), (3, 1)]
    ]
    df = create_small_dataframe(spark, records, SCHEMA)
    assert collect_rows(first_per_key(df, ["team"], ["step"]), *SCHEMA) == [
        ("a", 1, None)
    ]
    assert collect_rows(
        last_per_key(df, ["team"], ["step"], summing=["value"]), *SCHEMA
    ) == [("a", 3, 6)]


def test_large_table_is_partitioned_by_row_count_regardless_of_compression(spark):
    df = spark.range(2_000_000).select(
        F.floor(F.col("id") / 100).alias("team"), (F.col("id") % 100).alias("step")
    )
    clustered_df = (
        Ordering.balanced_on(df, ["team"], ["step"])
        .cluster(df)
        .withColumn("task", F.spark_partition_id())
    )
    partitions = (
        clustered_df.groupBy("task")
        .agg(F.count("*").alias("size"), F.count_distinct("team").alias("teams"))
        .collect()
    )
    assert max(partition.size for partition in partitions) < 300_000
    assert (
        sum(partition.size for partition in partitions),
        sum(partition.teams for partition in partitions),
    ) == (2_000_000, 20_000)
