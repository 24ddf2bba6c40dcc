"""Tests for how much data each task rereads at every tree level of a forest, using synthetic data."""

from pyspark.sql import functions as F

from sideline.models.binned import binned_rows
from tests.test_models import INPUTS, make_nonlinear_df


def test_shards_are_bounded_in_size_and_cover_all_rows(spark, monkeypatch):
    monkeypatch.setattr("sideline.models.binned.MAX_ROWS_PER_SHARD", 1_000)
    num_rows = 9_000
    bytes_per_row = len(INPUTS.inputs) + 16
    with binned_rows(
        make_nonlinear_df(spark, seed=1, size=num_rows),
        num_rows,
        INPUTS,
        max_bins=32,
        seed=7,
    ) as binned:
        partition_sizes_df = binned.shards.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("codes") + F.length("sums"))
        )
        partition_bytes = [num_bytes for _, num_bytes in partition_sizes_df.collect()]
    assert sum(partition_bytes) == num_rows * bytes_per_row
    assert max(partition_bytes) <= 1_000 * bytes_per_row
