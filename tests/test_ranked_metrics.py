"""Tests for multi-model metrics computed from predictions packed into arrays, using synthetic data."""

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.models.network import Network
from sideline.models.ranked import packed_predictions
from sideline.models.studies import compute_epoch_history, evaluate_by_subset
from tests.builders import make_forest
from tests.test_models import INPUTS, make_nonlinear_df

ROW_COUNT = 6_000
SPLIT_NODE = {"feature": "x", "threshold": 0.4, "left_child": 1, "right_child": 2}
MODELS = [
    Network(INPUTS, [(np.array([[2.0], [0.001], [1.0]]), np.array([-2.0]))]),
    make_forest([SPLIT_NODE, {"leaf_value": 0.2}, {"leaf_value": 0.7}]),
]


@pytest.fixture
def rows(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> DataFrame:
    """Build wins, losses and ties with unequal sample weights, sized to span six prediction ranges."""
    monkeypatch.setattr("sideline.models.ranked.ROWS_PER_RANGE", ROW_COUNT // 6)
    columns = {
        "win": F.when(F.col("id") % 11 == 0, 0.5).otherwise(F.col("win")),
        "copies": F.col("id") % 3 + 1,
        "subset": F.when(F.col("id") % 5 == 0, "validation").otherwise("train"),
    }
    return make_nonlinear_df(spark, seed=1, size=ROW_COUNT).withColumns(columns)


def test_range_partitioned_metrics_match_row_level_metrics(rows):
    history = {
        (row.epoch, row.subset): row
        for row in compute_epoch_history(MODELS, rows).collect()
    }
    assert len(history) == 4
    for epoch, model in enumerate(MODELS, start=1):
        for expected in evaluate_by_subset(model, rows).collect():
            for metric in ("row_count", "log_loss", "accuracy", "auc"):
                assert history[epoch, expected.subset][metric] == pytest.approx(
                    expected[metric], abs=1e-12
                )


def test_packing_reduces_row_count_and_preserves_total_weight(rows):
    packed_rows = packed_predictions(MODELS, rows, ROW_COUNT).collect()
    assert len(packed_rows) < ROW_COUNT / 20
    assert (
        sum(sum(row.copies) for row in packed_rows)
        == len(MODELS) * rows.agg(F.sum("copies")).first()[0]
    )
