"""Tests that training, iterative and stateful jobs complete on empty tables and return no rows or null metrics."""

import pytest

from sideline.plans import enrichment, evaluation, history, live, serving, training
from tests.samples import make_empty_copy


@pytest.fixture(scope="module")
def no_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_empty_copy(small_data, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        history.load_seasons,
        enrichment.enriched_features,
        evaluation.recalibrate_predictions,
        serving.feature_importance,
        training.forest_study,
        training.retrain_on_live_games,
        live.retrain_and_serve,
        live.live_enriched_scoring,
        live.stream_swing_alerts,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, no_data, query):
    result_df = query(spark, no_data)
    assert result_df.isEmpty()
    assert "void" not in dict(result_df.dtypes).values()


@pytest.mark.parametrize(
    ("query", "lines"),
    [
        (serving.evaluate_best_run, 1),
        (serving.stored_model_leaderboard, 6),
        (training.compare_architectures, 4),
        (training.forest_parameter_search, 6),
    ],
)
def test_reports_keep_rows_with_null_metrics(spark, no_data, query, lines):
    assert [(row.mse, row.r2) for row in query(spark, no_data).collect()] == [
        (None, None)
    ] * lines
