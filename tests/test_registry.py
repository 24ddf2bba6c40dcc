"""Tests for the model registry: run artifacts, best-run selection and model promotion."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import SparkSession

from sideline.jobs import history, scoring, training
from sideline.models import growing
from sideline.models.encoding import Encoding
from sideline.models.growing import ForestSettings
from sideline.models.network import Network, NetworkSettings
from sideline.models.registry import Choice, Registry, RunNotFoundError
from sideline.models.selection import evaluate_runs
from sideline.operators.training_set import training_rows
from sideline.plans import serving
from sideline.schemas import FEATURES
from sideline.sources.seasons import get_season_paths
from sideline.sources.tables import table_path
from tests.builders import (
    register_run,
    make_play,
    make_plays_df,
    collect_rows,
    make_stump,
)

SMALL_FOREST = ForestSettings(trees=5, max_depth=3)


@pytest.fixture
def registry(spark: SparkSession, tmp_path: Path) -> Registry:
    return Registry(spark, str(tmp_path / "registry"))


@pytest.fixture(scope="module")
def tables(
    spark: SparkSession, small_data: str, tmp_path_factory: pytest.TempPathFactory
) -> tuple[str, str]:
    features_path, labels_path = (
        str(tmp_path_factory.mktemp(name)) for name in ("features", "labels")
    )
    history.store_features(spark, table_path(small_data, "plays"), features_path)
    history.store_labels(spark, table_path(small_data, "plays"), labels_path)
    return features_path, labels_path


def test_best_run_requires_model_and_metric_and_breaks_ties_by_recency(registry):
    register_run(registry, None, r2=0.9)
    register_run(registry, make_stump(), experiment="other", r2=0.8)
    worst_run, _, latest_tied_run, _ = (
        register_run(registry, make_stump(), r2=r2)
        for r2 in (0.1, 0.5, 0.5, float("nan"))
    )
    assert registry.best_run().run_id == latest_tied_run.run_id
    assert registry.best_run(Choice(higher_is_better=False)).run_id == worst_run.run_id


def test_best_run_filters_by_stage_or_run_id(registry):
    _, production_id, no_metric_id = (
        register_run(registry, make_stump(), r2=r2).run_id for r2 in (0.9, 0.5, None)
    )
    registry.set_stages({production_id: "production"})
    assert registry.best_run(Choice(stage="production")).run_id == production_id
    assert registry.best_run(Choice(run_id=no_metric_id)).run_id == no_metric_id


def test_missing_experiment_or_model_raises_descriptive_error(registry):
    with pytest.raises(RunNotFoundError, match="there is no experiment 'win_prob'"):
        registry.best_run()
    run = register_run(registry, None, r2=0.9)
    with pytest.raises(
        RunNotFoundError, match="has a stored model and fits .*metric='r2'"
    ):
        registry.best_run()
    with pytest.raises(RunNotFoundError, match="has no stored model"):
        registry.load_model(run.run_id)


def test_network_save_load_round_trip(registry):
    rng = np.random.default_rng(0)
    layers = [
        (rng.normal(size=shape), rng.normal(size=shape[1]))
        for shape in [(2, 3), (3, 1)]
    ]
    network = Network(Encoding(["down", "location=Home"], {"down": 2.5}), layers)
    loaded = registry.load_model(register_run(registry, network).run_id)
    matrix = rng.normal(size=(2, 9))
    assert loaded.encoding == network.encoding
    assert np.array_equal(loaded.predict(matrix), network.predict(matrix))


def test_load_model_rejects_forest_over_node_limit(registry, monkeypatch):
    run = register_run(registry, make_stump())
    monkeypatch.setattr(growing, "MAX_FOREST_NODES", 2)
    with pytest.raises(ValueError, match="has 3 nodes"):
        registry.load_model(run.run_id)


def test_train_forest_logs_params_model_card_and_reproducible_metrics(
    spark, tables, registry
):
    result = training.train_forest(
        spark, *tables, registry.folder, "trial", settings=SMALL_FOREST
    )
    run = registry.runs().first()
    assert (run.run_id, run.experiment, run.status) == (
        result.run.run_id,
        "trial",
        "FINISHED",
    )
    expected_params = {
        "model_type": "forest",
        "n_estimators": "5",
        "random_state": "42",
        "test_size": "0.2",
    }
    assert run.params.items() >= expected_params.items()

    model_card = spark.read.parquet(
        table_path(registry.folder, "model_cards"), recursiveFileLookup=True
    ).first()
    assert [
        field["name"] for field in json.loads(model_card.input_schema)["fields"]
    ] == list(FEATURES)
    assert [list(json.loads(example)) for example in model_card.examples] == [
        list(FEATURES)
    ] * 5

    evaluation = scoring.evaluate_best_run(
        spark, registry.folder, Choice("trial")
    ).first()
    assert evaluation.r2 == pytest.approx(evaluation.recorded_r2)
    assert evaluation.row_count == result.predictions().filter("is_test").count()


def test_train_network_logs_test_and_validation_metrics(spark, small_data, registry):
    training.train_network(
        spark,
        get_season_paths(small_data),
        registry.folder,
        settings=NetworkSettings(epochs=2),
    )
    run, model = registry.load_best(Choice(metric="validation_auc"))
    assert isinstance(model, Network)
    assert run.metrics.keys() >= {
        "log_loss",
        "auc",
        "accuracy",
        "validation_log_loss",
        "validation_accuracy",
    }


def test_train_forest_supports_game_level_holdout_with_original_label_rule(
    spark, tables, registry
):
    holdout = training.HoldoutSettings(
        label_rule="as_written", test_share=0.5, hold_out_games=True
    )
    df = training.train_forest(
        spark, *tables, registry.folder, holdout=holdout, settings=SMALL_FOREST
    ).rows
    assert (
        df.select("game_id", "is_test").distinct().count()
        == df.select("game_id").distinct().count()
    )
    assert df.filter("win = 1 AND NOT posteam_is_home AND copies = 1").isEmpty()


def test_run_is_not_registered_when_model_save_fails(
    spark, tables, registry, monkeypatch
):
    def raise_disk_full(*_: object) -> None:
        raise OSError("the disk is full")

    monkeypatch.setattr(Registry, "save_model", raise_disk_full)
    with pytest.raises(OSError, match="the disk is full"):
        training.train_forest(spark, *tables, registry.folder, settings=SMALL_FOREST)
    assert registry.runs().isEmpty()


def test_models_are_evaluated_in_batches_when_total_nodes_exceed_limit(spark, registry):
    runs = [register_run(registry, make_stump(high=high)) for high in (0.5, 0.75, 1.0)]
    metrics_df = evaluate_runs(
        registry,
        registry.runs(),
        training_rows(make_plays_df(spark, make_play())),
        max_nodes=6,
    )
    assert dict(collect_rows(metrics_df, "run_id", "mse")) == dict(
        zip([run.run_id for run in runs], [0.25, 0.0625, 0])
    )


def test_promotion_archives_previous_model_and_is_idempotent(spark, registry):
    previous_id, tied_id, promoted_id, unstaged_id = (
        register_run(registry, make_stump(high=high)).run_id
        for high in (0.6, 0.9, 0.9, 1.0)
    )
    registry.save_held_out(
        previous_id, training_rows(make_plays_df(spark, make_play()))
    )
    registry.set_stages(
        {previous_id: "production", tied_id: "staging", promoted_id: "staging"}
    )
    expected = {
        previous_id: "archived",
        tied_id: "staging",
        promoted_id: "production",
        unstaged_id: None,
    }
    for old_stage in ("staging", "production"):
        report_df = scoring.promote_best_run(spark, registry.folder)
        assert (
            dict(collect_rows(report_df, "run_id", "old_stage"))[promoted_id]
            == old_stage
        )
        assert dict(collect_rows(registry.runs(), "run_id", "stage")) == expected


def test_score_diff_is_most_important_feature_of_serving_model(spark, medium_data):
    importances = serving.feature_importance(spark, medium_data).collect()
    evaluation = serving.evaluate_best_run(spark, medium_data).first()
    assert sorted(row.feature for row in importances) == sorted(FEATURES)
    assert [(row.row_count, row.base_mse) for row in importances] == [
        pytest.approx((evaluation.row_count, evaluation.mse))
    ] * len(importances)
    assert max(importances, key=lambda row: row.importance).feature == "score_diff"
