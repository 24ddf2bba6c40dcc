"""End-to-end tests for the training jobs: row preservation, holdout isolation and held-out prediction quality."""

import math

import numpy as np
import pandas as pd
import pytest

from sideline.functions.splits import assign_fold
from sideline.jobs import retraining, workflow
from sideline.jobs import studies as study_jobs
from sideline.jobs import training as training_jobs
from sideline.models import studies
from sideline.models.encoding import Encoding
from sideline.models.growing import ForestSettings, fit_random_forest
from sideline.models.network import NetworkSettings
from sideline.models.registry import Choice, Registry
from sideline.operators.training_set import training_rows
from sideline.plans import (
    enrichment_sql,
    feed_sql,
    history_sql,
    live,
    live_sql,
    training,
)
from sideline.schemas import FEATURES, MESSAGES_SCHEMA, PLAY_KEY
from sideline.sources.tables import table_path
from sideline.streaming.runner import CATCH_UP
from tests.builders import (
    land_records,
    make_message,
    make_play,
    make_plays_df,
    collect_rows,
)
from tests.comparison import assert_matches_sql, run_sql

LABELLED_KEYS_SQL = f"SELECT game_id, play_id, win FROM ({history_sql.TRAINING_SET})"


def r2(rows: pd.DataFrame, prediction: str = "win_prob") -> float:
    return 1 - np.mean((rows["win"] - rows[prediction]) ** 2) / np.var(rows["win"])


def log_loss(rows: pd.DataFrame) -> float:
    return -np.mean(
        rows["win"] * np.log(rows["win_prob"])
        + (1 - rows["win"]) * np.log(1 - rows["win_prob"])
    )


def auc(rows: pd.DataFrame) -> float:
    non_ties = rows[rows["win"] != 0.5]
    ranks = non_ties["win_prob"].rank()
    is_win = non_ties["win"] == 1
    return (ranks[is_win].mean() - (is_win.sum() + 1) / 2) / (~is_win).sum()


def test_forest_training_preserves_rows_and_reports_holdout_r2(spark, dirty_data):
    result_df = training.train_forest(spark, dirty_data)
    assert_matches_sql(
        result_df.select(*PLAY_KEY, "win"), LABELLED_KEYS_SQL, dirty_data
    )
    rows = result_df.toPandas()
    test_fraction_by_play = rows.groupby(PLAY_KEY)["is_test"].mean()
    assert test_fraction_by_play.isin([0, 1]).all()
    assert test_fraction_by_play.mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(test_fraction_by_play))
    )
    assert rows["win_prob"].between(0, 1).all()
    assert rows["test_r2"].unique() == pytest.approx([r2(rows[rows["is_test"]])])
    assert rows["test_r2"][0] > 0.2


@pytest.mark.parametrize("study", [training.forest_study, training.network_study])
def test_study_analyses_exactly_the_held_out_plays(spark, medium_data, study):
    rows = study(spark, medium_data).toPandas()
    test_rows = rows[rows["is_test"]]
    analysis_columns = ["prediction", "prediction_home", "correct", "time_bucket"]
    assert rows["game_id"].min().startswith("1999")
    assert rows.loc[~rows["is_test"], analysis_columns].isna().all(axis=None)
    assert (
        test_rows["prediction_home"]
        == test_rows["prediction"].where(
            test_rows["posteam_is_home"], 1 - test_rows["prediction"]
        )
    ).all()
    assert (
        test_rows["correct"]
        == ((test_rows["prediction"] >= 0.5) == (test_rows["win"] >= 0.5))
    ).all()
    assert (
        test_rows["time_bucket"]
        == pd.cut(test_rows["time_seconds_total"], 20, labels=False)
    ).all()
    assert r2(test_rows, "prediction") > 0.2 and test_rows["correct"].mean() > 0.68


def test_network_generalises_and_epoch_history_matches_predictions(spark, medium_data):
    rows = training.train_network(spark, medium_data).toPandas()
    assert (rows.groupby(PLAY_KEY)["subset"].nunique() == 1).all()
    test_rows = rows[rows["subset"] == "test"]
    assert log_loss(test_rows) < 0.62 and auc(test_rows) > 0.75

    history = (
        training.network_epoch_history(spark, medium_data)
        .toPandas()
        .set_index(["subset", "epoch"])
    )
    assert len(history) == 60
    assert (
        history.loc[("train", 30), "log_loss"] < history.loc[("train", 1), "log_loss"]
    )
    for subset in ("train", "validation"):
        subset_rows = rows[rows["subset"] == subset]
        final_epoch = history.loc[(subset, 30)]
        assert (final_epoch["row_count"], final_epoch["log_loss"]) == pytest.approx(
            (len(subset_rows), log_loss(subset_rows))
        )
        assert final_epoch["auc"] == pytest.approx(auc(subset_rows), abs=0.005)


def test_network_run_records_test_and_validation_metrics_of_saved_model(
    spark, small_data, tmp_path
):
    season_paths = [table_path(small_data, "plays")]
    trained = training_jobs.train_network(
        spark, season_paths, str(tmp_path), settings=NetworkSettings(epochs=2)
    )
    rows = trained.predictions().toPandas()
    recorded_metrics = Registry(spark, str(tmp_path)).best_run().metrics
    for subset, prefix in {"test": "", "validation": "validation_"}.items():
        for metric in (r2, log_loss, auc):
            assert recorded_metrics[prefix + metric.__name__] == pytest.approx(
                metric(rows[rows["subset"] == subset])
            )


def test_boosted_trees_generalise_to_unseen_games(spark, large_data):
    result_df = training.train_boosted_trees(spark, large_data)
    assert_matches_sql(
        result_df.select(*PLAY_KEY, "win"), LABELLED_KEYS_SQL, large_data
    )
    rows = result_df.toPandas()
    assert (rows.groupby("game_id")["subset"].nunique() == 1).all()
    assert rows["win_prob"].between(0, 1).all()
    assert r2(rows[rows["subset"] == "test"]) >= 0.15


def test_grid_search_mse_matches_independent_cross_validation(spark, small_data):
    mse_by_params = {
        row[:2]: row.mse
        for row in training.forest_parameter_search(spark, small_data).collect()
    }
    assert set(mse_by_params) == {
        (trees, depth) for trees in (20, 100) for depth in (3, 6, 10)
    }
    labelled_df = training_rows(spark.read.parquet(table_path(small_data, "plays")))
    fold_col = assign_fold("game_id", folds=3)
    predictions = []
    for fold_id in range(3):
        train_df = labelled_df.filter(fold_col != fold_id)
        forest = fit_random_forest(
            train_df,
            Encoding.learn(train_df, FEATURES),
            ForestSettings(trees=20, max_depth=3),
        )
        predictions.append(
            forest.score(labelled_df.filter(fold_col == fold_id)).toPandas()
        )
    predictions = pd.concat(predictions)
    squared_errors = (predictions["win"] - predictions["win_prob"]) ** 2
    assert mse_by_params[20, 3] == pytest.approx(
        np.average(squared_errors, weights=predictions["copies"])
    )


def test_grid_search_records_every_run_and_saves_best_model(
    spark, medium_data, tmp_path
):
    plays_path = table_path(medium_data, "plays")
    results = study_jobs.search_forest_settings(
        spark, plays_path, str(tmp_path), "search", (2, 10), (1, 4)
    ).collect()
    assert {row.row_count for row in results} == {
        run_sql(LABELLED_KEYS_SQL, medium_data).num_rows
    }
    [best_result] = [row for row in results if row.chosen]
    assert best_result.mse == min(row.mse for row in results) and best_result.r2 > 0.1

    registry = Registry(spark, str(tmp_path))
    run, forest = registry.load_best(Choice("search"))
    assert (registry.runs().count(), registry.loadable(registry.runs()).count()) == (
        4,
        1,
    )
    assert run.metrics["r2"] == best_result.r2
    assert (len(forest.roots), forest.depths.max()) == (
        best_result.tree_count,
        best_result.max_depth,
    )


def test_every_architecture_beats_constant_baseline(spark, medium_data, tmp_path):
    leaderboard = study_jobs.compare_architectures(
        spark, table_path(medium_data, "plays"), str(tmp_path)
    ).toPandas()
    *fitted_models, baseline = leaderboard.sort_values("place").itertuples()
    assert len(leaderboard[["test_games", "test_rows"]].drop_duplicates()) == 1
    assert (baseline.model, baseline.auc) == ("constant", 0.5) and baseline.r2 <= 0
    assert {row.model for row in fitted_models if row.r2 > 0.1 and row.auc > 0.72} == {
        "forest",
        "network",
        "boosted",
    }
    assert Registry(spark, str(tmp_path)).runs().count() == 4


def test_feature_ablation_reports_mse_gain_per_step(spark, medium_data):
    steps = training.feature_ladder(spark, medium_data).toPandas().sort_values("step")
    assert list(steps["feature_count"]) == [1, 4, 7, 9, 13]
    np.testing.assert_allclose(steps["mse_gain"], -steps["mse"].diff())
    assert steps["r2"].between(0.1, 0.6).all()


def test_backtest_does_not_leak_test_seasons_into_training(spark):
    results = {2001: 3, 2002: 3, 2005: -3, 2006: -3, 2009: 0}
    records = [
        make_play(n, game_id=str(year), season=year, result=results[year])
        for year in results
        for n in range(99)
    ]
    scored_df = studies.run_walk_forward_backtest(
        training_rows(make_plays_df(spark, *records), ["season"]),
        2,
        ForestSettings(trees=20),
    )
    predictions = collect_rows(
        scored_df.select("season", "trained_through", "win_prob").distinct(), "*"
    )
    assert predictions == [
        (2005, 2002, 1),
        (2006, 2002, 1),
        pytest.approx((2009, 2006, 0.5), abs=0.05),
    ]


def test_backtest_covers_all_later_seasons(spark, large_data):
    result_df = training.walk_forward_backtest(spark, large_data)
    assert_matches_sql(
        result_df.select(*PLAY_KEY, "win"),
        f"{LABELLED_KEYS_SQL} WHERE game_id >= '2009'",
        large_data,
    )
    rows = result_df.toPandas()
    assert (rows["season"] - rows["trained_through"]).between(1, 3).all()
    assert 0.15 <= r2(rows) <= 0.6


def test_enriched_model_keeps_rows_with_missing_values(spark, dirty_data):
    result_df = training.train_enriched_model(spark, dirty_data)
    labelled_sql = f"SELECT game_id, play_id FROM ({history_sql.MERGED_PLAYS}) WHERE result IS NOT NULL"
    enriched_sql = f"SELECT game_id, play_id FROM ({enrichment_sql.ENRICHED_FEATURES})"
    assert_matches_sql(
        result_df.select(*PLAY_KEY),
        f"{labelled_sql} INTERSECT {enriched_sql}",
        dirty_data,
    )
    rows = result_df.toPandas()
    train_rows = rows[rows["subset"] == "train"]
    assert r2(train_rows, "enriched_prob") > r2(train_rows, "base_prob") + 0.05
    for column in ("base_prob", "enriched_prob"):
        assert rows[column].between(0, 1).all()
        assert (
            auc(rows[rows["subset"] != "train"].rename(columns={column: "win_prob"}))
            > 0.7
        )


def test_pregame_model_beats_mean_baseline_on_latest_seasons(spark, large_data):
    games = training.pregame_model(spark, large_data).toPandas()
    assert games["home_win_prob"].between(0, 1).all() and games["home_win"].isna().any()
    assert games["is_test"].equals(games["game_id"] >= "2022")
    test_games = games[games["is_test"]].dropna()
    train_mean = games.loc[~games["is_test"], "home_win"].mean()
    assert np.mean(
        (test_games["home_win"] - test_games["home_win_prob"]) ** 2
    ) < 0.97 * np.mean((test_games["home_win"] - train_mean) ** 2)


def test_kickoff_win_probabilities_correlate_with_spread_line(spark, large_data):
    kickoff_probs = training.pregame_from_kickoff_state(spark, large_data).toPandas()
    games = kickoff_probs.merge(
        pd.read_parquet(table_path(large_data, "games")), how="outer"
    )
    np.testing.assert_allclose(
        games["home_win_prob"],
        (games["home_ball_prob"] + 1 - games["away_ball_prob"]) / 2,
    )
    assert games["home_win_prob"].between(0, 1).all()
    assert (
        games.groupby(["spread_line", "location"])["home_win_prob"].nunique() == 1
    ).all()
    assert games["home_win_prob"].corr(games["spread_line"]) > 0.5
    favourite_probs, underdog_probs = (
        games.query(condition)["home_win_prob"]
        for condition in ("spread_line >= 7", "spread_line <= -7")
    )
    assert favourite_probs.mean() - underdog_probs.mean() >= 0.15


def test_stored_curves_are_ordered_by_time_remaining_and_queryable(
    spark, small_data, tmp_path
):
    curves_path = str(tmp_path / "curves")
    points = study_jobs.store_game_curves(
        spark, [table_path(small_data, "plays")], curves_path, "^20[01][0-4]"
    ).toPandas()
    points = points.sort_values(
        ["game_id", "time_seconds_total", "play_id"], ascending=[True, False, True]
    )
    assert (points["position"] == points.groupby("game_id").cumcount() + 1).all()
    for model in ("forest", "network"):
        posteam_prob = points[f"{model}_prob"]
        assert (
            points[f"{model}_home_prob"]
            == posteam_prob.where(points["posteam_is_home"], 1 - posteam_prob)
        ).all()
        assert posteam_prob.between(0, 1).all()
    game_ids = sorted(set(points.query("is_test and team_match")["game_id"]))
    assert 0 < len(game_ids) < points["game_id"].nunique()
    assert [
        row.game_id
        for row in study_jobs.list_held_out_games(
            spark, curves_path, "^20[01][0-4]"
        ).collect()
    ] == game_ids
    positions = [
        row.position
        for row in study_jobs.show_held_out_curve(
            spark, curves_path, game_ids[0]
        ).collect()
    ]
    assert positions == list(
        points.loc[points["is_test"] & (points["game_id"] == game_ids[0]), "position"]
    )


def test_forest_retrained_on_live_games_is_staged_only_if_it_beats_serving_model(
    spark, medium_data, tmp_path
):
    table_paths = [
        table_path(medium_data, name)
        for name in ("plays", "games", "play_messages", "feed_snapshots")
    ]
    result_df = retraining.retrain_on_live_games(
        spark, *table_paths, medium_data, str(tmp_path)
    )
    live_rows_sql = f"""(
        SELECT 'feed' AS source, game_id, play_id FROM ({feed_sql.TRAINING_ROWS})
        UNION ALL SELECT 'messages', game_id, play_id FROM ({live_sql.UPSERTED_PLAYS})
    ) JOIN games USING (game_id) WHERE result IS NOT NULL"""
    latest_season_sql = f"SELECT source, game_id, play_id FROM {live_rows_sql} QUALIFY season = max(season) OVER ()"
    assert_matches_sql(
        result_df.select("source", *PLAY_KEY), latest_season_sql, medium_data
    )
    rows = result_df.toPandas()
    labelled_count = sum(
        run_sql(sql, medium_data).num_rows
        for sql in (LABELLED_KEYS_SQL, f"SELECT 1 FROM {live_rows_sql}")
    )
    assert set(rows["train_rows"]) == {labelled_count - len(rows)}
    is_better = r2(rows, "new_prob") > r2(rows, "serving_prob")
    registry_copy = Registry(spark, str(tmp_path / "registry"))
    [run] = registry_copy.loadable(registry_copy.runs()).collect()
    assert set(rows["staged"]) == {is_better} and run.stage == (
        "staging" if is_better else None
    )
    assert run.metrics["serving_mse"] == pytest.approx(
        np.mean((rows["win"] - rows["serving_prob"]) ** 2)
    )


def test_restarted_workflow_serves_previously_selected_run(spark, small_data, tmp_path):
    plays_path = table_path(small_data, "plays")
    workspace = str(tmp_path / "workspace")
    run_ids = set()
    for i in range(2):
        source = land_records(
            spark, tmp_path / "topic", [make_message(i, make_play(i))], MESSAGES_SCHEMA
        )
        served = workflow.retrain_and_serve(
            spark, plays_path, source, workspace, [2], CATCH_UP
        )
        run_ids.add(served.run.run_id)
    assert len(run_ids) == Registry(spark, f"{workspace}/registry").runs().count() == 1
    assert (
        collect_rows(served.predictions, "play_id") == [(0,), (1,)]
        and served.run.params["non_finite_rows"] == "0"
    )


def test_retrained_model_scores_every_valid_message(spark, medium_data):
    result_df = live.retrain_and_serve(spark, medium_data)
    valid_messages_sql = (
        f"SELECT message_id, game_id, play_id FROM ({live_sql.MESSAGE_FEATURES})"
    )
    assert_matches_sql(
        result_df.select("message_id", *PLAY_KEY), valid_messages_sql, medium_data
    )
    rows = result_df.toPandas().merge(
        run_sql(live_sql.MESSAGE_FEATURES, medium_data).to_pandas()
    )
    assert set(rows["max_depth"]) == {8} and rows["test_r2"].min() > 0.2
    assert (
        rows.query("score_diff > 7")["win_prob"].mean()
        > rows.query("score_diff < -7")["win_prob"].mean() + 0.3
    )


def test_enriched_live_scoring_covers_both_sources_and_decays_pregame_weight(
    spark, medium_data
):
    result_df = live.live_enriched_scoring(spark, medium_data)
    sources = {
        "messages": live_sql.MESSAGE_FEATURES,
        "feed": live_sql.FIRST_SCORABLE_FEATURES,
    }
    selects = [
        f"SELECT '{name}' AS source, game_id, play_id FROM ({sql})"
        for name, sql in sources.items()
    ]
    expected_sql = " UNION ALL ".join(selects)
    assert_matches_sql(result_df.select("source", *PLAY_KEY), expected_sql, medium_data)
    rows = result_df.toPandas()
    kickoff_rows = rows.query("qtr == 1 and time_seconds == 900")
    later_quarter_rows = rows.query("qtr > 1")
    assert len(kickoff_rows) and kickoff_rows["blended_prob"].equals(
        kickoff_rows["pregame_prob"]
    )
    assert later_quarter_rows["blended_prob"].equals(later_quarter_rows["ingame_prob"])
    assert (rows.groupby("source")["pregame_prob"].nunique() > 1).all()
    assert later_quarter_rows["win_prob"].corr(later_quarter_rows["score_diff"]) > 0.6
