"""Tests for prediction metrics and reports against brute-force reference implementations."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.metrics import TIME_BUCKETS, metric_aggregates, time_bucket
from sideline.operators.auc import compute_approx_auc, compute_exact_auc
from sideline.operators.calibration import (
    apply_calibration,
    fit_isotonic_calibration,
    aggregate_outcomes_by_prediction,
)
from sideline.operators.evaluation import compute_accuracy_by_time, bootstrap_mse
from sideline.plans import evaluation, evaluation_sql, history_sql, inputs
from sideline.schemas import NUMERIC_FEATURES, PREDICTION_LOG_SCHEMA
from sideline.sources.tables import create_small_dataframe
from tests.builders import collect_rows, collect_values
from tests.comparison import assert_matches_sql, run_sql

METRICS = ["row_count", "r2", "mse", "log_loss", "accuracy"]


def make_eval_df(
    spark: SparkSession, *pairs: tuple[float | None, float], run_id: str = "run"
) -> DataFrame:
    records = [
        {"run_id": run_id, "prediction": prediction, "actual": actual}
        for prediction, actual in pairs
    ]
    return create_small_dataframe(
        spark, records, {"run_id": "string", "prediction": "double", "actual": "double"}
    )


def generate_noisy_pairs(count: int, seed: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    probabilities = [round(rng.random(), 2) for _ in range(count)]
    return [
        (prob, 0.5 if rng.random() < 0.05 else float(rng.random() < prob**2))
        for prob in probabilities
    ]


def reference_auc(pairs: list[tuple[float, float]]) -> float:
    positive_scores, negative_scores = (
        [prediction for prediction, actual in pairs if actual == label]
        for label in (1, 0)
    )
    return float(
        np.mean((np.sign(np.subtract.outer(positive_scores, negative_scores)) + 1) / 2)
    )


def test_metrics_match_mllib_evaluators(spark):
    eval_df = make_eval_df(spark, *generate_noisy_pairs(300, seed=1))
    metrics = eval_df.agg(*metric_aggregates("r2", "mse")).first()
    for name in ("r2", "mse"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(labelCol="actual", metricName=name).evaluate(eval_df)
        )
    auc_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="actual", numBins=0
    )
    assert compute_exact_auc(eval_df, ["run_id"]).first().auc == pytest.approx(
        auc_evaluator.evaluate(eval_df.filter("actual != 0.5"))
    )


def test_log_loss_clips_predictions_and_accuracy_counts_ties_as_wins(spark):
    metrics = (
        make_eval_df(spark, (0.0, 1.0), (1.0, 1.0), (0.5, 0.5), (0.49, 0.5))
        .agg(*metric_aggregates(*METRICS))
        .first()
    )
    assert metrics.log_loss == pytest.approx(
        -(math.log(1e-15) + math.log(0.5) + math.log(0.49 * 0.51) / 2) / 4
    )
    assert metrics.accuracy == 0.5


def test_undefined_metrics_are_null(spark):
    assert (
        make_eval_df(spark, (0.2, 1.0), (0.9, 1.0))
        .agg(*metric_aggregates("r2"))
        .first()
        .r2
        is None
    )
    assert tuple(make_eval_df(spark).agg(*metric_aggregates(*METRICS)).first()) == (
        0,
        None,
        None,
        None,
        None,
    )
    assert tuple(
        compute_exact_auc(
            make_eval_df(spark, (0.2, 0.5), (0.9, 1.0)), ["run_id"]
        ).first()
    ) == ("run", 1, 0, 1, None)


def test_weighted_metrics_match_repeated_rows(spark):
    weighted_df = make_eval_df(spark, (0.2, 1.0), (0.3, 0.0)).withColumn(
        "copies", F.when(F.col("actual") == 1, 3).otherwise(1)
    )
    expected = (
        make_eval_df(spark, *[(0.2, 1.0)] * 3, (0.3, 0.0))
        .agg(*metric_aggregates(*METRICS))
        .first()
    )
    assert tuple(
        weighted_df.agg(*metric_aggregates(*METRICS, weight="copies")).first()
    ) == pytest.approx(tuple(expected))


@pytest.mark.parametrize(
    ("low", "high"), [(0, 3600), (7, 3599), (10, 17), (-40, 40), (5, 5)]
)
def test_time_buckets_match_pandas_cut(spark, low, high):
    buckets_df = spark.range(low, high + 1).withColumn(
        "bucket", time_bucket(F.col("id"), F.lit(low), F.lit(high))
    )
    assert collect_values(buckets_df, "bucket", by="id") == list(
        pd.cut(np.arange(low, high + 1), TIME_BUCKETS, labels=False)
    )


def test_accuracy_by_time_includes_empty_buckets(spark):
    eval_df = make_eval_df(spark, (0.9, 1.0), (0.9, 0.0)).withColumn(
        "time_seconds_total", F.lit(60)
    )
    expected = [
        (bucket, 2, 0.5) if bucket == 9 else (bucket, 0, None)
        for bucket in range(TIME_BUCKETS)
    ]
    assert (
        collect_rows(
            compute_accuracy_by_time(eval_df), "time_bucket", "row_count", "accuracy"
        )
        == expected
    )


def test_approx_auc_is_accurate_for_tightly_clustered_predictions(spark):
    pairs = [
        (0.5 + prediction * 1e-9, actual)
        for prediction, actual in generate_noisy_pairs(5_000, seed=2)
    ]
    assert compute_approx_auc(
        make_eval_df(spark, *pairs), ["run_id"]
    ).first().auc == pytest.approx(reference_auc(pairs), abs=0.003)


def test_approx_auc_by_season_is_close_to_exact_auc(spark, dirty_data):
    exact_table = run_sql(evaluation_sql.EXACT_AUC_BY_SEASON, dirty_data)
    expected = sorted(tuple(row.values()) for row in exact_table.to_pylist())
    approx_rows = collect_rows(
        evaluation.approx_auc_by_season(spark, dirty_data), *exact_table.column_names
    )
    assert approx_rows == [pytest.approx(row, abs=0.003) for row in expected]


def test_bootstrap_matches_clustered_standard_error(spark, medium_data):
    eval_pdf = (
        run_sql(evaluation_sql.PREDICTIONS_WITH_TRUTH, medium_data)
        .to_pandas()
        .dropna(subset="actual")
    )
    eval_pdf["error"] = (eval_pdf["actual"] - eval_pdf["prediction"]) ** 2
    runs = [
        run
        for run in evaluation.metric_confidence(spark, medium_data).collect()
        if run.game_count >= 30
    ]
    assert runs
    for run in runs:
        game_errors = (
            eval_pdf[eval_pdf["run_id"] == run.run_id]
            .groupby("game_id")["error"]
            .agg(["sum", "count"])
        )
        mse = game_errors["sum"].sum() / game_errors["count"].sum()
        std_error = (
            np.linalg.norm(game_errors["sum"] - game_errors["count"] * mse)
            / game_errors["count"].sum()
        )
        assert (run.game_count, run.mse) == pytest.approx((len(game_errors), mse))
        assert run.std_error == pytest.approx(std_error, rel=0.2)
        assert (run.mse_low, run.mse_high) == pytest.approx(
            (mse - 1.96 * std_error, mse + 1.96 * std_error), abs=0.8 * std_error
        )


def test_bootstrap_of_single_game_has_zero_variance(spark):
    run = bootstrap_mse(
        make_eval_df(spark, (0.5, 1.0), (1.0, 1.0)).withColumn("game_id", F.lit("g"))
    ).first()
    assert (run.mse_low, run.mse, run.mse_high, run.std_error) == pytest.approx(
        (0.125, 0.125, 0.125, 0)
    )


def reference_isotonic_fit(counts: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Fit isotonic regression: fit[i] is the max over start <= i of the min weighted mean over end >= i."""
    cum_wins, cum_counts = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts * rates, counts)
    )
    fit = np.zeros(len(counts))
    for start in range(len(counts)):
        means = (cum_wins[start + 1 :] - cum_wins[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return fit


@pytest.mark.usefixtures("tiny_slices")
def test_partitioned_calibration_matches_reference_isotonic_fit(spark, dirty_data):
    result_df = evaluation.recalibrate_predictions(spark, dirty_data)
    assert_matches_sql(
        result_df.drop("calibrated"), evaluation_sql.WIN_RATE_BY_PREDICTION, dirty_data
    )
    for _, run_pdf in result_df.toPandas().sort_values("prediction").groupby("run_id"):
        expected = reference_isotonic_fit(
            run_pdf["row_count"].to_numpy(), run_pdf["win_rate"].to_numpy()
        )
        np.testing.assert_allclose(run_pdf["calibrated"], expected, atol=1e-9)


def test_calibration_is_step_function_covering_unseen_predictions(spark):
    calibration_df = fit_isotonic_calibration(
        aggregate_outcomes_by_prediction(
            make_eval_df(spark, (0.2, 0.5), (0.4, 0.0), (0.8, 1.0))
        )
    )
    predictions_df = make_eval_df(
        spark,
        *[(prediction, 0.0) for prediction in (None, -1.0, 0.0, 0.79, 0.8, 1.0, 1.5)],
    )
    calibrated_df = apply_calibration(predictions_df, calibration_df)
    assert collect_values(calibrated_df, "calibrated", by="prediction") == [
        None,
        None,
        0.25,
        0.25,
        1,
        1,
        None,
    ]
    assert (
        apply_calibration(
            make_eval_df(spark, (0.3, 0.0), run_id="other"), calibration_df
        )
        .first()
        .calibrated
        is None
    )


def test_calibrated_predictions_preserve_rows_and_are_monotonic(spark, dirty_data):
    result_df = evaluation.calibrated_predictions(spark, dirty_data)
    assert_matches_sql(
        result_df.select(*PREDICTION_LOG_SCHEMA),
        "SELECT * FROM prediction_log",
        dirty_data,
    )
    result_pdf = result_df.drop("predicted_at").toPandas()
    assert result_pdf["calibrated"].notna().equals(result_pdf["win_prob"].between(0, 1))
    assert (
        result_pdf.dropna()
        .sort_values("win_prob")
        .groupby("run_id")["calibrated"]
        .is_monotonic_increasing.all()
    )


def test_feature_quantiles_are_within_rank_error(spark, dirty_data):
    features_pdf = run_sql(
        history_sql.features_sql("plays", "season"), dirty_data
    ).to_pandas()
    features_by_scope = {"all": features_pdf} | {
        str(season): season_pdf for season, season_pdf in features_pdf.groupby("season")
    }
    quantiles = inputs.feature_quantiles(spark, dirty_data).collect()
    assert len(quantiles) == len(features_by_scope) * len(NUMERIC_FEATURES) * 5
    for scope, feature, percentile, row_count, value in quantiles:
        values = features_by_scope[scope][feature].to_numpy()
        assert row_count == len(values) and value in values
        assert (
            np.mean(values < value) - 0.005
            <= percentile / 100
            <= np.mean(values <= value) + 0.005
        )
