"""Model study jobs: hyperparameter search, architecture comparison, feature ablation and backtesting."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sideline.functions.game_state import possession_outcome
from sideline.functions.metrics import metric_aggregates, time_bucket
from sideline.jobs.training import BY_GAME, split_by_game, split_by_play
from sideline.models import studies
from sideline.models.encoding import Encoding
from sideline.models.growing import (
    GAME_INPUT_FOREST_SETTINGS,
    ForestSettings,
    fit_random_forest,
)
from sideline.models.model import Model
from sideline.models.network import NetworkSettings, train_network
from sideline.models.pregame import (
    LINE_AWARE_FEATURES,
    kickoff_probabilities,
    with_spread_line,
)
from sideline.models.registry import Registry, Run
from sideline.models.training import METRICS, register_model, materialize_rows, subset
from sideline.operators.context import (
    PREGAME_FEATURES,
    ROLLING_FEATURES,
    build_enriched_features,
)
from sideline.operators.curves import build_model_curves
from sideline.operators.evaluation import compute_accuracy_by_time
from sideline.operators.predictions import with_correctness
from sideline.operators.training_set import COPIES_COLUMN, expand_copies, training_rows
from sideline.ratings.elo import compute_elo_ratings
from sideline.schemas import FEATURES, PLAY_KEY
from sideline.session import map_concurrently, run_concurrently
from sideline.sources.scratch import materialize
from sideline.sources.seasons import read_seasons
from sideline.sources.tables import replace_table, repartition_small_scan

log = logging.getLogger(__name__)


def study_forest(
    spark: SparkSession,
    seasons: Sequence[str],
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest on season tables of any layout and analyse its predictions on a 20% holdout of plays.

    Writes the ``analysis`` and ``accuracy_by_time`` tables under ``output`` and returns ``analysis``, in which training
    rows have a null prediction.
    """
    rows = _load_study_data(spark, seasons, settings.seed)
    train = rows.filter(F.col("subset") != "test")
    return _write_analysis(
        fit_random_forest(train, Encoding.learn(train, FEATURES), settings),
        rows,
        output,
    )


def study_network(
    spark: SparkSession,
    seasons: Sequence[str],
    output: str,
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the dense network and write the same tables as :func:`study_forest`, using the same test plays."""
    rows = _load_study_data(spark, seasons, settings.seed)
    train = subset(rows, "train")
    return _write_analysis(
        train_network(train, Encoding.learn(train, FEATURES), settings)[-1],
        rows,
        output,
    )


def store_game_curves(
    spark: SparkSession,
    seasons: Sequence[str],
    output: str,
    pattern: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the forest and the network, and write each game's win probability curves for viewing without retraining.

    ``team_match`` is true when ``game_id`` matches the regular expression ``pattern``.
    """
    rows = _load_study_data(spark, seasons, settings.seed).withColumn(
        "is_test", F.col("subset") == "test"
    )
    train_val = rows.filter(~F.col("is_test"))
    train = subset(rows, "train")
    forest, network = run_concurrently(
        spark,
        lambda: fit_random_forest(
            train_val, Encoding.learn(train_val, FEATURES), settings
        ),
        lambda: train_network(
            train, Encoding.learn(train, FEATURES), NetworkSettings(seed=settings.seed)
        )[-1],
    )
    scored = network.score(
        forest.score(repartition_small_scan(rows), "forest_prob"), "network_prob"
    )
    curves = build_model_curves(scored, ["forest", "network"]).withColumn(
        "team_match", F.col("game_id").rlike(pattern)
    )
    play_cols = [
        "game_id",
        "position",
        "play_id",
        "time_seconds_total",
        "posteam_is_home",
        "team_match",
        "is_test",
    ]
    prob_cols = ["forest_prob", "forest_home_prob", "network_prob", "network_home_prob"]
    return replace_table(
        curves.select(*play_cols, *prob_cols).orderBy("game_id", "position"), output
    )


def show_held_out_curve(spark: SparkSession, curves: str, game_id: str) -> DataFrame:
    """Return one game's stored curves, filtered to test plays."""
    return (
        spark.read.parquet(curves)
        .filter(F.col("is_test") & (F.col("game_id") == game_id))
        .orderBy("position")
    )


def list_held_out_games(spark: SparkSession, curves: str, pattern: str) -> DataFrame:
    """Return the sorted game ids that match the regex ``pattern`` and have test plays in the stored curves."""
    matching = spark.read.parquet(curves).filter(
        F.col("is_test") & F.col("game_id").rlike(pattern)
    )
    return matching.select("game_id").distinct().orderBy("game_id")


def _load_study_data(
    spark: SparkSession, seasons: Sequence[str], seed: int
) -> DataFrame:
    plays = read_seasons(spark, seasons)
    for season_count in sorted(plays.groupBy("season").count().collect()):
        log.info("season %d has %d rows", *season_count)
    return split_by_play(training_rows(plays), seed)


def _write_analysis(model: Model, rows: DataFrame, output: str) -> DataFrame:
    rows = rows.withColumn("is_test", F.col("subset") == "test")
    test = rows.filter("is_test")
    train_val = rows.filter(~F.col("is_test"))
    seconds = F.col("time_seconds_total")
    min_seconds, max_seconds = (
        F.lit(bound) for bound in test.agg(F.min(seconds), F.max(seconds)).first()
    )
    scored = with_correctness(
        model.score(repartition_small_scan(test), "prediction").withColumn(
            "actual", F.col("win")
        )
    )
    binned = scored.withColumn(
        "time_bucket", time_bucket(seconds, min_seconds, max_seconds)
    )
    combined = expand_copies(binned.unionByName(train_val, allowMissingColumns=True))
    output_cols = [
        "win",
        "posteam_is_home",
        "time_seconds_total",
        "is_test",
        "prediction",
        "prediction_home",
        "correct",
    ]
    analysis = replace_table(
        combined.select(*PLAY_KEY, *output_cols, "time_bucket"), f"{output}/analysis"
    )

    held_out = analysis.filter("is_test").withColumns(
        {"actual": F.col("win"), "run_id": F.lit("study")}
    )
    log.info(
        "held-out metrics: %s",
        held_out.agg(*metric_aggregates(*METRICS)).first().asDict(),
    )
    replace_table(
        compute_accuracy_by_time(held_out).drop("run_id"), f"{output}/accuracy_by_time"
    )
    return analysis


def track_network_epochs(
    spark: SparkSession,
    seasons: Sequence[str],
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train the network and evaluate it after every epoch to show when it stops improving."""
    rows = split_by_play(training_rows(read_seasons(spark, seasons)), settings.seed)
    train = subset(rows, "train")
    return studies.compute_epoch_history(
        train_network(train, Encoding.learn(train, FEATURES), settings), rows
    )


def search_forest_settings(
    spark: SparkSession,
    plays: str,
    registry: str,
    experiment: str = "forest_search",
    tree_counts: Sequence[int] = studies.TREE_COUNTS,
    depths: Sequence[int] = studies.DEPTHS,
    folds: int = studies.N_FOLDS,
) -> DataFrame:
    """Grid search over tree count and depth, using cross-validation grouped by game.

    Records one run per combination, then refits the best one on all rows and saves the model.
    """
    rows = materialize_rows(training_rows(spark.read.parquet(plays)))
    rank_window = Window.orderBy(F.asc_nulls_last("mse"), "tree_count", "max_depth")
    cv_metrics = studies.cross_validate_forests(rows, tree_counts, depths, folds)
    results = materialize(
        cv_metrics.withColumn("chosen", F.row_number().over(rank_window) == 1), "search"
    )

    run_registry, runs = Registry(spark, registry), []
    for result in results.collect():
        settings = ForestSettings(trees=result.tree_count, max_depth=result.max_depth)
        run = Run(
            experiment,
            settings.params() | {"folds": folds},
            {"mse": result.mse, "r2": result.r2},
        )
        if result.chosen:
            forest = fit_random_forest(rows, Encoding.learn(rows, FEATURES), settings)
            run_registry.save_model(run.run_id, forest, rows.select(*FEATURES))
        runs.append(run)
    run_registry.record(runs)
    return results


def compare_architectures(
    spark: SparkSession, plays: str, registry: str, experiment: str = "architectures"
) -> DataFrame:
    """Rank the random forest, network, boosted trees and a constant baseline by MSE on the same test games."""
    rows = split_by_game(training_rows(spark.read.parquet(plays)))
    scores = studies.evaluate_models(
        studies.fit_architectures(rows), subset(rows, "test")
    )
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("mse"), "model"))
    metrics = [*METRICS, "auc"]
    results = materialize(
        scores.select(
            "model", rank.alias("place"), "test_games", "test_rows", *metrics
        ),
        "board",
    )

    params = {"constant": {"model_type": "constant"}}
    params |= {
        name: settings.params() for name, settings in studies.ARCHITECTURES.items()
    }
    runs = [
        Run(
            experiment,
            params[result.model] | BY_GAME,
            {name: result[name] for name in metrics},
        )
        for result in results.collect()
    ]
    Registry(spark, registry).record(runs)
    return results


def climb_feature_ladder(
    spark: SparkSession, plays: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run a feature ablation: start with the score difference, then add each feature group and evaluate on test games."""
    rows = split_by_game(training_rows(spark.read.parquet(plays)), settings.seed)
    return studies.run_feature_ablation(rows, settings=settings)


def backtest_forest(
    spark: SparkSession,
    plays: str,
    output: str,
    seasons_per_block: int = studies.SEASONS_PER_BLOCK,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run a walk-forward backtest, scoring each block of seasons with a forest trained only on earlier seasons.

    Writes ``predictions`` and the ``by_season`` metrics under ``output`` and returns ``predictions``.
    """
    rows = materialize_rows(training_rows(spark.read.parquet(plays), keep=["season"]))
    scored = expand_copies(
        studies.run_walk_forward_backtest(rows, seasons_per_block, settings)
    )
    output_cols = [*PLAY_KEY, "season", "trained_through", "win", "win_prob"]
    predictions = replace_table(scored.select(*output_cols), f"{output}/predictions")
    by_season = predictions.groupBy("season").agg(
        *metric_aggregates("r2", "mse", prediction="win_prob", actual="win")
    )
    for season_metrics in sorted(
        replace_table(by_season, f"{output}/by_season").collect()
    ):
        log.info("season %d: r2 %s, mse %s", *season_metrics)
    return predictions


def compare_enrichment(
    spark: SparkSession,
    plays: str,
    games: str,
    registry: str,
    experiment: str = "enrichment",
    settings: ForestSettings = GAME_INPUT_FOREST_SETTINGS,
) -> DataFrame:
    """Fit and register one forest on game state features and one on enriched features, and return both predictions."""
    schedule = spark.read.parquet(games)
    features = build_enriched_features(
        spark.read.parquet(plays), schedule, compute_elo_ratings(schedule), "result"
    )
    labels = {
        "win": possession_outcome(F.col("result"), F.col("posteam_is_home")),
        COPIES_COLUMN: F.lit(1).cast("bigint"),
    }
    rows = split_by_game(
        features.filter(F.col("result").isNotNull()).withColumns(labels).drop("result"),
        settings.seed,
    )
    train = subset(rows, "train")
    test = subset(rows, "test")
    feature_sets = {
        "base": list(FEATURES),
        "enriched": [*FEATURES, *PREGAME_FEATURES, *ROLLING_FEATURES],
    }

    def fit_and_register(name: str) -> Model:
        run = Run(experiment, settings.params() | BY_GAME | {"inputs": name})
        forest = fit_random_forest(
            train,
            Encoding.learn(train, feature_sets[name]).filling_from(train),
            settings,
        )
        return register_model(
            Registry(spark, registry), run, forest, feature_sets[name], train, test
        )[1]

    base_model, enriched_model = map_concurrently(spark, fit_and_register, feature_sets)
    scored = enriched_model.score(
        base_model.score(repartition_small_scan(rows), "base_prob"), "enriched_prob"
    )
    return scored.select(*PLAY_KEY, "win", "subset", "base_prob", "enriched_prob")


def predict_from_kickoff(
    spark: SparkSession,
    plays: str,
    games: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit an in-game forest with the spread as a feature and score kickoff states to get pregame win probabilities."""
    schedule = spark.read.parquet(games)
    rows = materialize_rows(
        with_spread_line(training_rows(spark.read.parquet(plays)), schedule)
    )
    return kickoff_probabilities(
        schedule,
        fit_random_forest(rows, Encoding.learn(rows, LINE_AWARE_FEATURES), settings),
    )
