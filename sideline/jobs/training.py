"""Jobs that train a model and save it to the run registry for the scoring jobs to load."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.splits import SEED, TEST_FRACTION, is_held_out, assign_subset
from sideline.models import network
from sideline.models.encoding import Encoding
from sideline.models.growing import (
    BoostingSettings,
    ForestSettings,
    fit_boosted_trees,
    fit_random_forest,
)
from sideline.models.model import Model
from sideline.models.network import NetworkSettings
from sideline.models.pregame import (
    PREGAME_FEATURES,
    fit_pregame,
    build_pregame_features,
)
from sideline.models.registry import DEFAULT_EXPERIMENT, Registry, Run
from sideline.models.studies import evaluate_by_subset
from sideline.models.training import METRICS, register_model, materialize_rows, subset
from sideline.operators.labels import label_column
from sideline.operators.training_set import expand_copies, join_labels, training_rows
from sideline.ratings.elo import compute_elo_ratings
from sideline.schemas import FEATURE_TABLE_SCHEMA, FEATURES, PLAY_KEY
from sideline.session import map_concurrently
from sideline.sources.seasons import read_seasons
from sideline.sources.tables import repartition_small_scan

NETWORK_METRICS = (*METRICS, "auc")
PREGAME_EXPERIMENT = "pregame"
PREGAME_TEST_SEASONS = 4


@dataclass(frozen=True)
class TrainingResult:
    """A recorded run, its model as loaded from the registry, and its training and evaluation rows."""

    run: Run
    model: Model = field(repr=False)
    rows: DataFrame = field(repr=False)

    def predictions(self) -> DataFrame:
        """Return all rows with their ``win_prob``. Duplicate rows are scored once and then expanded."""
        return expand_copies(self.model.score(repartition_small_scan(self.rows)))


@dataclass(frozen=True)
class HoldoutSettings:
    """Label rule and train/test split settings for a forest. Holding out whole games gives a stricter evaluation."""

    label_rule: str = "possession"
    test_share: float = TEST_FRACTION
    hold_out_games: bool = False

    def is_test(self, seed: int) -> Column:
        """Return a boolean column that is true for test rows."""
        return is_held_out(
            *(["game_id"] if self.hold_out_games else PLAY_KEY),
            test_share=self.test_share,
            seed=seed
        )

    def params(self) -> dict[str, object]:
        """Return the settings as run parameters for the registry."""
        split_by = "game" if self.hold_out_games else "play"
        return {
            "test_size": self.test_share,
            "split_by": split_by,
            "label_rule": self.label_rule,
        }


BY_PLAY = HoldoutSettings().params()
BY_GAME = HoldoutSettings(hold_out_games=True).params()


def split_by_game(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each row a train/validation/test ``subset`` by game and materialize the result."""
    return materialize_rows(
        rows.withColumn("subset", assign_subset("game_id", seed=seed))
    )


def split_by_play(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each row a train/validation/test ``subset`` by play key and materialize the result."""
    return materialize_rows(
        rows.withColumn("subset", assign_subset(*PLAY_KEY, seed=seed))
    )


def train_forest(
    spark: SparkSession,
    features: str,
    labels: str,
    registry: str,
    experiment: str = DEFAULT_EXPERIMENT,
    holdout: HoldoutSettings = HoldoutSettings(),
    settings: ForestSettings = ForestSettings(),
) -> TrainingResult:
    """Join the feature and label tables, hold out a test set, fit a random forest on the rest and record the run."""
    return train_forests(
        spark, features, labels, registry, [settings], experiment, holdout
    )[0]


def train_forests(
    spark: SparkSession,
    features: str,
    labels: str,
    registry: str,
    candidates: Sequence[ForestSettings],
    experiment: str = DEFAULT_EXPERIMENT,
    holdout: HoldoutSettings = HoldoutSettings(),
) -> list[TrainingResult]:
    """Train each candidate as in :func:`train_forest`, on a shared split that uses the first candidate's seed."""
    runs = [
        Run(experiment, settings.params() | holdout.params()) for settings in candidates
    ]
    outcomes = spark.read.parquet(labels).select(
        *PLAY_KEY, F.col(label_column(holdout.label_rule)).alias("win")
    )
    joined = join_labels(
        spark.read.parquet(features).select(*FEATURE_TABLE_SCHEMA), outcomes
    )
    rows = materialize_rows(
        joined.withColumn("is_test", holdout.is_test(candidates[0].seed))
    )
    train = rows.filter(~F.col("is_test"))
    test = rows.filter("is_test")
    encoding = Encoding.learn(train, FEATURES)

    def fit_and_register(index: int) -> TrainingResult:
        forest = fit_random_forest(train, encoding, candidates[index])
        return TrainingResult(
            *register_model(
                Registry(spark, registry), runs[index], forest, FEATURES, train, test
            ),
            rows
        )

    return map_concurrently(spark, fit_and_register, range(len(candidates)))


def train_network(
    spark: SparkSession,
    seasons: Sequence[str],
    registry: str,
    experiment: str = DEFAULT_EXPERIMENT,
    settings: NetworkSettings = NetworkSettings(),
) -> TrainingResult:
    """Fit the dense network on season tables of any layout, and register it with its validation and test metrics."""
    run = Run(experiment, settings.params() | BY_PLAY)
    rows = split_by_play(training_rows(read_seasons(spark, seasons)), settings.seed)
    train = subset(rows, "train")
    model = network.train_network(train, Encoding.learn(train, FEATURES), settings)[-1]

    def evaluate(saved_model: Model, test: DataFrame) -> dict[str, float | None]:
        report = evaluate_by_subset(
            saved_model, subset(rows, "validation").union(test.select(*rows.columns))
        ).collect()
        prefixes = {"test": "", "validation": "validation_"}
        metrics = {
            prefixes[row.subset] + name: row[name]
            for row in report
            for name in NETWORK_METRICS
        }
        return dict.fromkeys(METRICS) | metrics

    registered = register_model(
        Registry(spark, registry),
        run,
        model,
        FEATURES,
        train,
        subset(rows, "test"),
        evaluate,
    )
    return TrainingResult(*registered, rows)


def train_boosted_trees(
    spark: SparkSession,
    plays: str,
    registry: str,
    experiment: str = DEFAULT_EXPERIMENT,
    settings: BoostingSettings = BoostingSettings(),
) -> TrainingResult:
    """Fit gradient-boosted trees, evaluate them on held-out games, and record the run."""
    run = Run(experiment, settings.params() | BY_GAME)
    rows = split_by_game(training_rows(spark.read.parquet(plays)), settings.seed)
    train = subset(rows, "train")
    model = fit_boosted_trees(
        train, subset(rows, "validation"), Encoding.learn(train, FEATURES), settings
    )
    return TrainingResult(
        *register_model(
            Registry(spark, registry), run, model, FEATURES, train, subset(rows, "test")
        ),
        rows
    )


def train_pregame(
    spark: SparkSession,
    games: str,
    registry: str,
    experiment: str = PREGAME_EXPERIMENT,
    test_seasons: int = PREGAME_TEST_SEASONS,
) -> TrainingResult:
    """Fit the pregame home win probability model, evaluate it on the latest seasons, and record the run."""
    schedule = spark.read.parquet(games)
    return register_pregame(
        schedule,
        compute_elo_ratings(schedule),
        Registry(spark, registry),
        experiment,
        test_seasons,
    )


def register_pregame(
    games: DataFrame,
    ratings: DataFrame,
    registry: Registry,
    experiment: str = PREGAME_EXPERIMENT,
    test_seasons: int = PREGAME_TEST_SEASONS,
) -> TrainingResult:
    """Fit and register the pregame model as in :func:`train_pregame`, using precomputed Elo ratings."""
    run = Run(
        experiment,
        {"model_type": "logistic", "test_seasons": test_seasons, "random_state": SEED},
    )
    latest_seasons = (
        games.select("season").distinct().orderBy(F.desc("season")).take(test_seasons)
    )
    is_test = F.col("season").isin([row.season for row in latest_seasons])
    rows = materialize_rows(
        build_pregame_features(games, ratings).withColumn("is_test", is_test)
    )
    labelled = rows.filter(F.col("win").isNotNull())
    train = labelled.filter(~F.col("is_test"))
    test = labelled.filter("is_test")
    return TrainingResult(
        *register_model(
            registry, run, fit_pregame(train), PREGAME_FEATURES, train, test
        ),
        rows
    )
