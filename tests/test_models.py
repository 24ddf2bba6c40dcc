"""Unit tests for feature encoding, tree ensembles and the neural network, using synthetic data."""

import math
import random
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.growing import (
    BoostingSettings,
    ForestSettings,
    from_mllib,
    fit_boosted_trees,
    fit_random_forest,
)
from sideline.models.importance import permutation_importance
from sideline.models.network import (
    Network,
    NetworkSettings,
    loss_gradient,
    train_network,
)
from sideline.models.studies import compute_epoch_history
from sideline.models.training import evaluate_model
from sideline.schemas import MissingColumnsError
from sideline.sources.tables import create_small_dataframe
from tests.builders import Record, make_forest, collect_rows, make_stump

INPUTS = Encoding(["x", "y", "noise"])
SMALL_FOREST = ForestSettings(trees=10)
QUICK_NETWORK = NetworkSettings(epochs=6, batch_size=32, learning_rate=0.02)
TRAINERS = {
    "forest": lambda df: fit_random_forest(df, INPUTS, SMALL_FOREST),
    "boosted": lambda df: fit_boosted_trees(df, df, INPUTS, BoostingSettings(trees=4)),
    "network": lambda df: train_network(df, INPUTS, QUICK_NETWORK)[-1],
}


def make_nonlinear_df(spark: SparkSession, seed: int, size: int = 2_000) -> DataFrame:
    """Build a dataset that is not linearly separable: ``win`` is 1 only when both ``x`` and ``y`` are high."""
    columns = {
        "x": F.rand(seed),
        "y": F.rand(seed + 100) * 1000,
        "noise": F.rand(seed + 200),
        "copies": F.lit(1),
    }
    return (
        spark.range(size)
        .withColumns(columns)
        .withColumn("win", F.expr("double(x > 0.3 and y > 300)"))
    )


def random_tree(rng: random.Random, max_depth: int) -> list[Record]:
    nodes: list[Record] = [{"depth": 0}]
    for node in nodes:
        depth = node.pop("depth")
        if depth == max_depth or rng.random() < 0.15:
            node["leaf_value"] = rng.random()
        else:
            split = {
                "feature": rng.choice("abc"),
                "threshold": float(rng.randint(0, 9)),
            }
            node |= split | {"right_child": len(nodes), "left_child": len(nodes) + 1}
            nodes += [{"depth": depth + 1}, {"depth": depth + 1}]
    return nodes


def reference_tree_prediction(tree: list[Record], row: Record) -> float:
    node = tree[0]
    while "leaf_value" not in node:
        node = tree[
            (
                node["left_child"]
                if row[node["feature"]] <= node["threshold"]
                else node["right_child"]
            )
        ]
    return node["leaf_value"]


def test_one_hot_columns_are_sorted_and_unseen_categories_encode_as_zeros(spark):
    schema = {"site": "string", "down": "int", "home": "boolean"}
    train_values = [("neutral ", True), ("Neutral", False), ("a=b", True), (None, True)]
    train_df = create_small_dataframe(
        spark,
        [{"site": site, "down": 1, "home": home} for site, home in train_values],
        schema,
    )
    encoding = Encoding.learn(train_df, schema)
    assert encoding.inputs == [
        "down",
        "site=Neutral",
        "site=a=b",
        "site=neutral ",
        "home=false",
        "home=true",
    ]
    live_df = create_small_dataframe(
        spark,
        [{"site": "Away", "down": 2, "home": True}, {"site": "a=b", "down": 3}],
        schema,
    )
    assert [tuple(row) for row in live_df.select(*encoding.values()).collect()] == [
        (2, 0, 0, 0, 0, 1),
        (3, 0, 1, 0, 0, 0),
    ]


def test_null_and_non_finite_values_are_imputed_with_training_mean(spark):
    records = [
        {"a": value} for value in (1.0, 3.0, None, math.nan, math.inf, -math.inf)
    ]
    df = create_small_dataframe(spark, records, {"a": "double", "b": "int"})
    encoding = Encoding.learn(df, "ab").filling_from(df)
    assert [tuple(row) for row in df.select(*encoding.values()).collect()] == [
        (1, 0),
        (3, 0),
        *[(2, 0)] * 4,
    ]


def test_imputation_preserves_extreme_finite_values_without_overflow(spark):
    df = create_small_dataframe(
        spark, [{"a": value} for value in (-1e308, -1e308, None)], {"a": "double"}
    )
    assert (
        collect_rows(df.select(*Encoding(["a"]).filling_from(df).values()), "*")
        == [(-1e308,)] * 3
    )


@pytest.mark.parametrize(("count", "depth"), [(1, 1), (7, 6), (150, 3), (5, 11)])
def test_forest_prediction_is_mean_of_tree_predictions(count, depth):
    rng = random.Random(depth)
    trees = [random_tree(rng, depth) for _ in range(count)]
    rows = [
        {
            name: rng.choice([*range(10), -math.inf, math.inf, math.nan])
            for name in "abc"
        }
        for _ in range(900)
    ]
    forest = make_forest(*trees)
    matrix = np.array(
        [[row[name] for row in rows] for name in forest.encoding.inputs], float
    ).reshape(-1, len(rows))
    expected = [
        np.mean([reference_tree_prediction(tree, row) for tree in trees])
        for row in rows
    ]
    np.testing.assert_allclose(forest.predict(matrix), expected, rtol=1e-12)
    assert np.array_equal(
        Forest.from_trees(forest.to_trees()).predict(matrix), forest.predict(matrix)
    )
    assert forest.predict(matrix[:, :1])[0] == forest.predict(matrix)[0]


@pytest.mark.parametrize(
    ("right_child", "complaint"), [(0, "cycle"), (5, "does not have")]
)
def test_malformed_tree_is_rejected(right_child, complaint):
    root = {
        "feature": "a",
        "threshold": 0.0,
        "left_child": 1,
        "right_child": right_child,
    }
    with pytest.raises(ValueError, match=complaint):
        make_forest([root, {"leaf_value": 1.0}])


def test_scoring_raises_on_missing_feature_column(spark):
    with pytest.raises(MissingColumnsError, match="score_diff"):
        make_stump().score(spark.range(1))


def test_pickled_model_predicts_without_package_installed(tmp_path):
    script = "import numpy, pickle, sys; sys.modules['sideline'] = None; model = pickle.load(sys.stdin.buffer);"
    command = [
        sys.executable,
        "-c",
        script + "print(model.predict(numpy.ones((1, 1))))",
    ]
    stdout = subprocess.check_output(
        command, input=cloudpickle.dumps(make_stump()), cwd=tmp_path
    )
    assert stdout.strip() == b"[0.75]"


def test_converted_forest_matches_mllib_predictions(spark):
    df = VectorAssembler(inputCols=INPUTS.inputs, outputCol="features").transform(
        make_nonlinear_df(spark, seed=1)
    )
    df = df.withColumn("label", F.col("win") * F.col("noise"))
    mllib_model = RandomForestRegressor(
        numTrees=3, maxDepth=8, featureSubsetStrategy="all", seed=1
    ).fit(df)
    abs_diff = F.abs(F.col("win_prob") - F.col("prediction"))
    assert (
        from_mllib(spark, mllib_model, INPUTS)
        .score(mllib_model.transform(df))
        .agg(F.max(abs_diff))
        .first()[0]
        < 1e-12
    )


@pytest.mark.parametrize("fit", TRAINERS.values(), ids=TRAINERS)
def test_model_learns_nonlinear_boundary_despite_non_finite_and_extreme_inputs(
    spark, fit
):
    corrupted_noise = F.coalesce(
        F.get(F.lit([math.inf, math.nan, 2e12, -1e300]), F.col("id").cast("int")),
        "noise",
    )
    train_df = make_nonlinear_df(spark, seed=1).withColumn("noise", corrupted_noise)
    assert INPUTS.learnable(train_df).count() == train_df.count() - 2
    model = fit(train_df)
    assert (
        evaluate_model(model, make_nonlinear_df(spark, seed=20), ["accuracy"])
        .first()
        .accuracy
        > 0.95
    )
    assert (
        model.score(train_df).filter(F.col("win_prob").between(0, 1)).count()
        == train_df.count()
    )


@pytest.mark.parametrize("fit", TRAINERS.values(), ids=TRAINERS)
def test_training_accounts_for_sample_weights_and_ties(spark, fit):
    is_win = F.col("id") % 2 == 0
    labels = {
        "win": F.when(is_win, 1.0).otherwise(0.5),
        "copies": F.when(is_win, 4).otherwise(1),
    }
    df = spark.range(8_000).withColumns(
        dict.fromkeys(INPUTS.inputs, F.lit(0.0)) | labels
    )
    assert fit(df).score(df).first().win_prob == pytest.approx(0.9, abs=0.03)


def test_every_tree_trains_on_all_rows_of_large_table(spark):
    is_rare = F.col("id") % 20_000 == 0
    columns = {
        "site": F.when(is_rare, "rare").otherwise("usual"),
        "win": is_rare.cast("double"),
        "copies": F.lit(1),
    }
    df = spark.range(300_000).withColumns(columns)
    forest = fit_random_forest(
        df, Encoding(["site=rare"]), ForestSettings(trees=4, max_depth=1, max_bins=600)
    )
    assert len(forest.roots) == 4 and list(forest.predict(np.array([[0.0, 1.0]]))) == [
        0,
        1,
    ]


def test_tree_aggregation_of_shards_matches_flat_average(spark, monkeypatch):
    df = make_nonlinear_df(spark, seed=1)
    settings = NetworkSettings(epochs=1, batch_size=8, shards=9)
    baseline = train_network(df, INPUTS, settings)[-1]
    monkeypatch.setattr("sideline.models.network.STATES_PER_AVERAGE", 2)
    np.testing.assert_allclose(
        train_network(df, INPUTS, settings)[-1].layers[0][0],
        baseline.layers[0][0],
        atol=1e-12,
    )


def test_epoch_auc_distinguishes_nearly_equal_predictions(spark):
    df = make_nonlinear_df(spark, seed=1).withColumns(
        {"win": F.expr("double(x > 0.5)"), "subset": F.lit("train")}
    )
    near_constant_model = Network(
        Encoding(["x"]), [(np.array([[1e-6]]), np.array([0.1]))]
    )
    assert (
        compute_epoch_history([near_constant_model], df)
        .filter("subset = 'train'")
        .first()
        .auc
        == 1
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = [3, 4, 1]
    parameters = rng.normal(size=21)
    inputs = rng.normal(size=(6, 3))
    targets = np.array([0, 1, 0.5, 1, 0, 1])
    sample_weights = np.arange(1.0, 7.0)

    def compute_loss(params: np.ndarray) -> float:
        hidden = np.maximum(inputs @ params[:12].reshape(3, 4) + params[12:16], 0)
        probs = 1 / (1 + np.exp(-(hidden @ params[16:20] + params[20])))
        return -np.average(
            targets * np.log(probs) + (1 - targets) * np.log(1 - probs),
            weights=sample_weights,
        )

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in np.eye(21) * 1e-6
    ]
    np.testing.assert_allclose(
        loss_gradient(parameters, layer_sizes, inputs, targets, sample_weights),
        numerical_gradient,
        atol=1e-7,
    )


def test_network_prediction_is_independent_of_batch_position(spark):
    network = train_network(
        make_nonlinear_df(spark, seed=1), INPUTS, NetworkSettings(epochs=1)
    )[-1]
    matrix = np.random.default_rng(0).random((3, 5_001))
    batch_predictions = network.predict(matrix)
    assert all(
        network.predict(matrix[:, [i]])[0] == batch_predictions[i]
        for i in range(0, 5_001, 25)
    )


def test_network_accepts_arbitrary_category_strings(spark):
    df = make_nonlinear_df(spark, seed=1, size=50).withColumn(
        "site", F.when(F.col("x") > 0.5, "`a.b").otherwise("")
    )
    network = train_network(
        df, Encoding.learn(df, ["site"]), NetworkSettings(epochs=1)
    )[-1]
    assert network.score(df).select("win_prob").distinct().count() == 2


def test_boosted_predictions_are_clipped_to_unit_interval():
    assert list(
        replace(make_stump(-0.2, 1.3), clipped=True).predict(np.array([[-1.0, 1.0]]))
    ) == [0, 1]


def test_permutation_importance_matches_all_pairs_expectation_on_sorted_input(spark):
    row_count = 6_000
    is_leading = F.col("id") < row_count / 3
    label = is_leading.cast("double")
    df = spark.range(row_count).withColumns(
        {"score_diff": F.when(is_leading, 7.0).otherwise(-7.0), "win": label}
    )
    importance_df = permutation_importance(
        make_stump(0.0, 1.0), df, ["down", "score_diff"]
    )
    unused_feature, used_feature = collect_rows(
        importance_df, "feature", "row_count", "base_mse", "importance"
    )
    assert unused_feature == ("down", row_count, 0, 0)
    assert used_feature == pytest.approx(
        ("score_diff", row_count, 0, 4 / 9), abs=2 / math.sqrt(row_count)
    )
