"""Model registry that stores training runs, their models and their held-out rows as a folder of Parquet tables.

``model_runs``     one row per run: experiment, parameters, metrics and stage
``model_trees``    one row per tree of every stored forest
``model_cards``    one row per model saved here: input schema, example rows and the definition excluding trees
``eval_rows``      the held-out rows of each run
``stage_changes``  stage transitions, which override the stage that a run was recorded with

Tables are append-only. Each write goes to a new subfolder of its table, so training jobs can run concurrently.
"""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.functions.missing import nan_to_null
from sideline.models.encoding import Encoding
from sideline.models.forest import Forest
from sideline.models.growing import check_forest_size
from sideline.models.model import Model
from sideline.models.network import Network
from sideline.operators.picking import first_per_key, last_per_key
from sideline.schemas import FEATURES
from sideline.sources.files import exists
from sideline.sources.tables import (
    read_table_recursive,
    create_small_dataframe,
    table_path,
)

DEFAULT_EXPERIMENT = "win_prob"
EXAMPLE_ROWS = 5

NODE_SCHEMA = "struct<feature string, threshold double, left_child int, right_child int, leaf_value double>"
TABLE_SCHEMAS = {
    "model_runs": {
        "run_id": "string",
        "experiment": "string",
        "started_at": "timestamp",
        "status": "string",
        "stage": "string",
        "params": "map<string, string>",
        "metrics": "map<string, double>",
    },
    "model_trees": {
        "tree_id": "bigint",
        "run_id": "string",
        "nodes": f"array<{NODE_SCHEMA}>",
    },
    "model_cards": {
        "run_id": "string",
        "input_schema": "string",
        "examples": "array<string>",
        "definition": "string",
    },
    "eval_rows": {"run_id": "string", **FEATURES, "win": "double", "copies": "bigint"},
    "stage_changes": {
        "run_id": "string",
        "new_stage": "string",
        "changed_ns": "bigint",
    },
}

# A tree ID is a prefix of its run ID followed by this many bits for the tree index.
TREE_NUMBER_BITS = 16


class RunNotFoundError(LookupError):
    """Raised when no run or model in the registry matches the request."""


@dataclass(frozen=True)
class Run:
    """A training run. An undefined metric, such as R-squared on an empty test set, is ``None``."""

    experiment: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Choice:
    """Criteria for selecting the model to serve: an experiment's best run by one recorded metric.

    ``stage`` restricts candidates to one stage, such as ``production``. ``run_id`` pins a specific run.
    """

    experiment: str = DEFAULT_EXPERIMENT
    metric: str = "r2"
    higher_is_better: bool = True
    stage: str | None = None
    run_id: str | None = None

    def admits(self) -> Column:
        """Return a predicate for whether a run of the experiment is eligible for selection."""
        is_eligible = (
            F.col("run_id") == self.run_id
            if self.run_id
            else self.badness().isNotNull()
        )
        return (
            is_eligible & (F.col("stage") == self.stage) if self.stage else is_eligible
        )

    def badness(self) -> Column:
        """Return the run's metric as a sort key where lower is better, or null if it is missing or NaN."""
        metric_value = nan_to_null(F.try_element_at("metrics", F.lit(self.metric)))
        return -metric_value if self.higher_is_better else metric_value


def newest_first() -> list[Column]:
    """Return ascending sort keys that break ties between runs by latest start time, then run ID."""
    return [-F.unix_micros("started_at"), F.col("run_id")]


@dataclass(frozen=True)
class Registry:
    """A model registry stored in ``folder``. A folder that does not exist yet is treated as an empty registry."""

    spark: SparkSession
    folder: str

    def runs(self) -> DataFrame:
        """Return all runs with their current stage."""
        latest_changes = last_per_key(
            self._read("stage_changes"), ["run_id"], ["changed_ns"]
        )
        runs = self._read("model_runs").join(latest_changes, "run_id", "left")
        return runs.withColumn("stage", F.coalesce("new_stage", "stage")).select(
            *TABLE_SCHEMAS["model_runs"]
        )

    def loadable(self, runs: DataFrame) -> DataFrame:
        """Filter ``runs`` to those with a stored model."""
        return runs.join(self._model_owners(), "run_id", "left_semi")

    def top_runs(self) -> DataFrame:
        """Return the highest- and lowest-scoring run per experiment and metric, including runs without a model."""
        run_metrics = (
            self.runs()
            .select(
                "experiment",
                "run_id",
                "started_at",
                F.explode("metrics").alias("metric", "metric_value"),
            )
            .dropna(subset="metric_value")
            .withColumn("direction", F.explode(F.lit(["highest", "lowest"])))
        )
        sort_key = F.when(
            F.col("direction") == "highest", -F.col("metric_value")
        ).otherwise(F.col("metric_value"))
        group_cols = ["experiment", "metric", "direction"]
        top_runs = first_per_key(run_metrics, group_cols, [sort_key, *newest_first()])
        flagged_runs = top_runs.join(
            self._model_owners().distinct().withColumn("stored", F.lit(True)),
            "run_id",
            "left",
        )
        return flagged_runs.select(
            *group_cols,
            "run_id",
            "metric_value",
            F.col("stored").isNotNull().alias("has_model"),
        )

    def best_run(self, criteria: Choice = Choice()) -> Run:
        """Return the best run that matches ``criteria`` and has a stored model."""
        runs = self.runs().filter(F.col("experiment") == criteria.experiment)
        best = (
            self.loadable(runs.filter(criteria.admits()))
            .orderBy(criteria.badness(), *newest_first())
            .first()
        )
        if best is not None:
            started_at = best.started_at.astimezone(UTC)
            return Run(
                best.experiment,
                best.params or {},
                best.metrics or {},
                best.run_id,
                started_at,
            )
        if runs.isEmpty():
            raise RunNotFoundError(
                f"there is no experiment {criteria.experiment!r} in {self.folder}"
            )
        raise RunNotFoundError(
            f"no run in {self.folder} has a stored model and fits {criteria}"
        )

    def load_best(self, criteria: Choice = Choice()) -> tuple[Run, Model]:
        """Return the best run and its model."""
        run = self.best_run(criteria)
        return run, self.load_model(run.run_id)

    def forest_sizes(self) -> DataFrame:
        """Return ``tree_count`` and ``node_count`` for every stored forest."""
        size_aggs = [
            F.count("*").alias("tree_count"),
            F.sum(F.size("nodes")).alias("node_count"),
        ]
        return self._read("model_trees").groupBy("run_id").agg(*size_aggs)

    def load_model(self, run_id: str) -> Model:
        """Load a run's model for scoring."""
        return self.load_models([run_id])[run_id]

    def load_models(self, run_ids: Sequence[str]) -> dict[str, Model]:
        """Load the models of several runs. Fails before collecting trees if their total size is too large to serve."""
        definitions = dict(
            self._of_runs("model_cards", *run_ids)
            .select("run_id", "definition")
            .collect()
        )
        trees_df = self._of_runs("model_trees", *run_ids)
        check_forest_size(
            trees_df.agg(F.sum(F.size("nodes"))).first()[0] or 0,
            f"the model of {', '.join(run_ids)}",
        )
        trees = trees_df.toArrow().sort_by("tree_id")
        return {
            run_id: _rebuild_model(run_id, definitions.get(run_id), trees)
            for run_id in run_ids
        }

    def held_out(self, run_id: str) -> DataFrame:
        """Read a run's held-out rows, including the ``win`` label and ``copies`` weight."""
        if exists(self.spark, self._part("eval_rows", run_id)):
            return self.spark.read.parquet(self._part("eval_rows", run_id))
        return self.all_held_out().filter(F.col("run_id") == run_id)

    def all_held_out(self) -> DataFrame:
        """Read the held-out plays of all runs. Pregame rows lack play-level features and are excluded."""
        return (
            self._read("eval_rows").dropna(subset=list(FEATURES)).fillna(1, ["copies"])
        )

    def save_model(self, run_id: str, model: Model, features_df: DataFrame) -> None:
        """Save a model along with the schema and a few example rows of its training input, ``features_df``."""
        definition: dict[str, object] = {"fills": dict(model.encoding.fills)}
        if isinstance(model, Forest):
            definition["clipped"] = model.clipped
            tree_ids = (int(run_id[:11], 16) << TREE_NUMBER_BITS) + np.arange(
                len(model.roots)
            )
            trees = pa.table(
                {
                    "tree_id": tree_ids,
                    "run_id": [run_id] * len(tree_ids),
                    "nodes": model.to_trees(),
                }
            )
            self._add("model_trees", self.spark.createDataFrame(trees).coalesce(1))
        else:
            definition["inputs"] = list(model.encoding.inputs)
            definition["layers"] = [
                (weights.tolist(), biases.tolist()) for weights, biases in model.layers
            ]
        model_card = {
            "run_id": run_id,
            "input_schema": features_df.schema.json(),
            "examples": [
                row[0]
                for row in features_df.select(F.to_json(F.struct("*"))).take(
                    EXAMPLE_ROWS
                )
            ],
            "definition": json.dumps(definition),
        }
        self._add_records("model_cards", [model_card])

    def save_held_out(self, run_id: str, df: DataFrame) -> None:
        """Save the rows a run was evaluated on, so that its metrics can be verified later."""
        df.withColumn("run_id", F.lit(run_id)).write.parquet(
            self._part("eval_rows", run_id)
        )

    def record(self, runs: Sequence[Run]) -> None:
        """Record finished runs. Call this last, so that an interrupted run can never be selected."""
        records = [
            vars(run)
            | {
                "status": "FINISHED",
                "params": {name: str(value) for name, value in run.params.items()},
            }
            for run in runs
        ]
        self._add_records("model_runs", records)

    def set_stages(self, stages: Mapping[str, str]) -> None:
        """Transition runs to new stages. The changes are written as a single file, so they apply atomically."""
        now_ns = time.time_ns()
        changes = [
            {"run_id": run_id, "new_stage": stage, "changed_ns": now_ns}
            for run_id, stage in stages.items()
        ]
        self._add_records("stage_changes", changes)

    def copy_runs_to(self, folder: str) -> "Registry":
        """Copy runs missing from the registry in ``folder``, without their models, and return that registry."""
        target = Registry(self.spark, folder)
        target._add(
            "model_runs", self.runs().join(target.runs(), "run_id", "left_anti")
        )
        return target

    def _read(self, table: str) -> DataFrame:
        return read_table_recursive(
            self.spark, table_path(self.folder, table), TABLE_SCHEMAS[table]
        )

    def _model_owners(self) -> DataFrame:
        return (
            self._read("model_trees")
            .select("run_id")
            .union(self._read("model_cards").select("run_id"))
        )

    def _of_runs(self, table: str, *run_ids: str) -> DataFrame:
        return self._read(table).filter(F.col("run_id").isin(*run_ids))

    def _part(self, table: str, subfolder: str) -> str:
        return f"{table_path(self.folder, table)}/{subfolder}"

    def _add(self, table: str, df: DataFrame) -> None:
        df.write.parquet(self._part(table, uuid.uuid4().hex))

    def _add_records(self, table: str, records: Sequence[Mapping[str, object]]) -> None:
        self._add(
            table,
            create_small_dataframe(self.spark, records, TABLE_SCHEMAS[table]).coalesce(
                1
            ),
        )


def _rebuild_model(run_id: str, definition_json: str | None, trees: pa.Table) -> Model:
    """Deserialize a network from its definition, or a forest from its trees (with defaults if it has no definition)."""
    definition = json.loads(definition_json) if definition_json else {}
    if "layers" in definition:
        layers = [
            (np.array(weights), np.array(biases))
            for weights, biases in definition["layers"]
        ]
        return Network(Encoding(definition["inputs"], definition["fills"]), layers)
    run_trees = trees.filter(pc.field("run_id") == run_id)
    if not run_trees.num_rows:
        raise RunNotFoundError(f"run {run_id} has no stored model")
    return Forest.from_trees(run_trees["nodes"].combine_chunks(), **definition)
