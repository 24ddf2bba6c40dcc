"""A dense network with ReLU layers and a sigmoid output, trained data-parallel with Adam.

MLlib's perceptron has neither ReLU nor Adam and rejects the label of a tied game. Here every worker passes once over
its shard in mini-batches, and Spark then averages the workers' weights and optimizer moments, as in McDonald, Hall
and Mann, "Distributed training strategies for the structured perceptron" (2010). Each epoch is one Spark job, and
only model state is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.splits import SEED
from sideline.models.encoding import Encoding
from sideline.models.model import Model, as_matrix
from sideline.operators.training_set import COPIES_COLUMN
from sideline.sources.scratch import cached

# A shard must be large enough for several steps per epoch, and small enough to be shuffled in memory.
MIN_BATCHES_PER_SHARD = 12
MAX_ROWS_PER_SHARD = 1_000_000
STATES_PER_AVERAGE = 256

# Standard Adam decay rates (beta1, beta2), and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-7

# Rows are scored in fixed-size blocks whose working arrays fit in the CPU cache.
ROWS_PER_BLOCK = 1_024

LayerParams = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. ``batch_size`` is per shard; ``shards`` is adjusted to keep shard sizes in bounds."""

    hidden: Sequence[int] = (32, 16)
    epochs: int = 30
    batch_size: int = 512
    learning_rate: float = 1e-3
    shards: int = 8
    seed: int = SEED

    def params(self) -> dict[str, object]:
        """Return the settings keyed by the run registry's parameter names."""
        return {
            "model_type": "network",
            "hidden": ",".join(map(str, self.hidden)),
            "epochs": self.epochs,
            "batch_size": self.batch_size,
            "learning_rate": self.learning_rate,
            "shards": self.shards,
            "random_state": self.seed,
        }


@dataclass(frozen=True, eq=False)
class Network(Model):
    """A network of (weights, biases) layers over unscaled inputs. With a single layer it is a logistic regression."""

    layers: Sequence[LayerParams]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Predict probabilities, clamping infinities to finite doubles. Rows that overflow both ways get 0.5."""
        row_count = inputs.shape[1]
        padded = np.pad(
            np.nan_to_num(inputs), [(0, 0), (0, -row_count % ROWS_PER_BLOCK)]
        )
        logits = np.empty(padded.shape[1])
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, row_count, ROWS_PER_BLOCK):
                block = slice(start, start + ROWS_PER_BLOCK)
                logits[block] = self._logits(padded[:, block])
        return _sigmoid(np.nan_to_num(logits[:row_count]))

    def _logits(self, activations: np.ndarray) -> np.ndarray:
        """Run the forward pass. Unlike matmul, ``einsum`` sums all rows the same way, so equal rows score equally."""
        for index, (weights, biases) in enumerate(self.layers):
            activations = (
                np.einsum(
                    "io,ir->or",
                    weights,
                    np.maximum(activations, 0) if index else activations,
                )
                + biases[:, None]
            )
        return activations[0]


def train_network(
    train: DataFrame, encoding: Encoding, settings: NetworkSettings = NetworkSettings()
) -> list[Network]:
    """Fit ``win`` with cross-entropy loss weighted by ``copies``, and return one network snapshot per epoch.

    Inputs are standardised for training, and the scaling is then folded into the first layer.
    """
    train = encoding.learnable(train)
    input_columns = encoding.values()
    row_count, means, stddevs = _compute_input_stats(train, input_columns)
    widths = [len(input_columns), *settings.hidden, 1]

    target_shard_count = min(
        settings.shards,
        math.ceil(row_count / (MIN_BATCHES_PER_SHARD * settings.batch_size)),
    )
    shard_count = max(1, target_shard_count, math.ceil(row_count / MAX_ROWS_PER_SHARD))
    examples_df = train.select(
        *input_columns, "win", F.col(COPIES_COLUMN).cast("double")
    ).repartition(shard_count)
    steps_per_epoch = math.ceil(row_count / shard_count / settings.batch_size)
    state = _initial_state(widths, settings.seed)
    history = []
    with cached(
        examples_df.mapInArrow(
            partial(_standardise_and_pack, means, stddevs), "block binary"
        )
    ) as blocks_df:
        for epoch in range(settings.epochs):
            if row_count:
                train_epoch = partial(
                    _train_shard, settings, widths, state, epoch * steps_per_epoch
                )
                shard_states_df = blocks_df.mapInArrow(
                    train_epoch, "state array<double>, size double"
                )
                state = _average_states(shard_states_df, shard_count).reshape(
                    state.shape
                )
            (weights, biases), *remaining_layers = _unflatten_layers(state[0], widths)
            unscaled = weights / stddevs[:, None]
            history.append(
                Network(
                    encoding, [(unscaled, biases - means @ unscaled), *remaining_layers]
                )
            )
    return history


def _compute_input_stats(
    train: DataFrame, input_columns: Sequence[Column]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each input's mean and standard deviation. Max-abs scaling keeps the squares finite."""
    row_count, scales = train.agg(
        F.count("*"),
        F.array(
            *[F.greatest(F.max(F.abs(column)), F.lit(1.0)) for column in input_columns]
        ),
    ).first()
    scaled_columns = [column / scale for column, scale in zip(input_columns, scales)]
    means, stddevs = train.agg(
        F.array(*[F.coalesce(F.avg(column), F.lit(0.0)) for column in scaled_columns]),
        F.array(
            *[
                F.coalesce(F.nullifzero(F.stddev_pop(column)), F.lit(1.0))
                for column in scaled_columns
            ]
        ),
    ).first()
    return row_count, np.multiply(means, scales), np.multiply(stddevs, scales)


def _average_states(shard_states_df: DataFrame, state_count: int) -> np.ndarray:
    """Average the shards' states by their size, in a tree whose nodes and root take ``STATES_PER_AVERAGE`` at most."""
    states_df = shard_states_df.withColumn("branch", F.spark_partition_id())
    while state_count > STATES_PER_AVERAGE:
        state_count = math.ceil(state_count / STATES_PER_AVERAGE)
        grouped = states_df.groupBy(
            F.floor(F.col("branch") / STATES_PER_AVERAGE).alias("branch")
        )
        mean = vector_to_array(Summarizer.mean(array_to_vector("state"), F.col("size")))
        states_df = grouped.agg(mean.alias("state"), F.sum("size").alias("size"))
    state_rows = states_df.collect()
    return np.average(
        [row.state for row in state_rows],
        axis=0,
        weights=[row.size for row in state_rows],
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _unflatten_layers(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[LayerParams]:
    """Return each layer's weights and biases as views into a flat parameter vector."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(widths):
        block = parameters[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def _initial_state(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return three flat vectors: Glorot-uniform parameters and Adam's two zero-initialised moments."""
    state = np.zeros(
        (3, sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(widths)))
    )
    rng = np.random.default_rng(seed)
    for weights, _ in _unflatten_layers(state[0], widths):
        limit = math.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    return state


def _standardise_and_pack(
    means: np.ndarray, spreads: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Standardise the rows and pack them into matrices, to avoid converting them again in every epoch."""
    for batch in batches:
        matrix = as_matrix(batch.columns).T
        matrix[:, : len(means)] = (matrix[:, : len(means)] - means) / spreads
        yield pa.record_batch({"block": [matrix.astype(np.float32).tobytes()]})


def _train_shard(
    settings: NetworkSettings,
    widths: Sequence[int],
    start: np.ndarray,
    steps_taken: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = [
        np.frombuffer(block.as_buffer(), np.float32)
        for batch in batches
        for block in batch["block"]
    ]
    if not blocks:
        return
    shard = np.concatenate(blocks).reshape(-1, widths[0] + 2)
    order = np.random.default_rng(
        [settings.seed, steps_taken, TaskContext.get().partitionId()]
    ).permutation(len(shard))
    state = start.copy()
    parameters, first_moment, second_moment = state
    for step, offset in enumerate(
        range(0, len(shard), settings.batch_size), steps_taken + 1
    ):
        batch = shard.take(order[offset : offset + settings.batch_size], axis=0).astype(
            np.float64
        )
        gradient = loss_gradient(
            parameters, widths, batch[:, :-2], batch[:, -2], batch[:, -1]
        )
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        step_size = (
            settings.learning_rate
            * math.sqrt(1 - SQUARE_DECAY**step)
            / (1 - MEAN_DECAY**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
    yield pa.record_batch({"state": [state.ravel()], "size": [float(len(shard))]})


def loss_gradient(
    parameters: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of a batch's weighted mean cross-entropy, in the same flat layout as ``parameters``."""
    layers = _unflatten_layers(parameters, widths)
    activations = [inputs]
    for weights, biases in layers[:-1]:
        pre_activation = activations[-1] @ weights
        pre_activation += biases
        # np.maximum is several times faster on two arrays than on an array and a scalar.
        activations.append(
            np.maximum(
                pre_activation, np.zeros(pre_activation.shape), out=pre_activation
            )
        )
    weights, biases = layers[-1]
    error = (
        (_sigmoid(activations[-1] @ weights[:, 0] + biases) - labels)
        * sample_weights
        / sample_weights.sum()
    )[:, None]

    gradient = np.empty_like(parameters)
    for (weights, _), (weight_grad, bias_grad), layer_input in reversed(
        list(zip(layers, _unflatten_layers(gradient, widths), activations))
    ):
        weight_grad[:], bias_grad[:] = layer_input.T @ error, error.sum(axis=0)
        if layer_input is not inputs:
            error = np.dot(error, weights.T)
            error *= layer_input > 0
    return gradient
