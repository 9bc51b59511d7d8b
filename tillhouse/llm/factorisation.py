"""A second-order factorisation machine for binary classification.

The weight of a feature interaction is the inner product of the two factor vectors. The sum over all
pairs equals half of "the square of the sum minus the sum of the squares" of the weighted vectors,
so the cost per row is linear in its number of features rather than quadratic. See Rendle,
"Factorization Machines" (2010).
"""

from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.llm.workers import sizes_to_offsets, ship_package

NUM_AVERAGING_PASSES = 3
STEPS_PER_PASS = 100
BATCH_SIZE = 48
ROWS_PER_SHARD = 3_000
MAX_SHARDS = 16
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature vectors in CSR format. Rows must not be empty.

    The feature indices (`slots`) and `values` of row `i` start at `offsets[i]`.
    """

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, indices: pa.ListArray, values: pa.ListArray) -> Self:
        """Build sparse rows from Arrow list columns of feature indices and values."""
        offsets = sizes_to_offsets(pc.list_value_length(indices).to_numpy())
        return cls(offsets, indices.flatten().to_numpy(), values.flatten().to_numpy())


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one `parameters` column per feature: its linear weight, then its factors."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int, seed: int) -> Self:
        """Initialize a model with zero linear weights and small random factors."""
        parameters = np.random.default_rng(seed).normal(
            0, 0.01, (1 + rank, num_features)
        )
        parameters[0] = 0
        return cls(parameters.astype(np.float32))

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and their gradient of the weighted mean log loss."""
        probabilities, terms, sums = self._forward(rows)
        sizes = np.diff(rows.offsets)
        scaled_errors = (
            np.repeat((probabilities - labels) * weights / weights.sum(), sizes)
            * rows.values
        )
        partials = np.repeat(sums, sizes, axis=1) - terms
        partials[0] = 1
        active_idx, inverse = np.unique(rows.slots, return_inverse=True)
        return active_idx, np.stack(
            [np.bincount(inverse, partial * scaled_errors) for partial in partials]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.slots, axis=1) * rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.offsets[:-1]
        )
        margins = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
        return sigmoid(margins.astype(np.float64)), terms, sums


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_factorisation_machine(
    examples: DataFrame, num_features: int, rank: int, seed: int
) -> FactorisationMachine:
    """Train a model on rows of `doc_id`, `label`, `weight`, `slots` and `values`.

    Each pass trains a copy of the model per shard on the executors, then averages the parameters.
    Shards and mini-batches are derived from `doc_id`, so they do not depend on the partitioning.
    """
    ship_package(examples.sparkSession)
    model = FactorisationMachine.untrained(num_features, rank, seed)
    num_shards = min(ceil(examples.count() / ROWS_PER_SHARD), MAX_SHARDS)
    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    for pass_idx in range(NUM_AVERAGING_PASSES if num_shards else 0):
        shards = sharded.repartitionById(num_shards, "shard").groupBy("shard")
        model = _run_averaging_pass(model, shards, seed + pass_idx)
    return model


def _run_averaging_pass(
    initial_model: FactorisationMachine, shards: GroupedData, seed: int
) -> FactorisationMachine:
    def train_shard(shard: pa.Table) -> pa.Table:
        model = _run_adagrad(initial_model, shard.sort_by("doc_id"), seed)
        return pa.table(
            {"shard": shard["shard"][:1], "found": [model.parameters.tobytes()]}
        )

    results = sorted(
        shards.applyInArrow(train_shard, "shard int, found binary").collect()
    )
    mean_parameters = np.mean(
        [np.frombuffer(row.found, np.float32) for row in results], axis=0
    )
    return FactorisationMachine(mean_parameters.reshape(initial_model.parameters.shape))


def _run_adagrad(
    initial_model: FactorisationMachine, shard: pa.Table, seed: int
) -> FactorisationMachine:
    """Train a copy of the model with AdaGrad on shuffled mini-batches of the shard."""
    model = FactorisationMachine(initial_model.parameters.copy())
    grad_sq_sum = np.full_like(model.parameters, 1e-3)
    indices = shard["slots"].combine_chunks()
    values = shard["values"].combine_chunks()
    labels = shard["label"].to_numpy()
    weights = shard["weight"].to_numpy()
    order = np.random.default_rng(seed).permutation(len(shard))
    num_steps = max(STEPS_PER_PASS, ceil(len(shard) / BATCH_SIZE))
    for batch in np.resize(order, (num_steps, min(BATCH_SIZE, len(shard)))):
        rows = SparseRows.from_lists(indices.take(batch), values.take(batch))
        active_idx, gradient = model.gradient(rows, labels[batch], weights[batch])
        gradient += WEIGHT_DECAY * model.parameters[:, active_idx]
        grad_sq_sum[:, active_idx] += np.square(gradient)
        model.parameters[:, active_idx] -= (
            LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[:, active_idx])
        )
    return model
