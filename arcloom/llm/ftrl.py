"""Follow-the-regularised-leader (FTRL) training of sparse linear models on Spark.

The update rule is FTRL-Proximal, from McMahan et al., "Ad click prediction: a view from the
trenches" (2013). Shards are trained in parallel and their deltas are averaged after each epoch,
as in McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron"
(2010). Only the fixed-size model is collected to the driver.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm.runtime import shuffle_cleanup, store
from arcloom.sources.scratch import MaterializedTable
from arcloom.sources.tasks import Batches, map_batches

SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class Hyperparams:
    """Learning rate ``alpha``, its smoothing ``beta``, and L1/L2 penalties. ``l1`` induces sparsity."""

    alpha: float
    beta: float
    l1: float
    l2: float


class Ftrl:
    """FTRL state: per-weight sums of adjusted gradients (``z``) and squared gradients (``n``)."""

    def __init__(self, size: int, hyperparams: Hyperparams) -> None:
        self.rates = hyperparams
        self.z, self.n = np.zeros((2, size), np.float32)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, params = self.z[at], self.rates
        thresholded = np.sign(z) * np.maximum(np.abs(z) - params.l1, 0)
        return -thresholded / (
            (params.beta + np.sqrt(self.n[at])) / params.alpha + params.l2
        )

    def update(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one mini-batch gradient at the indices ``at``, which must be unique."""
        old_n = self.n[at]
        new_n = self.n[at] + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / self.rates.alpha
        self.z[at] += gradient - sigma * self.weights(at)
        self.n[at] = new_n


# Updates a model in place from one shard of examples, using the given random number generator.
TrainFn = Callable[[Ftrl, pa.Table, np.random.Generator], None]


def mini_batches(
    n_examples: int, size: int, min_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled mini-batch indices, making enough full passes to reach ``min_steps`` steps."""
    steps_per_pass = math.ceil(n_examples / size)
    for _ in range(math.ceil(min_steps / steps_per_pass) if n_examples else 0):
        yield from np.array_split(rng.permutation(n_examples), steps_per_pass)


def train(model: Ftrl, examples: DataFrame, learn: TrainFn, epochs: int) -> np.ndarray:
    """Train on ``examples (doc_id, text, label)`` for ``epochs`` epochs and return the weights.

    Sharding and ordering depend only on the data, so reruns and task retries give the same result.
    """
    spark = examples.sparkSession
    shards = _shard_examples(examples)
    for epoch in range(epochs if shards["n"] else 0):
        broadcast_model = spark.sparkContext.broadcast(model)
        deltas = map_batches(
            shards.rows,
            partial(_train_shards, broadcast_model, learn, epoch),
            "at long, z float, n float",
        )
        with shuffle_cleanup(spark):
            indices, delta_z, delta_n = (
                column.to_numpy()
                for column in deltas.groupBy("at").sum("z", "n").toArrow()
            )
        broadcast_model.destroy()
        model.z[indices] += delta_z / shards["n"]
        model.n[indices] += delta_n / shards["n"]
    shards.discard()
    return model.weights()


def _shard_examples(examples: DataFrame) -> MaterializedTable:
    """Pack examples into rows of about ``SHARD_BYTES`` each to avoid shuffling text every epoch."""
    table = store(examples, n_bytes="coalesce(sum(octet_length(text) + 8), 0)")
    n_shards = max(1, math.ceil(table["n_bytes"] / SHARD_BYTES))
    sharded = table.rows.withColumn(
        "shard", F.expr(f"pmod(xxhash64(doc_id, text), {n_shards})")
    )
    sorted_examples = F.expr(
        "sort_array(collect_list(struct(doc_id, text, label))) AS examples"
    )
    shards = store(
        sharded.repartition(n_shards, "shard").groupBy("shard").agg(sorted_examples)
    )
    table.discard()
    return shards


def _train_shards(
    start: Broadcast, learn: TrainFn, epoch: int, batches: Batches
) -> Batches:
    initial_model: Ftrl = start.value
    for examples in (shard.values for batch in batches for shard in batch["examples"]):
        model = copy.deepcopy(initial_model)
        learn(model, pa.Table.from_struct_array(examples), np.random.default_rng(epoch))
        delta_z = model.z - initial_model.z
        delta_n = model.n - initial_model.n
        indices = np.flatnonzero((delta_z != 0) | (delta_n != 0))
        yield pa.record_batch(
            {"at": indices, "z": delta_z[indices], "n": delta_n[indices]}
        )
