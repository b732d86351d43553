"""Shared utilities for iterative algorithms: pre-partitioned edges and state checkpointing."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.operators import batches
from arcloom.operators.joins import lookup
from arcloom.sources.scratch import materialize, save

# Maximum shard size for one source vertex, as an edge count and as a fraction of all edges.
EDGES_PER_SHARD = 1 << 18
MAX_SHARD_SHARE = 1 / 16

STEPS_PER_CHECKPOINT = 5

# Takes the current state and the 1-based step number, and returns the next state.
Step = Callable[[DataFrame, int], DataFrame]


class Adjacency:
    """Edges ``(src, dst, ...)`` partitioned for repeated message passing. Use as a context manager.

    The edges are partitioned and sorted by source once and cached, so each step shuffles only
    vertex state and messages. To limit skew, a hub's edges are sharded across partitions and its
    state is replicated to each shard. Lost partitions are recomputed from a scratch table. Graphs
    with at most ``EDGES_PER_SHARD`` edges skip partitioning and caching.
    """

    def __init__(self, edges: DataFrame) -> None:
        table = save(edges, n="count(*)")
        self.edges = self._laid_out = table.rows
        self.n_edges = table["n"]
        self._hubs: DataFrame | None = None

    def __enter__(self) -> Adjacency:
        if self.n_edges > EDGES_PER_SHARD:
            self._lay_out()
        return self

    def __exit__(self, *_: object) -> None:
        self._laid_out.unpersist()

    def _lay_out(self) -> None:
        shard_size = min(EDGES_PER_SHARD, math.ceil(self.n_edges * MAX_SHARD_SHARE))
        hub_degrees = self.edges.groupBy("src").count().filter(f"count > {shard_size}")
        n_shards = f"int(ceil(count / {shard_size})) AS n_shards"
        hubs = save(hub_degrees.selectExpr("src", n_shards), n="count(*)")
        edges, keys = self.edges, ["src"]
        if hubs["n"]:
            self._hubs = hubs.rows.withColumnRenamed("src", "id")
            shard = "coalesce(pmod(hash(dst), n_shards), 0) AS shard"
            edges = lookup(edges, hubs.rows, "src", "left").selectExpr(
                *edges.columns, shard
            )
            keys.append("shard")
        self._laid_out = edges.repartition(*keys).sortWithinPartitions(*keys).persist()
        self._laid_out.count()

    def send(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each ``active`` row of ``state`` to its out-neighbours, retaining all input rows.

        In the result, ``id`` is the receiver, ``sender`` is the source vertex, and ``own`` flags
        the retained rows. Message rows also carry the columns of their edge. Group by ``id`` to
        compute the next state. ``state`` is read only once, so several steps can be chained in
        one query plan.
        """
        value_cols = [column for column in state.columns if column != "id"]
        # Replicate each row to slot -1 (the retained copy) and, if active, one slot per edge shard.
        if self._hubs is None:
            slots = f"IF({active}, array(-1, 0), array(-1))"
            shard_condition = "slot = 0"
        else:
            state = state.join(self._hubs, "id", "left")
            slots = f"sequence(-1, IF({active}, coalesce(n_shards, 1), 0) - 1)"
            shard_condition = "slot = shard"
        return (
            state.selectExpr(*value_cols, "id AS sender", f"explode({slots}) AS slot")
            .join(self._laid_out, F.expr(f"sender = src AND {shard_condition}"), "left")
            .filter("slot < 0 OR src IS NOT NULL")
            .selectExpr("*", "slot < 0 AS own", "IF(slot < 0, sender, dst) AS id")
        )

    def deliver(self, frontier: DataFrame, n_rows: int) -> DataFrame:
        """Like ``send``, but return only the messages. ``frontier`` has at most ``n_rows`` rows.

        A small frontier is broadcast, which also avoids sorting the edges.
        """
        if n_rows > batches.BROADCAST_KEYS:
            return self.send(frontier).filter("NOT own")
        senders = F.broadcast(frontier.withColumnRenamed("id", "src"))
        return self._laid_out.join(senders, "src").withColumnRenamed("dst", "id")


def iterate(
    state: DataFrame,
    step: Step,
    *,
    while_any: str = "true",
    max_steps: int | None = None,
    steps_per_save: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply ``step`` until no row satisfies ``while_any`` or ``max_steps`` is reached.

    The state is checkpointed to shared storage every ``steps_per_save`` steps to truncate lineage
    and limit recomputation after executor loss. The condition is evaluated only at checkpoints,
    so ``step`` must leave a converged state unchanged.
    """
    if max_steps == 0:
        return materialize(state)
    previous = None
    for step_number in count(1):
        state = step(state, step_number)
        if step_number % steps_per_save and step_number != max_steps:
            continue
        checkpoint = save(state, unfinished=f"count_if({while_any})")
        if previous:
            previous.discard()
        previous, state = checkpoint, checkpoint.rows
        if not checkpoint["unfinished"] or step_number == max_steps:
            break
    return state
