"""Shortest-path search with per-hop cost proportional to the frontier, and chain shortcuts."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.iteration import Adjacency
from arcloom.algorithms.tiles import Arrays, Block, Exchange, Messages, TiledGraph
from arcloom.functions.columns import exprs
from arcloom.graph import symmetrize_links, simple_links
from arcloom.operators.batches import join_with_auto_broadcast
from arcloom.operators.joins import lookup, union_by_name
from arcloom.sources.scratch import (
    MaterializedTable,
    materialize,
    read_working_tables,
    save,
)

_VISIT_KEYS = ["id", "origin"]
_TABLES_PER_TIER = 8

# Maximum number of origins for which storing one value per vertex and origin is affordable.
MAX_TILED_ORIGINS = 32
# At or above this edge count, a large frontier is cheaper to shuffle as arrays than as rows.
MANY_EDGES = 1 << 16
HOPS_PER_CHECKPOINT = 8
# Depth at which a hop-by-hop tiled search switches to shortcut edges.
HOPS_ON_TILES = 64

_UNREACHED, _SENT, _IMPROVED = range(3)


def collect_origins_if_few(origins: DataFrame) -> list[int]:
    """Collect the sorted distinct values of a single-column DataFrame.

    Returns an empty list if there are more than ``MAX_TILED_ORIGINS``.
    """
    origin_ids = sorted(
        origin for (origin,) in origins.distinct().head(MAX_TILED_ORIGINS + 1)
    )
    return origin_ids if len(origin_ids) <= MAX_TILED_ORIGINS else []


def shortest_distances(
    adjacency: Adjacency, starts: DataFrame, may_pass: str = "true"
) -> DataFrame:
    """Return ``(origin, id, total)``, each origin's shortest distance to each reachable vertex.

    ``starts`` has the same columns. Each edge adds its ``step``, which must be non-negative.
    ``may_pass`` is a SQL predicate on a row and an edge that decides whether to traverse the edge.

    Each hop writes only its own candidate distances. These are compared with earlier candidates
    for the same keys, which are fetched without a shuffle, and only improvements are propagated.
    """
    history = []
    candidates = _checkpoint_candidates(starts)
    while candidates["n"]:
        messages = adjacency.deliver(
            _filter_improved_candidates(candidates, history), candidates["n"]
        ).filter(may_pass)
        next_candidates = _checkpoint_candidates(
            messages.selectExpr("origin", "id", "total + step AS total")
        )
        history = _compacted([*history, candidates])
        candidates = next_candidates
    distances = _checkpoint_candidates(read_working_tables([*history, candidates]))
    for table in (*history, candidates):
        table.discard()
    return distances.rows


def _checkpoint_candidates(candidates: DataFrame) -> MaterializedTable:
    min_distances = candidates.groupBy("origin", "id").agg(
        F.min("total").alias("total")
    )
    return save(
        min_distances.sortWithinPartitions("id"),
        n="count(*)",
        low="min(id)",
        high="max(id)",
    )


def _filter_improved_candidates(
    candidates: MaterializedTable, history: list[MaterializedTable]
) -> DataFrame:
    if not history:
        return candidates.rows
    history_in_range = read_working_tables(history).filter(
        F.col("id").between(candidates["low"], candidates["high"])
    )
    previous_distances = join_with_auto_broadcast(
        history_in_range,
        candidates.rows.select(*_VISIT_KEYS),
        candidates["n"],
        _VISIT_KEYS,
        "left_semi",
    )
    return (
        union_by_name(
            candidates.rows, previous_distances.withColumnRenamed("total", "rival")
        )
        .groupBy("origin", "id")
        .agg(*exprs("min(total) AS total", "min(rival) AS rival"))
        .filter("rival IS NULL OR total < rival")
        .drop("rival")
    )


def _compacted(tables: list[MaterializedTable]) -> list[MaterializedTable]:
    """Apply size-tiered compaction, merging the newest table's tier once it is full."""

    def get_tier(table: MaterializedTable) -> int:
        return max(table["n"].bit_length() // 3, 2)

    same_tier = [table for table in tables if get_tier(table) == get_tier(tables[-1])]
    if len(same_tier) < _TABLES_PER_TIER:
        return tables
    merged = _checkpoint_candidates(read_working_tables(same_tier))
    for table in same_tier:
        table.discard()
    return _compacted(
        [
            *(table for table in tables if get_tier(table) != get_tier(same_tier[0])),
            merged,
        ]
    )


def shortest_distances_tiled(
    edges: DataFrame, starts: DataFrame, origins: list[int]
) -> DataFrame:
    """Compute ``shortest_distances`` on a tiled graph of ``(src, dst, step)`` edges.

    ``origins`` must be a short list in ascending order. Each vertex stores only its best distance
    per origin, so earlier candidates are never reread.
    """
    vertices = union_by_name(
        edges.selectExpr("explode(array(src, dst)) AS id"), starts.select("id")
    )
    weighted_edges = edges.selectExpr("src", "dst", "step AS weight")
    with TiledGraph(weighted_edges, vertices, value_bytes=8 * len(origins)) as tiled:
        state, improving = (
            tiled.start(partial(_init_distances, origins=origins), starts),
            True,
        )
        while improving:
            state, (improving,) = tiled.advance(
                state,
                [Exchange(_send_distances, _relax_distances)] * HOPS_PER_CHECKPOINT,
                measure=lambda block_state: [(block_state[1] == _IMPROVED).sum()],
            )
        schema = f"origin bigint, id bigint, total {dict(starts.dtypes)['total']}"
        return tiled.rows(state, partial(_to_distance_columns, origins=origins), schema)


def _init_distances(block: Block, starts: pa.Table, origins: list[int]) -> Arrays:
    """Build the initial distance and status arrays: one row per origin, one column per vertex."""
    start_origins, start_ids, start_distances = (
        starts[name].to_numpy() for name in ("origin", "id", "total")
    )
    distances = np.zeros((len(origins), len(block.ids)), start_distances.dtype)
    status = np.full(distances.shape, _UNREACHED, np.int8)
    cells = np.searchsorted(origins, start_origins), np.searchsorted(
        block.ids, start_ids
    )
    distances[cells], status[cells] = start_distances, _IMPROVED
    np.minimum.at(distances, cells, start_distances)
    return distances, status


def _send_distances(block: Block, state: Arrays) -> Messages:
    distances = state[0]
    improved = state[1] == _IMPROVED
    is_active = improved.any(axis=0)
    for dst_block, tile in block.tiles.items():
        active_edges = np.flatnonzero(is_active[tile.sources])
        if not len(active_edges):
            continue
        sources = tile.sources[active_edges]
        weights = tile.weights[active_edges]
        slots, targets = np.unique(tile.slots[active_edges], return_inverse=True)
        origin_idx, edge_idx = np.nonzero(improved[:, sources])
        cells = origin_idx * len(slots) + targets[edge_idx]
        group_offsets = np.flatnonzero(np.diff(cells, prepend=-1))
        candidates = np.minimum.reduceat(
            distances[origin_idx, sources[edge_idx]] + weights[edge_idx], group_offsets
        )
        candidate_mask = np.zeros(cells[-1] + 1, bool)
        candidate_mask[cells] = True
        yield dst_block, (tile.marks(slots), np.packbits(candidate_mask), candidates)


def _relax_distances(_: Block, state: Arrays, mail: Messages) -> Arrays:
    distances = state[0].copy()
    status = np.minimum(state[1], _SENT)
    for _, (target_bitmap, candidate_bitmap, candidates) in mail:
        targets = np.flatnonzero(np.unpackbits(target_bitmap))
        origin_idx, target_idx = np.divmod(
            np.flatnonzero(np.unpackbits(candidate_bitmap)), len(targets)
        )
        cells = origin_idx, targets[target_idx]
        improved = (status[cells] == _UNREACHED) | (candidates < distances[cells])
        cells = origin_idx[improved], targets[target_idx[improved]]
        distances[cells], status[cells] = candidates[improved], _IMPROVED
    return distances, status


def _to_distance_columns(block: Block, state: Arrays, origins: list[int]) -> dict:
    origin_idx, vertex_idx = np.nonzero(state[1] != _UNREACHED)
    origin_ids = np.array(origins, np.int64)[origin_idx]
    return {
        "origin": origin_ids,
        "id": block.ids[vertex_idx],
        "total": state[0][origin_idx, vertex_idx],
    }


def with_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add shortcuts spanning 2, 4, 8, ... edges along chains to the ``(src, dst, step)`` edges.

    A chain is a sequence of vertices with two neighbours each, linked in one or both directions.
    Distances are unchanged, but a search can cross a chain in a logarithmic number of hops.
    """
    edges = materialize(edges)
    neighbours = symmetrize_links(simple_links(edges)).groupBy("src")
    neighbour_stats = neighbours.agg(
        *exprs("count(*) AS n", "min(dst) AS one", "max(dst) AS other")
    )
    # A path is keyed by its last edge. It starts at ``head``, whose only possible predecessor is
    # ``before``.
    paths = lookup(edges, neighbour_stats.filter("n = 2"), "src").selectExpr(
        "src",
        "dst",
        "step",
        "src AS head",
        "IF(dst = one, other, one) AS before",
        "src AS least",
    )
    shortcuts = []
    while True:
        preceding_paths = paths.toDF(
            "before", "head", "its_step", "its_head", "its_before", "its_least"
        )
        # Two halves that share a vertex have closed a cycle, so drop them.
        joined = paths.join(preceding_paths, ["before", "head"]).filter(
            "least <> its_least"
        )
        doubled = save(
            joined.selectExpr(
                "src",
                "dst",
                "its_step + step AS step",
                "its_head AS head",
                "its_before AS before",
                "least(least, its_least) AS least",
            ),
            n="count(*)",
        )
        shortcuts.append(doubled)
        if not doubled["n"]:
            return union_by_name(
                edges,
                read_working_tables(shortcuts).selectExpr("head AS src", "dst", "step"),
            )
        paths = doubled.rows
