"""Brandes' betweenness algorithm for a small set of origins on a tiled graph.

A *frontier* holds the vertices at a given distance from each origin. It is stored as flat indices
into an (origins x block vertices) matrix, with one value per index. The forward pass propagates
path counts one frontier at a time, and the backward pass accumulates loads in reverse order. The
state holds only the frontiers of the current segment (the hops between two checkpoints), and
shortest-path edges are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arcloom.algorithms.search import HOPS_ON_TILES, HOPS_PER_CHECKPOINT
from arcloom.algorithms.tiles import (
    Arrays,
    Block,
    Exchange,
    Messages,
    Tile,
    TiledGraph,
    concat_int_arrays,
)
from arcloom.graph import reverse_edges
from arcloom.operators.joins import union_by_name
from arcloom.sources.scratch import materialize

# Takes the last frontier ``(landmark, id, n_paths)``, and ``(id, missed)`` with a bitmask of the
# origins that may still reach each vertex. Returns the ``load`` of that and all deeper frontiers.
FinishFn = Callable[[DataFrame, DataFrame], DataFrame]

_FRONTIER_SCHEMA = "landmark bigint, id bigint, hop bigint, value double"


def compute_loads_tiled(
    edges: DataFrame, vertices: DataFrame, origins: list[int], finish_fn: FinishFn
) -> DataFrame:
    """Return ``(id, load)`` rows that sum to the fractions of shortest paths through each vertex.

    Traversal beyond ``HOPS_ON_TILES`` hops is delegated to ``finish_fn``.
    """
    landmarks = np.array(origins, np.int64)
    n_origins = len(origins)
    segments, unvisited = _count_paths_forward(edges, vertices, landmarks)
    frontier = segments[-1].filter(f"hop = {HOPS_PER_CHECKPOINT}")
    loads = []
    if unvisited is not None:
        tail_loads = materialize(
            finish_fn(
                frontier.selectExpr("landmark", "id", "value AS n_paths"), unvisited
            )
        )
        loads.append(tail_loads.select("id", "load"))
        tail_loads = tail_loads.join(frontier, ["landmark", "id"], "left_semi")
        frontier = tail_loads.selectExpr(
            "landmark", "id", "(1 + load) / n_paths AS value"
        )

    backward_step = Exchange(
        partial(_send_frontier, n_origins), partial(_accumulate_loads, n_origins)
    )
    with TiledGraph(reverse_edges(edges), vertices, value_bytes=8 * n_origins) as tiled:
        for segment in reversed(segments):
            boundary = frontier.selectExpr(
                "landmark", "id", f"{HOPS_PER_CHECKPOINT}L AS hop", "value"
            )
            initial_rows = union_by_name(
                segment.filter(f"hop < {HOPS_PER_CHECKPOINT}"), boundary
            )
            state = tiled.start(partial(_init_backward_state, landmarks), initial_rows)
            # Skip the final step back to the origin, which gets no load from its own paths.
            steps = [backward_step] * (HOPS_PER_CHECKPOINT - (segment is segments[0]))
            result = tiled.rows(
                state, partial(_to_load_columns, landmarks), _FRONTIER_SCHEMA, steps
            )
            loads.append(result.filter("hop < 0").selectExpr("id", "value AS load"))
            frontier = result.filter("hop = 0")
    return union_by_name(*loads)


def _count_paths_forward(
    edges: DataFrame, vertices: DataFrame, landmarks: np.ndarray
) -> tuple[list[DataFrame], DataFrame | None]:
    """Return the path counts per segment and the unvisited vertices (None if the BFS finished)."""
    forward_step = Exchange(
        partial(_send_frontier, len(landmarks)),
        partial(_advance_frontier, len(landmarks)),
    )
    segments = []
    with TiledGraph(edges, vertices, value_bytes=8 * len(landmarks)) as tiled:
        state = tiled.start(partial(_init_forward_state, landmarks), tiled.ids)
        for _ in range(0, HOPS_ON_TILES, HOPS_PER_CHECKPOINT):
            state, frontier_sizes = tiled.advance(
                state,
                [forward_step] * HOPS_PER_CHECKPOINT,
                prepare=lambda block_state: (block_state[0], *block_state[-2:]),
                measure=lambda block_state: np.bincount(
                    block_state[-2] // len(block_state[0]), minlength=1
                ),
            )
            segments.append(
                tiled.rows(
                    state, partial(_to_frontier_columns, landmarks), _FRONTIER_SCHEMA
                )
            )
            if not frontier_sizes.any():
                return segments, None
        active_origin_mask = sum(
            1 << row for row, size in enumerate(frontier_sizes) if size
        )
        unvisited = tiled.rows(
            state,
            lambda block, block_state: {
                "id": block.ids,
                "missed": ~block_state[0] & active_origin_mask,
            },
            "id bigint, missed bigint",
        )
        return segments, unvisited.filter("missed <> 0")


def _init_forward_state(landmarks: np.ndarray, block: Block, _: pa.Table) -> Arrays:
    """Build the forward state: a per-vertex bitmask of origins that visited it, then frontiers."""
    is_origin = landmarks[:, None] == block.ids
    flat_indices = np.flatnonzero(is_origin)
    return (
        (1 << np.arange(len(landmarks))) @ is_origin,
        flat_indices,
        np.ones(len(flat_indices)),
    )


def _send_frontier(n_origins: int, block: Block, state: Arrays) -> Messages:
    """Send the last frontier's values along the edges, summed by target vertex."""
    flat_indices, frontier_values = state[-2:]
    values = np.zeros((n_origins, len(block.ids)))
    in_frontier = np.zeros(len(block.ids), bool)
    values.ravel()[flat_indices], in_frontier[flat_indices % len(block.ids)] = (
        frontier_values,
        True,
    )
    for dst_block, tile in block.tiles.items():
        active_edges = np.flatnonzero(in_frontier[tile.sources])
        if len(active_edges):
            slots, targets = np.unique(tile.slots[active_edges], return_inverse=True)
            sums = Tile(tile.sources[active_edges], targets, slots, np.empty(0)).times(
                values
            )
            yield dst_block, (tile.marks(slots), np.packbits(sums > 0), sums[sums > 0])


def _sum_messages(n_origins: int, block: Block, mail: Messages) -> np.ndarray:
    totals = np.zeros((n_origins, len(block.ids)))
    for _, (target_bitmap, nonzero_bitmap, sums) in mail:
        targets = np.flatnonzero(np.unpackbits(target_bitmap))
        rows, cols = np.divmod(
            np.flatnonzero(np.unpackbits(nonzero_bitmap)), len(targets)
        )
        totals[rows, targets[cols]] += sums
    return totals


def _advance_frontier(
    n_origins: int, block: Block, state: Arrays, mail: Messages
) -> Arrays:
    visited, *frontiers = state
    n_paths = _sum_messages(n_origins, block, mail)
    origin_bits = 1 << np.arange(n_origins)
    is_new = (n_paths > 0) & (visited & origin_bits[:, None] == 0)
    return (
        visited | origin_bits @ is_new,
        *frontiers,
        np.flatnonzero(is_new),
        n_paths[is_new],
    )


def _to_frontier_columns(landmarks: np.ndarray, block: Block, state: Arrays) -> dict:
    indices_by_hop = state[1::2]
    values = np.concatenate(state[2::2])
    rows, cols = np.divmod(concat_int_arrays(indices_by_hop), len(block.ids))
    hops = np.repeat(np.arange(len(indices_by_hop)), list(map(len, indices_by_hop)))
    return {
        "landmark": landmarks[rows],
        "id": block.ids[cols],
        "hop": hops,
        "value": values,
    }


def _init_backward_state(
    landmarks: np.ndarray, block: Block, given: pa.Table
) -> Arrays:
    """Build the backward state: vertex loads, path-count frontiers and one per-path load frontier.

    A per-path load is the load carried by one path to a vertex, for that vertex and all beyond it.
    """
    landmark, ids, hops, values = (
        given[name].to_numpy() for name in ("landmark", "id", "hop", "value")
    )
    flat_indices = np.searchsorted(landmarks, landmark) * len(
        block.ids
    ) + np.searchsorted(block.ids, ids)
    frontiers = (
        array[hops == hop]
        for hop in range(HOPS_PER_CHECKPOINT + 1)
        for array in (flat_indices, values)
    )
    return np.zeros(len(block.ids)), *frontiers


def _accumulate_loads(
    n_origins: int, block: Block, state: Arrays, mail: Messages
) -> Arrays:
    loads, *earlier_frontiers, flat_indices, n_paths, _, _ = state
    successor_sums = _sum_messages(n_origins, block, mail).ravel()[flat_indices]
    loads = loads + np.bincount(
        flat_indices % len(loads), n_paths * successor_sums, len(loads)
    )
    return loads, *earlier_frontiers, flat_indices, 1 / n_paths + successor_sums


def _to_load_columns(landmarks: np.ndarray, block: Block, state: Arrays) -> dict:
    """Return a segment's loads summed over origins (hop -1) and its first per-path loads (hop 0)."""
    loads, *frontiers = state
    columns = _to_frontier_columns(
        landmarks, block, [loads, np.flatnonzero(loads), loads[loads != 0], *frontiers]
    )
    return columns | {"hop": columns["hop"] - 1}
