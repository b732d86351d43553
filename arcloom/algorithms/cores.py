"""K-core decomposition: compute the core number of each vertex."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.tiles import (
    Arrays,
    Block,
    Exchange,
    Messages,
    TiledGraph,
    receive_target_values,
    shown,
)
from arcloom.graph import Graph, symmetrize_links
from arcloom.operators.degrees import link_degrees
from arcloom.operators.joins import join_endpoint_attributes, union_by_name
from arcloom.sources.scratch import materialize, save

STEPS_PER_PHASE = 10


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, degree, core)`` with the exact core numbers of the simple graph.

    Each estimate starts at the degree and is lowered to the largest h such that h neighbours have
    an estimate of at least h, until convergence (Montresor, De Pellegrini and Miorandi, 2013).
    A decrease from a to b can only lower neighbours with estimates in (b, a], and never below b.
    Vertices outside the range of current decreases have converged and are pruned with their edges.
    """
    links = materialize(graph.links())
    degrees = materialize(link_degrees(links))
    # ``above`` counts pruned neighbours whose estimate exceeds that of every remaining vertex.
    state = degrees.selectExpr("id", "degree AS core", "0L AS above")
    edges = symmetrize_links(links)
    converged = []
    floor = 0
    while True:
        estimates, floor, ceiling = _iterate_until_half_converged(edges, state, floor)
        is_active = F.col("core").between(floor + 1, ceiling)
        converged.append(estimates.filter(~is_active))
        remaining = save(estimates.filter(is_active), n="count(*)")
        if not remaining["n"]:
            break
        out_edges = join_endpoint_attributes(edges, remaining.rows, ends=["src"])
        support_edges = join_endpoint_attributes(
            out_edges, estimates.filter(f"core > {floor}"), "core", ends=["dst"]
        )
        support_edges = materialize(support_edges)
        above_counts = (
            support_edges.filter(f"dst_core > {ceiling}")
            .groupBy(F.expr("src AS id"))
            .count()
        )
        state = remaining.rows.join(above_counts, "id", "left").selectExpr(
            "id", "core", "above + coalesce(count, 0) AS above"
        )
        edges = support_edges.filter(f"dst_core <= {ceiling}").drop("dst_core")
    cores = degrees.join(union_by_name(*converged), "id").select("id", "degree", "core")
    return graph.vertices.select("id").join(cores, "id", "left").fillna(0)


def _iterate_until_half_converged(
    edges: DataFrame, initial_state: DataFrame, floor: int
) -> tuple[DataFrame, int, int]:
    """Iterate until at least half the vertices converge, with ``floor`` as the minimum estimate.

    Returns ``(estimates, lower, upper)``. Only estimates in ``(lower, upper]`` can still decrease.
    """
    steps = [
        Exchange(_send_estimates, partial(_update_estimates, floor=floor))
    ] * STEPS_PER_PHASE
    with TiledGraph(edges, initial_state) as tiled:
        if not tiled.n_vertices:
            return initial_state, floor, floor
        state = tiled.start(_init_estimates, initial_state)
        while True:
            state, _ = tiled.advance(state, steps, measure=_summarize_estimates)
            lower = int(min(metrics[0] for metrics in state["figures"]))
            upper = int(max(metrics[1] for metrics in state["figures"]))
            histograms = (
                np.reshape(metrics[2:], (2, -1)) for metrics in state["figures"]
            )
            n_active = sum(
                n[(core > lower) & (core <= upper)].sum() for core, n in histograms
            )
            if 2 * n_active <= tiled.n_vertices:
                estimates = tiled.rows(
                    state, _to_core_columns, "id bigint, core bigint, above bigint"
                )
                return estimates, lower, upper


def _init_estimates(_: Block, given: pa.Table) -> Arrays:
    return given["core"].to_numpy(), given["above"].to_numpy()


def _send_estimates(block: Block, state: Arrays) -> Messages:
    return (
        (dst_block, [_downcast_counts(cores)])
        for dst_block, (cores,) in shown(block, state)
    )


def _update_estimates(
    block: Block, state: Arrays, mail: Messages, floor: int
) -> Arrays:
    """Return the updated estimates, ``above``, and the old and new value of each decrease.

    Neighbours are sorted only for vertices with too few neighbours supporting their estimate.
    """
    core = state[0].astype(np.int64)
    n_above = state[1]
    src_idx, dst_core = receive_target_values(block, mail)
    support = n_above + np.bincount(
        src_idx[dst_core >= core[src_idx]], minlength=len(core)
    )
    needs_update = (support < core) & (core > floor)
    old_core = core[needs_update]
    edge_mask = needs_update[src_idx]

    order = np.lexsort((-dst_core[edge_mask], src_idx[edge_mask]))
    src_idx = src_idx[edge_mask][order]
    dst_core = dst_core[edge_mask][order]
    ranks = (
        n_above[src_idx]
        + np.arange(len(src_idx))
        - np.searchsorted(src_idx, src_idx)
        + 1
    )
    core[needs_update] = np.maximum(n_above[needs_update].astype(np.int64), floor)
    np.maximum.at(core, src_idx, np.minimum(dst_core, ranks))
    return [
        _downcast_counts(values)
        for values in (core, n_above, old_core, core[needs_update])
    ]


def _summarize_estimates(state: Arrays) -> list[float]:
    """Return the range spanned by the decreases, then the distinct estimates and their counts.

    A graph with m links has fewer than ``2 * sqrt(m)`` distinct estimates.
    """
    core, _, old_core, new_core = state
    bounds = (new_core.min(), old_core.max()) if len(new_core) else (2**53, 0)
    return [*bounds, *np.concatenate(np.unique(core, return_counts=True))]


def _to_core_columns(block: Block, state: Arrays) -> dict:
    return {
        "id": block.ids,
        "core": state[0].astype(np.int64),
        "above": state[1].astype(np.int64),
    }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))
