"""Strongly connected components (SCCs) and the bow-tie zones around the largest one."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms import search
from arcloom.algorithms.iteration import Adjacency
from arcloom.algorithms.search import shortest_distances, with_shortcut_edges
from arcloom.functions.columns import exprs
from arcloom.graph import Graph, reverse_edges
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.modules import assign_group_ids
from arcloom.sources.scratch import materialize, save


def strong_components(graph: Graph) -> DataFrame:
    """Return the strongly connected components as ``(id, component, n_vertices)``.

    Each iteration ranks the vertices by a newly seeded hash and finds the minimum rank upstream
    and downstream of every vertex. If the two match, the vertex is in the same component as the
    pivot vertex with that rank. Edges whose endpoints have different minimum ranks cannot be inside
    a component and are removed. Each iteration resolves many components, and the remaining graph
    splits up quickly.
    """
    labels = graph.vertices.selectExpr("id", "id AS label")
    edges = materialize(graph.proper_edges().select("src", "dst"))
    for seed in count():
        candidates = save(_find_cycle_candidates(edges), n="count(*)")
        if not candidates["n"]:
            break
        edges = join_endpoint_attributes(edges, candidates.rows)
        rank_expr = f"xxhash64({seed}, id)"
        min_ranks = _propagate_min_ranks(
            candidates.rows.selectExpr("id", f"{rank_expr} AS rank"), edges
        )

        pivots = min_ranks.filter(f"upstream = {rank_expr}").selectExpr(
            "upstream", "id AS label"
        )
        resolved = lookup(min_ranks.filter("upstream = downstream"), pivots, "upstream")
        labels = labels.unionByName(resolved.select("id", "label"))

        unresolved = min_ranks.filter("upstream <> downstream").selectExpr(
            "id", "struct(upstream, downstream) AS ranks"
        )
        remaining_edges = join_endpoint_attributes(edges, unresolved, "ranks").filter(
            "src_ranks = dst_ranks"
        )
        edges = materialize(remaining_edges.select("src", "dst"))
    pivot_or_self = F.expr("coalesce(max(nullif(label, id)), id) AS label")
    return assign_group_ids(
        materialize(labels.groupBy("id").agg(pivot_or_self)), "component"
    )


def with_zones(graph: Graph, components: DataFrame) -> DataFrame:
    """Add each vertex's ``zone`` relative to the largest strongly connected component.

    The zone is ``core`` for its members, ``in`` for vertices that can reach it, ``out`` for those
    reachable from it, and ``other`` for the rest. Size ties go to the smallest component id.
    """
    core_id = components.agg(
        F.expr("min(struct(-n_vertices, component)).component")
    ).first()[0]
    # Contract the core to a single vertex to avoid traversing its internal edges.
    contracted_id = F.when(
        F.col("component") == F.lit(core_id), F.col("component")
    ).otherwise(F.col("id"))
    vertex_mapping = components.withColumn("spot", contracted_id)
    edges = join_endpoint_attributes(graph.edges, vertex_mapping, "spot").selectExpr(
        "src_spot AS src", "dst_spot AS dst"
    )
    start = components.filter(F.col("id") == F.lit(core_id)).selectExpr(
        "id", "0L AS rank"
    )
    min_ranks = _propagate_min_ranks(start, edges.filter("src <> dst").distinct())
    zone_expr = """
        CASE WHEN upstream = downstream THEN 'core'
             WHEN downstream IS NOT NULL THEN 'in'
             WHEN upstream IS NOT NULL THEN 'out'
             ELSE 'other' END"""
    vertices_with_ranks = lookup(
        vertex_mapping,
        min_ranks.selectExpr("id AS spot", "upstream", "downstream"),
        "spot",
        "left",
    )
    return vertices_with_ranks.selectExpr(*components.columns, f"{zone_expr} AS zone")


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return vertices with both incoming and outgoing edges, as only these can be on a cycle."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, leaves)")
    flagged_vertices = endpoints.groupBy("id").agg(
        F.expr("min(leaves) <> max(leaves) AS passable")
    )
    return flagged_vertices.filter("passable").select("id")


def _propagate_min_ranks(ranked_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate minimum ranks in both directions, returning ``(id, upstream, downstream)``.

    ``upstream`` is the minimum rank that can reach the vertex, and ``downstream`` is the minimum
    rank reachable from it.
    """
    augmented_edges = with_shortcut_edges(edges.selectExpr("src", "dst", "0L AS step"))
    starts = ranked_vertices.selectExpr(
        "explode(array(1, -1)) AS origin", "id", "rank AS total"
    )
    if augmented_edges.count() >= search.MANY_EDGES:
        forward_ranks = search.shortest_distances_tiled(
            augmented_edges, starts.filter("origin = 1"), [1]
        )
        backward_ranks = search.shortest_distances_tiled(
            reverse_edges(augmented_edges), starts.filter("origin = -1"), [-1]
        )
        min_ranks = forward_ranks.union(backward_ranks)
    else:
        both_directions_expr = "stack(2, src, dst, 1, dst, src, -1) AS (src, dst, way)"
        with Adjacency(
            augmented_edges.selectExpr(both_directions_expr, "step")
        ) as adjacency:
            min_ranks = shortest_distances(adjacency, starts, may_pass="origin = way")
    agg_exprs = exprs(
        "min(total) FILTER (WHERE origin = 1) AS upstream",
        "min(total) FILTER (WHERE origin = -1) AS downstream",
    )
    return materialize(min_ranks.groupBy("id").agg(*agg_exprs))
