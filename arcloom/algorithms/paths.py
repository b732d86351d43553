"""Shortest-path searches from a set of landmarks, run together and with no depth limit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms import search
from arcloom.algorithms.forests import Forest
from arcloom.algorithms.iteration import Adjacency
from arcloom.algorithms.search import shortest_distances, with_shortcut_edges
from arcloom.algorithms.waves import compute_loads_tiled
from arcloom.functions.columns import exprs
from arcloom.graph import Graph, symmetrize_links
from arcloom.operators.batches import join_with_auto_broadcast
from arcloom.operators.joins import lookup, union_by_name
from arcloom.sources.scratch import (
    MaterializedTable,
    materialize,
    read_working_tables,
    save,
)

_VISIT_KEYS = ["id", "landmark"]


def _compute_distances(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``(landmark, id, total)`` from ``starts (landmark, id)`` over ``(src, dst, step)``."""
    zero = F.lit(0).cast(edges.schema["step"].dataType).alias("total")
    starts = starts.select(F.expr("landmark AS origin"), "id", zero)
    augmented_edges = with_shortcut_edges(edges)
    is_large = augmented_edges.count() >= search.MANY_EDGES
    if is_large and (origins := search.collect_origins_if_few(starts.select("origin"))):
        distances = search.shortest_distances_tiled(augmented_edges, starts, origins)
    else:
        with Adjacency(augmented_edges) as adjacency:
            distances = shortest_distances(adjacency, starts)
    return distances.withColumnRenamed("origin", "landmark")


def shortest_path_edges(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``(landmark, src, dst, hops)`` for edges ending a shortest path of length ``hops``."""
    edges = edges.selectExpr("src", "dst", "1 AS step")
    distances = _compute_distances(edges, starts)
    candidate_edges = lookup(
        edges, distances.selectExpr("landmark", "id AS src", "total + 1 AS hops"), "src"
    )
    dst_distances = distances.toDF("landmark", "dst", "hops")
    return lookup(
        candidate_edges, dst_distances, ["dst", "landmark", "hops"], "left_semi"
    ).drop("step")


def search_trees(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Build a BFS tree for each landmark, as ``(landmark, id, hops, parent)``.

    The parent is the smallest predecessor on a shortest path.
    """
    edges_by_target = shortest_path_edges(edges, starts).groupBy(
        *exprs("landmark", "dst AS id", "hops")
    )
    parents = edges_by_target.agg(F.min("src").alias("parent"))
    return union_by_name(parents, starts.selectExpr("*", "0 AS hops"))


def landmark_hops(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return ``(landmark, id, hops, parent)`` for every vertex reachable from a landmark."""
    return search_trees(graph.proper_edges(), graph.starts(landmarks))


def cheapest_paths(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return ``(landmark, id, cost)``, where ``cost`` is the minimum total path weight."""
    edges = graph.proper_edges().selectExpr("src", "dst", "exitw AS step")
    return _compute_distances(edges, graph.starts(landmarks)).withColumnRenamed(
        "total", "cost"
    )


def landmark_betweenness(graph: Graph, landmarks: DataFrame) -> DataFrame:
    """Return ``(id, betweenness)``, computed over the shortest paths from the landmarks.

    Uses Brandes' algorithm: a forward pass counts shortest paths and a backward pass accumulates
    loads. With few landmarks on a large graph, both passes use the tiled, array-based version.
    """
    starts = graph.starts(landmarks)
    edges = graph.proper_edges().select("src", "dst")
    edges = save(edges, n="count(*)")
    if edges["n"] >= search.MANY_EDGES and (
        origins := search.collect_origins_if_few(starts.select("id"))
    ):
        finish = partial(_compute_remaining_loads, edges.rows, origins)
        loads = compute_loads_tiled(edges.rows, graph.vertices, origins, finish)
    else:
        loads = _compute_loads(
            shortest_path_edges(edges.rows, starts),
            starts.selectExpr("*", "1D AS n_paths"),
        )
        loads = loads.filter("id <> landmark")
    totals = loads.groupBy("id").agg(F.sum("load").alias("betweenness"))
    return graph.vertices.select("id").join(totals, "id", "left").fillna(0.0)


def _compute_remaining_loads(
    edges: DataFrame, origins: list[int], frontier: DataFrame, missed: DataFrame
) -> DataFrame:
    """Compute loads for the ``frontier`` and the still unvisited vertices in ``missed``."""
    targets = missed.withColumnRenamed("id", "dst")
    starts = frontier.select("landmark", "id")
    path_edges = shortest_path_edges(lookup(edges, targets, "dst", "left_semi"), starts)
    origin_array = F.array(*(F.lit(origin).cast("long") for origin in origins))
    is_unvisited = (
        F.getbit(
            "missed", F.array_position(origin_array, F.col("landmark")).cast("int") - 1
        )
        == 1
    )
    remaining_edges = (
        lookup(path_edges, targets, "dst").filter(is_unvisited).drop("missed")
    )
    return _compute_loads(remaining_edges, frontier)


def _compute_loads(path_edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute ``(id, landmark, n_paths, load)`` from the output of ``shortest_path_edges``.

    ``starts`` provides the initial ``n_paths``. The forward and backward passes only visit
    *junctions*, the vertices where several shortest paths merge. Every other vertex has one
    predecessor, so it belongs to a tree rooted at a junction or start vertex and has the same path
    count as that root. Trees of any depth are aggregated in a logarithmic number of steps.
    """
    path_edges = materialize(path_edges.withColumnRenamed("dst", "id"))
    parent = F.expr("IF(count(*) = 1, min(src), NULL) AS parent")
    nodes = union_by_name(
        path_edges.groupBy(*_VISIT_KEYS).agg(parent), starts.select(*_VISIT_KEYS)
    )
    forest = Forest(nodes, by=["landmark"])
    roots = forest.nodes.selectExpr("*", "IF(parent IS NULL, id, NULL) AS root")
    roots = forest.over_root_paths(roots, root="max")

    junction_in_edges = lookup(
        path_edges, forest.nodes.filter("parent IS NULL"), _VISIT_KEYS, "left_semi"
    )
    edges_with_root = lookup(
        junction_in_edges, roots.withColumnRenamed("id", "src"), ["src", "landmark"]
    )
    contracted_edges = materialize(
        edges_with_root.groupBy("landmark", "root", "id").agg(
            F.expr("count(*) AS ways")
        )
    )

    frontiers = _count_paths(contracted_edges, starts)
    path_counts = (
        read_working_tables(frontiers)
        .groupBy(*_VISIT_KEYS)
        .agg(F.sum("n_paths").alias("n_paths"))
    )
    tree_sizes = roots.groupBy(*exprs("root AS id", "landmark")).count()
    junctions = materialize(path_counts.join(tree_sizes, _VISIT_KEYS))
    shares = _backpropagate_shares(
        contracted_edges,
        frontiers,
        junctions.selectExpr(*_VISIT_KEYS, "count / n_paths AS own"),
    )

    downstream_shares = lookup(junction_in_edges, shares, _VISIT_KEYS).selectExpr(
        "src AS id", "landmark", "share", "0L AS n"
    )
    tree_nodes = forest.nodes.selectExpr(*_VISIT_KEYS, "0D AS share", "1L AS n")
    sum_exprs = exprs("sum(share) AS share", "sum(n) AS n")
    node_totals = (
        union_by_name(tree_nodes, downstream_shares)
        .groupBy(*_VISIT_KEYS)
        .agg(*sum_exprs)
    )
    subtree_totals = forest.over_subtrees(node_totals, share="sum", n="sum").join(
        roots, _VISIT_KEYS
    )
    loads = lookup(
        subtree_totals, junctions.withColumnRenamed("id", "root"), ["root", "landmark"]
    )
    return loads.selectExpr(*_VISIT_KEYS, "n_paths", "n - 1 + n_paths * share AS load")


def _count_paths(
    contracted_edges: DataFrame, starts: DataFrame
) -> list[MaterializedTable]:
    """Count the shortest paths to each junction, returning one frontier per level.

    Frontier k holds the junctions reached after k contracted edges, with their path counts.
    """
    frontiers = [save(starts.select(*_VISIT_KEYS, "n_paths"), n="count(*)")]
    while frontiers[-1]["n"]:
        senders = frontiers[-1].rows.withColumnRenamed("id", "root")
        messages = join_with_auto_broadcast(
            contracted_edges, senders, frontiers[-1]["n"], ["root", "landmark"]
        )
        next_frontier = messages.groupBy(*_VISIT_KEYS).agg(
            F.expr("sum(ways * n_paths) AS n_paths")
        )
        frontiers.append(save(next_frontier, n="count(*)"))
    return frontiers


def _backpropagate_shares(
    contracted_edges: DataFrame,
    frontiers: list[MaterializedTable],
    junctions: DataFrame,
) -> DataFrame:
    """Compute each junction's ``share``: its own and all downstream load, per incoming path."""
    shares = [
        save(frontiers[-1].rows.withColumnRenamed("n_paths", "share"), n="count(*)")
    ]
    for frontier in reversed(frontiers[1:-1]):
        own_shares = join_with_auto_broadcast(
            junctions, frontier.rows, frontier["n"], _VISIT_KEYS, "left_semi"
        )
        propagated_shares = join_with_auto_broadcast(
            contracted_edges, shares[-1].rows, shares[-1]["n"], _VISIT_KEYS
        ).selectExpr("root AS id", "landmark", "ways * share AS handed")
        grouped = union_by_name(own_shares, propagated_shares).groupBy(*_VISIT_KEYS)
        share = F.expr("max(own) + coalesce(sum(handed), 0) AS share")
        shares.append(
            save(grouped.agg(share).filter("share IS NOT NULL"), n="count(*)")
        )
    return (
        read_working_tables(shares)
        .groupBy(*_VISIT_KEYS)
        .agg(F.max("share").alias("share"))
    )


def landmark_neighbourhoods(
    graph: Graph, landmarks: DataFrame, radius: int = 2
) -> DataFrame:
    """Return the edges between vertices within ``radius`` undirected hops of each landmark."""
    starts = graph.starts(landmarks).selectExpr(
        "landmark AS origin", "id", "0 AS total"
    )
    with Adjacency(
        symmetrize_links(graph.links()).selectExpr("*", "1 AS step")
    ) as adjacency:
        distances = shortest_distances(adjacency, starts, may_pass=f"total < {radius}")
    sources, targets = (
        distances.toDF("landmark", endpoint, f"{endpoint}_hops")
        for endpoint in ("src", "dst")
    )
    induced_edges = lookup(
        lookup(graph.edges, sources, "src"), targets, ["landmark", "dst"]
    )
    return induced_edges.select(
        "landmark", "src", "dst", "exitw", "src_hops", "dst_hops"
    )
