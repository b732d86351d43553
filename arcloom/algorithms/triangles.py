"""Triangle enumeration and triangle-based graph metrics."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.graph import Graph
from arcloom.operators.degrees import link_degrees
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.weights import undirected_edges
from arcloom.sources.scratch import materialize


def with_degrees(links: DataFrame) -> DataFrame:
    """Add ``lo_degree`` and ``hi_degree`` to links ``(lo, hi, ...)`` and materialize the result."""
    links = materialize(links)
    return materialize(
        join_endpoint_attributes(
            links, link_degrees(links), "degree", ends=("lo", "hi")
        )
    )


def triangles(links: DataFrame) -> DataFrame:
    """Return each triangle of ``with_degrees(links)`` once, as ``(x, y, z)`` in ascending order.

    Each link is oriented towards its higher-degree endpoint, which bounds the out-degree by
    ``sqrt(2 * m)`` and leaves hubs with almost no outgoing edges. Triangles are found by
    intersecting the adjacency lists of a link's endpoints, so neighbour pairs are never generated.
    """
    oriented_edges = links.selectExpr(
        "IF(lo_degree <= hi_degree, lo, hi) AS src",
        "IF(lo_degree <= hi_degree, hi, lo) AS dst",
    )
    adjacency_lists = oriented_edges.groupBy(F.expr("src AS id")).agg(
        F.collect_list("dst").alias("above")
    )
    return (
        join_endpoint_attributes(oriented_edges, adjacency_lists, "above")
        .selectExpr(
            "src", "dst", "explode_outer(array_intersect(src_above, dst_above)) AS top"
        )
        .filter("top IS NOT NULL")
        .selectExpr("sort_array(array(src, dst, top)) AS corners")
        .selectExpr("corners[0] AS x", "corners[1] AS y", "corners[2] AS z")
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``(id, degree, n_triangles, clustering)`` for every vertex of the simple graph."""
    links = with_degrees(graph.links())
    triangle_vertices = triangles(links).selectExpr("explode(array(x, y, z)) AS id")
    counts = triangle_vertices.groupBy("id").agg(F.expr("count(*) AS n_triangles"))
    clustering_expr = (
        "IF(degree < 2, 0, 2 * n_triangles / (double(degree) * (degree - 1)))"
    )
    return (
        graph.vertices.select("id")
        .join(link_degrees(links), "id", "left")
        .join(counts, "id", "left")
        .fillna(0)
        .selectExpr("*", f"{clustering_expr} AS clustering")
    )


def link_overlap(graph: Graph) -> DataFrame:
    """Return each link's common and combined neighbour counts, and their ratio (Jaccard index)."""
    links = with_degrees(graph.links())
    triangle_links = triangles(links).selectExpr(
        "stack(3, x, y, x, z, y, z) AS (lo, hi)"
    )
    common_counts = triangle_links.groupBy("lo", "hi").agg(
        F.expr("count(*) AS n_common")
    )
    return (
        links.join(common_counts, ["lo", "hi"], "left")
        .fillna(0)
        .selectExpr(
            "lo", "hi", "n_common", "lo_degree + hi_degree - 2 - n_common AS n_either"
        )
        .selectExpr("*", "try_divide(n_common, n_either) AS overlap")
    )


def directed_motifs(graph: Graph) -> DataFrame:
    """Return ``(motif, a, b, c, min_exitw)`` for every three-vertex cycle and feed-forward loop.

    Both motifs contain the edges a -> b and b -> c. A cycle adds c -> a and starts at its
    smallest id; a feed-forward loop adds a -> c.
    """
    links = with_degrees(undirected_edges(graph.proper_edges()))
    triangles_df = triangles(links)
    # Join the weights of both directions of each link, as columns named e.g. xy and yx.
    for lo, hi in ("xy", "xz", "yz"):
        link_weights = links.select("lo", "hi", "forward_weight", "backward_weight")
        triangles_df = lookup(
            triangles_df, link_weights.toDF(lo, hi, lo + hi, hi + lo), [lo, hi]
        )

    patterns = [("cycle", a, b, c, c + a) for a, b, c in ("xyz", "xzy")]
    patterns += [("feed_forward", a, b, c, a + c) for a, b, c in permutations("xyz")]
    row_exprs = (
        f"'{motif}', {a}, {b}, {c}, {a}{b}, {b}{c}, {closing_edge}"
        for motif, a, b, c, closing_edge in patterns
    )
    candidates_expr = f"stack({len(patterns)}, {', '.join(row_exprs)}) AS (motif, a, b, c, ab, bc, last)"
    matches = triangles_df.selectExpr(candidates_expr).dropna()
    return matches.selectExpr(
        "motif", "a", "b", "c", "least(ab, bc, last) AS min_exitw"
    )
