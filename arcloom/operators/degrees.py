"""Vertex degrees, neighbour counts and degree distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.graph import Graph, symmetrize_links
from arcloom.operators.joins import join_endpoint_attributes
from arcloom.operators.weights import undirected_edges
from arcloom.sources.scratch import materialize


def link_degrees(links: DataFrame) -> DataFrame:
    """Return ``(id, degree)`` for each vertex incident to the links ``(lo, hi)``."""
    endpoints = links.selectExpr("explode(array(lo, hi)) AS id")
    return endpoints.groupBy("id").agg(F.expr("count(*) AS degree"))


def vertex_degrees(graph: Graph) -> DataFrame:
    """Compute each vertex's in- and out-degree, weighted degrees and neighbour count.

    A self-loop counts as both outgoing and incoming, but not as a neighbour.
    """
    endpoints = undirected_edges(graph.sound_edges()).selectExpr(
        "stack(2, lo, forward_weight, backward_weight, hi, backward_weight, forward_weight)"
        " AS (id, leaving, entering)",
        "lo <> hi AS proper",
    )
    degrees = endpoints.groupBy("id").agg(
        *exprs(
            "count(leaving) AS out_degree",
            "count(entering) AS in_degree",
            "sum(leaving) AS out_weight",
            "sum(entering) AS in_weight",
            "count_if(proper) AS n_neighbours",
        )
    )
    return graph.vertices.select("id", "name").join(degrees, "id", "left").fillna(0)


def degree_distribution(graph: Graph) -> DataFrame:
    """Compute the frequency, CCDF and mean neighbour degree per degree in the simple graph."""
    links = materialize(graph.links())
    neighbours = join_endpoint_attributes(
        symmetrize_links(links), link_degrees(links), "degree", ends=("dst",)
    )
    per_vertex = neighbours.groupBy(F.expr("src AS id")).agg(
        *exprs("count(*) AS degree", "sum(double(dst_degree)) AS around")
    )
    per_degree = (
        graph.vertices.select("id")
        .join(per_vertex, "id", "left")
        .groupBy(F.expr("coalesce(degree, 0) AS degree"))
        .agg(*exprs("count(*) AS n_vertices", "sum(around) AS around"))
    )
    # Unpartitioned windows are safe here: there is one row per distinct degree, and a graph with
    # m links has at most about 2 * sqrt(m) distinct degrees.
    return per_degree.selectExpr(
        "degree",
        "n_vertices",
        "sum(n_vertices) OVER (ORDER BY degree DESC) / sum(n_vertices) OVER () AS share_at_least",
        "try_divide(around, n_vertices * degree) AS mean_neighbour_degree",
    )
