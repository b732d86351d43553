"""A directed, weighted graph backed by two DataFrames, with common views for analysis."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from arcloom.operators.joins import join_endpoint_attributes

VERTEX_COLUMNS = {"id": "bigint", "name": "string", "module": "bigint"}
EDGE_COLUMNS = {"src": "bigint", "dst": "bigint", "exitw": "double"}


class Graph(NamedTuple):
    """Vertices ``(id, name, module)`` and edges ``(src, dst, exitw)``, one per ordered pair.

    An edge is *sound* if both endpoints exist in ``vertices``, and *dangling* otherwise. Multiple
    graphs can be stored together, keyed by an extra column such as ``file_id``; filter on that
    column before using the views below.
    """

    vertices: DataFrame
    edges: DataFrame

    def sound_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist, including self-loops."""
        return join_endpoint_attributes(self.edges, self.vertices)

    def proper_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist, excluding self-loops."""
        return self.sound_edges().filter("src <> dst")

    def links(self) -> DataFrame:
        """Return the simple graph: one undirected ``(lo, hi)`` per pair of adjacent vertices."""
        return simple_links(self.sound_edges())

    def starts(self, landmarks: DataFrame) -> DataFrame:
        """Return ``(landmark, id)``, both set to the vertex id, for each landmark in the graph."""
        landmark_vertices = self.vertices.join(landmarks, "id", "left_semi")
        return landmark_vertices.selectExpr("id AS landmark", "id")

    def triplets(self) -> DataFrame:
        """Return all edges with ``src_name`` and ``dst_name``, null for missing endpoints."""
        return join_endpoint_attributes(self.edges, self.vertices, "name", how="left")

    def listing(self, *key_cols: str) -> DataFrame:
        """Union vertices and edges as ``key_cols`` followed by ``(kind, id, ref_id, name, exitw)``.

        For a vertex, ``ref_id`` is its module. For an edge, ``(id, ref_id)`` is ``(src, dst)``.
        """
        vertices = self.vertices.selectExpr(
            *key_cols, "'vertex' AS kind", "id", "module AS ref_id", "name"
        )
        edges = self.edges.selectExpr(
            *key_cols, "'edge' AS kind", "src AS id", "dst AS ref_id", "exitw"
        )
        return vertices.unionByName(edges, allowMissingColumns=True)


def simple_links(edges: DataFrame) -> DataFrame:
    """Return the distinct ``(lo, hi)`` pairs in ``edges``, excluding self-loops."""
    endpoints = edges.selectExpr("least(src, dst) AS lo", "greatest(src, dst) AS hi")
    return endpoints.filter("lo < hi").distinct()


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Expand each link ``(lo, hi)`` into two ``(src, dst)`` rows, preserving its other columns."""
    other_cols = [column for column in links.columns if column not in ("lo", "hi")]
    return links.selectExpr("stack(2, lo, hi, hi, lo) AS (src, dst)", *other_cols)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr("dst AS src", "src AS dst", *other_cols)
