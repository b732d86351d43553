"""Edit and repair stored graphs, and extract subgraphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.graph import Graph
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.keyed import last_by
from arcloom.operators.ordering import number_rows
from arcloom.sources.scratch import materialize


def count_incident_edges(edges: DataFrame, output_col: str) -> DataFrame:
    """Count the edges incident to each ``id`` as ``output_col``. A self-loop counts once."""
    endpoints = edges.selectExpr(
        "explode(IF(src = dst, array(src), array(src, dst))) AS id"
    )
    return endpoints.groupBy("id").agg(F.expr(f"count(*) AS {output_col}"))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each id, breaking ties by the largest ``edit_id``.

    A null name defaults to the id as a decimal string, and a null module defaults to the id.
    """
    latest = last_by(["id"], ["edited_at", "edit_id"])(edits.filter("id IS NOT NULL"))
    return latest.withColumns(
        {
            "name": F.expr("coalesce(name, string(id))"),
            "module": F.expr("coalesce(module, id)"),
        }
    )


def apply_vertex_edits(graph: Graph, edits: DataFrame) -> Graph:
    """Upsert and delete vertices, and drop edges incident to deleted ids.

    Adds a ``status`` column to the vertices: inserted, updated or unchanged.
    """
    latest = materialize(get_latest_edits(edits))
    existing = graph.vertices.selectExpr("id", "struct(name, module) AS stored")
    status_expr = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN edit_id IS NULL THEN 'unchanged'
             ELSE 'updated' END"""
    vertices = (
        existing.join(latest, "id", "full")
        .filter("removed IS NOT true")
        .selectExpr(
            "id",
            "coalesce(name, stored.name) AS name",
            "coalesce(module, stored.module) AS module",
            f"{status_expr} AS status",
        )
    )
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            latest.filter("removed").selectExpr(f"id AS {endpoint}"),
            endpoint,
            "left_anti",
        )
    return Graph(vertices, edges)


def add_missing_endpoints(graph: Graph) -> Graph:
    """Add an implicit vertex for each missing endpoint, using its id as the name and module.

    Adds two vertex columns: ``added`` flags the new vertices, and ``n_dangling`` counts the
    incident edges that were dangling.
    """
    joined_edges = join_endpoint_attributes(
        graph.edges, graph.vertices, "module", how="left"
    )
    dangling = joined_edges.filter("src_module IS NULL OR dst_module IS NULL")
    vertices = graph.vertices.join(
        count_incident_edges(dangling, "n"), "id", "full"
    ).selectExpr(
        "id",
        "coalesce(name, string(id)) AS name",
        "coalesce(module, id) AS module",
        "module IS NULL AS added",
        "coalesce(n, 0) AS n_dangling",
    )
    return Graph(vertices, graph.edges)


def build_topic_subgraphs(graph: Graph, labels: DataFrame) -> Graph:
    """Build the induced subgraph for each topic in ``labels (id, topic)``, keyed by ``topic``.

    Vertices are renumbered from 1 in id order. The original ids are kept in ``old_id``,
    ``old_src`` and ``old_dst``.
    """
    topics = labels.filter("topic IS NOT NULL").select("id", "topic")
    members = graph.vertices.select("id", "name").join(topics, "id")
    numbered = materialize(number_rows(members, ["id"], "number", by=["topic"]))
    vertices = numbered.selectExpr(
        "topic", "number AS id", "name", "number AS module", "id AS old_id"
    )
    edges = (
        join_endpoint_attributes(graph.edges, numbered, "topic", "number")
        .filter("src_topic = dst_topic")
        .selectExpr(
            "src_topic AS topic",
            "src_number AS src",
            "dst_number AS dst",
            "src AS old_src",
            "dst AS old_dst",
            "exitw",
        )
    )
    return Graph(vertices, edges)
