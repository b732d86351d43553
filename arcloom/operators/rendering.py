"""Render graph tables as lines of network text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions import grammar
from arcloom.functions.columns import exprs
from arcloom.functions.decimals import format_plain_decimal
from arcloom.graph import Graph
from arcloom.operators.joins import join_endpoint_attributes, union_by_name
from arcloom.operators.ordering import sort_with_positions, number_rows
from arcloom.sources.scratch import save

TARGETS_PER_CHUNK = 4096


def render_network_text(graph: Graph) -> DataFrame:
    """Render the graph as the ``(line_no, text)`` rows of a valid network file.

    The format requires ids 1..N, so vertices are renumbered in id order and dangling edges are
    dropped. Line breaks in vertex names are replaced with spaces.
    """
    names = graph.vertices.select("id", "name")
    numbered = save(number_rows(names, ["id"], "number"), n="count(*)")
    headers = graph.vertices.sparkSession.range(1, numPartitions=1).selectExpr(
        f"stack(2, 1, '*Vertices {numbered['n']}', 3, '*Arcs') AS (block, text)"
    )
    sanitized_name = f"regexp_replace(name, r'{grammar.LINE_BREAK}', ' ')"
    vertices = numbered.rows.selectExpr(
        "2 AS block", "number AS first", f"""'"' || {sanitized_name} || '"' AS text"""
    )
    edges = join_endpoint_attributes(graph.edges, numbered.rows, "number").selectExpr(
        "4 AS block", "src_number AS first", "dst_number AS second", "exitw"
    )
    line_fields = union_by_name(headers, vertices, edges)
    text = F.concat_ws(" ", "first", "second", "text", format_plain_decimal("exitw"))
    return number_rows(line_fields, ["block", "first", "second"], "line_no").select(
        "line_no", text.alias("text")
    )


def render_adjacency_chunks(
    edges: DataFrame, targets_per_piece: int = TARGETS_PER_CHUNK
) -> DataFrame:
    """Render each source's targets in ascending order, in chunks of bounded size.

    Returns ``(src, piece, n_targets, targets)``. Sorting and rendering the edges of a high-degree
    source is distributed across tasks to avoid skew.
    """
    sorted_edges = sort_with_positions(edges.select("src", "dst"), ["src", "dst"])
    return sorted_edges.groupBy(
        *exprs("src", f"place DIV {targets_per_piece} AS piece")
    ).agg(
        *exprs(
            "count(*) AS n_targets",
            "array_join(sort_array(collect_list(dst)), ' ') AS targets",
        )
    )


def render_adjacency_lists(
    edges: DataFrame, targets_per_piece: int = TARGETS_PER_CHUNK
) -> DataFrame:
    """Render one adjacency list line per source as ``(src, n_targets, text)``.

    Each line is a single value, which Spark limits to 2 GB. If a source exceeds that limit, write
    each chunk from ``render_adjacency_chunks`` as a separate line; they parse to the same edges.
    """
    targets_expr = (
        "array_join(sort_array(collect_list(struct(piece, targets))).targets, ' ')"
    )
    return (
        render_adjacency_chunks(edges, targets_per_piece)
        .groupBy("src")
        .agg(
            *exprs(
                "sum(n_targets) AS n_targets", f"src || ' ' || {targets_expr} AS text"
            )
        )
    )
