"""Export stored graphs to the network text format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arcloom.graph import Graph
from arcloom.operators.rendering import render_adjacency_lists, render_network_text
from arcloom.sources.scratch import materialize
from arcloom.sources.text import write_text_file, write_text_parts


def export_network(graph: Graph, path: str, in_parts: bool = False) -> DataFrame:
    """Write ``graph`` as one network file or a folder of ordered part files; return its lines."""
    lines = materialize(render_network_text(graph))
    write_fn = write_text_parts if in_parts else write_text_file
    write_fn(lines, ["line_no"], path)
    return lines


def export_lists(edges: DataFrame, path: str, in_parts: bool = False) -> DataFrame:
    """Write ``edges`` as an unweighted ``*Arcslist`` section; return its adjacency list lines."""
    adjacency_lists = materialize(render_adjacency_lists(edges))
    header = edges.sparkSession.range(1, numPartitions=1).selectExpr(
        "'*Arcslist' AS text"
    )
    write_fn = write_text_parts if in_parts else write_text_file
    # The header row has a null src, so it sorts first.
    write_fn(
        adjacency_lists.unionByName(header, allowMissingColumns=True), ["src"], path
    )
    return adjacency_lists
