"""Build each file's vertex and edge tables from its vertex declarations and raw edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions import grammar
from arcloom.functions.columns import exprs
from arcloom.graph import Graph
from arcloom.operators.ordering import explode_range


def complete_vertices(declarations: DataFrame, vertex_counts: DataFrame) -> DataFrame:
    """Return ``(file_id, id, name)`` for every id in 1..N. Undeclared vertices are named by id."""
    names = declarations.select("file_id", "id", "name")
    return (
        explode_range(vertex_counts.select("file_id", "n_vertices"), "n_vertices", "id")
        .join(names, ["file_id", "id"], "left")
        .selectExpr("file_id", "id", "coalesce(name, string(id)) AS name")
    )


def initial_modules(vertices: DataFrame) -> DataFrame:
    """Assign each vertex to its own module."""
    return vertices.withColumn("module", F.col("id"))


def merge_edges(raw_edges: DataFrame, *file_columns: str) -> DataFrame:
    """Sum edge weights per file and ``(src, dst)`` pair, keeping self-loops and zero sums.

    ``file_columns`` lists additional columns to keep, which must be constant within a file.
    """
    return raw_edges.groupBy("file_id", *file_columns, "src", "dst").agg(
        F.sum("exitw").alias("exitw")
    )


def mirror_edges(raw_edges: DataFrame) -> DataFrame:
    """Add the reverse of each edge under ``*Edges`` or ``*Edgeslist``, excluding self-loops."""
    is_mirrored = f"{grammar.in_section(grammar.UNDIRECTED_SECTIONS)} AND src <> dst"
    return raw_edges.selectExpr(
        "*", f"explode(IF({is_mirrored}, array(false, true), array(false))) AS turned"
    ).selectExpr(
        "file_id", "IF(turned, dst, src) AS src", "IF(turned, src, dst) AS dst", "exitw"
    )


def assemble_graphs(
    declarations: DataFrame, raw_edges: DataFrame, vertex_counts: DataFrame
) -> Graph:
    """Build the graphs for the files in ``vertex_counts``, keyed by ``file_id``."""
    return Graph(
        initial_modules(complete_vertices(declarations, vertex_counts)),
        merge_edges(raw_edges),
    )


def with_edge_totals(
    files: DataFrame, edges: DataFrame, join_key: str = "file_id"
) -> DataFrame:
    """Add ``n_edges`` and ``total_weight`` to each file. Both are null if ``n_vertices`` is null."""
    totals = edges.groupBy(join_key).agg(
        *exprs("count(*) AS n", "sum(exitw) AS weight")
    )
    return files.join(totals, join_key, "left").selectExpr(
        *files.columns,
        "IF(n_vertices IS NULL, NULL, coalesce(n, 0)) AS n_edges",
        "IF(n_vertices IS NULL, NULL, coalesce(weight, 0D)) AS total_weight",
    )
