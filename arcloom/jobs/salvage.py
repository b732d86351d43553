"""Convert the valid lines of malformed files and quarantine the rest with a reason code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.operators.assembly import assemble_graphs, with_edge_totals
from arcloom.operators.joins import lookup, union_by_name
from arcloom.operators.records import (
    IS_UNKNOWN_LINE,
    declared_vertices,
    parse_lines,
    union_edges,
)
from arcloom.operators.sections import vertex_count
from arcloom.sources.scratch import materialize, temporary_tables
from arcloom.sources.stored import cluster_by_key, publish, write_table

# Lines that do not match, including nearly all edge lines, are valid regardless of other lines.
_IS_SUSPECT_LINE = f"""
    fault IS NOT NULL OR n_vertices IS NULL OR id IS NOT NULL OR {IS_UNKNOWN_LINE} <=> true"""

# Null for lines to keep. Without a vertex count, nothing in the file can be validated.
_QUARANTINE_REASON = f"""
    CASE WHEN kind IN ('comment', 'blank') THEN NULL
         WHEN fault IS NOT NULL THEN fault
         WHEN NOT counted THEN 'MISSING_VERTICES'
         WHEN n_vertices IS NULL THEN 'UNKNOWN_VERTEX_COUNT'
         WHEN {IS_UNKNOWN_LINE} THEN 'UNDER_UNKNOWN_SECTION'
         WHEN pos > first_pos THEN 'DUPLICATE_VERTEX' END"""


def triage_lines(parsed: DataFrame, vertex_counts: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` column, which is null for the lines to keep."""
    duplicate_ids = (
        declared_vertices(parsed)
        .groupBy("file_id", "id")
        .agg(*exprs("min(pos) AS first_pos", "count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    declarations = lookup(
        parsed.filter("id IS NOT NULL"), duplicate_ids, ["file_id", "id"], "left"
    )
    # Only the lines up to the vertices header need a join to get the vertex count.
    leading_lines = lookup(
        parsed.filter("NOT counted").drop("n_vertices"),
        vertex_counts,
        "file_id",
        "left",
    )
    lines = union_by_name(
        declarations,
        leading_lines.withColumn("counted", F.expr("n_headers IS NOT NULL")),
        parsed.filter("counted AND id IS NULL"),
    )
    return lines.selectExpr(*parsed.columns, f"{_QUARANTINE_REASON} AS reason")


def convert_with_quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Store each file's valid lines as a graph, and write invalid lines to ``<folder>/quarantine``.

    If a vertex id is declared more than once, the first declaration is kept. Returns one row per
    file, also written to the ``<folder>/summary`` table.
    """
    with temporary_tables(lines.sparkSession):
        flagged = parse_lines(lines).withColumn("in_doubt", F.expr(_IS_SUSPECT_LINE))
        unused_cols = ("header_pos", "section_no", "line_no", "record_no")
        parsed = materialize(_with_text_if("in_doubt", flagged).drop(*unused_cols))
        vertex_counts = materialize(vertex_count(parsed))
        triaged = triage_lines(parsed.filter("in_doubt"), vertex_counts)
        triaged = materialize(_with_text_if("reason IS NOT NULL", triaged))

        quarantined = triaged.filter("reason IS NOT NULL").select(
            "file_id", "pos", "text", "reason"
        )
        write_table(quarantined, f"{folder}/quarantine")
        accepted = triaged.filter("reason IS NULL")
        edges = union_edges(union_by_name(accepted, parsed.filter("NOT in_doubt")))
        graphs = assemble_graphs(declared_vertices(accepted), edges, vertex_counts)
        stored_graph = publish(cluster_by_key(graphs, "file_id"), folder)

        # A file's first line is always flagged as in_doubt, so every file gets a row here.
        file_stats = triaged.groupBy("file_id", "n_vertices").agg(
            *exprs(
                "nvl2(n_vertices, count(id) FILTER (WHERE reason IS NULL), NULL) AS n_declared",
                "count(reason) AS n_quarantined",
            )
        )
        summary = with_edge_totals(file_stats, stored_graph.edges).select(
            "file_id",
            "n_vertices",
            "n_declared",
            "n_edges",
            "total_weight",
            "n_quarantined",
        )
        return write_table(summary, f"{folder}/summary")


def _with_text_if(condition: str, lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", F.expr(f"IF({condition}, text, NULL)"))
