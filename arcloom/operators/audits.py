"""Data quality reports on input that conversion would reject or silently normalize.

Each report takes ``(file_id, pos, text)`` lines and covers both valid and invalid files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions import grammar
from arcloom.functions.columns import exprs
from arcloom.operators.joins import lookup
from arcloom.operators.records import declared_vertices, parse_lines, union_edges
from arcloom.operators.sections import vertex_count

# Input bytes per edge aggregation task. Bounds the number of pairs a task holds in memory.
TEXT_BYTES_PER_TASK = 4 << 20


def vertex_coverage(lines: DataFrame) -> DataFrame:
    """Count how many of each file's N vertices are declared and how many are implicit."""
    in_range = parse_lines(lines).filter("id BETWEEN 1 AND n_vertices")
    declared_counts = in_range.groupBy("file_id").agg(F.countDistinct("id").alias("n"))
    return (
        vertex_count(lines)
        .join(declared_counts, "file_id", "left")
        .selectExpr(
            "* EXCEPT (n)",
            "IF(n_vertices IS NULL, NULL, coalesce(n, 0)) AS n_declared",
            "n_vertices - coalesce(n, 0) AS n_implicit",
        )
    )


def find_duplicate_edges(lines: DataFrame) -> DataFrame:
    """Return duplicate ``(src, dst)`` pairs within each file. Conversion sums their weights.

    Most pairs are unique, so map-side aggregation would only waste task memory. The edges are
    repartitioned first, with a partition count that scales with the input size.
    """
    n_bytes = lines.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_bytes // TEXT_BYTES_PER_TASK + 1, parallelism)
    edge_keys = ["file_id", "src", "dst"]
    edges = union_edges(parse_lines(lines), "header_pos").select(
        *edge_keys, "header_pos", "exitw"
    )
    grouped_edges = edges.repartition(n_partitions, *edge_keys).groupBy(*edge_keys)
    return grouped_edges.agg(
        *exprs(
            "count(*) AS mentions",
            "count(DISTINCT header_pos) AS n_sections",
            "sum(exitw) AS exitw",
            "min(exitw) AS min_weight",
            "max(exitw) AS max_weight",
        )
    ).filter("mentions > 1")


def find_duplicate_declarations(lines: DataFrame) -> DataFrame:
    """Return ids declared more than once in a file. ``n_names > 1`` indicates a name conflict."""
    grouped_vertices = declared_vertices(parse_lines(lines)).groupBy("file_id", "id")
    return grouped_vertices.agg(
        *exprs(
            "count(*) AS n_declarations",
            "count(DISTINCT name) AS n_names",
            "min_by(name, pos) AS first_name",
            "max_by(name, pos) AS last_name",
        )
    ).filter("n_declarations > 1")


def find_out_of_range_ids(lines: DataFrame) -> DataFrame:
    """Return ids outside 1..N with their declaration and edge endpoint counts."""
    id_references = parse_lines(lines).selectExpr(
        "*",
        "posexplode(IF(id IS NULL, array_prepend(targets, src), array(id))) AS (item, used)",
    )
    # N is unknown for lines before the vertices header, so check them after the lookup join.
    candidates = id_references.filter(
        "NOT counted OR used NOT BETWEEN 1 AND n_vertices"
    ).selectExpr(
        "file_id", "used AS id", "section", "IF(item = 0, size(targets), 1) AS ends"
    )
    vertex_counts = (
        vertex_count(lines)
        .filter("n_vertices IS NOT NULL")
        .select("file_id", "n_vertices")
    )
    out_of_range = lookup(candidates, vertex_counts, "file_id").filter(
        "id NOT BETWEEN 1 AND n_vertices"
    )
    return out_of_range.groupBy("file_id", "id", "n_vertices").agg(
        *exprs(
            f"count_if({grammar.in_section(grammar.VERTEX_SECTIONS)}) AS n_declarations",
            f"sum(IF({grammar.in_section(grammar.PAIR_SECTIONS)}, ends, 0)) AS n_pair_ends",
            f"sum(IF({grammar.in_section(grammar.LIST_SECTIONS)}, ends, 0)) AS n_list_ends",
        )
    )
