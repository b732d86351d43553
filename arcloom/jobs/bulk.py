"""Bulk-convert network files into one vertex table and one edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.graph import Graph
from arcloom.operators.assembly import with_edge_totals
from arcloom.operators.joins import lookup
from arcloom.operators.networks import Networks
from arcloom.operators.sections import vertex_count
from arcloom.sources.folders import CHUNK_BYTES, read_tree
from arcloom.sources.scratch import materialize, temporary_tables
from arcloom.sources.stored import cluster_by_key, publish, write_table
from arcloom.sources.text import ensure_parallelism
from arcloom.sources.uploads import (
    split_chunks_into_lines,
    read_upload_folder,
    split_uploads_into_lines,
)


def convert_collection(lines: DataFrame, folder: str) -> Graph:
    """Write the graphs of the valid files in ``lines``, keyed by ``file_id``.

    Invalid files are skipped and reported in the ``<folder>/rejected`` table.
    """
    with temporary_tables(lines.sparkSession):
        networks = Networks.from_lines(lines)
        write_table(networks.rejected(), f"{folder}/rejected")
        return publish(cluster_by_key(networks.graphs(), "file_id"), folder)


def validate_uploads(uploads: DataFrame) -> tuple[Networks, DataFrame]:
    """Parse deduplicated uploads; report ``(file_id, path, status, line_no, n_vertices)`` for each.

    ``status`` is CONVERTED if valid, CANNOT_OPEN if the content is null, or the first error code.
    """
    input_files = uploads.selectExpr(
        "upload_id AS file_id", "path", "content IS NULL AS unopened"
    )
    networks = Networks.from_lines(
        ensure_parallelism(split_uploads_into_lines(uploads)), input_files
    )
    statuses = input_files.join(networks.verdicts, "file_id").selectExpr(
        "file_id",
        "path",
        "IF(unopened, 'CANNOT_OPEN', coalesce(code, 'CONVERTED')) AS status",
        "pos AS line_no",
        "n_vertices",
    )
    return networks, statuses


def convert_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write the graphs of the valid uploads, keyed by ``upload_id``.

    Returns one status row per upload, also written to the ``<folder>/receipts`` table.
    """
    deduplicated = uploads.select("upload_id", "path", "content").dropDuplicates(
        ["upload_id"]
    )
    with temporary_tables(uploads.sparkSession):
        return _convert_distinct(deduplicated, folder)


def convert_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert the small files under ``input_folder`` as uploads, and return their receipts."""
    with temporary_tables(spark):
        return _convert_distinct(read_upload_folder(spark, input_folder), output_folder)


def _convert_distinct(uploads: DataFrame, folder: str) -> DataFrame:
    networks, statuses = validate_uploads(materialize(uploads))
    graphs = Graph(
        *(df.withColumnRenamed("file_id", "upload_id") for df in networks.graphs())
    )
    stored_graph = publish(cluster_by_key(graphs, "upload_id"), folder)
    receipts = with_edge_totals(
        statuses, stored_graph.edges.withColumnRenamed("upload_id", "file_id")
    )
    return write_table(
        receipts.withColumnRenamed("file_id", "upload_id"), f"{folder}/receipts"
    )


def convert_tree(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write the graphs of all valid files under a folder, regardless of size, keyed by ``path``.

    Returns one row per file, also written to ``<output_folder>/receipts``: ``(path, status,
    line_no, n_vertices, bad_id, n_edges, total_weight, message)``. ``bad_id`` is the out-of-range
    or duplicate id, and ``n_vertices`` is set whenever the file declares it.
    """
    with temporary_tables(spark):
        chunks = materialize(read_tree(spark, input_folder, chunk_bytes))
        is_readable = F.expr("bool_and(content IS NOT NULL) AS opened")
        input_files = materialize(chunks.groupBy("file_id", "path").agg(is_readable))
        parsed = Networks.from_lines(
            ensure_parallelism(split_chunks_into_lines(chunks)), input_files
        )
        networks = parsed.only(input_files.filter("opened"))

        paths = input_files.select("file_id", "path")
        tables_with_path = (
            lookup(df, paths, "file_id").drop("file_id") for df in networks.graphs()
        )
        stored_graph = publish(
            cluster_by_key(Graph(*tables_with_path), "path"), output_folder
        )

        converted = paths.join(networks.valid(), "file_id")
        totals = with_edge_totals(converted, stored_graph.edges, "path").drop(
            "path", "n_vertices"
        )
        receipts = input_files
        for details in (vertex_count(networks.parsed), networks.rejected(), totals):
            receipts = receipts.join(details, "file_id", "left")
        error_expr = "concat_ws(': ', 'Line ' || line_no, message)"
        receipts = receipts.selectExpr(
            "path",
            "IF(opened, coalesce(code, 'CONVERTED'), 'CANNOT_OPEN') AS status",
            "line_no",
            "n_vertices",
            "bad_id",
            "n_edges",
            "total_weight",
            f"IF(opened, nullif({error_expr}, ''), 'Cannot open file ' || path) AS message",
        )
        return write_table(receipts, f"{output_folder}/receipts")
