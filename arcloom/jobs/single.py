"""Read, validate and convert a single network file of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.errors import NetworkFormatError
from arcloom.graph import Graph
from arcloom.operators import checks
from arcloom.operators.networks import Networks, materialize_parsed_lines
from arcloom.sources import files
from arcloom.sources.scratch import temporary_tables
from arcloom.sources.stored import write_graph
from arcloom.sources.text import scan_text_lines, ensure_parallelism


def _single_file_id_df(spark: SparkSession) -> DataFrame:
    """Return the file id assigned by ``scan_text_lines``, so an empty file is still validated."""
    return spark.range(1, numPartitions=1).toDF("file_id")


def validate(spark: SparkSession, path: str) -> DataFrame:
    """Return all errors and warnings for the network file at ``path``."""
    parsed = materialize_parsed_lines(scan_text_lines(spark, path), numbered=True)
    return checks.find_violations(parsed, _single_file_id_df(spark)).drop("file_id")


def read_graph(spark: SparkSession, path: str, mirrored: bool = False) -> Graph:
    """Read the network file at ``path`` as vertices and merged edges.

    All sections are read as directed: ``*Edges`` is treated like ``*Arcs`` unless ``mirrored`` is
    set, which reads its links in both directions. Raises ``CannotOpenError`` if the file cannot be
    read, and ``NetworkFormatError`` for its first validation error.
    """
    networks = Networks.from_lines(
        ensure_parallelism(scan_text_lines(spark, path)), _single_file_id_df(spark)
    )
    if networks.valid().isEmpty():
        error = networks.rejected().first()
        raise NetworkFormatError(error.code, error.message, error.line_no)
    vertices, edges = networks.graphs(mirrored)
    return Graph(vertices.drop("file_id"), edges.drop("file_id"))


def convert(
    spark: SparkSession,
    path: str,
    manifest_path: str,
    vertices_path: str,
    edges_path: str,
    mirrored: bool = False,
) -> None:
    """Convert the network file at ``path`` into two Parquet tables and their manifest.

    Nothing is written if the file is invalid or either table path already exists.
    """
    files.require_absent(spark, vertices_path, edges_path)
    with temporary_tables(spark):
        write_graph(
            read_graph(spark, path, mirrored), manifest_path, vertices_path, edges_path
        )
