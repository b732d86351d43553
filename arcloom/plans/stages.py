"""Conversion stages as standalone jobs, for inspecting their output across all network files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.operators import assembly, checks, records, sections
from arcloom.operators.joins import join_endpoint_attributes
from arcloom.operators.networks import Networks, materialize_parsed_lines
from arcloom.plans.inputs import (
    resolve_output_folder,
    lines_of,
    lines_to_parse,
    load_networks,
    load_parsed_lines,
)
from arcloom.sources import stored
from arcloom.sources.tables import read_table

_EDGE_COLUMNS = ("file_id", "pos", "section", "src", "dst", "exitw")


def drop_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop comments and blank lines."""
    return sections.drop_comments(lines_of(spark, data_dir))


def section_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the section headers with their lowercase keywords."""
    return sections.section_headers(lines_of(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex count declared by each file's first vertices header."""
    return sections.vertex_count(lines_of(spark, data_dir))


def line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its line number and its record number, which excludes comments."""
    return sections.line_numbers(lines_of(spark, data_dir))


def assign_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each data line to the section of its nearest preceding header."""
    return sections.assign_sections(lines_of(spark, data_dir))


def unweighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from unweighted pair lines."""
    return records.unweighted_edges(load_parsed_lines(spark, data_dir)).select(
        *_EDGE_COLUMNS
    )


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from weighted pair lines."""
    return records.weighted_edges(load_parsed_lines(spark, data_dir)).select(
        *_EDGE_COLUMNS
    )


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract edges from adjacency list lines."""
    return records.adjacency_edges(load_parsed_lines(spark, data_dir)).select(
        *_EDGE_COLUMNS
    )


def union_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the edges from all sections of the valid files, without merging duplicates."""
    return load_networks(spark, data_dir).raw_edges().select(*_EDGE_COLUMNS)


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's edges with weights summed per ``(src, dst)`` pair."""
    return load_networks(spark, data_dir).edges()


def complete_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices 1..N for each valid file, with their declared or implicit names."""
    networks = load_networks(spark, data_dir)
    return assembly.complete_vertices(networks.declared(), networks.valid())


def initial_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex of the valid files to its own module."""
    return assembly.initial_modules(complete_vertices(spark, data_dir))


def unknown_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers with an unknown keyword."""
    return checks.unknown_sections(load_parsed_lines(spark, data_dir, numbered=True))


def vertex_section_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with no vertices header, and any vertices header after a file's first."""
    parsed = materialize_parsed_lines(lines_of(spark, data_dir), numbered=True)
    return checks.vertex_section_check(parsed, read_table(spark, data_dir, "net_files"))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data lines that precede their file's first header."""
    return checks.orphan_lines(load_parsed_lines(spark, data_dir, numbered=True))


def malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed vertex counts, vertex lines and edge lines."""
    return checks.malformed_rows(load_parsed_lines(spark, data_dir, numbered=True))


def vertex_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertex lines with an id outside 1..N."""
    return checks.vertex_range_check(load_parsed_lines(spark, data_dir, numbered=True))


def endpoint_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with an endpoint outside 1..N: errors for pairs, warnings for adjacency lists."""
    return checks.endpoint_range_check(
        materialize_parsed_lines(lines_of(spark, data_dir), numbered=True)
    )


def negative_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pair lines with a negative weight."""
    return checks.negative_weights(load_parsed_lines(spark, data_dir, numbered=True))


def first_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error and message for each file that conversion rejects."""
    files = read_table(spark, data_dir, "net_files")
    return Networks.from_lines(lines_to_parse(spark, data_dir), files).rejected()


def write_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertices of the valid files and return the stored table."""
    path = stored.GraphPaths.under(resolve_output_folder(spark, output)).vertices
    stored.write_vertices(initial_modules(spark, data_dir), path)
    return stored.load_vertices(spark, path)


def write_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the merged edges of the valid files and return the stored table."""
    path = stored.GraphPaths.under(resolve_output_folder(spark, output)).edges
    stored.write_edges(merge_edges(spark, data_dir), path)
    return stored.load_edges(spark, path)


def write_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both tables and their manifest, and return the stored edges with endpoint names."""
    graphs = stored.publish(
        load_networks(spark, data_dir).graphs(), resolve_output_folder(spark, output)
    )
    return join_endpoint_attributes(
        graphs.edges, graphs.vertices, "name", by=["file_id"], how="left"
    )
