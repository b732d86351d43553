"""Data quality and inspection reports on raw network files, valid or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.operators import audits, checks, records, sections
from arcloom.operators.networks import materialize_parsed_lines
from arcloom.plans.inputs import lines_of, lines_to_parse, load_parsed_lines
from arcloom.sources.tables import read_table
from arcloom.sources.uploads import decode_upload_lines


def validate_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all errors and warnings in each file, so the sender can fix them all at once."""
    parsed = materialize_parsed_lines(lines_of(spark, data_dir), numbered=True)
    violations = checks.find_violations(
        parsed, read_table(spark, data_dir, "net_files")
    )
    return violations.select(
        "file_id", "line_no", "code", "severity", "vertex_id", "message"
    )


def first_error_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error that stops each invalid file's conversion, with the line's text."""
    parsed = materialize_parsed_lines(lines_of(spark, data_dir), numbered=True)
    first_errors = checks.get_first_violation(
        checks.find_errors(parsed, read_table(spark, data_dir, "net_files"))
    )
    return first_errors.select(
        "file_id", "code", "line_no", "record_no", "text", "vertex_id"
    )


def scan_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploads into numbered lines on any line ending; invalid UTF-8 yields no text."""
    return decode_upload_lines(
        read_table(spark, data_dir, "net_uploads").dropDuplicates(["upload_id"])
    )


def sectioned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered data lines with their section, regardless of distance from the header."""
    return sections.sectioned_records(lines_of(spark, data_dir))


def section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file's sections with their position ranges and line counts."""
    return sections.section_index(lines_of(spark, data_dir))


def vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, declared and implicit vertex counts for each file."""
    return audits.vertex_coverage(lines_to_parse(spark, data_dir))


def declared_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex declaration with its position, before range and uniqueness checks."""
    return records.declared_vertices(load_parsed_lines(spark, data_dir))


def unmerged_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw edge with its source line and its position within that line."""
    return records.union_edges(load_parsed_lines(spark, data_dir))


def repeated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate edges within each file; conversion sums their weights."""
    return audits.find_duplicate_edges(lines_to_parse(spark, data_dir))


def duplicate_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids declared more than once in a file, distinguishing duplicates from name conflicts."""
    return audits.find_duplicate_declarations(lines_to_parse(spark, data_dir))


def out_of_range_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids outside 1..N, including the adjacency list endpoints that conversion accepts."""
    return audits.find_out_of_range_ids(lines_to_parse(spark, data_dir))
