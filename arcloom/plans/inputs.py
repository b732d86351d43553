"""Input loaders and output folder resolution shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.operators.networks import Networks
from arcloom.operators.records import parse_lines
from arcloom.sources.scratch import new_output_path
from arcloom.sources.tables import read_table
from arcloom.sources.text import ensure_parallelism


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all network files."""
    return read_table(spark, data_dir, "net_lines")


def lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines with enough partitions for jobs that may parse them without a shuffle."""
    return ensure_parallelism(lines_of(spark, data_dir))


def load_parsed_lines(
    spark: SparkSession, data_dir: str, numbered: bool = False
) -> DataFrame:
    """Read and parse the lines for a single-pass job."""
    read_lines = lines_of if numbered else lines_to_parse
    return parse_lines(read_lines(spark, data_dir), numbered)


def load_networks(spark: SparkSession, data_dir: str) -> Networks:
    """Parse and validate all network files."""
    return Networks.from_lines(lines_to_parse(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the cluster's shared storage."""
    return output or new_output_path(spark, "output")
