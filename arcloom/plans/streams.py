"""Streaming jobs over the files of an input table.

Each call processes all available files and returns the cumulative result. Calling a job again
with the same ``output`` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.plans.inputs import resolve_output_folder
from arcloom.sources.tables import read_table, stream_table
from arcloom.streaming.files import FileSectionTotalsJob, UploadConversionJob
from arcloom.streaming.links import (
    EdgeTotalsJob,
    LinkValidationJob,
    ModuleFlowsJob,
    NewLinksJob,
    TrendingTargetsJob,
)
from arcloom.streaming.vertices import ModuleSizesJob


def stream_convert_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored graph for each path as uploads arrive, and return its edges."""
    job = UploadConversionJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "net_uploads"))


def stream_growing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain per-section edge totals for files whose lines arrive out of order."""
    job = FileSectionTotalsJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "net_lines"))


def stream_edge_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a merged edge table from the link feed."""
    job = EdgeTotalsJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "link_feed"))


def stream_check_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward valid links, quarantine invalid ones, and return each event's validation result."""
    vertices = read_table(spark, data_dir, "graph_vertices")
    job = LinkValidationJob(spark, resolve_output_folder(spark, output), vertices)
    return job.catch_up(stream_table(spark, data_dir, "link_feed"))


def stream_new_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each link missing from the stored graph, with the event where it was first seen."""
    job = NewLinksJob(
        spark,
        resolve_output_folder(spark, output),
        read_table(spark, data_dir, "graph_edges"),
    )
    return job.catch_up(stream_table(spark, data_dir, "link_feed"))


def stream_module_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily traffic within and between modules."""
    vertices = read_table(spark, data_dir, "graph_vertices")
    job = ModuleFlowsJob(spark, resolve_output_folder(spark, output), vertices)
    return job.catch_up(stream_table(spark, data_dir, "link_feed"))


def stream_trending_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the top ten link targets in one-day windows that slide every six hours."""
    job = TrendingTargetsJob(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "link_feed"))


def stream_module_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update module sizes as vertices are added, moved and removed."""
    vertices = read_table(spark, data_dir, "graph_vertices")
    job = ModuleSizesJob(spark, resolve_output_folder(spark, output), vertices)
    return job.catch_up(stream_table(spark, data_dir, "vertex_edits"))
