"""Jobs that convert network text to stored graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.jobs import bulk, salvage
from arcloom.jobs.resume import ResumableConversion
from arcloom.plans.inputs import resolve_output_folder, lines_to_parse, load_networks
from arcloom.sources.manifests import build_manifest_catalogue
from arcloom.sources.stored import publish
from arcloom.sources.tables import read_stored_graph, read_table


def convert_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph of each valid file, report invalid files, and list the stored graphs."""
    stored = bulk.convert_collection(
        lines_to_parse(spark, data_dir), resolve_output_folder(spark, output)
    )
    return stored.listing("file_id")


def convert_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert uploads from raw bytes and return the conversion result for each."""
    uploads = read_table(spark, data_dir, "net_uploads")
    return bulk.convert_uploads(uploads, resolve_output_folder(spark, output)).drop(
        "path"
    )


def resume_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the files in ``net_files``, skipping those that already have a complete manifest."""
    return ResumableConversion(spark, resolve_output_folder(spark, output)).run(
        read_table(spark, data_dir, "net_files"),
        lines_to_parse(spark, data_dir),
        read_table(spark, data_dir, "manifests"),
    )


def convert_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert valid lines, quarantine invalid ones, and return a summary per file."""
    lines = lines_to_parse(spark, data_dir)
    return salvage.convert_with_quarantine(lines, resolve_output_folder(spark, output))


def read_graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's merged edges with endpoint names, without storing them."""
    return load_networks(spark, data_dir).triplets()


def read_with_mirrored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's merged edges, treating its edges sections as undirected."""
    return load_networks(spark, data_dir).edges(mirrored=True)


def publish_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the stored graph as two tables and a manifest, and return its listing."""
    return publish(
        read_stored_graph(spark, data_dir), resolve_output_folder(spark, output)
    ).listing()


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of stored graphs, flagging incomplete and superseded manifests."""
    return build_manifest_catalogue(read_table(spark, data_dir, "manifests")).select(
        "manifest_id", "file_id", "complete", "vertex_path", "edge_path", "is_current"
    )
