"""Jobs that profile, compare and merge network files and their successive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.jobs.snapshots import SnapshotStore
from arcloom.operators import collections
from arcloom.plans.inputs import resolve_output_folder, lines_to_parse, load_networks
from arcloom.sources.stored import publish
from arcloom.sources.tables import read_table


def profile_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and structure statistics for each valid file's graph."""
    return collections.profile_networks(load_networks(spark, data_dir))


def identical_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid file, return the first file with an identical graph and the group size."""
    return collections.group_identical_networks(load_networks(spark, data_dir))


def merge_networks_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all valid files into one graph by vertex name, publish it, and return its edges."""
    merged = collections.merge_by_name(load_networks(spark, data_dir))
    edges = publish(merged, resolve_output_folder(spark, output)).triplets()
    return edges.select("src", "dst", "src_name", "dst_name", "exitw", "n_files")


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges added, removed or reweighted between a network's consecutive valid snapshots."""
    snapshots = collections.get_timestamped_snapshots(
        read_table(spark, data_dir, "net_files")
    )
    return collections.diff_snapshots(load_networks(spark, data_dir), snapshots)


def upsert_latest_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each network's latest valid snapshot into a store and return the stored edges."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    files = read_table(spark, data_dir, "net_files")
    store.load(files, lines_to_parse(spark, data_dir), n_batches=3)
    return store.graphs().edges.select("network", "src", "dst", "file_id", "exitw")
