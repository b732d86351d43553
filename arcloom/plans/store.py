"""Jobs that verify and compact the store of converted graphs referenced by the manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.jobs import upkeep
from arcloom.operators.integrity import GraphStore, verify_graphs
from arcloom.plans.inputs import resolve_output_folder
from arcloom.sources.tables import read_table


def _load_manifests_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GraphStore]:
    store = GraphStore(
        *(read_table(spark, data_dir, f"store_{field}") for field in GraphStore._fields)
    )
    return read_table(spark, data_dir, "manifests"), store


def verify_stored_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each complete manifest's tables exist, are well-formed and have no gaps."""
    return verify_graphs(*_load_manifests_and_store(spark, data_dir))


def compact_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact each file's latest intact graph into one pair of tables and return the listing."""
    compacted = upkeep.compact_store(
        *_load_manifests_and_store(spark, data_dir),
        resolve_output_folder(spark, output),
    )
    return compacted.listing("file_id", "manifest_id")
