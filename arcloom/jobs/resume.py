"""Bulk conversion that can resume after being interrupted at any write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.operators.assembly import with_edge_totals
from arcloom.operators.joins import lookup
from arcloom.operators.networks import Networks
from arcloom.sources import files, stored
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.manifests import manifest_body, build_manifest_catalogue
from arcloom.sources.scratch import materialize, run_with_cleanup
from arcloom.sources.stored import GraphPaths
from arcloom.sources.tables import SCHEMAS


class ResumableConversion:
    """Converts the input files that have no complete manifest yet, writing to ``folder``.

    A run writes its vertices, edges and manifest file to the next commit's folder, and only then
    records the manifests of all its files in that commit. Each table is renamed into place once
    complete, and its name includes a fingerprint of the input. A restart therefore reuses completed
    tables, writes the rest, and produces the same output as an uninterrupted run. If the input has
    changed in between, it writes new tables and points the manifest file at them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._tables = TableSet(
            spark, folder, {"manifests": Table(SCHEMAS["manifests"])}
        )

    def manifests(self) -> DataFrame:
        """Return the manifests committed to this folder, one per converted file."""
        return self._tables.read("manifests")

    def run(
        self, input_files: DataFrame, lines: DataFrame, previous_manifests: DataFrame
    ) -> DataFrame:
        """Convert the pending files and return the action taken for each input file.

        ``action`` is skipped if the file's current manifest is complete, converted if the file is
        valid, and rejected otherwise.
        """
        existing_manifests = previous_manifests.unionByName(self.manifests())
        return run_with_cleanup(
            self._tables.spark,
            lambda: self._convert(input_files, lines, existing_manifests),
        )

    def _convert(
        self, input_files: DataFrame, lines: DataFrame, existing_manifests: DataFrame
    ) -> DataFrame:
        current_manifests = build_manifest_catalogue(existing_manifests).filter(
            "is_current"
        )
        file_status = materialize(
            input_files.select("file_id")
            .join(current_manifests, "file_id", "left")
            .selectExpr(
                "file_id", "written_at", "coalesce(complete, false) AS published"
            )
        )
        pending = file_status.filter("NOT published").select("file_id")
        networks = Networks.from_lines(lookup(lines, pending, "file_id", "left_semi"))

        edges = networks.edges()
        if not networks.valid().isEmpty():
            paths = self._store(networks)
            edges = stored.load_graph(self._tables.spark, paths.manifest).edges
            self._record(
                file_status.join(networks.valid(), "file_id", "left_semi"),
                existing_manifests,
                paths,
            )

        actions = file_status.join(networks.valid(), "file_id", "left").selectExpr(
            "file_id",
            "CASE WHEN published THEN 'skipped' WHEN n_vertices IS NULL THEN 'rejected'"
            " ELSE 'converted' END AS action",
            "n_vertices",
        )
        return with_edge_totals(actions, edges)

    def _store(self, networks: Networks) -> GraphPaths:
        valid_lines = lookup(networks.parsed, networks.valid(), "file_id", "left_semi")
        row_hash = "xxhash64(file_id, pos, text, id, name, src, targets, weight)"
        fingerprint = valid_lines.selectExpr(f"hex(bit_xor({row_hash}))").first()[0]
        manifest_path, *table_paths = GraphPaths.under(
            f"{self._tables.folder}/graphs/{self._tables.next_batch():020d}"
        )
        paths = GraphPaths(
            manifest_path,
            *(f"{table_path}-{fingerprint}" for table_path in table_paths),
        )

        graphs = stored.cluster_by_key(networks.graphs(), "file_id")
        _write_once(stored.write_vertices, graphs.vertices, paths.vertices)
        _write_once(stored.write_edges, graphs.edges, paths.edges)
        files.write_text(
            self._tables.spark,
            manifest_path,
            manifest_body(paths.vertices, paths.edges),
        )
        return paths

    def _record(
        self, converted: DataFrame, existing_manifests: DataFrame, paths: GraphPaths
    ) -> None:
        last_id = existing_manifests.agg(F.max("manifest_id")).first()[0] or 0
        # The new manifest must become current even if a previous writer's clock was ahead.
        manifests = converted.selectExpr(
            f"{last_id}L + 1 + monotonically_increasing_id() AS manifest_id",
            "file_id",
            "greatest(current_timestamp(), written_at) AS written_at",
        ).withColumn("body", F.lit(manifest_body(paths.vertices, paths.edges)))
        self._tables.append(manifests=manifests)


def _write_once(
    write_fn: Callable[[DataFrame, str], None], df: DataFrame, path: str
) -> None:
    """Atomically write a table to ``path`` unless it already exists."""
    spark = df.sparkSession
    if files.exists(spark, path):
        return
    staging_dir = files.ManagedFolder(spark, f"{path}-draft")
    try:
        write_fn(df, staging_dir.path)
        files.rename(spark, staging_dir.path, path)
    finally:
        staging_dir.remove()
