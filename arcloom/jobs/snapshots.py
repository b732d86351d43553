"""Storage for the latest valid snapshot of each network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.functions.columns import double
from arcloom.graph import Graph
from arcloom.operators.collections import get_timestamped_snapshots
from arcloom.operators.joins import lookup
from arcloom.operators.keyed import last_by
from arcloom.operators.networks import Networks
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.scratch import materialize, save, temporary_tables

_latest_per_network = last_by(["network"], ["taken_at", "file_id"])


class SnapshotStore:
    """Vertices and edges of each network's latest snapshot, with ties broken by largest file id.

    A batch writes only the latest snapshots and marks them current in the same commit, so a
    network's vertices and edges are updated atomically and no other network's rows are rewritten.
    ``extra_tables`` lets callers commit additional tables with each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, **extra_tables: Table) -> None:
        key_schema = "network string, file_id bigint"
        tables = {
            "current": Table(f"{key_schema}, taken_at timestamp", _latest_per_network),
            "vertices": Table(
                f"{key_schema}, id bigint, name string, module bigint", self._live
            ),
            "edges": Table(
                f"{key_schema}, src bigint, dst bigint, exitw double", self._live
            ),
        }
        self.tables = TableSet(spark, folder, tables | extra_tables)

    def _live(self, df: DataFrame) -> DataFrame:
        current_file_ids = self.tables.read("current").select("file_id")
        return lookup(df, current_file_ids, "file_id", "left_semi")

    def graphs(self) -> Graph:
        """Return the current graphs, keyed by ``network``, each with its source ``file_id``."""
        return Graph(self.tables.read("vertices"), self.tables.read("edges"))

    def changes(self, networks: Networks, snapshots: DataFrame) -> dict[str, DataFrame]:
        """Return rows to commit for the ``(network, file_id, taken_at)`` that become current."""
        current = self.tables.read("current")
        candidates = snapshots.select(*current.columns).join(
            networks.valid(), "file_id", "left_semi"
        )
        updates = materialize(
            _latest_per_network(candidates.unionByName(current)).join(
                current, "file_id", "left_anti"
            )
        )
        network_names = updates.select("file_id", "network")
        vertices, edges = networks.only(updates).graphs()
        return {
            "vertices": lookup(vertices, network_names, "file_id"),
            "edges": lookup(edges, network_names, "file_id"),
            "current": updates,
        }

    def load(self, deliveries: DataFrame, lines: DataFrame, n_batches: int = 1) -> None:
        """Validate the delivered files and store those newer than the current snapshots.

        A backlog can be committed as ``n_batches`` batches in arrival order. Reloading it after
        an interruption skips already stored or superseded files without parsing them.
        """
        current = self.tables.read("current").selectExpr(
            "network", "struct(taken_at, file_id) AS stored"
        )
        newer_snapshots = lookup(
            get_timestamped_snapshots(deliveries), current, "network", "left"
        ).filter("stored IS NULL OR struct(taken_at, file_id) > stored")
        received_micros = "unix_micros(received_at)"
        quantiles = ", ".join(
            double((batch + 1) / n_batches) for batch in range(n_batches)
        )
        with temporary_tables(self.tables.spark):
            staged = save(
                newer_snapshots,
                ends=f"percentile_approx({received_micros}, array({quantiles}))",
            )
            networks = Networks.from_lines(
                lookup(lines, staged.rows, "file_id", "left_semi")
            )
            pending = staged.rows
            for cutoff in sorted(set(staged["ends"] or [])):
                self.tables.append(
                    **self.changes(
                        networks, pending.filter(f"{received_micros} <= {cutoff}")
                    )
                )
                pending = staged.rows.filter(f"{received_micros} > {cutoff}")
