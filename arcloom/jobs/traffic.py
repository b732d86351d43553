"""Stores that incrementally ingest link feed events, one batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.algorithms.components import merge_components, weak_components
from arcloom.functions.columns import exprs, utc_date
from arcloom.graph import Graph
from arcloom.operators.events import get_invalid_events, get_valid_events
from arcloom.operators.joins import lookup
from arcloom.operators.keyed import sum_by
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.scratch import materialize, temporary_tables
from arcloom.sources.tables import SCHEMAS


class EdgeStore:
    """An edge table that accumulates event weights with exactly-once semantics.

    Event ids are committed together with their weights, so events can safely be replayed after
    a restart. Invalid events are quarantined in the ``unusable`` table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        edge_schema = (
            "src bigint, dst bigint, exitw double, n_events bigint, n_stored bigint"
        )
        tables = {
            "edges": Table(edge_schema, sum_by(["src", "dst"])),
            "seen": Table("event_id bigint", order=("event_id",)),
            "unusable": Table(f"{SCHEMAS['link_feed']}, verdict string"),
        }
        self.tables = TableSet(spark, folder, tables)

    def seed(self, edges: DataFrame) -> None:
        """Initialize the store with a copy of ``edges``. No-op if already initialized."""
        self.tables.commit(
            0, edges=edges.selectExpr("*", "0L AS n_events", "1L AS n_stored")
        )

    def merge(self, events: DataFrame) -> None:
        """Deduplicate events by ``event_id`` and merge those not yet processed."""
        seen_ids = self.tables.read_matching("seen", events.select("event_id"))
        unseen_events = events.join(seen_ids, "event_id", "left_anti")
        with temporary_tables(self.tables.spark):
            new_events = materialize(unseen_events.dropDuplicates(["event_id"]))
            weights = (
                get_valid_events(new_events)
                .groupBy("src", "dst")
                .agg(
                    *exprs(
                        "sum(exitw) AS exitw", "count(*) AS n_events", "0L AS n_stored"
                    )
                )
            )
            self.tables.append(
                edges=weights, seen=new_events, unusable=get_invalid_events(new_events)
            )

    def edges(self) -> DataFrame:
        """Return ``(src, dst, exitw, n_events, status)``, with status relative to the seed."""
        status_expr = """
            CASE WHEN n_stored = 0 THEN 'inserted'
                 WHEN n_events > 0 THEN 'updated'
                 ELSE 'unchanged' END"""
        return self.tables.read("edges").selectExpr(
            "* EXCEPT (n_stored)", f"{status_expr} AS status"
        )


class ComponentStore:
    """Connected component labels, updated incrementally without rescanning existing edges.

    Components only merge and labels only decrease, so a batch writes only the vertices whose
    label changed, and replaying a link is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        labels = Table(
            "id bigint, first_component bigint, component bigint", self._lowest
        )
        self.tables = TableSet(spark, folder, {"labels": labels})

    @staticmethod
    def _lowest(labels: DataFrame) -> DataFrame:
        return labels.groupBy("id", "first_component").agg(
            F.min("component").alias("component")
        )

    def seed(self, graph: Graph) -> None:
        """Initialize the store with the components of ``graph``. No-op if already initialized."""
        if self.tables.next_batch() == 0:
            with temporary_tables(self.tables.spark):
                labels = weak_components(graph).selectExpr(
                    "*", "component AS first_component"
                )
                self.tables.append(labels=labels)

    def merge(self, events: DataFrame) -> None:
        """Merge the components connected by valid events between known vertices."""
        links = get_valid_events(events)
        endpoints = self.tables.read_matching(
            "labels", links.selectExpr("stack(2, src, dst) AS id")
        )
        with temporary_tables(self.tables.spark):
            merges = materialize(merge_components(endpoints, links))
            # A superseded label is never reused, so all rows with these labels are current.
            members = self.tables.read_matching("labels", merges.select("component"))
            updates = lookup(members, merges, "component")
            self.tables.append(labels=updates.withColumn("component", F.col("merged")))

    def labels(self) -> DataFrame:
        """Return each vertex's initial and current label: ``(id, first_component, component)``."""
        return self.tables.read("labels")


class SourceSketches:
    """One HyperLogLog sketch of the sources per target and UTC day.

    Sketches merge losslessly, so they can serve queries over any date range, and duplicate
    events have no effect. Each sketch is limited to ``2 ** sketch_bits`` registers.
    """

    def __init__(self, spark: SparkSession, folder: str, sketch_bits: int = 13) -> None:
        sketches = Table("dst bigint, day date, sources binary", self._united)
        self.tables = TableSet(spark, folder, {"sketches": sketches})
        self._sketch_bits = sketch_bits

    @staticmethod
    def _united(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("dst", "day").agg(
            F.hll_union_agg("sources").alias("sources")
        )

    def merge(self, events: DataFrame) -> None:
        """Add the sources of valid events to the daily sketches."""
        grouped = get_valid_events(events).groupBy(
            *exprs("dst", f"{utc_date('event_at')} AS day")
        )
        sketch = F.hll_sketch_agg("src", self._sketch_bits).alias("sources")
        self.tables.append(sketches=grouped.agg(sketch))

    def distinct_sources(self, day_filter: str = "true") -> DataFrame:
        """Return ``(dst, n_days, n_sources)`` over the days matching a SQL predicate on ``day``."""
        estimate_expr = "hll_sketch_estimate(hll_union_agg(sources)) AS n_sources"
        sketches = self.tables.read("sketches").filter(day_filter)
        return sketches.groupBy("dst").agg(*exprs("count(*) AS n_days", estimate_expr))
