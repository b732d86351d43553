"""Streaming jobs that consume the link feed, which contains duplicate and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs, utc_date
from arcloom.operators.batches import filter_by_keys
from arcloom.operators.events import validate_events, get_valid_events
from arcloom.operators.joins import join_endpoint_attributes
from arcloom.operators.keyed import first_by, last_by, sum_by
from arcloom.operators.ordering import top_n_per_group
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.scratch import materialize, save
from arcloom.sources.tables import SCHEMAS
from arcloom.streaming.job import StreamJob


def _deduplicate_valid_events(events: DataFrame) -> DataFrame:
    valid_events = get_valid_events(events).select(
        "event_id", "src", "dst", "exitw", "event_at"
    )
    return valid_events.dropDuplicates(["event_id"])


class EdgeTotalsJob(StreamJob):
    """Aggregate events per edge into ``(src, dst, exitw, n_events, first_at, last_at)``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            "src bigint, dst bigint, exitw double, n_events bigint, "
            "first_at timestamp, last_at timestamp"
        )
        super().__init__(
            TableSet(spark, base_dir, {"edges": Table(schema, self._merge)})
        )

    @staticmethod
    def _merge(edges: DataFrame) -> DataFrame:
        return edges.groupBy("src", "dst").agg(
            *exprs(
                "sum(exitw) AS exitw",
                "sum(n_events) AS n_events",
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_valid_events(stream)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        edges = batch.selectExpr(
            "*", "1L AS n_events", "event_at AS first_at", "event_at AS last_at"
        )
        return {"edges": self._merge(edges)}

    def result(self) -> DataFrame:
        return self.tables.read("edges")


class LinkValidationJob(StreamJob):
    """Route valid events to the ``accepted`` table and invalid events to ``quarantine``."""

    def __init__(self, spark: SparkSession, base_dir: str, vertices: DataFrame) -> None:
        tables = {
            "accepted": Table(f"{SCHEMAS['link_feed']}, exitw double"),
            "quarantine": Table(f"{SCHEMAS['link_feed']}, verdict string"),
        }
        super().__init__(TableSet(spark, base_dir, tables))
        self._vertices = vertices

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["event_id"])

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        validated_events = materialize(validate_events(batch, self._vertices))
        return {
            "accepted": validated_events.filter("verdict = 'ACCEPTED'"),
            "quarantine": validated_events.filter("verdict <> 'ACCEPTED'"),
        }

    def result(self) -> DataFrame:
        accepted = self.tables.read("accepted").selectExpr("*", "'ACCEPTED' AS verdict")
        events = accepted.unionByName(
            self.tables.read("quarantine"), allowMissingColumns=True
        )
        return events.select("event_id", "src", "dst", "verdict", "exitw")


class NewLinksJob(StreamJob):
    """Track the earliest event of each vertex pair missing from ``edges``, even if it arrives late.

    Duplicates do not change which event is earliest, so the streaming query is stateless.
    """

    _earliest = staticmethod(first_by(["src", "dst"], ["first_at", "first_event_id"]))

    def __init__(self, spark: SparkSession, base_dir: str, edges: DataFrame) -> None:
        schema = (
            "src bigint, dst bigint, first_event_id bigint, first_at timestamp, "
            "reverse_stored boolean"
        )
        super().__init__(
            TableSet(spark, base_dir, {"links": Table(schema, self._earliest)})
        )
        self._edges = edges

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_events(stream).selectExpr(
            "src", "dst", "event_id AS first_event_id", "event_at AS first_at"
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        lookup_keys = batch.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        existing_edges = materialize(
            filter_by_keys(self._edges.select("src", "dst"), lookup_keys)
        )
        new_links = self._earliest(batch).join(
            existing_edges, ["src", "dst"], "left_anti"
        )
        reversed_edges = existing_edges.selectExpr(
            "dst AS src", "src AS dst", "true AS reverse_stored"
        )
        return {
            "links": new_links.join(reversed_edges, ["src", "dst"], "left").fillna(
                False
            )
        }

    def result(self) -> DataFrame:
        return self.tables.read("links")


class ModuleFlowsJob(StreamJob):
    """Aggregate traffic per UTC date and module pair, with an exact distinct count of vertex pairs.

    Previously seen pairs are stored by date, and each batch reads only its own date range.
    """

    def __init__(self, spark: SparkSession, base_dir: str, vertices: DataFrame) -> None:
        flows_schema = (
            "event_date date, src_module bigint, dst_module bigint, "
            "n_events bigint, exitw double, n_pairs bigint"
        )
        self._add_up = sum_by(["event_date", "src_module", "dst_module"])
        tables = {
            "pairs": Table(
                "event_date date, src bigint, dst bigint", order=("event_date", "src")
            ),
            "flows": Table(flows_schema, self._add_up),
        }
        super().__init__(TableSet(spark, base_dir, tables))
        self._vertices = vertices

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_valid_events(stream)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        grouped_events = batch.groupBy(
            *exprs(f"{utc_date('event_at')} AS event_date", "src", "dst")
        )
        daily_traffic = grouped_events.agg(
            *exprs("count(*) AS n_events", "sum(exitw) AS exitw")
        )
        pairs = save(
            join_endpoint_attributes(daily_traffic, self._vertices, "module"),
            first_day="string(min(event_date))",
            last_day="string(max(event_date))",
        )
        in_date_range = F.col("event_date").between(
            pairs["first_day"], pairs["last_day"]
        )
        seen_pairs = (
            self.tables.read("pairs")
            .filter(in_date_range)
            .selectExpr("*", "0L AS n_pairs")
        )
        pair_counts = pairs.rows.join(
            seen_pairs, ["event_date", "src", "dst"], "left"
        ).fillna({"n_pairs": 1})
        return {
            "pairs": pair_counts.filter("n_pairs = 1"),
            "flows": self._add_up(pair_counts.drop("src", "dst")),
        }

    def result(self) -> DataFrame:
        return self.tables.read("flows")


class TrendingTargetsJob(StreamJob):
    """Track the top ``limit`` targets by event count in each sliding window.

    The streaming aggregation emits only updated counts. Counts never decrease, so a target outside
    the top N of its batch cannot be in the overall top N and does not need to be stored.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        limit: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        schema = "window_start timestamp, dst bigint, n_events bigint, exitw double"
        super().__init__(
            TableSet(spark, base_dir, {"leaders": Table(schema, self._merge)})
        )
        self._limit = limit
        self._length = length
        self._slide = slide

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["window_start"], "n_events DESC, dst", self._limit
        )

    def _merge(self, counts: DataFrame) -> DataFrame:
        return self._ranked(last_by(["window_start", "dst"], ["n_events"])(counts))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            _deduplicate_valid_events(stream)
            .groupBy(F.window("event_at", self._length, self._slide), "dst")
            .agg(*exprs("count(*) AS n_events", "sum(exitw) AS exitw"))
            .selectExpr("window.start AS window_start", "dst", "n_events", "exitw")
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"leaders": self._ranked(batch)}

    def result(self) -> DataFrame:
        top_targets = self.tables.read("leaders")
        return top_targets.select("window_start", "place", "dst", "n_events", "exitw")
