"""Streaming jobs that ingest network files as whole uploads or as out-of-order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.functions import grammar
from arcloom.functions.columns import exprs
from arcloom.jobs.bulk import validate_uploads
from arcloom.jobs.snapshots import SnapshotStore
from arcloom.operators.joins import union_by_name
from arcloom.operators.keyed import last_by
from arcloom.operators.ordering import BLOCK_BITS, with_prefix_aggregates
from arcloom.operators.records import parse_edge_candidates
from arcloom.operators.sections import classify_lines, drop_comments
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.scratch import materialize
from arcloom.streaming.job import StreamJob


class UploadConversionJob(StreamJob):
    """Maintain the graph of each path's latest valid upload. Invalid uploads go to ``rejected``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        rejected = Table("upload_id bigint, path string, status string, line_no bigint")
        self.store = SnapshotStore(spark, base_dir, rejected=rejected)
        super().__init__(self.store.tables)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["upload_id"])

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        networks, statuses = validate_uploads(batch)
        snapshots = batch.selectExpr(
            "path AS network", "upload_id AS file_id", "received_at AS taken_at"
        )
        rejected = statuses.filter("status <> 'CONVERTED'").withColumnRenamed(
            "file_id", "upload_id"
        )
        return {**self.store.changes(networks, snapshots), "rejected": rejected}

    def result(self) -> DataFrame:
        return self.store.graphs().edges.selectExpr(
            "network AS path", "src", "dst", "file_id AS upload_id", "exitw"
        )


class FileSectionTotalsJob(StreamJob):
    """Aggregate line and edge totals per edge section of files whose lines arrive out of order.

    A line may arrive before its section header, so each line is parsed both as a pair and as a
    list, and only the parsed values are stored. These are aggregated per *segment* (table
    ``stretches``): the lines from one header or block boundary to the next. A late header can only
    split a segment within its own block, so each batch recomputes only the affected blocks.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        line_schema = "file_id bigint, pos bigint, keyword string, pair_weight double, list_edges bigint"
        segment_schema = f"{line_schema}, n_lines bigint, n_pairs bigint, n_lists bigint, batch bigint"
        tables = {
            "lines": Table(f"{line_schema}, block bigint", order=("file_id", "pos")),
            "stretches": Table(segment_schema, last_by(["file_id", "pos"], ["batch"])),
        }
        super().__init__(TableSet(spark, base_dir, tables))

    def prepare(self, stream: DataFrame) -> DataFrame:
        block_expr = f"shiftleft(shiftright(pos, {BLOCK_BITS}), {BLOCK_BITS}) AS block"
        return parse_edge_candidates(classify_lines(drop_comments(stream))).selectExpr(
            "file_id", "pos", "keyword", "pair_weight", "list_edges", block_expr
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        affected_blocks = materialize(batch.select("file_id", "block").distinct())
        existing_lines = self.tables.read_matching("lines", affected_blocks)
        # Add a placeholder row per block so its first segment is reset even if it has no lines left.
        lines = union_by_name(
            batch, existing_lines, affected_blocks.selectExpr("*", "block AS pos")
        )
        block_window = "OVER (PARTITION BY file_id, block ORDER BY pos)"
        header_pos = f"max(IF(keyword IS NULL, NULL, pos)) {block_window}"
        agg_exprs = exprs(
            "max(keyword) AS keyword",
            "sum(pair_weight) AS pair_weight",
            "sum(list_edges) AS list_edges",
            "count_if(keyword IS NULL) - int(start = block) AS n_lines",
            "count(pair_weight) AS n_pairs",
            "count(list_edges) AS n_lists",
            f"{self.tables.next_batch()}L AS batch",
        )
        segments = (
            lines.selectExpr("*", f"coalesce({header_pos}, block) AS start")
            .groupBy("file_id", "block", "start")
            .agg(*agg_exprs)
        )
        return {"lines": batch, "stretches": segments.withColumnRenamed("start", "pos")}

    def result(self) -> DataFrame:
        segments = self.tables.read("stretches").selectExpr(
            "*", "IF(keyword IS NULL, NULL, struct(pos, keyword)) AS header"
        )
        is_list = grammar.in_section(grammar.LIST_SECTIONS)
        agg_exprs = exprs(
            "sum(n_lines) AS n_lines",
            f"sum(n_lines - IF({is_list}, n_lists, n_pairs)) AS n_malformed",
            f"coalesce(sum(IF({is_list}, list_edges, n_pairs)), 0) AS n_edges",
            f"coalesce(sum(IF({is_list}, list_edges, pair_weight)), 0) AS total_weight",
        )
        return (
            with_prefix_aggregates(
                segments, "file_id", "pos", {"above": ("max", "header")}
            )
            .withColumn("header", F.coalesce("header", "above"))
            .selectExpr("*", "header.pos AS header_pos", "header.keyword AS section")
            .filter(grammar.in_section(grammar.EDGE_SECTIONS))
            .groupBy("file_id", "header_pos", "section")
            .agg(*agg_exprs)
        )
