"""Streaming job that consumes edits to the vertex table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.operators.batches import filter_by_keys
from arcloom.operators.editing import get_latest_edits
from arcloom.operators.keyed import last_by, sum_by
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.scratch import materialize
from arcloom.streaming.job import StreamJob

_add_up = sum_by(["module"])


class ModuleSizesJob(StreamJob):
    """Track module sizes in ``vertices`` before and after edits: ``(module, n_before, n_after)``.

    The latest edit per ID is stored, including tombstones for deletes, so a late-arriving older
    edit cannot overwrite it. Each batch appends only its size deltas.
    """

    def __init__(self, spark: SparkSession, base_dir: str, vertices: DataFrame) -> None:
        assignment_schema = (
            "id bigint, module bigint, edited_at timestamp, edit_id bigint"
        )
        tables = {
            "places": Table(
                assignment_schema,
                last_by(["id"], ["edited_at", "edit_id"]),
                order=("id",),
            ),
            "sizes": Table("module bigint, n_before bigint, n_after bigint", _add_up),
        }
        super().__init__(TableSet(spark, base_dir, tables))
        self._vertices = vertices

    def starting_rows(self) -> dict[str, DataFrame]:
        members = self._vertices.selectExpr("module", "1L AS n_before", "1L AS n_after")
        return {"sizes": _add_up(members)}

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        ids = batch.select("id")
        vertices = filter_by_keys(self._vertices, ids)
        previous_edits = self.tables.read_matching("places", ids).selectExpr(
            "id", "module AS edited_module", "struct(edited_at, edit_id) AS last_edit"
        )
        updates = materialize(
            get_latest_edits(batch)
            .join(previous_edits, "id", "left")
            .filter("last_edit IS NULL OR struct(edited_at, edit_id) > last_edit")
            .join(vertices.selectExpr("id", "module AS first_module"), "id", "left")
            .selectExpr(
                "id",
                "IF(removed, NULL, module) AS module",
                "IF(last_edit IS NULL, first_module, edited_module) AS old_module",
                "edited_at",
                "edit_id",
            )
        )
        size_deltas = updates.selectExpr(
            "stack(2, old_module, -1L, module, 1L) AS (module, n_after)",
            "0L AS n_before",
        )
        return {
            "places": updates,
            "sizes": _add_up(size_deltas.filter("module IS NOT NULL")),
        }

    def result(self) -> DataFrame:
        return self.tables.read("sizes").filter("n_before > 0 OR n_after > 0")
