"""Resolve manifests to their tables and check the integrity of each graph.

Each table is checked once, even if several manifests reference it. Rows are grouped by vertex id or
endpoint pair, never by table alone. Gaps are counted without enumerating the ids, which may run
into the billions.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from arcloom.functions.columns import exprs
from arcloom.graph import EDGE_COLUMNS, VERTEX_COLUMNS
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.sources.manifests import parse_manifests
from arcloom.sources.scratch import materialize


class GraphStore(NamedTuple):
    """Table metadata ``(table_id, path, fields)`` and all table rows, keyed by ``table_id``.

    ``fields`` lists a table's columns as ``(name, type)``, and is null if the table is unreadable.
    """

    tables: DataFrame
    vertices: DataFrame
    edges: DataFrame


def check_graphs(manifests: DataFrame, store: GraphStore) -> DataFrame:
    """Return each complete manifest with its table ids, statuses, counts and an ``intact`` flag.

    A status is MISSING, UNREADABLE, WRONG_SCHEMA or OK. Counts are null unless the status is OK.
    """
    graphs = parse_manifests(manifests).filter("complete").drop("body", "complete")
    for kind, expected_schema, counts in (
        ("vertex", VERTEX_COLUMNS, _vertex_counts(store.vertices)),
        ("edge", EDGE_COLUMNS, _edge_counts(store.edges)),
    ):
        schema_ok = _schema_matches_expr(expected_schema)
        tables = store.tables.join(counts, "table_id", "left").selectExpr(
            f"path AS {kind}_path",
            f"table_id AS {kind}_table",
            f"nvl2(fields, IF({schema_ok}, 'OK', 'WRONG_SCHEMA'), 'UNREADABLE') AS {kind}_status",
            *(
                f"IF({schema_ok}, coalesce({col}, 0), NULL) AS {col}"
                for col in counts.columns[1:]
            ),
        )
        resolved = lookup(graphs, tables, f"{kind}_path", "left")
        graphs = resolved.fillna({f"{kind}_status": "MISSING"})
    return graphs.selectExpr(
        "*",
        "(n_gaps = 0 AND n_bad_vertices = 0 AND n_bad_edges = 0) <=> true AS intact",
    )


def verify_graphs(manifests: DataFrame, store: GraphStore) -> DataFrame:
    """Return the ``check_graphs`` report with a count of edge rows referencing a missing vertex."""
    graphs = materialize(check_graphs(manifests, store))
    join_keys = ["vertex_table", "edge_table"]
    both_ok = "vertex_status = 'OK' AND edge_status = 'OK'"
    table_pairs = graphs.filter(both_ok).select(*join_keys).distinct()
    edges = lookup(
        store.edges.withColumnRenamed("table_id", "edge_table"),
        table_pairs,
        "edge_table",
    )
    known_ids = store.vertices.selectExpr(
        "table_id AS vertex_table", "id", "true AS known"
    ).distinct()
    dangling = join_endpoint_attributes(
        edges, known_ids, "known", by=["vertex_table"], how="left"
    ).filter(
        "src IS NOT NULL AND src_known IS NULL OR dst IS NOT NULL AND dst_known IS NULL"
    )
    return lookup(
        graphs, dangling.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        "manifest_id",
        "file_id",
        "vertex_status",
        "edge_status",
        "n_vertices",
        "n_gaps",
        "n_bad_vertices",
        "n_edges",
        "n_bad_edges",
        f"IF({both_ok}, coalesce(count, 0), NULL) AS n_dangling",
        "intact",
    )


def _schema_matches_expr(columns: Mapping[str, str]) -> str:
    field_checks = (
        f"exists(fields, f -> f.name = '{n}' AND f.type = '{t}')"
        for n, t in columns.items()
    )
    return " AND ".join([f"size(fields) = {len(columns)}", *field_checks])


def _vertex_counts(vertices: DataFrame) -> DataFrame:
    per_id = vertices.groupBy("table_id", "id").agg(
        *exprs(
            "count(*) AS n",
            "bool_and(name IS NOT NULL AND module IS NOT NULL) AS filled",
        )
    )
    return per_id.groupBy("table_id").agg(
        *exprs(
            "greatest(max(id), 0) AS n_vertices",
            "greatest(max(id), 0) - count_if(id > 0) AS n_gaps",
            "sum(IF(n = 1 AND id > 0 AND filled, 0, n)) AS n_bad_vertices",
        )
    )


def _edge_counts(edges: DataFrame) -> DataFrame:
    per_pair = edges.groupBy("table_id", "src", "dst").agg(
        *exprs("count(*) AS n", "max(exitw) AS w")
    )
    is_valid = (
        "n = 1 AND src IS NOT NULL AND dst IS NOT NULL AND w >= 0 AND w < double('inf')"
    )
    return per_pair.groupBy("table_id").agg(
        *exprs("sum(n) AS n_edges", f"sum(IF({is_valid}, 0, n)) AS n_bad_edges")
    )
