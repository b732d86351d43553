"""Label, contract and evaluate modules (clusters of vertices)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from arcloom.functions.columns import double, exprs, plogp
from arcloom.graph import Graph
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.sources.scratch import MaterializedTable, materialize, save


def resolve_labels(vertices: DataFrame, mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply the ``(id, label)`` mappings in order and return each vertex's final ``(id, label)``.

    Ids missing from a mapping are left unchanged. Later mappings are smaller, so they are composed
    first and the vertices are joined only once.
    """
    *earlier_mappings, labels = [vertices.selectExpr("id", "id AS label"), *mappings]
    for mapping in reversed(earlier_mappings):
        final_labels = labels.selectExpr("id AS label", "label AS last")
        labels = lookup(mapping, final_labels, "label", "left").selectExpr(
            "id", "coalesce(last, label) AS label"
        )
    return materialize(labels)


def assign_group_ids(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace ``label`` with ``output_col``, the group's minimum id, and add ``n_vertices``."""
    groups = labels.groupBy("label").agg(
        *exprs(f"min(id) AS {output_col}", "count(*) AS n_vertices")
    )
    return lookup(labels, groups, "label").select("id", output_col, "n_vertices")


def assign_modules(vertices: DataFrame, modules: DataFrame) -> DataFrame:
    """Replace each vertex's module with its assignment in ``modules (id, module)``."""
    return vertices.drop("module").join(modules.select("id", "module"), "id")


def aggregate_module_edges(graph: Graph) -> DataFrame:
    """Aggregate edges by module pair into ``(src, dst, exitw, n_edges)``.

    Intra-module edges become a self-loop on the module.
    """
    return (
        join_endpoint_attributes(graph.edges, graph.vertices, "module")
        .groupBy(*exprs("src_module AS src", "dst_module AS dst"))
        .agg(*exprs("sum(exitw) AS exitw", "count(*) AS n_edges"))
    )


def contract_modules(graph: Graph) -> Graph:
    """Contract each module into one vertex, named after the vertex whose id is the module id."""
    modules = graph.vertices.selectExpr("module AS id").distinct()
    vertices = modules.join(graph.vertices, "id", "left").selectExpr(
        "id", "coalesce(name, string(id)) AS name", "id AS module"
    )
    return Graph(vertices, aggregate_module_edges(graph))


def module_quality(graph: Graph) -> DataFrame:
    """Compute each module's size, edge weight totals, exit share and modularity contribution."""
    edge_weights = aggregate_module_edges(graph).selectExpr(
        "stack(2, src, IF(src = dst, 'inner', 'out'), dst, IF(src = dst, NULL, 'in'))"
        " AS (module, side)",
        "exitw",
    )
    members = graph.vertices.selectExpr("module", "'member' AS side", "0D AS exitw")
    weight_exprs = (
        f"sum(IF(side = '{side}', exitw, 0)) AS {side}_weight"
        for side in ("inner", "out", "in")
    )
    modules = save(
        members.unionByName(edge_weights)
        .groupBy("module")
        .agg(*exprs("count_if(side = 'member') AS n_vertices", *weight_exprs)),
        total="sum(inner_weight + out_weight)",
    )
    total = double(modules["total"] or None)
    expected = f"(inner_weight + out_weight) / {total} * ((inner_weight + in_weight) / {total})"
    return modules.rows.selectExpr(
        "*",
        "try_divide(out_weight, inner_weight + out_weight) AS exit_share",
        f"inner_weight / {total} - {expected} AS modularity",
    )


def compare_clusterings(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``(module, n_labelled, topic, purity, nmi, ari)`` over vertices with a ``topic``.

    ``topic`` is the module's most frequent topic (the smallest on ties), and ``purity`` is its
    share. ``nmi`` and ``ari`` are the normalised mutual information and adjusted Rand index between
    modules and topics, and are the same in every row. Both are computed from the contingency
    table, which avoids generating vertex pairs.
    """
    labelled = vertices.join(labels.filter("topic IS NOT NULL"), "id")
    metrics = {
        "n_groups": "count(*)",
        "n": "coalesce(sum(n), 0)",
        "pairs": "coalesce(sum(CAST(n AS decimal(19)) * (n - 1)), 0)",
        "bits": f"sum({plogp('double(n)')})",
    }
    contingency = save(
        labelled.groupBy("module", "topic").agg(*exprs("count(*) AS n")), **metrics
    )
    topics = save(
        contingency.rows.groupBy("topic").agg(*exprs("sum(n) AS n")), **metrics
    )
    top_topic_expr = "min(struct(-n AS rarity, topic)) AS top"
    modules = save(
        contingency.rows.groupBy("module").agg(*exprs(top_topic_expr, "sum(n) AS n")),
        **metrics,
    )
    nmi, ari = _compute_nmi_and_ari(modules, topics, contingency)
    return modules.rows.selectExpr(
        "module",
        "n AS n_labelled",
        "top.topic",
        "-top.rarity / n AS purity",
        f"{double(nmi)} AS nmi",
        f"{double(ari)} AS ari",
    )


def _compute_nmi_and_ari(*clusterings: MaterializedTable) -> tuple[float, float]:
    """Compute NMI and ARI from the metrics of two clusterings, then their contingency table."""
    if len({clustering["n_groups"] for clustering in clusterings}) == 1:
        return 1.0, 1.0
    n = clusterings[0]["n"]
    entropy_a, entropy_b, joint_entropy = (
        math.log2(n) - clustering["bits"] / n if clustering["n_groups"] > 1 else 0.0
        for clustering in clusterings
    )
    mutual_info = min(
        max(entropy_a + entropy_b - joint_entropy, 0.0), entropy_a, entropy_b
    )
    pairs_a, pairs_b, joint_pairs = (
        int(clustering["pairs"]) for clustering in clusterings
    )
    expected_pairs = Fraction(pairs_a * pairs_b, n * (n - 1))
    ari = (joint_pairs - expected_pairs) / (
        Fraction(pairs_a + pairs_b, 2) - expected_pairs
    )
    return 2 * mutual_info / (entropy_a + entropy_b), float(ari)
