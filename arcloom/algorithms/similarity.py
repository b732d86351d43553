"""Vertex similarity based on shared sources or targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import double, exprs
from arcloom.graph import Graph
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.ordering import number_rows
from arcloom.sources.scratch import materialize, save

MEMBERS_PER_TILE = 256
MATCHES_PER_TASK = 1 << 21


def self_join_on_key(members: DataFrame, key: str, anchor: str = "true") -> DataFrame:
    """Self-join ``members (key, id, ...)`` into struct pairs ``(lo, hi)``, ordered by ``id``.

    Only generates pairs in which at least one member satisfies the SQL predicate ``anchor``.
    To handle skew, large groups are split into tiles of about ``MEMBERS_PER_TILE`` members, with
    one row per pair of tiles. These rows are repartitioned according to the estimated number of
    matches, so no single task has to hold or process an entire large group.
    """
    non_null_members = members.filter(f"{key} IS NOT NULL")
    counts = non_null_members.groupBy(key).agg(
        *exprs("count(*) AS n", f"count_if({anchor}) AS n_anchors")
    )
    group_stats = save(counts, matches="sum(double(n) * n_anchors)")
    # Anchors go in a group's first tiles and other members in the rest. Groups that are a single
    # tile of anchors are omitted, which often keeps this table small enough to broadcast.
    tile_counts = group_stats.rows.filter(
        f"n > least(n_anchors, {MEMBERS_PER_TILE})"
    ).selectExpr(
        key,
        f"ceil(n_anchors / {MEMBERS_PER_TILE}) AS n_first",
        f"ceil((n - n_anchors) / {MEMBERS_PER_TILE}) AS n_rest",
    )
    tiled_members = (
        lookup(non_null_members, materialize(tile_counts), key, "left")
        .fillna({"n_first": 1, "n_rest": 0})
        .filter("n_first > 0")
        .selectExpr(
            key,
            f"struct({', '.join(name for name in members.columns if name != key)}) AS member",
            f"IF({anchor}, pmod(hash(id), n_first), n_first + pmod(hash(id), n_rest)) AS tile",
            f"IF({anchor}, n_first + n_rest, n_first) AS n_meetings",
        )
    )

    parallelism = members.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, int((group_stats["matches"] or 0) / MATCHES_PER_TASK)
    )
    collect_exprs = exprs(
        "collect_list(member) FILTER (WHERE tile = row) AS these",
        "collect_list(member) FILTER (WHERE tile > row) AS those",
    )
    tile_pairs = (
        tiled_members.selectExpr("*", "explode(sequence(0, n_meetings - 1)) AS other")
        .selectExpr("*", "least(tile, other) AS row", "greatest(tile, other) AS col")
        .repartition(n_partitions, key, "row", "col")
        .groupBy(key, "row", "col")
        .agg(*collect_exprs)
    )
    return (
        tile_pairs.withColumn("those", F.expr("IF(row = col, these, those)"))
        .selectExpr("row = col AS same_tile", "those", "explode(these) AS a")
        .selectExpr("same_tile", "a", "explode(those) AS b")
        .filter("NOT same_tile OR a.id < b.id")
        .selectExpr("IF(a.id < b.id, a, b) AS lo", "IF(a.id < b.id, b, a) AS hi")
    )


def cocitation_network(graph: Graph) -> DataFrame:
    """Return ``(lo, hi, n_sources, weight, cosine)`` for vertex pairs with a common source.

    This is the sparse product of the transposed adjacency matrix with the original. The result has
    a row for every pair of targets of a source, so it is quadratic in the maximum out-degree.
    """
    edges = materialize(graph.proper_edges().selectExpr("src", "dst AS id", "exitw"))
    # Pairs far outnumber edges, so join in-degrees to the edges and shuffle the pairs only once.
    edges_with_degree = materialize(
        join_endpoint_attributes(
            edges, edges.groupBy("id").count(), "count", ends=["id"]
        )
    )
    pairs = self_join_on_key(edges_with_degree, "src").selectExpr(
        "lo.id AS lo",
        "hi.id AS hi",
        "double(lo.id_count) * hi.id_count AS degree_product",
        "lo.exitw * hi.exitw AS product",
    )
    return (
        pairs.groupBy("lo", "hi", "degree_product")
        .agg(*exprs("count(*) AS n_sources", "sum(product) AS weight"))
        .selectExpr(
            "* EXCEPT (degree_product)", "n_sources / sqrt(degree_product) AS cosine"
        )
    )


def similar_vertices(
    graph: Graph, min_jaccard: float = 0.5, min_common: int = 4
) -> DataFrame:
    """Return ``(lo, hi, n_common, jaccard)`` from an exact similarity join on target sets.

    Uses prefix filtering (Xiao et al., 2008): with each vertex's targets sorted by ascending
    in-degree, two sets with enough overlap must share a target in their prefixes. Only prefixes are
    joined, so hubs, which sort last, generate no candidates. Candidate pairs are then verified
    against the full target sets.
    """
    edges = materialize(graph.proper_edges().selectExpr("src AS id", "dst"))
    in_degrees = edges.groupBy("dst").agg(F.expr("count(*) AS popularity"))
    set_sizes = (
        edges.groupBy("id")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size >= {min_common}")
    )
    enriched_edges = lookup(lookup(edges, set_sizes, "id"), in_degrees, "dst")
    ranked_edges = number_rows(enriched_edges, ["popularity", "dst"], "rank", by=["id"])

    def meets_thresholds(overlap: str, union_size: str) -> str:
        return f"{overlap} >= {min_common} AND {overlap} / ({union_size}) >= {double(min_jaccard)}"

    # If this is the first target two vertices share, ``rest`` is an upper bound on their overlap.
    prefixes = (
        ranked_edges.filter("popularity > 1")
        .selectExpr("dst", "id", "size", "size - rank + 1 AS rest")
        .filter(meets_thresholds("rest", "size"))
    )
    max_overlap = "least(lo.rest, hi.rest)"
    # The smaller set in a pair needs enough remaining targets to match even a set of its own size.
    may_be_smaller = meets_thresholds("rest", "2 * size - rest")
    candidates = (
        self_join_on_key(materialize(prefixes), "dst", anchor=may_be_smaller)
        .filter(meets_thresholds(max_overlap, f"lo.size + hi.size - {max_overlap}"))
        .selectExpr("lo.id AS lo", "hi.id AS hi", "lo.size + hi.size AS sizes")
        .distinct()
    )
    candidate_targets = lookup(candidates, edges.withColumnRenamed("id", "lo"), "lo")
    shared_targets = lookup(
        candidate_targets,
        edges.withColumnRenamed("id", "hi"),
        ["hi", "dst"],
        "left_semi",
    )
    return (
        shared_targets.groupBy("lo", "hi", "sizes")
        .agg(F.expr("count(*) AS n_common"))
        .filter(meets_thresholds("n_common", "sizes - n_common"))
        .selectExpr("lo", "hi", "n_common", "n_common / (sizes - n_common) AS jaccard")
    )
