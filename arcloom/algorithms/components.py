"""Connected components and spanning forests, computed by iterative graph contraction.

Each contraction removes a constant fraction of the vertices, so the number of passes is
logarithmic in the graph's size rather than proportional to its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.iteration import Adjacency, iterate
from arcloom.functions.columns import exprs
from arcloom.graph import Graph, symmetrize_links, simple_links
from arcloom.operators.joins import join_endpoint_attributes, lookup, union_by_name
from arcloom.operators.modules import resolve_labels, assign_group_ids
from arcloom.operators.networks import Networks
from arcloom.operators.ordering import explode_range, with_prefix_aggregates
from arcloom.operators.weights import undirected_edges
from arcloom.sources.scratch import materialize, save

HOPS_PER_PASS = 4


def compute_component_labels(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(id, component, n_vertices)`` per vertex, using each component's smallest id.

    Every endpoint in ``edges`` must be in ``vertices``. Each pass uses a new hash seed and merges
    every vertex into the lowest-hashed vertex within a few hops. This is randomised contraction;
    see Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    return assign_group_ids(
        resolve_labels(vertices, compute_contractions(edges)), "component"
    )


def compute_contractions(edges: DataFrame) -> list[DataFrame]:
    """Return ``(id, label)`` mappings that, applied in order, give each component one label."""
    contractions = []
    while True:
        with Adjacency(symmetrize_links(simple_links(edges))) as adjacency:
            if not adjacency.n_edges:
                return contractions
            contractions.append(
                _propagate_min_labels(adjacency, seed=len(contractions))
            )
            joined = join_endpoint_attributes(
                adjacency.edges.filter("src < dst"), contractions[-1], "label"
            )
            edges = joined.selectExpr("src_label AS src", "dst_label AS dst")


def _propagate_min_labels(adjacency: Adjacency, seed: int) -> DataFrame:
    min_label = F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    return iterate(
        adjacency.edges.selectExpr("src AS id", "src AS label").distinct(),
        lambda labels, _: adjacency.send(labels).groupBy("id").agg(min_label),
        max_steps=HOPS_PER_PASS,
    )


def weak_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, n_vertices)`` for the connected components, ignoring direction."""
    return compute_component_labels(graph.vertices, graph.sound_edges())


def merge_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return ``(component, merged)`` for components that ``new_edges`` merge into a smaller id.

    Only the small graph of components and new edges is traversed; existing edges are never read.
    """
    component_edges = materialize(
        join_endpoint_attributes(new_edges.select("src", "dst"), labels, "component")
        .filter("src_component <> dst_component")
        .selectExpr("src_component AS src", "dst_component AS dst")
        .distinct()
    )
    affected_ids = component_edges.selectExpr(
        "explode(array(src, dst)) AS id"
    ).distinct()
    merges = compute_component_labels(affected_ids, component_edges).filter(
        "id <> component"
    )
    return merges.selectExpr("id AS component", "component AS merged")


def components_per_network(networks: Networks) -> DataFrame:
    """Return ``(file_id, component, n_vertices, n_edges)`` for all valid files.

    The files are processed in a single batch, regardless of size.
    """
    # Offset each file's ids into a disjoint range to form a single graph, preserving id order.
    files = networks.valid().selectExpr("*", "0 AS shelf")
    ranges = materialize(
        with_prefix_aggregates(
            files, "shelf", "file_id", {"base": ("sum", "n_vertices")}
        )
    )
    vertices = explode_range(ranges, "n_vertices", "n").selectExpr(
        "file_id", "base", "base + n AS id"
    )
    valid_edges = lookup(networks.bounded_edges().filter("sound"), ranges, "file_id")
    edges = materialize(
        valid_edges.selectExpr("base + src AS src", "base + dst AS dst")
    )
    # Force a sort-merge join: Spark estimates one vertex row per file and would broadcast them.
    return (
        compute_component_labels(vertices, edges)
        .join(vertices.hint("merge"), "id")
        .join(edges.groupBy(F.expr("src AS id")).count(), "id", "left")
        .groupBy(*exprs("file_id", "component - base AS component", "n_vertices"))
        .agg(F.expr("coalesce(sum(count), 0) AS n_edges"))
    )


def maximum_spanning_forest(graph: Graph) -> DataFrame:
    """Return ``(lo, hi, weight)`` for each link in the maximum-weight spanning forest.

    Ties are broken by the smaller ``lo``, then ``hi``, so the forest is unique. Uses Borůvka's
    algorithm: each round selects every tree's best outgoing link and contracts the merged trees.
    """
    ranked = undirected_edges(graph.proper_edges()).selectExpr(
        "lo AS src", "hi AS dst", "struct(-weight AS lightness, lo, hi) AS link"
    )
    links, selected = save(ranked, n="count(*)"), []
    while links["n"] or not selected:
        candidates = links.rows.selectExpr(
            "stack(2, src, dst, dst, src) AS (id, label)", "link"
        )
        best_links = candidates.groupBy("id").agg(
            F.expr("min(struct(link, label)) AS best")
        )
        selected.append(materialize(best_links.select("id", "best.*")))

        joined = join_endpoint_attributes(
            links.rows, _find_tree_roots(selected[-1]), "label"
        )
        keys = exprs(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        grouped = joined.filter("src_label <> dst_label").groupBy(*keys)
        links, previous = (
            save(grouped.agg(F.min("link").alias("link")), n="count(*)"),
            links,
        )
        previous.discard()
    forest = union_by_name(*selected)
    return forest.selectExpr(
        "link.lo", "link.hi", "abs(link.lightness) AS weight"
    ).distinct()


def _find_tree_roots(best_links: DataFrame) -> DataFrame:
    """Resolve each ``id -> label`` chain to its root by pointer jumping.

    Every chain ends in two vertices that point to each other; the smaller id is the root.
    """

    def jump_pointers(pointers: DataFrame, step_number: int) -> DataFrame:
        next_pointers = pointers.selectExpr(
            "id AS label", "label AS next", "done AS next_done"
        )
        joined = lookup(pointers, next_pointers, "label")
        if step_number == 1:
            return joined.selectExpr(
                "id",
                "IF(next = id, least(id, label), next) AS label",
                "next = id AS done",
            )
        return joined.selectExpr("id", "next AS label", "next_done AS done")

    initial_state = best_links.selectExpr("id", "label", "false AS done")
    return iterate(initial_state, jump_pointers, while_any="NOT done", steps_per_save=2)
