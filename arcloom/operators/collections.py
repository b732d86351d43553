"""Profile, compare and merge the graphs in a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.graph import Graph
from arcloom.operators.assembly import initial_modules
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.networks import Networks
from arcloom.operators.ordering import number_rows
from arcloom.sources.scratch import materialize


def profile_networks(networks: Networks) -> DataFrame:
    """Compute graph statistics for each valid file without expanding its implicit vertices.

    Reciprocity, in-degree, isolation and density exclude dangling edges and self-loops.
    """
    link_keys = exprs(
        "file_id", "least(src, dst) AS lo", "greatest(src, dst) AS hi", "sound"
    )
    links = materialize(
        networks.bounded_edges()
        .groupBy(*link_keys)
        .agg(
            *exprs(
                "count(*) AS n", "count_if(src < dst) AS n_up", "sum(exitw) AS weight"
            )
        )
    )
    edge_stats = links.groupBy("file_id").agg(
        *exprs(
            "sum(n) AS n_edges",
            "sum(weight) AS total_weight",
            "sum(n) FILTER (WHERE NOT sound) AS n_dangling",
            "sum(n) FILTER (WHERE sound AND lo = hi) AS n_loops",
            "sum(n) FILTER (WHERE sound AND n = 2) AS n_reciprocal",
        )
    )
    vertex_stats = (
        links.filter("sound AND lo < hi")
        .selectExpr("file_id", "stack(2, hi, n_up, lo, n - n_up) AS (id, n_in)")
        .groupBy("file_id", "id")
        .agg(F.sum("n_in").alias("in_degree"))
        .groupBy("file_id")
        .agg(*exprs("max(in_degree) AS max_in_degree", "count(*) AS n_touched"))
    )
    max_edges = "double(n_vertices) * (n_vertices - 1)"
    return (
        networks.valid()
        .join(edge_stats, "file_id", "left")
        .join(vertex_stats, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (n_touched)",
            "n_vertices - n_touched AS n_isolated",
            f"IF(n_vertices > 1, (n_edges - n_dangling - n_loops) / ({max_edges}), NULL) AS density",
        )
    )


def group_identical_networks(networks: Networks, decimals: int = 6) -> DataFrame:
    """Group valid files that contain the same graph, with weights rounded to ``decimals``.

    A graph's fingerprint is its vertex count and two sums of independent 64-bit hashes of its
    names and edges. The sums are order-independent, so files of any size are aggregated in
    parallel and no pairwise comparison is needed.
    """

    def hash_rows(df: DataFrame, fields: str) -> DataFrame:
        hashes = (
            f"CAST(xxhash64({seed}, {fields}) AS decimal(28)) AS h{seed}"
            for seed in (1, 2)
        )
        return df.selectExpr("file_id", *hashes)

    name_hashes = hash_rows(
        networks.declared().filter("name <> string(id)"), "'name', id, name"
    )
    edge_hashes = hash_rows(
        networks.edges(), f"'edge', src, dst, round(exitw, {decimals})"
    )
    hash_sums = (
        name_hashes.unionByName(edge_hashes)
        .groupBy("file_id")
        .agg(*exprs("sum(h1) AS h1", "sum(h2) AS h2"))
    )
    fingerprints = materialize(
        networks.valid()
        .join(hash_sums, "file_id", "left")
        .selectExpr("file_id", "concat_ws(' ', n_vertices, h1, h2) AS fingerprint")
    )
    groups = fingerprints.groupBy("fingerprint").agg(
        *exprs("min(file_id) AS first_file_id", "count(*) AS n_copies")
    )
    return lookup(fingerprints, groups, "fingerprint").drop("fingerprint")


def merge_by_name(networks: Networks) -> Graph:
    """Merge all valid files into a single graph with one vertex per distinct, non-empty name.

    Vertices are numbered by name in byte order. Edges with an unnamed endpoint are dropped. For
    the remaining edges, ``n_files`` counts the files that contain them.
    """
    named_vertices = networks.declared().filter("name <> ''")
    vertices = materialize(
        number_rows(named_vertices.select("name").distinct(), ["name"], "merged")
    )
    id_mapping = lookup(named_vertices, vertices, "name")
    edges = (
        join_endpoint_attributes(networks.edges(), id_mapping, "merged", by=["file_id"])
        .groupBy(*exprs("src_merged AS src", "dst_merged AS dst"))
        .agg(*exprs("sum(exitw) AS exitw", "count(DISTINCT file_id) AS n_files"))
    )
    return Graph(initial_modules(vertices.selectExpr("merged AS id", "name")), edges)


def get_timestamped_snapshots(deliveries: DataFrame) -> DataFrame:
    """Return the delivered files that belong to a network, with a ``taken_at`` timestamp.

    ``taken_at`` is ``exported_at``, falling back to ``received_at`` when that is null.
    """
    return deliveries.filter("network IS NOT NULL").selectExpr(
        "network",
        "file_id",
        "received_at",
        "coalesce(exported_at, received_at) AS taken_at",
    )


def diff_snapshots(
    networks: Networks, snapshots: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return edges added, removed or reweighted between a network's consecutive valid snapshots.

    Weights are treated as equal if they differ by at most ``tolerance`` times the larger weight.
    """
    valid_snapshots = snapshots.join(networks.valid(), "file_id", "left_semi")
    # Files may be skewed toward one network, so find the previous snapshot with a self-join
    # rather than a window.
    ranked = number_rows(valid_snapshots, ["network", "taken_at", "file_id"], "rank")
    previous = ranked.selectExpr("network", "rank + 1 AS rank", "file_id AS old_id")
    snapshot_pairs = materialize(
        ranked.join(previous, ["network", "rank"]).selectExpr(
            "network", "file_id AS new_id", "old_id"
        )
    )
    pair_files = snapshot_pairs.selectExpr(
        "new_id", "explode(array(old_id, new_id)) AS file_id"
    )
    weights = (
        lookup(networks.raw_edges(), pair_files, "file_id")
        .groupBy("new_id", "src", "dst")
        .agg(
            *exprs(
                "sum(exitw) FILTER (WHERE file_id <> new_id) AS old_exitw",
                "sum(exitw) FILTER (WHERE file_id = new_id) AS new_exitw",
            )
        )
    )
    change_expr = f"""
        CASE WHEN old_exitw IS NULL THEN 'added'
             WHEN new_exitw IS NULL THEN 'removed'
             WHEN least(old_exitw, new_exitw) < (1 - {tolerance}) * greatest(old_exitw, new_exitw)
             THEN 'reweighted' END"""
    changes = weights.selectExpr("*", f"{change_expr} AS change").filter(
        "change IS NOT NULL"
    )
    return lookup(changes, snapshot_pairs, "new_id").selectExpr(
        "network",
        "new_id AS file_id",
        "old_id AS prev_file_id",
        "src",
        "dst",
        "change",
        "old_exitw",
        "new_exitw",
    )
