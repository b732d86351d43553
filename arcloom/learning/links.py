"""Link prediction, trained by holding out a sample of the known edges."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import double, exprs
from arcloom.graph import Graph
from arcloom.operators.batches import join_with_auto_broadcast
from arcloom.operators.joins import join_endpoint_attributes, lookup, union_by_name
from arcloom.operators.ordering import explode_range, number_rows, top_n_per_group
from arcloom.sources.scratch import MaterializedTable, materialize, save

TARGETS_PER_TILE = 64
# Fixed-point scale for path weights, so that their sums are exact.
PATH_UNITS = 1 << 30
HOLDOUT_ONE_IN = 5
MIN_COEFFICIENT = 0.01
# Skew threshold: a source with more paths and edges has its candidates spread across partitions.
MOST_ROWS_TOGETHER = 1 << 14

# Values of the ``kind`` column: the type of signal a row provides for its (src, dst) pair.
_PATH, _WIDEST_PATH, _RETURNED, _KNOWN, _HIDDEN = range(5)

FEATURES = (
    "double(returned)",
    "log1p(n_paths)",
    f"sqrt(path_weight / {PATH_UNITS})",
    "log1p(popularity)",
)


def suggest_links(graph: Graph, limit: int = 10) -> DataFrame:
    """Return ``(src, dst, place, score)`` for each vertex's top ``limit`` predicted new targets.

    Candidates are all vertices that link to ``src`` or are two hops downstream of it. The score
    combines four features: a reverse edge, the number of two-hop paths, their weight (the inverse
    out-degree of the intermediate vertex), and the in-degree of ``dst``. The same formula applies
    to vertices of any degree.
    """
    edges = materialize(graph.proper_edges().select("src", "dst"))
    coefficients = map(double, fit_coefficients(edges, limit))
    score = " + ".join(
        f"{weight} * {feature}" for weight, feature in zip(coefficients, FEATURES)
    )
    scored = _build_candidate_features(edges, limit).selectExpr(
        "src", "dst", f"{score} AS score"
    )
    top_candidates = top_n_per_group(scored, ["src"], "score DESC, dst", limit)
    return top_candidates.select("src", "dst", "place", "score")


def fit_coefficients(edges: DataFrame, limit: int) -> list[float]:
    """Fit a logistic regression to predict held-out edges and return the ``FEATURES`` weights.

    Coefficients are constrained to be positive, since more evidence must never lower a score,
    and are rounded to mask differences in floating-point summation order.
    """
    is_held_out = f"pmod(xxhash64(src, dst), {HOLDOUT_ONE_IN}) = 0"
    train_edges = edges.filter(f"NOT {is_held_out}")
    # Bin the features and collapse identical examples into weighted rows to speed up training.
    binned_features = ", ".join(f"rint(10 * {feature}) / 10" for feature in FEATURES)
    examples = materialize(
        _build_candidate_features(train_edges, limit, hidden=edges.filter(is_held_out))
        .groupBy(
            *exprs(f"array({binned_features}) AS features", "double(hidden) AS label")
        )
        .count()
    )
    if examples.select("label").distinct().count() < 2:
        return [1.0] * len(FEATURES)
    lower_bounds = Matrices.dense(1, len(FEATURES), [MIN_COEFFICIENT] * len(FEATURES))
    regression = LogisticRegression(
        weightCol="count",
        regParam=1e-4,
        maxIter=25,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    return [max(round(weight, 2), MIN_COEFFICIENT) for weight in model.coefficients]


def mark_appeared(suggestions: DataFrame, later_edges: DataFrame) -> DataFrame:
    """Add an ``appeared`` column that flags the suggested pairs found in ``later_edges``."""
    pairs = (
        later_edges.select("src", "dst").distinct().selectExpr("*", "true AS appeared")
    )
    return suggestions.join(pairs, ["src", "dst"], "left").fillna({"appeared": False})


def _build_candidate_features(
    edges: DataFrame, limit: int, hidden: DataFrame | None = None
) -> DataFrame:
    """Compute the ``FEATURES`` inputs for new pairs that can rank in a source's top ``limit``.

    All two-hop paths are enumerated except those through a source's ``widest`` target, the one
    with the highest out-degree. Candidates reachable only through it rank by in-degree. A source
    excludes only itself and its existing targets, so any candidate ranked beyond that count plus
    ``limit`` is outranked by at least ``limit`` others and is pruned. Each remaining pair still
    counts its path through that target, so all scores and the top ``limit`` are exact.

    All signals for a pair, including whether it is in ``hidden``, are aggregated in one shuffle.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, 1, 0, dst, 0, 1) AS (id, leaves, enters)"
    )
    degree_aggs = exprs("sum(leaves) AS n_targets", "sum(enters) AS popularity")
    degrees = materialize(endpoints.groupBy("id").agg(*degree_aggs))
    edges = materialize(
        join_endpoint_attributes(edges, degrees, "n_targets", "popularity")
    )
    second_hops = edges.selectExpr("src AS via", "dst", "-dst_popularity AS rarity")
    ranked_targets = materialize(
        number_rows(second_hops, ["rarity", "dst"], "rank", by=["via"])
    )

    source_aggs = exprs(
        "max(struct(dst_n_targets AS n_targets, dst AS via)) AS widest",
        "sum(dst_n_targets) - max(dst_n_targets) AS n_paths",
        f"count(*) + 1 + {limit} AS enough",
    )
    source_stats = materialize(edges.groupBy("src").agg(*source_aggs))
    pruned_via_expr = "IF(widest.n_targets > enough, widest.via, NULL) AS unlisted"
    first_hops = edges.filter("dst_n_targets > 0").selectExpr(
        "src", "dst AS via", "dst_n_targets AS n"
    )
    path_requests = lookup(first_hops, source_stats, "src").selectExpr(
        "src",
        "via",
        f"IF(via = widest.via, {_WIDEST_PATH}, {_PATH}) AS kind",
        "n AS n_targets",
        "IF(via = widest.via, least(n, enough), n) AS needed",
        pruned_via_expr,
    )
    paths = _expand_paths_by_tile(materialize(path_requests), ranked_targets)
    reverse_edges = edges.selectExpr(
        "dst AS src",
        "src AS dst",
        f"{_RETURNED} AS kind",
        "src_popularity AS popularity",
    )

    # Only pruned targets need a lookup; paths through fully expanded ones are already included.
    pruned = source_stats.selectExpr(
        "src", pruned_via_expr, "widest.n_targets"
    ).dropna()
    probes = union_by_name(
        paths.filter(f"kind = {_PATH}").dropna(), lookup(reverse_edges, pruned, "src")
    )
    probes = probes.selectExpr("src", "dst", "unlisted AS via")
    matched = lookup(
        lookup(probes, ranked_targets, ["dst", "via"], "left_semi"), pruned, "src"
    )
    signals = [
        paths.drop("unlisted"),
        reverse_edges,
        matched.selectExpr("src", "dst", f"{_WIDEST_PATH} AS kind", "n_targets"),
        edges.selectExpr("src", "dst", f"{_KNOWN} AS kind"),
    ]
    if hidden is not None:
        signals.append(hidden.selectExpr("src", "dst", f"{_HIDDEN} AS kind"))

    counts = degrees.withColumnRenamed("id", "src").join(source_stats, "src", "left")
    skewed = counts.filter(
        f"coalesce(n_paths, 0) + n_targets + popularity > {MOST_ROWS_TOGETHER}"
    )
    return _aggregate_by_pair(
        union_by_name(*signals),
        save(skewed.selectExpr("src", "1 AS spread"), n="count(*)"),
    )


def _aggregate_by_pair(signals: DataFrame, skewed: MaterializedTable) -> DataFrame:
    """Aggregate the signals for each new pair. Only ``skewed`` sources span multiple partitions."""
    flagged = join_with_auto_broadcast(
        signals.filter("src <> dst"), skewed.rows, skewed["n"], ["src"], "left"
    )
    sharded = flagged.selectExpr(*signals.columns, "nvl2(spread, dst, NULL) AS shard")
    weight = _path_weight("n_targets")
    pair_aggs = exprs(
        "bit_or(shiftleft(1, kind)) AS kinds",
        f"count_if(kind = {_PATH}) AS n_paths",
        f"sum(IF(kind = {_PATH}, {weight}, 0)) AS path_weight",
        f"max(IF(kind = {_WIDEST_PATH}, {weight}, 0)) AS widest_weight",
        "max(popularity) AS popularity",
    )
    pairs = (
        sharded.repartition("src", "shard")
        .groupBy("src", "shard", "dst")
        .agg(*pair_aggs)
    )
    return pairs.filter(
        f"getbit(kinds, {_KNOWN}) = 0 AND kinds <> {1 << _HIDDEN}"
    ).selectExpr(
        "src",
        "dst",
        f"getbit(kinds, {_RETURNED}) = 1 AS returned",
        f"n_paths + getbit(kinds, {_WIDEST_PATH}) AS n_paths",
        "path_weight + widest_weight AS path_weight",
        "popularity",
        f"getbit(kinds, {_HIDDEN}) = 1 AS hidden",
    )


def _path_weight(out_degree_col: str) -> str:
    return f"greatest({PATH_UNITS} DIV {out_degree_col}, 1)"


def _expand_paths_by_tile(
    path_requests: DataFrame, ranked_targets: DataFrame
) -> DataFrame:
    """Expand each ``(src, via)`` to its top ``needed`` targets, joining in fixed-size tiles.

    To limit skew, a hub's tiles go to different tasks, and a tile with many sources can be split.
    """
    requests = path_requests.selectExpr(
        "*", f"ceil(needed / {TARGETS_PER_TILE}) - 1 AS n_further"
    )
    extra_requests = explode_range(requests, "n_further", "tile")
    tiles = ranked_targets.selectExpr("*", f"(rank - 1) DIV {TARGETS_PER_TILE} AS tile")
    paths = lookup(
        union_by_name(requests.selectExpr("*", "0L AS tile"), extra_requests),
        tiles,
        ["via", "tile"],
    )
    return paths.filter("rank <= needed").selectExpr(
        "src", "dst", "kind", "n_targets", "-rarity AS popularity", "unlisted"
    )
