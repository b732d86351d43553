"""Iterative algorithms return correct results on a multi-block graph while shuffling few rows."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcloom.algorithms import (
    cores,
    distances,
    paths,
    reachability,
    search,
    tiles,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.graph_model import SmallGraph
from tests.support.spark import make_df, make_graph, with_job_result, shuffled_rows
from tests.test_algorithms import compute_expected_scc_rows

# Maximum shuffled rows per step: one per block and one per tile, for up to five blocks.
MAX_PARCELS = 30


def make_mixed_graph():
    """Build a graph with six clusters, a hub, a path ending in a sink, and an isolated vertex."""
    rng = random.Random(0)
    pairs = {(v, v - v % 30 + rng.randrange(30)) for v in range(180) for _ in range(3)}
    pairs |= {(v, 0) for v in range(0, 180, 4)} | {(0, v) for v in range(1, 180, 30)}
    edges = [
        (*pair, rng.random()) for pair in sorted(pairs | set(pairwise(range(179, 194))))
    ]
    return SmallGraph(range(-1, 194), edges)


MODEL = make_mixed_graph()


@pytest.fixture(scope="module", autouse=True)
def small_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "EDGES_PER_BLOCK", 400)
        patch.setattr(search, "MANY_EDGES", 100)
        yield


def make_step_counting_job(algorithm, model=MODEL):
    """Wrap an algorithm in a job that also counts the stages shuffling about one row per tile."""

    def job(spark, _):
        with shuffled_rows(spark) as shuffle_counts:
            result_df = algorithm(make_graph(spark, model.ids, model.edges))
        return result_df.withColumn(
            "n_steps", F.lit(sum(2 < n <= MAX_PARCELS for n in shuffle_counts))
        )

    return with_job_result(job)


def check_steps_and_collect(result, min_steps):
    assert result["n_steps"][0].as_py() >= min_steps
    return collect_sorted_rows(result.drop("n_steps"))


@make_step_counting_job(distances.harmonic_centrality)
def test_harmonic_centrality_across_blocks(result):
    expected = dict.fromkeys(MODEL.ids, 0)
    for source in MODEL.ids:
        for vertex, hops in MODEL.hops(source).items():
            expected[vertex] += hops and 1 / hops

    assert dict(check_steps_and_collect(result, 15)) == pytest.approx(
        expected, rel=0.1, abs=0
    )


@make_step_counting_job(distances.hop_plot)
def test_hop_plot_across_blocks(result):
    pair_counts = Counter(
        hops for source in MODEL.ids for hops in MODEL.hops(source).values()
    )
    expected = {
        hops: sum(pair_counts[dist] for dist in range(hops + 1))
        for hops in range(1, 13)
    }

    actual = dict(check_steps_and_collect(result, 12))

    assert actual == pytest.approx(expected, rel=0.1) and actual[1] == expected[1]


def reach_beside_sketches_of_the_exact_sets(graph):
    pairs = [(vertex, source) for source in MODEL.ids for vertex in MODEL.hops(source)]
    sources_by_vertex = make_df(
        graph.edges.sparkSession, pairs, "id bigint, start bigint"
    ).groupBy("id")
    sketch = F.hll_sketch_agg("start", distances.SKETCH_BITS)
    expected_df = sources_by_vertex.agg(
        F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    )
    return (
        distances.reach_by_distance(graph)
        .groupBy("id")
        .sum("n")
        .join(expected_df, "id")
    )


@make_step_counting_job(reach_beside_sketches_of_the_exact_sets)
def test_array_sketch_unions_match_spark_hll_estimates(result):
    _, actual, expected = zip(*check_steps_and_collect(result, 15))

    assert actual == expected and max(actual) > 100


CLIQUE_EDGES = [
    (a, b, 1.0) for a, b in permutations(range(60), 2) if a // 10 == b // 10
]
RING_MODEL = SmallGraph(
    range(60), CLIQUE_EDGES + [(v, (v + 11) % 60, 1.0) for v in range(0, 60, 10)]
)


def make_region_graph():
    """Build six regions of three 4-vertex cliques each, linked in a ring by low-weight edges."""
    region_pairs = (
        pair for pair in permutations(range(72), 2) if pair[0] // 12 == pair[1] // 12
    )
    edges = [
        (src, dst, 100.0 if src // 4 == dst // 4 else 3.0) for src, dst in region_pairs
    ]
    return SmallGraph(
        range(72), edges + [(v, (v + 12) % 72, 0.1) for v in range(0, 72, 12)]
    )


def make_clique_with_tails():
    """Build a clique with a long dangling path and a second path attached at both ends.

    The dangling path is still being peeled after the clique converges, and the second path's
    core numbers depend on the clique.
    """
    path_pairs = [*pairwise(range(39, 64)), *pairwise([0, *range(64, 70), 1])]
    return SmallGraph(
        range(71), [(*pair, 1.0) for pair in [*combinations(range(40), 2), *path_pairs]]
    )


@make_step_counting_job(cores.core_numbers, make_clique_with_tails())
def test_core_numbers_across_blocks(result):
    actual = {vertex: core for vertex, _, core in check_steps_and_collect(result, 10)}

    assert actual == make_clique_with_tails().cores()


SOURCE_IDS = (-1, 0, 45, 190)


def bind_source_vertices(algorithm):
    return lambda graph: algorithm(
        graph, graph.vertices.filter(f"id IN {SOURCE_IDS}").select("id")
    )


@make_step_counting_job(bind_source_vertices(paths.cheapest_paths))
def test_cheapest_paths_across_blocks(result):
    expected = [
        (src, *vertex_cost)
        for src in SOURCE_IDS
        for vertex_cost in MODEL.costs(src).items()
    ]

    assert_same_rows(check_steps_and_collect(result, 16), expected)


@make_step_counting_job(
    lambda graph: reachability.with_zones(graph, reachability.strong_components(graph))
)
def test_strong_components_across_blocks(result):
    assert_same_rows(
        check_steps_and_collect(result, 16), compute_expected_scc_rows(MODEL)
    )
