"""Tests comparing the iterative graph algorithms with reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from arcloom.algorithms import blocks, components, cores, iteration, paths, reachability
from arcloom.operators import batches
from arcloom.plans import maintenance, traversal
from tests.support.compare import assert_same_rows
from tests.support.graph_model import (
    SmallGraph,
    read_table_rows,
    read_valid_link_events,
)
from tests.support.network_model import Network
from tests.support.spark import (
    NO_BROADCAST,
    make_df,
    make_graph,
    with_job_result,
    settings,
    shuffled_rows,
)


@pytest.fixture(scope="module")
def model(odd_dir):
    return SmallGraph.read(odd_dir)


@pytest.fixture(scope="module")
def starts(odd_dir, model):
    return [
        vertex
        for (vertex,) in read_table_rows(odd_dir, "landmarks")
        if vertex in model.targets
    ]


def with_component_sizes(labels):
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def compute_expected_scc_rows(model):
    reachable = {vertex: model.hops(vertex) for vertex in model.ids}
    rows = with_component_sizes(
        {v: min(u for u in reachable[v] if v in reachable[u]) for v in model.ids}
    )
    core = min((-size, label) for _, label, size in rows)[1]
    zones = {(True, True): "core", (True, False): "in", (False, True): "out"}
    return [
        (
            vertex,
            label,
            size,
            zones.get((core in reachable[vertex], vertex in reachable[core]), "other"),
        )
        for vertex, label, size in rows
    ]


@with_job_result(traversal.pagerank)
def test_pagerank(result, model):
    scores = result.drop("name")

    assert_same_rows(scores, model.pagerank().items(), tolerance=1e-6)


@with_job_result(traversal.hubs_and_authorities)
def test_hubs_and_authorities(result, model):
    hubs = dict.fromkeys(model.ids, 1)
    for _ in range(10):
        authorities = Counter()
        for src, dst, _ in model.edges:
            authorities[dst] += hubs[src]
        hubs = Counter(
            {v: sum(authorities[t] for t in model.targets[v]) for v in model.ids}
        )

    assert_same_rows(
        result,
        [
            (v, hubs[v] / hubs.total(), authorities[v] / authorities.total())
            for v in model.ids
        ],
    )


@with_job_result(traversal.landmark_hops)
def test_landmark_hops(result, model, starts):
    expected = []
    for start in starts:
        hops = model.hops(start)
        for vertex, distance in hops.items():
            predecessors = [
                v
                for v in hops
                if hops[v] == distance - 1 and vertex in model.targets[v]
            ]
            expected.append((start, vertex, distance, min(predecessors, default=None)))

    assert_same_rows(result, expected)


@with_job_result(traversal.cheapest_paths)
def test_cheapest_paths(result, model, starts):
    assert_same_rows(
        result,
        [(start, *row) for start in starts for row in model.costs(start).items()],
    )


def test_cheapest_paths_with_sharded_hubs(spark, monkeypatch):
    monkeypatch.setattr(iteration, "EDGES_PER_SHARD", 4)
    monkeypatch.setattr(batches, "BROADCAST_KEYS", 5)
    rng = random.Random(0)
    edges = [(hub, target, rng.random()) for hub in (0, 1) for target in range(40)] + [
        (5, 41, 0.0)
    ]
    graph = make_graph(spark, range(43), edges)
    costs = paths.cheapest_paths(graph, make_df(spark, [(0,)], "landmarks"))

    assert_same_rows(
        costs.drop("landmark"), SmallGraph(range(43), edges).costs(0).items()
    )


def compute_expected_betweenness(model, starts):
    hops = {vertex: model.hops(vertex) for vertex in model.ids}
    path_counts = {vertex: model.path_counts(vertex) for vertex in model.ids}

    def compute_betweenness(vertex):
        path_fractions = (
            path_counts[start][vertex]
            * path_counts[vertex][end]
            / path_counts[start][end]
            for start in starts
            if vertex != start and vertex in hops[start]
            for end in hops[vertex]
            if end != vertex
            and hops[start][vertex] + hops[vertex][end] == hops[start][end]
        )
        return sum(path_fractions, 0.0)

    return [(v, compute_betweenness(v)) for v in model.ids]


@with_job_result(traversal.landmark_betweenness)
def test_landmark_betweenness(result, model, starts):
    assert_same_rows(result, compute_expected_betweenness(model, starts))


# Two equal-length chains from 0 to 200, followed by a bidirectional chain that ends in a cycle.
CHAIN_PAIRS = [
    *pairwise([*range(100), 200]),
    *pairwise([0, *range(101, 201)]),
    (399, 300),
]
CHAIN_PAIRS += [*pairwise(range(200, 400)), *pairwise(range(300, 199, -1))]
CHAIN_MODEL = SmallGraph(
    range(400), [(src, dst, float(src % 3)) for src, dst in CHAIN_PAIRS]
)


def test_cheapest_paths_traverses_chains_in_few_iterations(spark, monkeypatch):
    graph = make_graph(spark, CHAIN_MODEL.ids, CHAIN_MODEL.edges)
    deliver, calls = iteration.Adjacency.deliver, []
    monkeypatch.setattr(
        iteration.Adjacency, "deliver", lambda *args: calls.append(1) or deliver(*args)
    )

    costs = paths.cheapest_paths(graph, make_df(spark, [(0,), (350,)], "landmarks"))

    expected = [
        (start, *row) for start in (0, 350) for row in CHAIN_MODEL.costs(start).items()
    ]
    assert_same_rows(costs, expected)
    assert len(calls) < 25


def betweenness_along_chains(spark, _):
    graph = make_graph(spark, CHAIN_MODEL.ids, CHAIN_MODEL.edges)
    return paths.landmark_betweenness(
        graph, make_df(spark, [(0,), (350,)], "landmarks")
    )


@with_job_result(betweenness_along_chains)
def test_betweenness_along_chains(result):
    assert_same_rows(result, compute_expected_betweenness(CHAIN_MODEL, [0, 350]))


def test_long_tail_iterations_shuffle_only_the_frontier(spark):
    """The tail is a ladder graph, so it has no chains, and each level links back to the hub."""
    star = [(0, target) for target in range(100, 5100)]
    ladder = [(a, b) for a, b in combinations(range(24), 2) if b // 2 - a // 2 == 1]
    graph = make_graph(
        spark, range(5100), [*star, *ladder, *((v, 0) for v in range(1, 24))]
    )

    with settings(spark, NO_BROADCAST), shuffled_rows(spark) as shuffle_counts:
        costs = paths.cheapest_paths(graph, make_df(spark, [(0,)], "landmarks"))

    *_, last_star_stage, final_merge_stage = (
        i for i, n in enumerate(shuffle_counts) if n > 100
    )
    assert sum(n > 0 for n in shuffle_counts[last_star_stage:final_merge_stage]) > 15
    assert costs.count() == 5023


def compute_expected_blocks(model):
    """Group links into biconnected blocks: sets that no single vertex removal can separate."""
    links = sorted((a, b) for a in model.ids for b in model.neighbours[a] if a < b)
    labels_by_link, cut_vertices = {link: [] for link in links}, set()
    for removed in model.ids:
        labels = SmallGraph(set(model.ids) - {removed}, model.edges).components()
        cut_vertices |= (
            {removed}
            if len({labels[v] for v in model.neighbours[removed]}) > 1
            else set()
        )
        for lo, hi in links:
            labels_by_link[lo, hi].append(labels[hi if lo == removed else lo])
    links_by_block = {}
    for link in links:
        links_by_block.setdefault(tuple(labels_by_link[link]), []).append(link)
    return [
        (lo, hi, *block[0], len(block), lo in cut_vertices, hi in cut_vertices)
        for block in links_by_block.values()
        for lo, hi in block
    ]


@with_job_result(traversal.biconnected_blocks)
def test_biconnected_blocks(result, model):
    assert_same_rows(result, compute_expected_blocks(model))


def make_sparse_edges():
    rng = random.Random(3)
    tree = {(v, v - rng.randint(1, 4)) for v in range(4, 150) if v % 50}
    return [
        (*pair, 1.0)
        for pair in tree | {(v, v + rng.randint(0, 6)) for v in range(0, 144, 5)}
    ]


def blocks_of_a_sparse_graph(spark, _):
    return blocks.biconnected_blocks(make_graph(spark, range(150), make_sparse_edges()))


@with_job_result(blocks_of_a_sparse_graph)
def test_many_small_blocks(result):
    assert_same_rows(
        result, compute_expected_blocks(SmallGraph(range(150), make_sparse_edges()))
    )


@with_job_result(traversal.weak_components)
def test_weak_components(result, model):
    assert_same_rows(result, with_component_sizes(model.components()))


def test_long_chain_is_contracted(spark):
    ids = random.Random(0).sample(range(3000), 3000)
    edges = [(*pair, float(index)) for index, pair in enumerate(pairwise(ids))]
    graph = make_graph(spark, ids, edges)

    assert_same_rows(
        components.weak_components(graph), [(vertex, 0, 3000) for vertex in ids]
    )
    assert_same_rows(
        components.maximum_spanning_forest(graph),
        [(min(a, b), max(a, b), w) for a, b, w in edges],
    )


@with_job_result(maintenance.update_components)
def test_update_components(result, odd_dir, model):
    old_labels = model.components()
    new_edges = [(src, dst, 1.0) for src, dst, _ in read_valid_link_events(odd_dir)]
    new_labels = SmallGraph(model.ids, model.edges + new_edges).components()

    assert new_labels != old_labels
    assert_same_rows(result, [(v, old_labels[v], new_labels[v]) for v in model.ids])


@with_job_result(traversal.components_per_network)
def test_components_per_network(result, odd_dir):
    lines_by_file = {}
    for file_id, _, text in read_table_rows(odd_dir, "net_lines"):
        lines_by_file.setdefault(file_id, []).append(text)
    expected = []
    for file_id, lines in lines_by_file.items():
        network = Network.of(lines)
        if not network.faults:
            graph = SmallGraph(range(1, network.n + 1), network.edges())
            labels = graph.components()
            edge_counts = Counter(labels[src] for src, _, _ in graph.edges)
            expected += [
                (file_id, c, n, edge_counts[c])
                for c, n in Counter(labels.values()).items()
            ]

    assert_same_rows(result, expected)


@with_job_result(traversal.strong_components)
def test_strong_components(result, model):
    assert_same_rows(result, compute_expected_scc_rows(model))


def test_strong_components_on_chain_of_equal_size_cycles(spark):
    cycles = [(base + i, base + (i + 1) % 3) for base in (0, 3, 6, 9) for i in range(3)]
    edges = [(*pair, 0.0) for pair in [*cycles, (6, 0), (1, 3), (6, 9), (12, 9)]]
    graph = make_graph(spark, range(14), edges)

    assert_same_rows(
        reachability.with_zones(graph, reachability.strong_components(graph)),
        compute_expected_scc_rows(SmallGraph(range(14), edges)),
    )


@with_job_result(traversal.maximum_spanning_forest)
def test_maximum_spanning_forest(result, model):
    assert_same_rows(result, model.spanning_forest())


@with_job_result(traversal.core_numbers)
def test_core_numbers(result, model):
    assert_same_rows(
        result,
        [
            (vertex, len(model.neighbours[vertex]), core)
            for vertex, core in model.cores().items()
        ],
    )


def cores_around_a_long_tail(spark, _):
    """Compute core numbers for ten 5-cliques and a tail that converges many iterations later."""
    cliques = [(a, b) for a, b in combinations(range(50), 2) if a // 5 == b // 5]
    return cores.core_numbers(
        make_graph(spark, range(68), [*cliques, *pairwise(range(49, 68))])
    )


@with_job_result(cores_around_a_long_tail)
def test_core_numbers_when_some_vertices_converge_early(result):
    assert_same_rows(
        result.drop("degree"), [(v, 4 if v < 50 else 1) for v in range(68)]
    )
