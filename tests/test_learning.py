"""Tests that evaluate the models on held-out data."""

import math
import random
import shutil
import statistics
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from arcloom import Graph
from arcloom.algorithms.distances import harmonic_centrality
from arcloom.learning import links, topics, weights
from arcloom.sources.tables import read_stored_graph
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.graph_model import SmallGraph
from tests.support.spark import (
    NO_BROADCAST,
    make_df,
    make_graph,
    with_job_result,
    settings,
    shuffled_rows,
)


@pytest.fixture(scope="module")
def model(medium_dir):
    return SmallGraph.read(medium_dir)


def test_unreachable_vertex_falls_back_to_most_frequent_topic(spark):
    graph = make_graph(spark, range(1, 6), [(1, 4), (5, 9)])
    labels = [(1, "b"), (2, "a"), (3, "a"), (5, None), (8, "b"), (9, "b")]
    labels_df = make_df(spark, labels, "id bigint, topic string")

    predictions_df = topics.classify_vertices(graph, labels_df, n_steps=1)

    assert_same_rows(predictions_df, [(4, "b", 1.0), (5, "a", 2 / 3)])


def test_suggest_links_matches_brute_force_ranking_at_any_degree(spark, monkeypatch):
    monkeypatch.setattr(links, "fit_coefficients", lambda *_: [0.7, 1.3, 2.0, 0.4])
    rng = random.Random(0)
    degrees = {0: 128, 1: 129, 2: 1000, 3: 129}
    adjacency = {
        v: set(rng.sample(range(4, 1100), degrees.get(v, v % 4))) - {v}
        for v in range(1100)
    }
    for src in range(4, 1100, 7):
        adjacency[src] |= set(rng.sample(range(4), src % 5))
    edges = [(src, dst) for src in adjacency for dst in adjacency[src]]
    in_degrees = Counter(dst for _, dst in edges)
    expected = []
    for src, neighbors in adjacency.items():
        paths = {dst: [] for dst in adjacency if src in adjacency[dst]}
        for via, dst in ((via, dst) for via in neighbors for dst in adjacency[via]):
            paths.setdefault(dst, []).append(1 / len(adjacency[via]))
        scores = {
            dst: 0.7 * (src in adjacency[dst])
            + 1.3 * math.log1p(len(path_weights))
            + 2.0 * math.sqrt(math.fsum(path_weights))
            + 0.4 * math.log1p(in_degrees[dst])
            for dst, path_weights in paths.items()
            if dst != src and dst not in neighbors
        }
        top_candidates = sorted(scores, key=lambda dst: (-scores[dst], dst))[:10]
        expected += [
            (src, dst, rank, scores[dst])
            for rank, dst in enumerate(top_candidates, start=1)
        ]

    assert_same_rows(
        links.suggest_links(make_graph(spark, adjacency, edges)), expected, 1e-6
    )


def make_two_layout_job(job):
    """Return a job that unions the results of ``job`` on two partitionings of the stored graph.

    Rows from the repartitioned run have ``again`` set to true.
    """

    def run(spark, data_dir):
        graph = read_stored_graph(spark, data_dir)
        repartitioned_graph = Graph(
            graph.vertices.repartition(3), graph.edges.repartition(5)
        )
        first_df = job(graph)
        second_df = job(repartitioned_graph)
        return first_df.selectExpr("*", "false AS again").union(
            second_df.selectExpr("*", "true")
        )

    return run


def test_link_candidates_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(links, "MOST_ROWS_TOGETHER", 1)
    edges = [(src, via) for src in range(100, 200) for via in range(4)]
    edges += [
        (via, 1000 + 14 * via + offset) for via in range(4) for offset in range(14)
    ]
    edges_df = make_df(spark, edges, "src bigint, dst bigint")

    with settings(spark, NO_BROADCAST), shuffled_rows(spark) as shuffle_row_counts:
        candidates = collect_sorted_rows(
            links._build_candidate_features(edges_df, limit=10)
        )

    assert len(candidates) == 100 * 56 + len(edges)
    assert sum(n > 100 * 40 for n in shuffle_row_counts) == 1
