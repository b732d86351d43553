"""Tests for edge cases and shuffle counts of the co-citation network."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from arcloom.algorithms import similarity
from tests.support.compare import assert_same_rows
from tests.support.spark import (
    NO_BROADCAST,
    make_df,
    make_graph,
    settings,
    shuffled_rows,
)


def compute_expected_cocitation(ids, edges):
    """Yield co-citation rows by brute force. Each duplicate vertex or edge counts separately."""
    id_counts = Counter(vertex for vertex in ids if vertex is not None)
    valid_edges = [
        (s, d, w)
        for s, d, w in edges
        if s != d
        for _ in range(id_counts[s] * id_counts[d])
    ]
    in_degrees = Counter(dst for _, dst, _ in valid_edges)
    products_by_pair = defaultdict(list)
    for (src, lo, a), (other_src, hi, b) in product(valid_edges, repeat=2):
        if src == other_src and lo < hi:
            products_by_pair[lo, hi].append(None if None in (a, b) else a * b)
    for (lo, hi), products in products_by_pair.items():
        weights = [weight for weight in products if weight is not None]
        cosine = len(products) / (in_degrees[lo] * in_degrees[hi]) ** 0.5
        yield lo, hi, len(products), sum(weights) if weights else None, cosine


@pytest.mark.parametrize("tile", [2, 256])
def test_handles_nulls_duplicates_self_loops_and_dangling_edges(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(similarity, "MEMBERS_PER_TILE", tile)
    ids = [*range(-1, 8), 3, None]
    edges = [(0, dst, 1.5) for dst in range(-1, 9)]
    edges += [
        (1, 2, 0.0),
        (1, 4, 2.0),
        (1, 4, 2.0),
        (2, 0, None),
        (2, 4, 3.0),
        (2, 5, None),
    ]
    edges += [
        (5, 6, 1.0),
        (None, 2, 1.0),
        (None, 4, 1.0),
        (1, None, 1.0),
        (9, 2, 1.0),
        (9, 4, 1.0),
    ]

    actual = similarity.cocitation_network(make_graph(spark, ids, edges))

    assert actual.columns == ["lo", "hi", "n_sources", "weight", "cosine"]
    assert_same_rows(actual, list(compute_expected_cocitation(ids, edges)))


def test_graph_without_edges_has_no_pairs(spark):
    assert_same_rows(similarity.cocitation_network(make_graph(spark, [1, 2], [])), [])


def test_pairs_are_shuffled_once(spark):
    edges = [
        (src, dst, 2.0) for src in range(3) for dst in range(src * 30, src * 30 + 40)
    ]

    with settings(spark, NO_BROADCAST), shuffled_rows(spark) as shuffle_counts:
        actual = similarity.cocitation_network(
            make_graph(spark, range(100), edges)
        ).toArrow()

    assert_same_rows(actual, list(compute_expected_cocitation(range(100), edges)))
    assert sum(count > len(edges) for count in shuffle_counts) == 1


def test_self_join_collects_small_groups_in_one_shuffle_and_skips_null_keys(spark):
    rows = [(key, member) for key in [*range(50), None] for member in (1, 2)]
    members = make_df(spark, rows, "key bigint, id bigint")

    with shuffled_rows(spark) as shuffle_counts:
        actual = similarity.self_join_on_key(members, "key").selectExpr(
            "lo.id AS lo", "hi.id AS hi"
        )
        assert_same_rows(actual, [(1, 2)] * 50)

    # One shuffle computes the group sizes, and the other collects the members.
    assert sum(count > 0 for count in shuffle_counts) == 2
