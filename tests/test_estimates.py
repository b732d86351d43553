"""Tests comparing sketch-based estimates with exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from arcloom.algorithms import distances
from arcloom.plans import structure, traversal
from tests.support.compare import collect_sorted_rows
from tests.support.graph_model import (
    SmallGraph,
    read_table_rows,
    read_valid_link_events,
)
from tests.support.spark import with_job_result, settings


@pytest.fixture(scope="module")
def upstream(medium_dir):
    """Count each vertex's upstream vertices by hop distance."""
    model = SmallGraph.read(medium_dir)
    histograms = {vertex: Counter() for vertex in model.ids}
    for start in model.ids:
        for vertex, hops in model.hops(start).items():
            histograms[vertex][hops] += 1
    return histograms


@with_job_result(traversal.approx_hop_plot, "medium_dir")
def test_hop_plot_is_within_tolerance_and_independent_of_partitioning(
    result, spark, medium_dir, upstream
):
    plot = collect_sorted_rows(result)
    partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        assert collect_sorted_rows(traversal.approx_hop_plot(spark, medium_dir)) == plot

    pair_counts = sum(upstream.values(), Counter())
    exact = {
        hops: sum(pair_counts[distance] for distance in range(hops + 1))
        for hops in range(1, 13)
    }
    assert dict(plot) == pytest.approx(exact, rel=0.1)
    assert plot == sorted(plot, key=lambda row: row[1])


@with_job_result(traversal.approx_harmonic_centrality, "medium_dir")
def test_harmonic_centrality_is_within_tolerance(result, upstream):
    exact = {
        v: sum(n / hops for hops, n in histogram.items() if hops)
        for v, histogram in upstream.items()
    }

    actual = dict(collect_sorted_rows(result))

    assert actual == pytest.approx(exact, rel=0.1, abs=0)


def test_distinct_sources_are_within_tolerance_and_use_utc_days(spark, odd_dir):
    sources, days = defaultdict(set), defaultdict(set)
    for src, dst, event_at in read_valid_link_events(odd_dir):
        sources[dst].add(src)
        days[dst].add(event_at.date())

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        rows = collect_sorted_rows(structure.approx_distinct_sources(spark, odd_dir))

    assert {dst: n_days for dst, n_days, _ in rows} == {
        dst: len(days[dst]) for dst in days
    }
    exact = {dst: len(sources[dst]) for dst in sources}
    assert {dst: n for dst, _, n in rows} == pytest.approx(exact, rel=0.05)


@with_job_result(structure.approx_weight_quantiles, "medium_dir")
def test_weight_percentiles_are_within_rank_error_bound(result, medium_dir):
    weights = sorted(
        weight for _, _, weight in read_table_rows(medium_dir, "graph_edges")
    )

    rows = collect_sorted_rows(result)

    assert [percentile for percentile, _ in rows] == list(range(1, 100))
    for percentile, weight in rows:
        assert weight in weights
        assert bisect_left(weights, weight) <= (percentile / 100 + 0.001) * len(weights)
        assert bisect_right(weights, weight) >= (percentile / 100 - 0.001) * len(
            weights
        )


def test_checksum_detects_sketch_change_when_estimate_is_unchanged(spark):
    items = spark.range(1, 1001).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS item"
    )
    sketches = items.groupBy("n").agg(F.hll_sketch_agg("item", 10).alias("own"))
    merged_sketches = sketches.selectExpr("n", "hll_union(own, own) AS sketch")
    union_checksum_sql = distances.sketch_checksum_sql("hll_union(sketch, sketch)")

    metrics = merged_sketches.selectExpr(
        "n",
        "hll_sketch_estimate(sketch)",
        distances.sketch_checksum_sql("sketch"),
        union_checksum_sql,
    )

    rows = collect_sorted_rows(metrics)
    changes = {
        (prev[1] != curr[1], prev[2] != curr[2]) for prev, curr in zip(rows, rows[1:])
    }
    assert (False, True) in changes and (True, False) not in changes
    assert all(checksum == union_checksum for _, _, checksum, union_checksum in rows)
