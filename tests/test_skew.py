"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random
from itertools import combinations

import pytest

from arcloom.algorithms import iteration, similarity
from arcloom.operators.joins import lookup
from arcloom.operators.ordering import (
    explode_range,
    with_prefix_aggregates,
    number_rows,
    top_n_per_group,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.spark import (
    MANY_PARTITIONS,
    NO_BROADCAST,
    make_df,
    get_physical_plan,
    settings,
)


@pytest.mark.parametrize(
    ("positions", "block_bits"),
    [
        (range(-150, 150), 2),
        ([-(2**63), *range(-(2**62), 2**62, 2**55), 2**63 - 1], 16),
    ],
    ids=["many levels of blocks", "huge gaps"],
)
def test_prefix_aggregates_match_naive_scan(spark, positions, block_bits):
    rng = random.Random(0)
    values = [None] * 200 + list(range(100))
    rows = [(rng.choice("aab"), pos, rng.choice(values)) for pos in positions]
    aggregations = {
        "total": ("sum", "value"),
        "least": ("min", "value"),
        "most": ("max", "value"),
    }
    df = make_df(spark, rows, "key string, pos bigint, value bigint")

    expected = []
    for key, pos, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < pos and v is not None]
        min_max = min(preceding, default=None), max(preceding, default=None)
        expected.append((key, pos, value, sum(preceding), *min_max))
    assert_same_rows(
        with_prefix_aggregates(df, "key", "pos", aggregations, block_bits), expected
    )


def test_number_rows_is_consecutive_across_partitions(spark):
    values = random.Random(0).sample(range(-5000, 5000), 600)
    rows = [("hot" if value % 3 else f"cold {value % 7}", value) for value in values]
    df = make_df(spark, rows, "key string, value bigint")
    with settings(spark, MANY_PARTITIONS):
        numbered_df = number_rows(
            number_rows(df, ["value"], "overall"), ["value"], "n", by=["key"]
        )

    def rank(value, key=None):
        return sum(v <= value and key in (None, k) for k, v in rows)

    assert_same_rows(
        numbered_df,
        [(key, value, rank(value), rank(value, key)) for key, value in rows],
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    sizes = [0, 1, 4, 5, 200]
    sizes_df = make_df(spark, [(size,) for size in [*sizes, None]], "size bigint")
    exploded_df = explode_range(sizes_df, "size", "n", run_length=4)
    rows = collect_sorted_rows(exploded_df.selectExpr("*", "spark_partition_id()"))

    assert [row[:2] for row in rows] == [
        (size, n + 1) for size in sizes for n in range(size)
    ]
    assert len({row[2] for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")

    assert (
        "Partial"
        in get_physical_plan(top_n_per_group(df, ["key"], "id DESC", 3)).split(
            "Exchange"
        )[1]
    )


def test_lookup_allows_aqe_skew_join_between_operations_on_same_key(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "hash(id) AS x"
    )
    counts_df = skewed_df.groupBy("key").count()
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }

    def get_executed_plan(df):
        result_df = df.groupBy("key").sum("x", "count")
        result_df.collect()
        return get_physical_plan(result_df)

    with settings(spark, NO_BROADCAST | low_thresholds):
        joined_df = lookup(
            lookup(skewed_df, counts_df, "key"),
            spark.range(9).toDF("key"),
            "key",
            "left_semi",
        )
        assert get_executed_plan(joined_df).count("skew=true") == 2
        assert "skew=true" not in get_executed_plan(skewed_df.join(counts_df, "key"))


def test_high_degree_vertex_messages_are_sharded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(iteration, "EDGES_PER_SHARD", 20)
    edges = [(0, dst) for dst in range(1, 900)] + [(1, 2), (2, 3)]
    state_df = make_df(
        spark, [(0, True), (1, True), (2, False), (7, True)], "id bigint, awake boolean"
    )
    with (
        settings(spark, NO_BROADCAST | MANY_PARTITIONS),
        iteration.Adjacency(
            make_df(spark, edges, "src bigint, dst bigint")
        ) as adjacency,
    ):
        messages_df = adjacency.send(state_df, active="awake")
        rows = collect_sorted_rows(
            messages_df.selectExpr("sender", "id", "own", "spark_partition_id()")
        )

    self_messages = [(vertex, vertex, True) for vertex in (0, 1, 2, 7)]
    assert_same_rows(
        [row[:3] for row in rows],
        self_messages + [(*edge, False) for edge in edges[:-1]],
    )
    partition_ids = [row[3] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


@pytest.mark.parametrize("every", [1, 4])
def test_tiled_self_join_on_hot_key_emits_each_anchored_pair_once(
    spark, monkeypatch, every
):
    monkeypatch.setattr(similarity, "MEMBERS_PER_TILE", 2)
    groups = {1: range(40), 2: [3], 3: [5, 9], 4: range(-3, 4)}
    members_df = make_df(
        spark, [(k, v) for k in groups for v in groups[k]], "key bigint, id bigint"
    )

    matches_df = similarity.self_join_on_key(
        members_df, "key", anchor=f"id % {every} = 0"
    )

    pairs = [pair for group in groups.values() for pair in combinations(group, 2)]
    assert_same_rows(
        matches_df.selectExpr("lo.id AS lo", "hi.id AS hi"),
        [(lo, hi) for lo, hi in pairs if lo % every == 0 or hi % every == 0],
    )
