"""Tests for biconnected blocks on graphs whose edges span multiple tiles."""

from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from arcloom.algorithms import blocks, tiles
from tests.support.compare import assert_same_rows
from tests.support.graph_model import SmallGraph
from tests.support.spark import make_graph, with_job_result, shuffled_rows
from tests.test_algorithms import compute_expected_blocks

CLIQUE_PAIRS = [*combinations(range(30), 2), *combinations(range(29, 45), 2), (44, 45)]
DENSE_MODEL = SmallGraph(range(47), [(*pair, 1.0) for pair in CLIQUE_PAIRS])

# A cycle that closes beyond the hop limit of tiled traversal, plus a path to a second cycle.
RING_PAIRS = [*pairwise([*range(41), 0]), *pairwise([20, *range(41, 60), 52])]
DEEP_MODEL = SmallGraph(range(60), [(*pair, 1.0) for pair in RING_PAIRS])


@pytest.fixture(scope="module", autouse=True)
def small_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "MIN_EDGES_PER_BLOCK", 100)
        patch.setattr(blocks, "HOPS_ON_TILES", 16, raising=False)
        yield


def with_blocks_result(model):
    def job(spark, _):
        with shuffled_rows(spark) as shuffle_counts:
            blocks_df = blocks.biconnected_blocks(
                make_graph(spark, model.ids, model.edges)
            )
        return blocks_df.withColumn(
            "n_wide", F.lit(sum(n >= len(model.edges) for n in shuffle_counts))
        )

    return with_job_result(job)


@with_blocks_result(DENSE_MODEL)
def test_edges_are_shuffled_only_for_tiling(result):
    assert_same_rows(result.drop("n_wide"), compute_expected_blocks(DENSE_MODEL))
    assert result["n_wide"][0].as_py() <= 2


@with_blocks_result(DEEP_MODEL)
def test_finds_blocks_beyond_tiled_hop_limit(result):
    assert_same_rows(result.drop("n_wide"), compute_expected_blocks(DEEP_MODEL))
