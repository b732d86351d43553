"""Test betweenness centrality from a few landmarks on a multi-block graph."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from arcloom.algorithms import paths, search, tiles, waves
from tests.support.compare import assert_same_rows
from tests.support.graph_model import SmallGraph
from tests.support.spark import make_df, make_graph, with_job_result, shuffled_rows
from tests.test_algorithms import compute_expected_betweenness
from tests.test_tiles import MODEL

SOURCE_IDS = range(-1, 194, 10)

# Paths branch and merge both before and after the tiled traversal's depth limit (HOPS_ON_TILES).
DEEP_PAIRS = [*pairwise(range(40)), (2, 40), (40, 4), (24, 41), (41, 26), (39, 5)]
DEEP_MODEL = SmallGraph(range(43), [(*pair, 1.0) for pair in DEEP_PAIRS])
DEEP_SOURCE_IDS = (0, 20, 42)


@pytest.fixture(scope="module", autouse=True)
def small_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "EDGES_PER_BLOCK", 400)
        patch.setattr(search, "MANY_EDGES", 10)
        patch.setattr(waves, "HOPS_ON_TILES", 24)
        yield


def with_betweenness_result(model, source_ids):
    def job(spark, _):
        landmarks_df = make_df(spark, [(source,) for source in source_ids], "landmarks")
        with shuffled_rows(spark) as shuffle_counts:
            result_df = paths.landmark_betweenness(
                make_graph(spark, model.ids, model.edges), landmarks_df
            )
        return result_df.withColumn("n_shuffled", F.lit(sum(shuffle_counts)))

    return with_job_result(job)


@with_betweenness_result(MODEL, SOURCE_IDS)
def test_shuffles_about_one_row_per_landmark_vertex_pair(result):
    assert_same_rows(
        result.drop("n_shuffled"), compute_expected_betweenness(MODEL, SOURCE_IDS)
    )
    assert result["n_shuffled"][0].as_py() < 3 * len(SOURCE_IDS) * len(MODEL.ids)


@with_betweenness_result(DEEP_MODEL, DEEP_SOURCE_IDS)
def test_counts_all_paths_beyond_tile_hop_limit(result):
    assert_same_rows(
        result.drop("n_shuffled"),
        compute_expected_betweenness(DEEP_MODEL, DEEP_SOURCE_IDS),
    )
