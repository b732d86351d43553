"""Edge-case tests for comparing and merging graphs from multiple files."""

import pytest

from arcloom.operators import collections
from arcloom.operators.networks import Networks
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, make_lines_df

LINES_BY_FILE = {
    1: ["*Vertices 2", "*Arcs", "1 2 0.3", "2 1 2"],
    2: ["*Edgeslist", "2 1 1", "*vertices 02", '2 "2" x', "*Edges", "1 2 .1", "1 2 .2"],
    3: ["*Vertices 2", "*Arcs", "1 2 0.3", "2 1 2", "1 1 0"],
    4: ["*Vertices 2", "*Arcs", "1 9"],
    5: ["*Vertices 2", "*Arcs", "1 2 0.3000001", "2 1 2"],
    6: ["*Vertices 3", "*Arcs", "1 2 0.3", "2 1 2"],
    7: [
        "*Vertices 4",
        '1 "b"',
        '2 "b"',
        '3 "a"',
        '4 ""',
        "*Arcslist",
        "1 2 3 4",
        "2 3",
    ],
    8: ["*Vertices 3", '1 "a"', '2 "b"', '3 "B"', "*Arcs", "2 1 5"],
}


@pytest.fixture(scope="module")
def networks(spark):
    return Networks.from_lines(make_lines_df(spark, LINES_BY_FILE))


def test_grouping_ignores_formatting_but_not_zero_weight_edges_or_extra_vertices(
    networks,
):
    duplicate_rows = [(file_id, 1, 3) for file_id in (1, 2, 5)]
    unique_rows = [(file_id, file_id, 1) for file_id in (3, 6, 7, 8)]

    assert_same_rows(
        collections.group_identical_networks(networks), duplicate_rows + unique_rows
    )


def test_diff_ignores_invalid_files_and_rounding_errors(spark, networks):
    rows = [("net", file_id, 0) for file_id in range(1, 6)]
    snapshots = make_df(spark, rows, "network string, file_id bigint, taken_at bigint")

    assert_same_rows(
        collections.diff_snapshots(networks, snapshots).drop("network"),
        [
            (3, 2, 1, 1, "added", None, 0.0),
            (5, 3, 1, 1, "removed", 0.0, None),
            (5, 3, 1, 2, "reweighted", 0.3, 0.3000001),
        ],
    )


def test_merges_duplicate_names_within_file_and_counts_file_once(networks):
    merged = collections.merge_by_name(networks)

    assert_same_rows(
        merged.vertices, [(1, "2", 1), (2, "B", 2), (3, "a", 3), (4, "b", 4)]
    )
    assert_same_rows(merged.edges, [(4, 3, 7.0, 2), (4, 4, 1.0, 1)])
