"""Test jobs on a tiny dataset against hand-computed expected rows.

The graph has the triangle 1, 2, 3, an attached path 3, 4, 5, and the isolated vertex 6. Vertex 3
has a self-loop, and vertex 1 has a dangling edge to the missing vertex 9. All data is synthetic.
"""

from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcloom.algorithms.similarity import similar_vertices
from arcloom.operators.modules import compare_clusterings
from arcloom.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, make_graph


def make_hour_timestamp(hour_offset):
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour_offset)


LINES_BY_FILE = {
    1: [
        "% c",
        "*Vertices 4",
        '1 "a"',
        "*Arcs",
        "1 2 2.5",
        "",
        "2 1",
        "*Arcslist",
        "1 2 1 7",
    ],
    2: [
        "x",
        "*VERTICES 2",
        '1 "a"',
        '01 "b"',
        '5 "c"',
        "*Matrix",
        "0",
        "*Edges",
        "5 5",
        "1 y",
    ],
}
TABLES = {
    "net_lines": [
        (file_id, 10 * i, line)
        for file_id in LINES_BY_FILE
        for i, line in enumerate(LINES_BY_FILE[file_id])
    ],
    "net_files": [],
    "net_uploads": [
        (1, "p", make_hour_timestamp(2), b"\xef\xbb\xbf*Vertices 1\r\n*Arcs\r1 1 4\n"),
        (1, "p", make_hour_timestamp(2), b"\xef\xbb\xbf*Vertices 1\r\n*Arcs\r1 1 4\n"),
        (2, "p", make_hour_timestamp(1), b"*Vertices 0"),
        (3, "p", make_hour_timestamp(3), b"\n\xff"),
        (4, "q", make_hour_timestamp(1), None),
    ],
    "graph_vertices": [
        (v, "abcdef"[v - 1], [1, 1, 1, 4, 4, 6][v - 1]) for v in range(1, 7)
    ],
    "graph_edges": [
        *[(1, 2, 1.0), (2, 3, 2.0), (3, 1, 3.0), (1, 3, 3.0)],
        *[(3, 3, 1.0), (3, 4, 4.0), (4, 5, 0.0), (5, 4, 6.0), (1, 9, 5.0)],
    ],
    "landmarks": [(5,), (9,)],
    "vertex_labels": [
        (1, "x", False),
        (3, "x", True),
        (2, "y", False),
        (4, "y", False),
    ],
    "vertex_edits": [
        (1, 2, "old", 4, False, make_hour_timestamp(1)),
        (2, 2, None, None, True, make_hour_timestamp(2)),
        (3, 5, "", None, False, make_hour_timestamp(1)),
        (4, 9, None, 1, False, make_hour_timestamp(1)),
        (5, None, "none", 1, False, make_hour_timestamp(1)),
    ],
    "link_feed": [
        (1, 2, 1, 2.0, make_hour_timestamp(3), make_hour_timestamp(3)),
        (1, 2, 1, 2.0, make_hour_timestamp(3), make_hour_timestamp(3)),
        (2, 2, 1, None, make_hour_timestamp(1), make_hour_timestamp(90)),
        (3, 3, 4, 0.5, make_hour_timestamp(2), make_hour_timestamp(2)),
        (4, 1, 8, 1.0, make_hour_timestamp(2), make_hour_timestamp(2)),
        (5, 1, 2, -1.0, make_hour_timestamp(2), make_hour_timestamp(2)),
        (6, None, 2, 1.0, make_hour_timestamp(2), make_hour_timestamp(2)),
    ],
}

# A 20-step random walk from vertex 5 moves to vertex 4 with probability 0.85 and always returns.
EXPECTED_LANDMARK_RANK = (1 + 0.85**21) / 1.85


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_similar_vertices_meet_shared_target_and_jaccard_thresholds(spark):
    targets = {1: range(10, 14), 2: range(10, 18), 3: range(10, 19), 4: range(10, 13)}
    graph = make_graph(
        spark, range(20), [(src, dst) for src in targets for dst in targets[src]]
    )

    assert_same_rows(similar_vertices(graph), [(1, 2, 4, 0.5), (2, 3, 8, 8 / 9)])


@pytest.mark.parametrize(("topics", "score"), [("abc", 1.0), ("a", 1.0), ("aaa", 0.0)])
def test_clustering_scores_handle_zero_denominators(spark, topics, score):
    labels_df = make_df(spark, enumerate(topics), "id bigint, topic string")
    scores_df = compare_clusterings(make_graph(spark, range(3), []).vertices, labels_df)

    assert_same_rows(scores_df.select("nmi", "ari").distinct(), [(score, score)])
