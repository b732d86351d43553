"""Tests for reading, validating and converting files on disk."""

import bz2
import gzip
import json
import random

import pytest

import arcloom
from arcloom.operators.records import parse_lines
from arcloom.operators.sections import line_numbers
from arcloom.sources.stored import GraphPaths
from arcloom.sources.text import scan_text_lines, ensure_parallelism
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.network_model import Network
from tests.support.spark import get_physical_plan, settings

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "0",
}

SIX_VERTEX_NAMES = list("123456")
TWO_TRIANGLES = [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
TWO_TRIANGLES += [(src + 3, dst + 3) for src, dst in TWO_TRIANGLES]
ADJACENCY_LIST_PAIRS = [(1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 6)]
EXAMPLES = {
    "comment": ('% one vertex\n*Vertices 1\n1 "v1"', ["v1"], []),
    "one edge": (
        '*Vertices 2\n1 "m01"\n2 "m02"\n*Arcs\n1 2 2\n',
        ["m01", "m02"],
        [(1, 2, 2.0)],
    ),
    "self-loop": (
        '\ufeff*Vertices 2\r\n1 "m01"\r\n2 "m02"\r*Arcs\r\n1 2 2\r\n2 2',
        ["m01", "m02"],
        [(1, 2, 2.0), (2, 2)],
    ),
    "two triangles": (
        "*Vertices 6\n*Arcs\n3 4 0.5\n4 3 0.5\n"
        + "".join(f"{a} {b}\n" for a, b in TWO_TRIANGLES),
        SIX_VERTEX_NAMES,
        [*TWO_TRIANGLES, (3, 4, 0.5), (4, 3, 0.5)],
    ),
    "edges list": (
        "*Vertices 6\n*Edgeslist\n1 2 3 4\n2 1 2 6",
        SIX_VERTEX_NAMES,
        ADJACENCY_LIST_PAIRS,
    ),
    "arcs list": (
        "*Vertices 6\n*Arcslist\n1 2 3 4\n2 1 2 6\n3 2 4",
        SIX_VERTEX_NAMES,
        [*ADJACENCY_LIST_PAIRS, (3, 2), (3, 4)],
    ),
}


@pytest.fixture
def network_file(tmp_path):
    def write(content, name="graph.net"):
        (tmp_path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        return str(tmp_path / name)

    return write


def make_large_network(n_sections):
    """Generate a valid file of several thousand lines whose sections span many small splits."""
    rng = random.Random(n_sections)
    lines = [
        "*Vertices 900",
        *(f'{vertex} "vertex {vertex}"' for vertex in range(1, 900, 2)),
    ]
    for _ in range(n_sections):
        lines += [rng.choice(["*Arcs", "*Edges", "*Arcslist"]), "% note"]
        for _ in range(4000 // n_sections):
            lines.append(
                " ".join(str(rng.randint(1, 30)) for _ in range(rng.randint(2, 3)))
            )
    return lines


@pytest.mark.parametrize(("text", "names", "edges"), EXAMPLES.values(), ids=EXAMPLES)
def test_read_graph(spark, network_file, text, names, edges):
    graph = arcloom.read_graph(spark, network_file(text))

    assert graph.vertices.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("module", "bigint"),
    ]
    assert graph.edges.dtypes == [
        ("src", "bigint"),
        ("dst", "bigint"),
        ("exitw", "double"),
    ]
    assert_same_rows(
        graph.vertices, [(n, name, n) for n, name in enumerate(names, start=1)]
    )
    assert_same_rows(graph.edges, [(*edge, 1.0)[:3] for edge in edges])


def test_missing_file_raises_cannot_open_error(spark):
    with pytest.raises(arcloom.CannotOpenError) as exc_info:
        arcloom.read_graph(spark, "networks/absent")

    assert str(exc_info.value) == "Cannot open file networks/absent"


@pytest.mark.parametrize(
    ("name", "compress"), [("_A [1]%41,b.net", bytes), (".a.net.gz", gzip.compress)]
)
def test_reads_hidden_files_that_spark_skips(spark, network_file, name, compress):
    lines = make_large_network(5)
    with settings(spark, TINY_SPLITS):
        graph = arcloom.read_graph(
            spark, network_file(compress("\n".join(lines).encode()), name)
        )

    assert_same_rows(graph.edges, Network.of(lines).edges())


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('*Vertices 2\n7 "a"', "VERTEX_RANGE at line 2: Vertex 7 is outside [1,2]"),
        (
            "*Vertices 3\n*Arcs\n1 04",
            "ENDPOINT_RANGE at line 3: The end 4 is outside [1,3]",
        ),
        (
            "*Arcs\n1 2\n*Vertices 3",
            "ENDPOINT_RANGE at line 2: The end 1 is outside any range",
        ),
    ],
)
def test_range_error_message_includes_line_id_and_range(
    spark, network_file, text, message
):
    with pytest.raises(arcloom.NetworkFormatError) as exc_info:
        arcloom.read_graph(spark, network_file(text))

    assert str(exc_info.value).startswith(message)


@pytest.mark.parametrize("n_sections", [5, 2000])
def test_read_graph_is_independent_of_split_boundaries(spark, network_file, n_sections):
    lines = make_large_network(n_sections)
    with settings(spark, TINY_SPLITS):
        graph = arcloom.read_graph(
            spark, network_file("\n".join(lines), "a [b]* {c}+%41.net")
        )

    assert_same_rows(graph.vertices, Network.of(lines).vertices())
    assert_same_rows(graph.edges, Network.of(lines).edges())


@pytest.mark.parametrize(
    ("name", "compress"),
    [
        ("a.net", bytes),
        ("a.net.gz", gzip.compress),
        ("a.net.bz2", lambda b: bz2.compress(b, 1)),
    ],
)
def test_scan_text_lines_preserves_line_order(spark, network_file, name, compress):
    lines = [f"line {i}" * (i % 3) for i in range(30_000)]
    path = network_file(compress("\n".join(lines).encode()), name)
    with settings(spark, TINY_SPLITS | {"spark.sql.files.maxPartitionBytes": "20000"}):
        numbered_df = line_numbers(scan_text_lines(spark, path)).select(
            "line_no", "text"
        )
        assert_same_rows(numbered_df, enumerate(lines, start=1))


def test_line_positions_are_stable_when_parallelism_changes(spark, network_file):
    path = network_file("\n".join(make_large_network(5)))
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}):
        lines_df = scan_text_lines(spark, path)
        results = []
        for parallelism in ("7", "3"):
            with settings(spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}):
                results.append(collect_sorted_rows(lines_df.select("pos", "text")))

    assert results[0] == results[1]
    assert lines_df.sparkSession is spark


def test_file_with_few_headers_is_parsed_without_shuffling_lines(spark, network_file):
    with settings(spark, TINY_SPLITS):
        lines_df = ensure_parallelism(
            scan_text_lines(spark, network_file("\n".join(make_large_network(5))))
        )
        stream_side_plan = get_physical_plan(parse_lines(lines_df)).partition(
            "BroadcastExchange"
        )[0]

    assert (
        "BroadcastHashJoin" in stream_side_plan and "FileScan text" in stream_side_plan
    )
    assert "Exchange" not in stream_side_plan


def test_directory_of_part_files_is_read_as_one_file(spark, network_file, tmp_path):
    parts = {
        ".0": ["w"],
        "1 a+b": ["x"] * 5000,
        "2%20é": [],
        "3": ["y"],
        "_4": ["z", "", "z"],
    }
    network_file("no part of the text", "_SUCCESS")
    for name, lines in parts.items():
        network_file("".join(f"{line}\n" for line in lines), name)
    with settings(spark, TINY_SPLITS):
        numbered_df = line_numbers(scan_text_lines(spark, str(tmp_path))).select(
            "line_no", "text"
        )
        assert_same_rows(numbered_df, enumerate(sum(parts.values(), []), start=1))


# The invalid file contents are synthetic test data.
@pytest.mark.parametrize(
    ("content", "code", "line_no"),
    [
        (b"", "MISSING_VERTICES", None),
        (b'% \xff\n*Vertices 1\n1 "caf\xe9"', "BAD_VERTEX", 3),
        (
            b"*Vertices 2\n*Arcs\n" + b"% c\n1 2\n" * 3000 + b"1 3\n1 x\n",
            "ENDPOINT_RANGE",
            6003,
        ),
    ],
    ids=["empty", "not UTF-8", "late fault"],
)
def test_format_error_aborts_conversion_before_any_write(
    spark, network_file, tmp_path, content, code, line_no
):
    with settings(spark, TINY_SPLITS), pytest.raises(
        arcloom.NetworkFormatError
    ) as exc_info:
        arcloom.convert(
            spark, network_file(content), *GraphPaths.under(f"{tmp_path}/out")
        )

    assert (exc_info.value.code, exc_info.value.line_no) == (code, line_no)
    assert line_no is None or f"line {line_no}" in str(exc_info.value)
    assert not (tmp_path / "out").exists()


def test_convert_writes_tables_referenced_by_manifest(spark, network_file, tmp_path):
    paths = GraphPaths.under(str(tmp_path))
    text = '*Vertices 2\n2 "b"\n*Edges\n1 2 3\n2 2\n*Arcs\n1 2'
    arcloom.convert(spark, network_file(text), *paths, mirrored=True)
    graph = arcloom.load_graph(spark, paths.manifest)

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert list(manifest.items()) == [
        ("Vertex File", paths.vertices),
        ("Edge File", paths.edges),
    ]
    assert_same_rows(graph.vertices, [(1, "1", 1), (2, "b", 2)])
    assert_same_rows(graph.edges, [(1, 2, 4.0), (2, 1, 3.0), (2, 2, 1.0)])


def test_validate_reports_errors_and_warnings(spark, network_file):
    path = network_file('*Arcslist\n1 9\n*Vertices 2\n1 "a"\n1 "b"\n*Arcs\n1 2 -1')

    assert_same_rows(
        arcloom.validate(spark, path).select(
            "line_no", "code", "severity", "vertex_id"
        ),
        [
            (2, "ENDPOINT_RANGE", "warning", None),
            (7, "NEGATIVE_WEIGHT", "error", None),
            (None, "DUPLICATE_VERTEX", "error", 1),
        ],
    )
