"""Tests for exporting graphs as network text."""

import random
import struct
from decimal import Decimal

import pytest

import arcloom
from arcloom.functions.decimals import format_plain_decimal
from arcloom.jobs.export import export_lists
from arcloom.operators.rendering import render_adjacency_lists
from arcloom.plans import maintenance
from arcloom.sources.stored import GraphPaths
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.graph_model import SmallGraph, read_table_rows
from tests.support.spark import MANY_PARTITIONS, make_df, make_graph, settings


def format_weight(weight):
    return format(Decimal(repr(abs(weight))).normalize(), "f")


def test_formats_weights_as_shortest_plain_decimals(spark):
    rng = random.Random(0)
    bit_patterns = [rng.randrange(0x7FF << 52) for _ in range(2000)]
    weights = [
        struct.unpack("d", struct.pack("Q", pattern))[0] for pattern in bit_patterns
    ]
    weights += [-0.0, 0.0, 2.0, 0.5, 0.0002, 25e6, 0.1 + 0.2, 2e23, 1e23, 5e-324]
    df = make_df(spark, [(weight,) for weight in [*weights, None]], "exitw double")

    expected = [(format_weight(weight),) for weight in weights] + [(None,)]
    assert_same_rows(df.select(format_plain_decimal("exitw")), expected)


def test_exported_text_round_trips_to_renumbered_graph(spark, odd_dir, tmp_path):
    with settings(spark, MANY_PARTITIONS):
        lines = collect_sorted_rows(
            maintenance.export_network_text(spark, odd_dir, str(tmp_path))
        )

    newline_to_space = dict.fromkeys(map(ord, "\r\n\x85\u2028\u2029"), " ")
    stored_vertices = read_table_rows(odd_dir, "graph_vertices")
    id_map = {row[0]: n for n, row in enumerate(stored_vertices, start=1)}
    vertices = [
        (id_map[v], name.translate(newline_to_space), id_map[v])
        for v, name, _ in stored_vertices
    ]
    edges = [
        (id_map[src], id_map[dst], w) for src, dst, w in SmallGraph.read(odd_dir).edges
    ]
    expected = [
        f"*Vertices {len(vertices)}",
        *(f'{n} "{name}"' for n, name, _ in vertices),
    ]
    expected += ["*Arcs", *(f"{src} {dst} {format_weight(w)}" for src, dst, w in edges)]

    assert lines == list(enumerate(expected, start=1))
    assert [entry.name for entry in tmp_path.iterdir()] == ["graph.net"]
    assert (tmp_path / "graph.net").read_bytes().decode() == "\n".join(expected) + "\n"
    graph = arcloom.read_graph(spark, f"{tmp_path}/graph.net")
    assert_same_rows(graph.vertices, vertices)
    assert_same_rows(graph.edges, edges, tolerance=0)


def test_hub_adjacency_list_concatenates_chunks_in_order(spark):
    targets = random.Random(0).sample(range(-500, 500), 300)
    edges = make_graph(spark, [], [(5, target) for target in targets] + [(6, 6)]).edges
    with settings(spark, MANY_PARTITIONS):
        adjacency_lists = render_adjacency_lists(edges, targets_per_piece=7)

    hub_line = " ".join(map(str, [5, *sorted(targets)]))
    assert_same_rows(adjacency_lists, [(5, 300, hub_line), (6, 1, "6 6")])


def test_writes_adjacency_lists_sorted_by_source_after_header(spark, tmp_path):
    edges = make_graph(spark, [], [(10, 2), (9, 10), (9, 9), (-1, 3)]).edges
    with settings(spark, MANY_PARTITIONS):
        export_lists(edges, f"{tmp_path}/parts", in_parts=True)

    text = "".join(part.read_text() for part in sorted(tmp_path.glob("parts/part-*")))
    assert text == "*Arcslist\n-1 3\n9 9 10\n10 2\n"


def test_part_files_remain_readable_when_filesystem_cannot_concatenate(spark, tmp_path):
    # Simulate a remote file system by mounting the test directory with Hadoop ViewFs.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./x", tmp_path.as_uri()
    )
    paths = GraphPaths.under("viewfs://remote/x")
    (tmp_path / "manifest.json").write_text("an older manifest")
    graph = make_graph(
        spark, range(1, 30), [(vertex, 1, 0.5) for vertex in range(1, 30)]
    )

    with settings(spark, MANY_PARTITIONS), pytest.warns(UserWarning, match="in parts"):
        arcloom.export_network(graph, "viewfs://remote/x/graph.net")
    arcloom.convert(spark, "viewfs://remote/x/graph.net", *paths)

    assert len(list(tmp_path.glob("graph.net/part-*"))) > 1
    assert_same_rows(
        arcloom.load_graph(spark, paths.manifest).listing(), graph.listing()
    )
