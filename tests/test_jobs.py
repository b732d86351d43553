"""Tests for batch job outputs, failure recovery and idempotency."""

import json
from datetime import datetime, timezone

import pytest

import arcloom
from arcloom.jobs.bulk import convert_collection
from arcloom.jobs.resume import ResumableConversion
from arcloom.jobs.salvage import convert_with_quarantine
from arcloom.jobs.snapshots import SnapshotStore
from arcloom.jobs.traffic import EdgeStore
from arcloom.plans import maintenance
from arcloom.plans.sql import get_job_sql
from arcloom.sources import files, folders, stored
from arcloom.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.spark import (
    NO_BROADCAST,
    make_df,
    make_lines_df,
    settings,
    shuffled_rows,
    list_working_tables,
)


def make_day_timestamp(day, year=2024):
    return datetime(year, 3, day, tzinfo=timezone.utc)


def stop(*_):
    raise InterruptedError


def test_convert_collection_writes_valid_files_and_reports_rejected(spark, tmp_path):
    lines_by_file = {
        1: ["*Vertices 1", "*Arcs", "1 1"],
        2: ["*Vertices 1", "*Arcs", "1 1", "% c", "1 2"],
    }
    graphs = convert_collection(make_lines_df(spark, lines_by_file), str(tmp_path))

    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert_same_rows(
        rejected_df.select("file_id", "code", "line_no", "record_no", "text"),
        [(2, "ENDPOINT_RANGE", 5, 4, "1 2")],
    )
    assert_same_rows(graphs.vertices, [(1, 1, "1", 1)])
    assert_same_rows(graphs.edges, [(1, 1, 1, 1.0)])


def test_convert_folder_returns_one_receipt_per_file(spark, tmp_path):
    contents = {
        "a b.net": b"*Vertices 2\r*Arcs\r1 2 3",
        "d/.c.net": b"",
        "d/_e.net": b"%\nx",
    }
    (tmp_path / "in" / "d").mkdir(parents=True)
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)

    receipts_df = arcloom.convert_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert_same_rows(
        receipts_df.drop("path"),
        [
            (1, "CONVERTED", None, 2, 1, 3.0),
            (2, "MISSING_VERTICES", None, None, None, None),
            (3, "ORPHAN_LINE", 2, None, None, None),
        ],
    )
    edges_df = arcloom.load_graph(spark, f"{tmp_path}/out/manifest.json").edges
    assert_same_rows(
        edges_df.select("upload_id", "src", "dst", "exitw"), [(1, 1, 2, 3.0)]
    )


@pytest.mark.parametrize("piece_bytes", [3, 1 << 20])
def test_convert_tree_handles_hidden_and_unusual_paths(
    spark, tmp_path, monkeypatch, piece_bytes
):
    # The invalid files are synthetic test data.
    contents = {
        "_sub/.deep/a b.net": '\ufeff*Vertices 2\r\n2 "é"\r*Arcs\r\n\r\n1 2 3\n1 2',
        "_b.net": "% c\r\n\r\n*Vertices 2\r\n*Arcs\r\n2 9",
        ".c.net": '*Vertices 5\n4 "a"\n4 "b"',
        "empty.net": "",
        "gone.net": "*Vertices 1",
        "marked.net": "*Vertices 1\n\ufeff*Arcs",
        "_SUCCESS": "",
        "_sub/.a.crc": "",
    }
    for name, text in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(text.encode())
    (tmp_path / "in" / "link.net").symlink_to(tmp_path / "nowhere")
    original_number_rows = folders.number_rows

    def delete_file_after_listing(*args):
        (tmp_path / "in" / "gone.net").unlink()
        return original_number_rows(*args)

    monkeypatch.setattr(folders, "number_rows", delete_file_after_listing)
    receipts_df = arcloom.convert_tree(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", piece_bytes
    )

    assert_same_rows(
        receipts_df.drop("message"),
        [
            ("_sub/.deep/a b.net", "CONVERTED", None, 2, None, 1, 4.0),
            ("_b.net", "ENDPOINT_RANGE", 5, 2, 9, None, None),
            (".c.net", "DUPLICATE_VERTEX", None, 5, 4, None, None),
            ("empty.net", "MISSING_VERTICES", None, None, None, None, None),
            ("gone.net", "CANNOT_OPEN", None, None, None, None, None),
            ("link.net", "CANNOT_OPEN", None, None, None, None, None),
            ("marked.net", "BAD_VERTEX", 2, 1, None, None, None),
        ],
    )
    assert (
        receipts_df.filter("bad_id = 9").first().message
        == "Line 5: The end 9 is outside [1,2]"
    )
    vertices_df = arcloom.load_graph(spark, f"{tmp_path}/out/manifest.json").vertices
    assert_same_rows(
        vertices_df.select("path", "name"), [("_sub/.deep/a b.net", n) for n in "1é"]
    )


def test_conversion_jobs_clean_up_working_tables(spark, tmp_path):
    lines = ["*Vertices 2", "*Arcs", "1 2"]
    (tmp_path / "a.net").write_text("\n".join(lines))
    tables_before = list_working_tables(spark)

    arcloom.convert(
        spark, f"{tmp_path}/a.net", *stored.GraphPaths.under(f"{tmp_path}/one")
    )
    convert_collection(make_lines_df(spark, {1: lines}), f"{tmp_path}/many")
    summary_df = convert_with_quarantine(
        make_lines_df(spark, {1: lines}), f"{tmp_path}/salvaged"
    )

    assert list_working_tables(spark) == tables_before
    assert_same_rows(summary_df, [(1, 2, 0, 1, 1.0, 0)])


def test_convert_with_quarantine_keeps_valid_lines_and_records_rejection_reasons(
    spark, tmp_path
):
    lines_by_file = {
        1: [
            "*Vertices 2",
            '1 "a"',
            '1 "b"',
            "*Matrix",
            "0 1",
            "% c",
            "*Arcs",
            "1 2",
            "1 3",
        ],
        2: ["*Vertices many", '1 "a"'],
        3: ["*Arcslist"],
    }
    convert_with_quarantine(make_lines_df(spark, lines_by_file), str(tmp_path))

    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("pos"),
        [
            (1, '1 "b"', "DUPLICATE_VERTEX"),
            (1, "*Matrix", "UNKNOWN_SECTION"),
            (1, "0 1", "UNDER_UNKNOWN_SECTION"),
            (1, "1 3", "ENDPOINT_RANGE"),
            (2, "*Vertices many", "BAD_VERTEX_COUNT"),
            (2, '1 "a"', "UNKNOWN_VERTEX_COUNT"),
            (3, "*Arcslist", "MISSING_VERTICES"),
        ],
    )
    graph = arcloom.load_graph(spark, f"{tmp_path}/manifest.json")
    assert_same_rows(graph.vertices, [(1, 1, "a", 1), (1, 2, "2", 2)])
    assert_same_rows(graph.edges, [(1, 1, 2, 1.0)])


def test_interrupted_conversion_resumes_and_rerun_is_noop(spark, tmp_path, monkeypatch):
    valid_lines = ["*Vertices 2", "*Arcs", "1 2 5"]
    valid_body = '{"Vertex File": "v", "Edge File": "e"}'
    manifests = [
        (1, 1, make_day_timestamp(1), valid_body),
        (2, 2, make_day_timestamp(1), valid_body),
        (3, 2, make_day_timestamp(1, 2200), "{"),
    ]
    inputs = (
        make_df(spark, [(1,), (2,), (3,), (4,)], "file_id bigint"),
        make_lines_df(
            spark, {1: valid_lines, 2: valid_lines, 3: ["x"], 9: valid_lines}
        ),
        make_df(spark, manifests, "manifests"),
    )
    job = ResumableConversion(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored, "write_edges", stop)
        job.run(*inputs)
    assert job.manifests().isEmpty()

    actions = [row[1] for row in collect_sorted_rows(job.run(*inputs))]
    assert actions == ["skipped", "converted", "rejected", "rejected"]
    written_paths = sorted(tmp_path.rglob("*"))
    actions = [row[1] for row in collect_sorted_rows(job.run(*inputs))]
    assert actions == ["skipped", "skipped", "rejected", "rejected"]
    assert sorted(tmp_path.rglob("*")) == written_paths

    (manifest,) = job.manifests().collect()
    assert_same_rows(
        spark.read.parquet(json.loads(manifest.body)["Edge File"]), [(2, 1, 2, 5.0)]
    )


def resume_run(spark, output_dir, weight=5):
    lines_df = make_lines_df(spark, {1: ["*Vertices 2", "*Arcs", f"1 2 {weight}"]})
    inputs = (
        make_df(spark, [(1,)], "file_id bigint"),
        lines_df,
        make_df(spark, [], "manifests"),
    )
    ResumableConversion(spark, str(output_dir)).run(*inputs)
    (manifest_path,) = output_dir.rglob("manifest.json")
    output_paths = sorted(
        str(entry.relative_to(output_dir)) for entry in output_dir.glob("graphs/*/*")
    )
    return output_paths, collect_sorted_rows(
        arcloom.load_graph(spark, str(manifest_path)).listing()
    )


def interrupt_run(spark, output_dir, monkeypatch, step):
    """Interrupt a run right after a table or manifest write, or right before the commit."""
    module, func_name = (
        (stored, step) if step.startswith("write") else (files, "write_text")
    )
    original_write = getattr(module, func_name)

    def write_and_interrupt(first_arg, path, *args):
        if "/commits/" not in path:
            original_write(first_arg, path, *args)
        if step != "commit" or "/commits/" in path:
            stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, func_name, write_and_interrupt)
        resume_run(spark, output_dir)


@pytest.fixture(scope="module")
def unbroken_run(spark, tmp_path_factory):
    return resume_run(spark, tmp_path_factory.mktemp("unbroken"))


@pytest.mark.parametrize(
    "write", ["write_vertices", "write_edges", "manifest", "commit"]
)
def test_restart_output_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch, unbroken_run, write
):
    interrupt_run(spark, tmp_path, monkeypatch, write)

    assert resume_run(spark, tmp_path) == unbroken_run
    assert len(unbroken_run[0]) == 3


def test_restart_with_changed_input_does_not_reuse_stale_tables(
    spark, tmp_path, monkeypatch
):
    interrupt_run(spark, tmp_path, monkeypatch, "commit")

    assert ("edge", 1, 2, None, 7.0) in resume_run(spark, tmp_path, weight=7)[1]


def test_small_batch_merge_does_not_shuffle_event_history(spark, tmp_path):
    def make_events(start, end):
        return (
            spark.range(start, end)
            .selectExpr("id AS event_id", "1L AS src", "2L AS dst", "1D AS weight")
            .selectExpr("*", "now() AS event_at", "now() AS received_at")
        )

    store = EdgeStore(spark, str(tmp_path))
    store.merge(make_events(0, 20_000))
    with settings(spark, NO_BROADCAST), shuffled_rows(spark) as shuffle_row_counts:
        store.merge(make_events(19_995, 20_005))

    assert sum(shuffle_row_counts) < 100
    assert_same_rows(store.edges(), [(1, 2, 20_005.0, 20_005, "inserted")])


def test_snapshot_store_keeps_latest_valid_snapshot(spark, tmp_path):
    lines_by_file = {
        1: ["*Vertices 3", "*Arcs", "1 3"],
        2: ["*Vertices 1", '1 "only"'],
        3: ["*Vertices 2", "*Arcs", "2 1"],
        4: ["*Vertices 2", "oops"],
    }
    export_times = {
        1: make_day_timestamp(1),
        2: make_day_timestamp(5),
        3: make_day_timestamp(3),
        4: make_day_timestamp(9),
    }
    store = SnapshotStore(spark, str(tmp_path))
    for batch in ([1], [2], [1, 2, 3, 4]):
        file_rows = [
            (file_id, "p", "net", export_times[file_id], make_day_timestamp(20))
            for file_id in batch
        ]
        store.load(
            make_df(spark, file_rows, "net_files"), make_lines_df(spark, lines_by_file)
        )

    assert_same_rows(store.graphs().vertices, [("net", 2, 1, "only", 1)])
    assert store.graphs().edges.isEmpty()


def test_upsert_applies_events_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    edges_df = read_table(spark, odd_dir, "graph_edges")
    feed_df = read_table(spark, odd_dir, "link_feed")
    store = EdgeStore(spark, str(tmp_path))
    store.seed(edges_df)
    store.merge(feed_df.filter("event_id % 3 = 0"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stop)
        store.merge(feed_df)

    merged_df = maintenance.upsert_edge_weights(spark, odd_dir, str(tmp_path))

    assert_same_rows(merged_df, run_sql(get_job_sql("upsert_edge_weights"), odd_dir))
    n_usable = merged_df.groupBy().sum("n_events").first()[0]
    assert (
        store.tables.read("unusable").count() == feed_df.distinct().count() - n_usable
    )


def test_repaired_graph_has_no_dangling_edges(spark, odd_dir, tmp_path):
    maintenance.adopt_dangling_ends(spark, odd_dir, str(tmp_path))
    repaired_graph = arcloom.load_graph(spark, f"{tmp_path}/manifest.json")

    assert repaired_graph.vertices.columns == ["id", "name", "module"]
    assert_same_rows(
        repaired_graph.sound_edges(), read_table(spark, odd_dir, "graph_edges")
    )
