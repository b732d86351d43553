"""Tests for stored graphs, manifests, incremental tables and working tables."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

import arcloom
from arcloom.operators.keyed import sum_by
from arcloom.sources import files, scratch
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.manifests import manifest_body, parse_manifests
from arcloom.sources.stored import GraphPaths
from tests.support.compare import assert_same_rows
from tests.support.spark import make_df, make_graph


def test_round_trip_preserves_special_paths_and_empty_table_schema(spark, tmp_path):
    paths = GraphPaths(
        f"{tmp_path}/m.json", f'{tmp_path}/"v" é[1]', f"{tmp_path}/e\\dges"
    )
    Path(paths.manifest).write_text("an older manifest")
    graph = make_graph(spark, [1], [])
    arcloom.write_graph(graph, *paths)
    loaded_graph = arcloom.load_graph(spark, paths.manifest)

    assert list(json.loads(Path(paths.manifest).read_text()).values()) == list(
        paths[1:]
    )
    assert sorted(map(str, tmp_path.iterdir())) == sorted(paths)
    assert loaded_graph.edges.dtypes == graph.edges.dtypes
    assert_same_rows(loaded_graph.listing(), [("vertex", 1, 1, "1", None)])


@pytest.mark.parametrize("taken", ["vertices", "edges"])
def test_write_graph_writes_nothing_if_table_path_exists(spark, tmp_path, taken):
    (tmp_path / taken).mkdir()
    with pytest.raises(FileExistsError):
        arcloom.write_graph(
            make_graph(spark, [1], []), *GraphPaths.under(str(tmp_path))
        )

    assert [entry.name for entry in tmp_path.iterdir()] == [taken]


def test_load_graph_validates_manifest_and_schema(spark, tmp_path):
    table_path = str(tmp_path / "table")
    manifest_path = tmp_path / "m.json"
    make_df(spark, [(1, "a", 1)], "id int, name string, module bigint").write.parquet(
        table_path
    )

    manifest_path.write_text(
        json.dumps({"Vertex File": table_path, "Edge File": table_path})
    )
    with pytest.raises(arcloom.StoredGraphError, match="id bigint"):
        arcloom.load_graph(spark, str(manifest_path))
    for body in [
        '{"Vertex Fi',
        '{"Vertex File": "v"}',
        '{"Vertex File": 1, "Edge File": 2}',
    ]:
        manifest_path.write_text(body)
        with pytest.raises(arcloom.StoredGraphError, match="not complete"):
            arcloom.load_graph(spark, str(manifest_path))


def parse_paths_strictly(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        fields = json.loads(body, parse_constant=reject_constant)
        paths = fields["Vertex File"], fields["Edge File"]
    except (ValueError, KeyError, TypeError):
        return False, None, None
    return (
        (True, *paths)
        if all(isinstance(p, str) and p for p in paths)
        else (False, None, None)
    )


def test_parse_manifests_requires_strict_json(spark):
    # The malformed manifests are synthetic test data.
    fields = '"Vertex File": "v\\u00e9\\"\\\\", "Edge File": "e"'
    extras = ["1e999", "NaN", "01", "1.", "+1", "'a'", '"\\x"', '"\t"']
    extras += ["[1,]", '{"a": [null]}', "tru"]
    bodies = [
        None,
        "",
        "null",
        f"[{{{fields}}}]",
        f"\ufeff{{{fields}}}",
        f"{{{fields},}}",
    ]
    bodies += [
        f"{{{fields}}}{suffix}"
        for suffix in [" \n", "}", "]", "{}", ",{}", ',"a":1', "//", "\f"]
    ]
    bodies += [f'{{{fields}, "more": {extra}}}' for extra in extras]
    for value in ['"other"', '""', "null", "1", "true", '["e"]', '{"a": 1, "a": 2}']:
        bodies += [
            f'{{{fields}, "Edge File": {value}}}',
            f'{{"Edge File": {value}, {fields}}}',
        ]
    bodies += [f'{{{fields}, "edge file": "x", "broken": "x", "Edge\\u0020File": "y"}}']
    rng = random.Random(0)
    valid_body = f'{{{fields}, "more": [1.5, {{"a": "b"}}]}}'
    for offset in rng.choices(range(len(valid_body)), k=1500):
        mutation = rng.choice(['"', "\\", ",", "}", "{", "]", " ", "\n", "0", "", "'"])
        bodies.append(
            valid_body[:offset] + mutation + valid_body[offset + rng.randrange(2) :]
        )

    parsed_df = parse_manifests(
        make_df(spark, [(body,) for body in bodies], "body string")
    )

    assert_same_rows(
        parsed_df, [(body, *parse_paths_strictly(body)) for body in bodies]
    )


def test_table_set_commits_are_idempotent_and_atomic(spark, tmp_path):
    schema = "key bigint, n bigint"
    tables = {"sums": Table(schema, sum_by(["key"])), "log": Table(schema)}
    store = TableSet(spark, str(tmp_path), tables, max_parts=2)
    batch_df = make_df(spark, [(1, 1), (2, 10)], schema)
    assert store.read("sums").isEmpty()

    for batch_id in (0, 1, 1, 0, 2):
        store.commit(batch_id, sums=batch_df, log=batch_df)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        store.append(sums=batch_df, log=batch_df.drop("n"))

    reopened = TableSet(spark, str(tmp_path), tables)
    assert reopened.next_batch() == 3
    assert_same_rows(reopened.read("sums"), [(1, 3), (2, 30)])
    assert_same_rows(reopened.read("log"), [(1, 1), (2, 10)] * 3)
    assert len({Path(file).parent for file in reopened.read("sums").inputFiles()}) == 2


def test_append_only_table_is_compacted(spark, tmp_path):
    store = TableSet(spark, str(tmp_path), {"log": Table("id bigint", order=("id",))})
    for batch_id in range(100):
        store.append(log=spark.range(batch_id, 1000, 100, numPartitions=1))

    assert (
        len({Path(file).parent for file in store.read("log").inputFiles()}) == 1 + 4 + 4
    )
    assert_same_rows(store.read("log"), [(n,) for n in range(1000)])
    lookup_keys = [(n * n,) for n in range(40)] + [
        (None,),
        (4,),
        (-(2**63),),
        (2**63 - 1,),
    ]
    matched_df = store.read_matching("log", make_df(spark, lookup_keys, "id bigint"))
    assert_same_rows(matched_df, [(n * n,) for n in range(32)])


def test_verify_graph_reports_corruption_without_raising(spark, tmp_path):
    def verify_tables(vertex_path, edge_path):
        (tmp_path / "m.json").write_text(
            manifest_body(str(vertex_path), str(edge_path))
        )
        return tuple(arcloom.verify_graph(spark, f"{tmp_path}/m.json"))

    valid_paths = GraphPaths.under(f"{tmp_path}/whole")
    invalid_paths = GraphPaths.under(f"{tmp_path}/gappy")
    arcloom.write_graph(make_graph(spark, [1, 2], [(1, 2), (2, 3)]), *valid_paths)
    arcloom.write_graph(
        make_graph(spark, [1, 1, 9 * 10**9], [(1, 1, -1.0)]), *invalid_paths
    )
    # Synthetic corrupt Parquet file containing only the magic bytes.
    (tmp_path / "junk.parquet").write_text("PAR1")

    assert verify_tables(*valid_paths[1:]) == ("OK", "OK", 2, 0, 0, 2, 0, 1, True)
    assert verify_tables(*invalid_paths[1:]) == (
        "OK",
        "OK",
        9 * 10**9,
        9 * 10**9 - 2,
        2,
        1,
        1,
        0,
        False,
    )
    wrong_schema_report = verify_tables(valid_paths.edges, valid_paths.edges)
    assert wrong_schema_report == ("WRONG_SCHEMA", "OK", *[None] * 3, 2, 0, None, False)
    unreadable_report = verify_tables(tmp_path / "absent", tmp_path / "junk.parquet")
    assert unreadable_report == ("MISSING", "UNREADABLE", *[None] * 6, False)


def test_working_tables_use_shared_folder_and_temporary_tables_are_deleted(spark):
    retained_table = scratch.save(spark.range(5), total="sum(id)")
    with scratch.temporary_tables(spark):
        temp_table = scratch.save(spark.range(5))

    assert retained_table["total"] == 10
    assert retained_table.folder.path.startswith(scratch.get_shared_folder(spark))
    assert files.exists(spark, retained_table.folder.path)
    assert not files.exists(spark, temp_table.folder.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
