"""Test streaming deduplication against a reference implementation that groups by text."""

import hashlib
import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arcloom.llm.exact import (
    ROCKSDB_STATE_CONFIG,
    DOCUMENT_SCHEMA,
    ExactDuplicateStore,
    find_exact_duplicates,
)
from arcloom.sources.incremental import TableSet
from arcloom.sources.tables import stream_parquet
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_same_records,
    make_edge_case_documents,
    generate_text,
)
from tests.support.spark import settings

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def deliver(directory, filename, rows):
    directory.mkdir(exist_ok=True)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **dict.fromkeys(CONFLICTING_COLUMNS, pa.array(["x"] * len(rows), pa.string())),
    }
    pq.write_table(pa.table(columns), directory / filename, row_group_size=7)


def compute_expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def test_ignores_ascii_case_and_handles_edge_cases(spark, tmp_path):
    rows = [
        (1, "Café"),
        (7, "cAFé"),
        (3, "CAFÉ"),
        (4, "café "),
        (5, generate_text(-1, 120_000).upper()),
    ]
    rows += [
        (6, generate_text(-1, 120_000) + "."),
        (-8, generate_text(-5, 90)),
        *make_edge_case_documents(),
    ]
    deliver(tmp_path / "in put,1", "a%b.parquet", rows)

    result = find_exact_duplicates(
        spark, str(tmp_path / "in put,1"), str(tmp_path / "store")
    )

    assert_same_records(
        result.select(RESULT_COLUMNS), compute_expected_duplicates(rows)
    )
    assert (
        result.filter("doc_id = 1").first().digest
        == hashlib.sha256("café".encode()).hexdigest()
    )


@pytest.mark.parametrize("digest_digits", [1, 64])
def test_handles_late_duplicates_and_hash_collisions_across_restarts(
    spark, tmp_path, digest_digits
):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    rows = []
    for batch_index, first_id in enumerate((500, 900, 100)):
        new_rows = [
            (first_id + n, f"Text {n % (30 + 9 * batch_index)}") for n in range(60)
        ]
        rows += [
            (doc_id, text.upper() if batch_index else text) for doc_id, text in new_rows
        ]
        deliver(input_dir, f"{batch_index}.parquet", rows[-60:])
        backdated_times = (1.7e9 - batch_index * 1e8,) * 2
        os.utime(input_dir / f"{batch_index}.parquet", backdated_times)

        stream = stream_parquet(spark, str(input_dir), DOCUMENT_SCHEMA)
        result = ExactDuplicateStore(spark, store_dir, digest_digits).catch_up(stream)

        assert_same_records(
            result.select(RESULT_COLUMNS), compute_expected_duplicates(rows)
        )


def test_rocksdb_state_keeps_first_id_and_row_location(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        rows_by_file = {
            "b.parquet": [(9, "other"), (5, "same")],
            "a.parquet": [(1, "SAME")],
        }
        for filename, rows in rows_by_file.items():
            deliver(input_dir, filename, rows)
            result = find_exact_duplicates(spark, str(input_dir), str(store_dir))

    assert_same_records(result.select("doc_id", "first_id"), [(1, 5), (5, 5), (9, 9)])
    with settings(spark, ROCKSDB_STATE_CONFIG):
        state = (
            spark.read.format("statestore")
            .load(str(store_dir / "checkpoint"))
            .collect()
        )

    first_occurrences = sorted(
        (first.doc_id, first.file[-9:], first.row) for _, (first,), _ in state
    )
    assert first_occurrences == [(5, "b.parquet", 1), (9, "b.parquet", 0)]
    assert "RocksDB" in (store_dir / "checkpoint" / "offsets" / "1").read_text()


def test_state_stores_do_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    deliver(tmp_path / "inbox", "a.parquet", [(1, "a")])

    find_exact_duplicates(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))

    sizes = [
        file.stat().st_blocks * 512
        for file in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
    ]
    assert sizes and max(sizes) < 1 << 20


def test_batch_failing_before_commit_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    rows = [(1, "a"), (2, "A"), (3, "b")]
    original_commit = TableSet.commit
    deliver(tmp_path / "inbox", "a.parquet", rows)
    paths = str(tmp_path / "inbox"), str(tmp_path / "store")

    def fail_before_commit(self, commit_id, **additions):
        if commit_id:
            raise OSError("stopped on purpose")
        original_commit(self, commit_id, **additions)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(TableSet, "commit", fail_before_commit)
        find_exact_duplicates(spark, *paths)

    assert_same_records(
        find_exact_duplicates(spark, *paths).select(RESULT_COLUMNS),
        compute_expected_duplicates(rows),
    )


def test_empty_table(spark, tmp_path):
    deliver(tmp_path / "inbox", "a.parquet", [])
    assert find_exact_duplicates(
        spark, str(tmp_path / "inbox"), str(tmp_path / "store")
    ).isEmpty()
