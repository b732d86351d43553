"""Streaming jobs match the batch results regardless of row order or where they are interrupted."""

import os
import random
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arcloom.plans import streams
from arcloom.plans.sql import get_job_sql
from arcloom.sources import files
from arcloom.streaming.files import UploadConversionJob
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.spark import settings

# Each case is a job, its source table, and whether it is interrupted before or after a commit.
CASES = [
    (streams.stream_growing_files, "net_lines", "before"),
    (streams.stream_edge_totals, "link_feed", "after"),
    (streams.stream_check_links, "link_feed", "after"),
    (streams.stream_new_links, "link_feed", "before"),
    (streams.stream_module_flows, "link_feed", "before"),
    (streams.stream_trending_targets, "link_feed", "after"),
    (streams.stream_module_sizes, "vertex_edits", "after"),
]


@pytest.fixture
def run_with_a_stop(spark, odd_dir, tmp_path, monkeypatch):
    """Split a table randomly into two files, interrupt the job on the first, then restart it.

    The second file's modification time is backdated a month to simulate an older file being
    moved into the source directory.
    """

    def run(job, table, moment):
        name = f"{table}.parquet"
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns(name))
        (data_dir / name).mkdir()
        rows = pq.read_table(f"{odd_dir}/{name}")
        shuffled_indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
        original_write_text = files.write_text

        def fail_on_first_batch(session, path, text):
            is_first_batch = path.endswith("1.json")
            if moment == "after" or not is_first_batch:
                original_write_text(session, path, text)
            if is_first_batch:
                raise InterruptedError

        pq.write_table(
            rows.take(shuffled_indices[::2]), data_dir / name / "early.parquet"
        )
        with monkeypatch.context() as patch:
            patch.setattr(files, "write_text", fail_on_first_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job(spark, str(data_dir), output_dir)
        pq.write_table(
            rows.take(shuffled_indices[1::2]), data_dir / name / "late.parquet"
        )
        os.utime(data_dir / name / "late.parquet", (time.time() - 30 * 86400,) * 2)
        return job(spark, str(data_dir), output_dir)

    return run


@pytest.mark.parametrize(("job", "table", "moment"), CASES)
def test_restarted_stream_processes_rows_exactly_once(
    spark, odd_dir, run_with_a_stop, job, table, moment
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        result = collect_sorted_rows(run_with_a_stop(job, table, moment))

    assert_same_rows(result, run_sql(get_job_sql(job.__name__), odd_dir))


def test_uploads_are_stored_or_rejected_exactly_once(
    spark, odd_dir, tmp_path, run_with_a_stop
):
    result = run_with_a_stop(streams.stream_convert_uploads, "net_uploads", "after")

    assert_same_rows(result, run_sql(get_job_sql("stream_convert_uploads"), odd_dir))
    batch_rows = collect_sorted_rows(run_sql(get_job_sql("convert_uploads"), odd_dir))
    rejected_df = UploadConversionJob(spark, f"{tmp_path}/output").tables.read(
        "rejected"
    )
    assert_same_rows(
        rejected_df.drop("path"),
        [row[:3] for row in batch_rows if row[1] != "CONVERTED"],
    )
