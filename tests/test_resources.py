"""Tests for the safeguards that limit disk and memory usage as the input grows."""

from pathlib import Path

from arcloom import Graph
from arcloom.algorithms.components import components_per_network
from arcloom.operators import audits
from arcloom.operators.networks import Networks
from arcloom.sources.scratch import SHUFFLE_CLEANUP_SETTING, save
from tests.support.compare import assert_same_rows
from tests.support.spark import make_lines_df, get_physical_plan, wait_until


def test_saving_working_table_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()

    save(spark.range(1000).repartition(3))

    assert wait_until(lambda: list_shuffle_files() <= files_before)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_implicit_vertices_are_not_broadcast_for_small_input(spark):
    lines_df = make_lines_df(spark, {1: ["*Vertices 5000", "*Arcs", "1 2"]})

    components_df = components_per_network(Networks.from_lines(lines_df))

    assert "SortMergeJoin [id" in get_physical_plan(components_df)
    assert_same_rows(
        components_df.filter("component < 4"), [(1, 1, 2, 1), (1, 3, 1, 0)]
    )


def test_find_duplicate_edges_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(audits, "TEXT_BYTES_PER_TASK", 50)
    arcs = [f"{src} {src + 1} 2" for src in range(100, 200)]

    duplicates_df = audits.find_duplicate_edges(
        make_lines_df(spark, {1: ["*Arcs", *arcs, "*Edges", *arcs]})
    )

    assert duplicates_df.selectExpr("spark_partition_id()").distinct().count() > 25
    assert_same_rows(
        duplicates_df,
        [(1, src, src + 1, 2, 2, 4.0, 2.0, 2.0) for src in range(100, 200)],
    )
