"""Test helpers for building DataFrames and configuring or inspecting the Spark session."""

from __future__ import annotations

import io
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcloom import Graph
from arcloom.sources import files
from arcloom.sources.scratch import get_application_folder
from arcloom.sources.tables import SCHEMAS

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def with_job_result(job: Callable, source: str = "odd_dir") -> pytest.MarkDecorator:
    """Parametrize ``result`` with the output of ``job`` on the ``source`` fixture's tables."""
    return pytest.mark.parametrize(
        "result", [(job, source)], ids=[source], indirect=True
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_graph(
    spark: SparkSession, ids: Iterable[int], edges: Iterable[tuple]
) -> Graph:
    """Create a graph that uses vertex ids as names. Edge weights default to 1."""
    weighted_edges = [(*edge, 1.0)[:3] for edge in edges]
    return Graph(
        make_df(
            spark, [(vertex, str(vertex), vertex) for vertex in ids], "graph_vertices"
        ),
        make_df(spark, weighted_edges, "graph_edges"),
    )


def make_lines_df(
    spark: SparkSession, lines_by_file: dict[int, list[str]], gap: int = 3
) -> DataFrame:
    """Create a ``net_lines`` DataFrame whose positions start below zero and step by ``gap``."""
    rows = [
        (file_id, (index - 2) * gap, line)
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    return make_df(spark, reversed(rows), "net_lines")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write row count, in order."""
    context = spark.sparkContext
    counts = []
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in sorted(
        {stage_id for job in jobs if job for stage_id in job.stageIds}
    ):
        try:
            counts.append(status_store.lastStageAttempt(stage_id).shuffleWriteRecords())
        except Py4JJavaError:
            # Spark quickly evicts skipped stages from the status store, even during this loop.
            if tracker.getStageInfo(stage_id):
                raise


def list_working_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the working tables that currently exist."""
    return set(
        Path(files.get_local_path(spark, get_application_folder(spark))).rglob(
            "table-*"
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def wait_until(condition: Callable[[], bool], timeout_seconds: float = 5) -> bool:
    """Return whether ``condition`` holds before the timeout. Use for asynchronous Spark work."""
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()
