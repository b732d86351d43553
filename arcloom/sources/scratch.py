"""Working tables that store intermediate results in the cluster's shared folder.

Writing a table and reading it back truncates its lineage in a way that survives executor loss.
Unlike a checkpoint, it also allows column pruning downstream and gives the optimiser accurate
size statistics.
"""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from arcloom.functions.columns import exprs
from arcloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
_working_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="arcloom-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for output that outlives the application."""
    return f"{get_shared_folder(spark)}/{files.unique_name(label)}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _working_folders:
        folder = files.ManagedFolder(spark, f"{shared_folder}/working")
        folder.remove_at_exit()
        _working_folders[shared_folder] = folder.path
    return _working_folders[shared_folder]


def _get_working_folder(spark: SparkSession) -> str:
    return _temporary_folder.get() or get_application_folder(spark)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete working tables created in the block when it exits. Required for long-running jobs."""
    folder = files.ManagedFolder(spark, f"{_get_working_folder(spark)}/temporary")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A working table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    folder: files.ManagedFolder

    def __getitem__(self, metric: str) -> Any:
        return self.metrics[metric]

    def discard(self) -> None:
        """Delete the table's files early to free space. ``rows`` must not be read afterwards."""
        self.folder.remove()


def save(df: DataFrame, **metrics: str) -> MaterializedTable:
    """Write a working table and evaluate the SQL aggregates in ``metrics`` in the same pass."""
    return _save_under(_get_working_folder(df.sparkSession), df, metrics)


def _save_under(
    parent: str, df: DataFrame, metrics: dict[str, str]
) -> MaterializedTable:
    spark = df.sparkSession
    folder = files.ManagedFolder(spark, f"{parent}/table")
    observation = Observation()
    if metrics:
        df = df.observe(
            observation, *exprs(*(f"{v} AS {k}" for k, v in metrics.items()))
        )
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    with _enable_shuffle_cleanup(spark):
        writer.parquet(folder.path)
    saved_df = spark.read.schema(df.schema).parquet(files.escape_glob(folder.path))
    return MaterializedTable(saved_df, observation.get if metrics else {}, folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after a write, unless the user has configured it explicitly.

    Otherwise shuffle files remain until the driver runs GC, and accumulate across steps.
    """
    with _lock:
        owns_conf = (
            spark in _running_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it for reuse. The table is kept until the application exits."""
    return save(df).rows


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, save its result as a working table and delete its intermediate tables."""
    parent = _get_working_folder(spark)
    with temporary_tables(spark):
        return _save_under(parent, job(), {}).rows


def read_working_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read working tables with the same schema in a single scan."""
    first_df = tables[0].rows
    paths = (files.escape_glob(table.folder.path) for table in tables)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)
