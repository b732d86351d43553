"""Helpers for Python tasks: library distribution, Arrow batch sizing and file system access."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from arcloom.sources import files
from arcloom.sources.scratch import get_application_folder

Batches = Iterator[pa.RecordBatch]

# Spark defaults to 64 MB per batch, and the executor and Python worker each hold several copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

_lock = threading.Lock()
_prepared_applications: set[str] = set()


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this library to executors, and set the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """When running from a source folder, zip and ship this library so executors can import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _lock:
        if sc.applicationId in _prepared_applications or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_path = (
            f"{get_application_folder(spark)}/{files.unique_name(package_dir.name)}.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _prepared_applications.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this library with ``mapInArrow``, releasing memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    prepare_python_tasks(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Reused Python workers would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def get_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system (mounted, HDFS, S3, GCS or Azure) and the path within it."""
    # Hadoop writes ``file:/a b`` where pyarrow would need ``file:///a%20b``.
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
