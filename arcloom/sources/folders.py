"""Distributed recursive listing and reading of the files under a folder.

Spark's built-in readers skip names that start with ``_`` or ``.``, emit no row for an empty file,
and hold the entire listing on the driver. Every delivered file must be accounted for, so this
module builds the listing as a DataFrame, one folder level at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from arcloom.errors import CannotOpenError
from arcloom.operators.joins import union_by_name
from arcloom.operators.ordering import number_rows
from arcloom.sources import files
from arcloom.sources.scratch import save
from arcloom.sources.tasks import Batches, get_file_system, map_batches

CHUNK_BYTES = 16 << 20
BYTES_PER_TASK = 128 << 20
# Opening a file costs about as much as reading this many bytes.
FILE_OPEN_COST_BYTES = 64 << 10

_ROWS_PER_BATCH = 10_000
_LINE_END = re.compile(rb"\r\n?|\n")
_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "content": pa.binary(),
    }
)


def read_tree(
    spark: SparkSession, folder: str, piece_bytes: int | None = CHUNK_BYTES
) -> DataFrame:
    """Read ``folder`` recursively as ``(file_id, path, start, content)``, skipping Hadoop markers.

    ``path`` is relative to the folder, and ``file_id`` is assigned from 1 in path order. Files are
    split on line boundaries into chunks of about ``piece_bytes``, or read whole if that is None.
    Every file has a chunk with ``start`` 0. ``content`` is null if a file cannot be read or a
    folder cannot be listed.
    """
    if not files.is_folder(spark, folder):
        raise CannotOpenError(folder)
    root = files.resolve_path(spark, folder)
    listing = save(
        number_rows(_list_tree(spark, root), ["path"], "file_id"),
        work=f"coalesce(sum(coalesce(size, 0) + {FILE_OPEN_COST_BYTES}), 0)",
    )
    chunk_size = piece_bytes or 1 << 62
    chunks = listing.rows.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {chunk_size}L)) AS start"
    ).selectExpr("file_id", "path", "start", f"start + {chunk_size}L AS end")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, listing["work"] // BYTES_PER_TASK
    )
    return map_batches(
        chunks.repartition(n_partitions, "file_id", "start"),
        partial(_read_chunks, root),
        "file_id bigint, path string, start bigint, content binary",
    )


def _list_tree(spark: SparkSession, root: str) -> DataFrame:
    files_by_level = []
    folders = spark.sql("SELECT '' AS path")
    while True:
        entries = map_batches(
            folders,
            partial(_list_folders, root),
            "path string, size bigint, is_folder boolean",
        )
        level = save(entries, n_folders="count_if(is_folder)")
        files_by_level.append(level.rows.filter("NOT is_folder").drop("is_folder"))
        if not level["n_folders"]:
            return union_by_name(*files_by_level)
        n_partitions = min(level["n_folders"], spark.sparkContext.defaultParallelism)
        subfolders = level.rows.filter("is_folder").selectExpr("path || '/' AS path")
        folders = subfolders.repartition(n_partitions, "path")


def _list_folders(root: str, batches: Batches) -> Batches:
    filesystem, base_path = get_file_system(root)
    prefixes = (prefix for batch in batches for prefix in batch["path"].to_pylist())
    entries = (
        entry
        for prefix in prefixes
        for entry in _iter_entries(filesystem, base_path, prefix)
    )
    while entry_batch := list(islice(entries, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def _iter_entries(
    filesystem: fs.FileSystem, base_path: str, prefix: str
) -> Iterator[dict]:
    folder = f"{base_path}/{prefix}"
    try:
        entries = {
            entry.base_name: entry
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        }
        # pyarrow omits broken symlinks.
        names = (
            os.listdir(folder)
            if isinstance(filesystem, fs.LocalFileSystem)
            else list(entries)
        )
    except OSError:
        yield {"path": prefix, "is_folder": False}
        return
    for name in names:
        entry = entries.get(name) or fs.FileInfo(name)
        is_folder = entry.type == fs.FileType.Directory
        if is_folder or not files.is_marker(name):
            yield {"path": prefix + name, "size": entry.size, "is_folder": is_folder}


def _read_chunks(root: str, batches: Batches) -> Batches:
    filesystem, base_path = get_file_system(root)
    chunks, buffered_bytes = [], 0
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        try:
            with filesystem.open_input_file(f"{base_path}/{chunk['path']}") as file:
                start, end = (
                    _find_next_line_start(file, chunk[bound])
                    for bound in ("start", "end")
                )
                chunk["content"] = file.read_at(end - start, start)
        except OSError:
            chunk["content"] = None
        chunks.append(chunk)
        buffered_bytes += len(chunk["content"] or b"")
        if buffered_bytes >= CHUNK_BYTES or len(chunks) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)
            chunks, buffered_bytes = [], 0
    if chunks:
        yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for read_offset in range(offset - 1, file.size(), FILE_OPEN_COST_BYTES):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        line_end = _LINE_END.search(file.read_at(FILE_OPEN_COST_BYTES + 1, read_offset))
        if line_end and line_end.start() < FILE_OPEN_COST_BYTES:
            return read_offset + line_end.end()
    return file.size()
