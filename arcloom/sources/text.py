"""Read and write text files of any size in parallel, preserving line order."""

from __future__ import annotations

import os
import shutil
import warnings
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arcloom.errors import CannotOpenError
from arcloom.functions.columns import percent_decode
from arcloom.sources import files
from arcloom.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a task in its lower 33 bits.
ROWS_PER_TASK = 1 << 33
# Positions reserved per byte of a split. A compressed split can have more lines than bytes.
POSITIONS_PER_BYTE = 1 << 12

# File extensions that Hadoop recognises as compressed. Only bzip2 is splittable.
UNSPLITTABLE_SUFFIXES = (".deflate", ".gz", ".lz4", ".snappy", ".zst")
COMPRESSED_SUFFIXES = (".bz2", *UNSPLITTABLE_SUFFIXES)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(file_id, pos, text)``. ``file_id`` is 0 and ``pos`` increases with gaps.

    ``path`` is a plain or compressed file, or a folder of part files ordered by name. A line's
    position is derived from its split offset and its row index within the task, so it requires
    no shuffle and is stable across evaluations.
    """
    parts, mounts = _alias_hidden_files(spark, _list_part_files(spark, path))
    lines = _scan_with_fixed_splits(spark, parts, mounts)
    if any(part.name.endswith(UNSPLITTABLE_SUFFIXES) for part in parts):
        # An unsplittable file is decompressed by a single task, so do it once and save the result
        # as a splittable table.
        lines = materialize(lines)
    # Spark would constant-fold a literal 0 into joins on file_id, leaving no hash join key.
    file_id_expr = "least(pos, 0L) AS file_id"
    if len(parts) == 1:
        return lines.selectExpr(file_id_expr, "pos", "text")
    position_spans = (part.size * POSITIONS_PER_BYTE + ROWS_PER_TASK for part in parts)
    part_starts = zip(
        (part.name for part in parts), accumulate(position_spans, initial=0)
    )
    # Safe to broadcast: one row per part, no larger than Spark's own in-memory file listing.
    offsets = F.broadcast(
        spark.createDataFrame(list(part_starts), "part string, start bigint")
    )
    return lines.join(offsets, "part").selectExpr(
        file_id_expr, "start + pos AS pos", "text"
    )


def _alias_hidden_files(
    spark: SparkSession, parts: list[files.FileInfo]
) -> tuple[list[files.FileInfo], dict[str, str]]:
    """Alias hidden files through a dedicated ViewFs mount table so that Spark does not skip them.

    No data is copied. Returns the part files and the reader options that define the mounts.
    """
    view = files.unique_name("parts")
    visible_parts = []
    mounts = {}
    for index, part in enumerate(parts):
        if files.is_hidden(part.name):
            suffix = next(filter(part.name.endswith, COMPRESSED_SUFFIXES), "")
            alias = f"{view}-{index}{suffix}"
            mounts[f"fs.viewfs.mounttable.{view}.link./{alias}"] = files.path_to_url(
                spark, part.path
            )
            part = files.FileInfo(f"viewfs://{view}/{alias}", alias, part.size)
        visible_parts.append(part)
    return visible_parts, mounts


def _scan_with_fixed_splits(
    spark: SparkSession, parts: list[files.FileInfo], options: dict[str, str]
) -> DataFrame:
    """Read ``(part, pos, text)`` using the same input splits on every evaluation.

    Spark sizes splits by the available cores, so losing an executor between two passes would
    change the line positions. A scan uses the configuration of the session that opened its files,
    so they are opened in a copy of the session with the parallelism pinned.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(
        "spark.sql.leafNodeDefaultParallelism", spark.sparkContext.defaultParallelism
    )
    reader = scan_session.read.options(**options)
    lines = reader.text([files.escape_glob(part.path) for part in parts]).selectExpr(
        f"{percent_decode('_metadata.file_name')} AS part",
        f"_metadata.file_block_start * {POSITIONS_PER_BYTE}"
        f" + monotonically_increasing_id() % {ROWS_PER_TASK} AS pos",
        "value AS text",
    )
    # Rebind to the original session: a union uses the session of its left input.
    # The optimiser prunes the empty input.
    return spark.sql("SELECT '' AS part, 0L AS pos, '' AS text LIMIT 0").union(lines)


def ensure_parallelism(scanned_lines: DataFrame) -> DataFrame:
    """Repartition the lines if the scan has too few splits to keep the cluster busy parsing.

    This happens with small inputs.
    """
    parallelism = scanned_lines.sparkSession.sparkContext.defaultParallelism
    if 2 * scanned_lines.rdd.getNumPartitions() > parallelism:
        return scanned_lines
    return scanned_lines.repartition(parallelism, "file_id", F.shiftright("pos", 10))


def _list_part_files(spark: SparkSession, path: str) -> list[files.FileInfo]:
    entries = files.list_files(spark, path)
    is_folder = files.is_folder(spark, path)
    parts = [part for part in entries if not (is_folder and files.is_marker(part.name))]
    if not parts:
        raise CannotOpenError(path)
    # Open one file to check read access before launching a job.
    files.read_bytes(spark, parts[0].path if is_folder else path, 0)
    return parts


def write_text_parts(lines: DataFrame, order: list[str], folder: str) -> None:
    """Write the ``text`` column, sorted by ``order``, as a folder readable by ``scan_text_lines``.

    If ``order`` is empty, the sort is skipped and the existing partition order is preserved.
    """
    (lines.orderBy(*order) if order else lines).select("text").write.text(folder)


def write_text_file(lines: DataFrame, order: list[str], path: str) -> None:
    """Write the ``text`` column, sorted by ``order``, as one UTF-8 file. Fails if ``path`` exists.

    Sorted part files are written in parallel, then concatenated without a serial copy: on a
    mounted file system each task writes its own byte range, and HDFS concatenates blocks natively.
    Object stores support neither, so there ``path`` becomes a folder of part files and a warning
    is issued.
    """
    spark = lines.sparkSession
    files.require_absent(spark, path)
    if not (files.get_local_path(spark, path) or files.can_concatenate(spark, path)):
        warnings.warn(
            f"{path} is written in parts, which cannot be joined there", stacklevel=2
        )
        write_text_parts(lines, order, path)
        return
    staging = files.ManagedFolder(spark, files.new_staging_path(spark, path))
    try:
        write_text_parts(lines, order, staging.path)
        staged_parts = _list_part_files(spark, staging.path)
        parts = [part for part in staged_parts if part.size] or staged_parts[:1]
        local_folder = files.get_local_path(spark, staging.path)
        if len(parts) > 1 and local_folder:
            _append_in_parallel(spark, local_folder, parts)
        elif len(parts) > 1:
            files.concatenate(spark, parts[0].path, [part.path for part in parts[1:]])
        files.rename(spark, parts[0].path, path)
    finally:
        staging.remove()


def _append_in_parallel(
    spark: SparkSession, folder: str, parts: list[files.FileInfo]
) -> None:
    """Copy the remaining parts into the first at their offsets. Task retries are idempotent."""
    target_path = os.path.join(folder, parts[0].name)
    offsets = accumulate(part.size for part in parts)
    copy_tasks = list(
        zip((os.path.join(folder, part.name) for part in parts[1:]), offsets)
    )

    def copy_part(task: Row) -> None:
        with open(task.part, "rb") as source, open(target_path, "r+b") as target:
            target.seek(task.offset)
            shutil.copyfileobj(source, target)

    spark.createDataFrame(copy_tasks, "part string, offset bigint").foreach(copy_part)
