"""File utilities for any Hadoop-compatible file system. None of them transfer table data."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from arcloom.errors import CannotOpenError


class FileInfo(NamedTuple):
    """A file's full path, name and size in bytes."""

    path: str
    name: str
    size: int


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if filesystem.getUri().getScheme() == "file":
        # Use the raw file system to avoid writing a checksum file next to each output file.
        filesystem = filesystem.getRawFileSystem()
    return filesystem, filesystem.makeQualified(hadoop_path)


def _to_java_array(
    spark: SparkSession, kind: str, items: list[JavaObject]
) -> JavaObject:
    array = spark.sparkContext._gateway.new_array(
        _get_hadoop_class(spark, kind), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array


def unique_name(label: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{label}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def is_marker(name: str) -> bool:
    """Return whether ``name`` is a success marker or a checksum file."""
    return name == "_SUCCESS" or name.endswith(".crc")


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its fully qualified form on the underlying file system."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.resolvePath(hadoop_path).toString()


def path_to_url(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URL."""
    return _resolve(spark, path)[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isDirectory(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any of a job's output paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Path already exists: {path}")


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is on a remote file system."""
    uri = _resolve(spark, path)[1].toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List the file at ``path``, or the files directly in that folder, sorted by name."""
    try:
        filesystem, hadoop_path = _resolve(spark, path)
        statuses = filesystem.listStatus(hadoop_path)
    except Py4JJavaError as error:
        raise CannotOpenError(path) from error
    file_infos = (
        FileInfo(
            status.getPath().toString(), status.getPath().getName(), status.getLen()
        )
        for status in statuses
        if status.isFile()
    )
    # Use natural sort order so that part-100000 comes after part-99999.
    return sorted(
        file_infos, key=lambda file: re.sub(r"\d+", lambda m: m[0].zfill(40), file.name)
    )


def read_bytes(spark: SparkSession, path: str, limit: int) -> bytes:
    """Read up to ``limit`` bytes from the start of a file."""
    try:
        filesystem, hadoop_path = _resolve(spark, path)
        stream = filesystem.open(hadoop_path)
    except Py4JJavaError as error:
        raise CannotOpenError(path) from error
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()


def new_staging_path(spark: SparkSession, path: str) -> str:
    """Return a unique sibling path for staging output before it is renamed to ``path``."""
    parent = _resolve(spark, path)[1].getParent()
    return _get_hadoop_class(spark, "Path")(parent, unique_name("draft")).toString()


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Rename ``draft`` to ``path``, overwriting an existing file. Fails if ``path`` is a folder."""
    filesystem, source = _resolve(spark, draft)
    target = _resolve(spark, path)[1]
    if filesystem.isDirectory(target):
        raise IsADirectoryError(f"Path is a folder: {path}")
    if filesystem.exists(target) and get_local_path(spark, path) is None:
        context = _get_hadoop_class(spark, "FileContext").getFileContext(
            target.toUri(), filesystem.getConf()
        )
        overwrite = _get_hadoop_class(spark, "Options$Rename").OVERWRITE
        context.rename(
            source, target, _to_java_array(spark, "Options$Rename", [overwrite])
        )
    elif not filesystem.rename(source, target):
        raise OSError(f"Cannot rename {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file using ``write_bytes``."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file, so that readers never see a partial write."""
    staging_path = new_staging_path(spark, path)
    filesystem, hadoop_path = _resolve(spark, staging_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, staging_path, path)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system of ``path`` supports ``concatenate``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, first: str, others: list[str]) -> None:
    """Append ``others`` to ``first`` using native concat, which copies no data on HDFS."""
    filesystem, target = _resolve(spark, first)
    sources = [_get_hadoop_class(spark, "Path")(path) for path in others]
    filesystem.concat(target, _to_java_array(spark, "Path", sources))


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.path = unique_name(prefix)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion on application exit."""
        hadoop_path = _get_hadoop_class(self._spark, "Path")(self.path)
        filesystem = hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration())
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
