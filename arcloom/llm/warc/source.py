"""The ``warc`` Spark data source, which reads and writes one row per record.

Input partitions contain whole files or, with ``splitFiles``, byte ranges of large files.
Predicates on the record type and other headers are pushed down: headers are parsed first, and the
payloads of non-matching records are never decoded. No payloads are decoded if the schema omits both
``payload`` and ``http_head``. Any additional string column maps to the header of that name, e.g.
``ip_address`` to ``WARC-IP-Address``. Paths are opened with ``pyarrow.fs``, which supports mounted
file systems, HDFS, S3, GCS and Azure.

Read options are ``partitionBytes``, ``splitFiles`` and ``pushFilters``. Write options are
``fileBytes`` and ``level`` (0 for uncompressed). Splitting is opt-in because it fails when a split
boundary falls inside an archive nested in a payload. Predicate pushdown is also opt-in, because
Spark 4.1 applies the most recently pushed predicates to every later use of the same ``load``. Use
``read_records`` for safe pushdown.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcloom.llm.warc import records
from arcloom.llm.warc.records import Headers
from arcloom.llm.warc.splits import Split, open_split
from arcloom.sources.tasks import get_file_system, prepare_python_tasks

PARTITION_BYTES = 128 << 20
FILE_BYTES = 256 << 20
GZIP_LEVEL = 1

# Non-header columns. ``position`` is the zero-based record index, or null if the file is split.
BASE_COLUMNS = {
    "file": "string",
    "position": "bigint",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}
HEADER_COLUMNS = (
    "record_type",
    "record_id",
    "date",
    "target_uri",
    "content_type",
    "refers_to",
)

# Header names that cannot be derived from their column names, and acronyms to uppercase.
_HEADER_NAME_OVERRIDES = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_ACRONYMS = ("id", "ip", "uri")

_SUFFIXES = (".warc", ".warc.gz")
_UNCOMMITTED_SUFFIX = ".open"
_BATCH_BYTES = 4 << 20
_ROWS_PER_STEP = 256

_COMPARISONS: dict[type, Callable[[str, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_OTHER_FILTERS = (
    datasource.In,
    datasource.EqualNullSafe,
    datasource.IsNull,
    datasource.IsNotNull,
)


def column_to_header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = (
        word.upper() if word in _ACRONYMS else word.title()
        for word in column.split("_")
    )
    return _HEADER_NAME_OVERRIDES.get(column) or "-".join(["WARC", *words])


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable predicate pushdown."""
    prepare_python_tasks(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if spark.conf.get("arcloom.warc.registered", None) is None:
        spark.dataSource.register(WarcDataSource)
        spark.conf.set("arcloom.warc.registered", "true")
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    where: Column | str = "true",
    split_files: bool = False,
) -> DataFrame:
    """Read records from an archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Header predicates in ``where`` are pushed down. Filters added later are not, so the result is
    safe to reuse across queries. With ``split_files``, files larger than
    ``spark.sql.files.maxPartitionBytes`` are split across tasks and their ``position`` is null.
    """
    register(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("warc").options(
        partitionBytes=partition_bytes, splitFiles=split_files, pushFilters=True
    )
    df = (reader.schema(_build_schema(columns)) if columns else reader).load(path)
    # The generator acts as an optimizer barrier that blocks pushdown of later filters.
    return df.where(where).selectExpr("inline(array(struct(*)))")


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {BASE_COLUMNS.get(name, 'string')}" for name in columns)


class WarcDataSource(datasource.DataSource):
    """Provides the reader and writer for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema([*HEADER_COLUMNS, *BASE_COLUMNS])

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        push_filters = self.options.get("pushFilters", "false").lower() == "true"
        split_files = self.options.get("splitFiles", "false").lower() == "true"
        return WarcReader(
            self.options["path"], schema, partition_bytes, push_filters, split_files
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never overwritten; use mode('append')")
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", GZIP_LEVEL))
        )


@dataclass
class WarcPartition(datasource.InputPartition):
    """The input splits assigned to one task."""

    splits: list[Split]


@dataclass
class Archives(datasource.WriterCommitMessage):
    """Commit message listing the files written by one task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    """Reads records that match the pushed-down predicates. Raises on a corrupt archive."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        push_filters: bool = True,
        split_files: bool = False,
    ) -> None:
        self._path = path
        self._partition_bytes = partition_bytes
        self._takes_filters = push_filters
        self._splits_files = split_files
        self._schema = to_arrow_schema(schema)
        self._headers = {
            name: column_to_header_name(name).lower()
            for name in schema.names
            if name not in BASE_COLUMNS
        }
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        """Push down supported header predicates and yield the rest for Spark to evaluate."""
        for predicate in filters:
            base_predicate = (
                predicate.child if isinstance(predicate, datasource.Not) else predicate
            )
            is_supported = isinstance(base_predicate, (*_COMPARISONS, *_OTHER_FILTERS))
            if (
                self._takes_filters
                and is_supported
                and base_predicate.attribute[0] in self._headers
            ):
                self._filters.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[WarcPartition]:
        """Bin-pack files or their splits into partitions, in descending order of file size."""
        filesystem, root = get_file_system(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_SUFFIXES)
            ]
        files.sort(key=lambda file: (-file.size, file.path))
        partitions, current_bytes = [WarcPartition([])], 0
        for split in chain.from_iterable(map(self._splits_of, files)):
            if (
                current_bytes
                and current_bytes + split.end - split.start > self._partition_bytes
            ):
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].splits.append(split)
            current_bytes += split.end - split.start
        return partitions

    def _splits_of(self, file: fs.FileInfo) -> list[Split]:
        split_bytes = self._partition_bytes if self._splits_files else max(file.size, 1)
        return [
            Split(file.path, start, min(start + split_bytes, file.size))
            for start in range(0, file.size, split_bytes)
        ]

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.splits)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 1024
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows_of(self, split: Split) -> Iterator[dict]:
        path, start, end = split
        include_blocks = not {"payload", "http_head"}.isdisjoint(self._schema.names)
        with get_file_system(self._path)[0].open_input_file(path) as file:
            archive = open_split(file, start, end)
            is_whole_file = end - start == file.size()
            try:
                for position, headers, block in records.scan_records(
                    archive, self._passes, include_blocks
                ):
                    row = {
                        name: headers.get(header)
                        for name, header in self._headers.items()
                    }
                    row.update(
                        file=path,
                        position=position if is_whole_file else None,
                        headers=headers,
                    )
                    if include_blocks:
                        head, row["payload"] = records.split_http(headers, block)
                        row["http_head"] = (
                            None if head is None else head.decode("latin-1")
                        )
                    yield row
            except records.WarcFormatError as error:
                raise records.WarcFormatError(f"{path}: {error}") from error

    def _passes(self, headers: Headers) -> bool:
        return all(self._holds(predicate, headers) for predicate in self._filters)

    def _holds(self, predicate: datasource.Filter, headers: Headers) -> bool | None:
        """Evaluate a predicate with SQL three-valued logic, treating a missing header as null."""
        if isinstance(predicate, datasource.Not):
            result = self._holds(predicate.child, headers)
            return None if result is None else not result
        value = headers.get(self._headers[predicate.attribute[0]])
        if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
            return (value is None) == isinstance(predicate, datasource.IsNull)
        if isinstance(predicate, datasource.EqualNullSafe):
            return value == predicate.value
        if value is None:
            return None
        if isinstance(predicate, datasource.In):
            return value in predicate.value or (
                None if None in predicate.value else False
            )
        return _COMPARISONS[type(predicate)](value, predicate.value)


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each row as a record: its header columns, then ``http_head`` and ``payload``.

    Files are renamed to their final paths only when the job commits, so readers never see output
    from failed or duplicate task attempts.
    """

    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Archives:
        filesystem, output_dir = get_file_system(self._path)
        filesystem.create_dir(output_dir)
        encoded_records = chain.from_iterable(map(self._encode_batch, iterator))
        staged_paths = []
        for first_record in encoded_records:
            suffix = _SUFFIXES[self._level > 0]
            staged_paths.append(
                f"{output_dir}/part-{uuid.uuid4().hex}{suffix}{_UNCOMMITTED_SUFFIX}"
            )
            with filesystem.open_output_stream(
                staged_paths[-1], None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(encoded_records, None)
                ):
                    bytes_written += file.write(record)
        return Archives(staged_paths)

    def commit(self, messages: list[Archives]) -> None:
        filesystem, output_dir = get_file_system(self._path)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(_UNCOMMITTED_SUFFIX))

    def _encode_batch(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded_columns = {*BASE_COLUMNS, "content_length"}
        header_names = {
            name: column_to_header_name(name)
            for name in batch.schema.names
            if name not in excluded_columns
        }
        for start in range(0, len(batch), _ROWS_PER_STEP):
            for row in batch.slice(start, _ROWS_PER_STEP).to_pylist():
                yield self._encode(row, header_names)

    def _encode(self, row: dict, header_names: dict[str, str]) -> bytes:
        headers = [
            (header, row[name])
            for name, header in header_names.items()
            if row[name] is not None
        ]
        head = row.get("http_head")
        block = row.get("payload") or b""
        if head is not None:
            block = head.encode("latin-1") + b"\r\n\r\n" + block
        record = records.encode_record(headers, block)
        return (
            records.encode_gzip_member(record, self._level) if self._level else record
        )
