"""Streaming exact deduplication of documents using keyed state.

For each digest, the state stores the id and locator (file and row) of the first document seen.
The state is backed by RocksDB, so it is bounded by disk, and it never expires, so duplicates are
detected however late they arrive. It stores no text. When a digest recurs, both texts are fetched
by their locators and compared byte for byte.

The state uses a built-in aggregation, so rows are partially aggregated before the shuffle. Even
for a text with billions of duplicates, the reducer receives only one row per map task.
"""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arcloom.functions.columns import exprs, percent_decode
from arcloom.llm.runtime import join_stored_table, session_settings, store
from arcloom.operators.joins import lookup, union_by_name
from arcloom.sources import files
from arcloom.sources.incremental import Table, TableSet
from arcloom.sources.tables import stream_parquet
from arcloom.sources.tasks import prepare_python_tasks
from arcloom.streaming.job import StreamJob

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LOCATOR_COLUMNS = ["file", "row"]

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Prevent each partition's state store from preallocating megabytes of unused disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_TABLES = {
    # Each input row joined with the state entry for its digest. ``variant`` is null if the two
    # texts match; on a digest collision it holds the row's normalised text.
    "sightings": Table(
        "doc_id bigint, digest string, file string, row bigint, "
        "first_id bigint, first_file string, first_row bigint, variant string"
    )
}


def select_with_locator(df: DataFrame, *columns: str) -> DataFrame:
    """Select the ``(file, row)`` locator and ``columns`` from a DataFrame read directly from Parquet."""
    file_expr = f"{percent_decode('_metadata.file_path')} AS file"
    return df.selectExpr(file_expr, "_metadata.row_index AS row", *columns)


def _ascii_lower(column: str) -> str:
    return (
        f"translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


class ExactDuplicateStore(StreamJob):
    """Groups documents in a Parquet stream whose texts are identical after ASCII lowercasing.

    Source files must not be moved or deleted, since they are reread to verify later matches.
    ``digest_digits`` is the number of SHA-256 hex digits to keep. Lowering it shrinks the state
    without changing the groups.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, store_dir: str, digest_digits: int = 64
    ) -> None:
        super().__init__(TableSet(spark, store_dir, _TABLES))
        self._digest_digits = digest_digits

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the RocksDB state store, overriding the session default."""
        prepare_python_tasks(stream.sparkSession)
        with session_settings(stream.sparkSession, ROCKSDB_STATE_CONFIG):
            return super().start(stream, **trigger)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the incoming rows with one row per digest that holds its state entry in ``first``."""

        @F.arrow_udf("string")
        def sha256(texts: pa.Array) -> pa.Array:
            digests = (
                hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts
            )
            return pa.array(digests, pa.string())

        digest = sha256(F.expr("binary(coalesce(text, ''))")).substr(
            1, self._digest_digits
        )
        incoming = (
            select_with_locator(stream, "doc_id", "text")
            .withColumn("digest", digest)
            .drop("text")
        )
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
        timestamped = incoming.withColumn("seen_at", F.current_timestamp())
        first_seen = F.expr("min(struct(seen_at, doc_id, file, row)) AS first")
        return union_by_name(incoming, timestamped.groupBy("digest").agg(first_seen))

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Record every incoming row, verifying the text of rows whose digest was already seen."""
        entries = (
            batch.filter("first IS NOT NULL")
            .select("digest", "first.*")
            .drop("seen_at")
        )
        state = entries.toDF("digest", "first_id", "first_file", "first_row")
        incoming = store(
            lookup(batch.filter("first IS NULL").drop("first"), state, "digest")
        ).rows
        is_first = F.expr("file = first_file AND row = first_row")
        candidates = incoming.filter(~is_first)

        texts = self._fetch(
            candidates.selectExpr("stack(2, file, row, first_file, first_row)")
        )
        first_texts = texts.toDF("first_file", "first_row", "first_text")
        text_pairs = lookup(
            candidates.join(texts, LOCATOR_COLUMNS),
            first_texts,
            ["first_row", "first_file"],
        )
        texts_match = f"text = first_text OR {_ascii_lower('text')} = {_ascii_lower('first_text')}"
        verified = text_pairs.selectExpr(
            "*", f"IF({texts_match}, NULL, {_ascii_lower('text')}) AS variant"
        )
        return {"sightings": union_by_name(verified, incoming.filter(is_first))}

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Return ``(file, row, text)`` for the given locators, reading only the referenced files."""
        unique_locators = store(locators.toDF(*LOCATOR_COLUMNS).distinct())
        paths = [
            files.escape_glob(row.file)
            for row in unique_locators.rows.select("file").distinct().collect()
        ]
        if not paths:
            return unique_locators.rows.selectExpr(*LOCATOR_COLUMNS, "'' AS text")
        docs = self.tables.spark.read.schema(DOCUMENT_SCHEMA).parquet(*paths)
        texts = select_with_locator(docs, "coalesce(text, '') AS text")
        return store(
            join_stored_table(texts, unique_locators, ["row", "file"], "left_semi")
        ).rows

    def result(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, first_id, digest, file, row)`` for every row.

        A group consists of the rows that matched the same state entry. The row with the largest id
        so far is kept, while ``first_id``, the id stored in the entry, never changes. Null texts
        are treated as empty, and long texts are compared in full. Null ids sort lowest, and only
        one of a set of duplicate rows is kept.
        """
        occurrences = self.tables.read("sightings").selectExpr(
            "*", "concat_ws(' ', first_file, first_row, variant) AS content"
        )
        groups = occurrences.groupBy("content").agg(
            *exprs("max(struct(doc_id, file, row)) AS keeper", "count(*) AS group_size")
        )
        return lookup(occurrences, groups, "content").selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "file = keeper.file AND row = keeper.row AS kept",
            "first_id",
            "digest",
            *LOCATOR_COLUMNS,
        )


def find_exact_duplicates(spark: SparkSession, path: str, store_dir: str) -> DataFrame:
    """Incrementally ingest new files from the Parquet table at ``path`` into ``store_dir``.

    Returns ``ExactDuplicateStore.result`` for all files processed so far.
    """
    return ExactDuplicateStore(spark, store_dir).catch_up(
        stream_parquet(spark, path, DOCUMENT_SCHEMA)
    )
