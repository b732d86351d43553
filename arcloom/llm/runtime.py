"""Session helpers for text operators: Python tasks, intermediate tables and size-aware broadcasts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.operators.joins import lookup
from arcloom.sources.scratch import MaterializedTable, save
from arcloom.sources.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_python_tasks

BROADCAST_BYTES = 32 << 20
BYTES_PER_VALUE = 24
# Below this size, splitting a group costs more than processing it.
MIN_GROUP_LIMIT = 256

# By default Spark reads 4,096 rows, regardless of their size, into one array that grows by doubling.
READ_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"
TEXT_READ_BATCH_SIZE = 64
SMALL_BATCH_BYTES = 1 << 20

TEXT_EXPR = "coalesce(string(text), '') AS text"

_lock = threading.Lock()


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run a function from this library with ``applyInArrow``. The caller must bound group sizes."""

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    prepare_python_tasks(df.sparkSession)
    return df.groupBy(key).applyInArrow(apply, schema)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", TEXT_EXPR)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    with _lock:
        original_conf = {key: spark.conf.get(key, None) for key in values}
        to_restore = {
            key: old_value
            for key, old_value in original_conf.items()
            if old_value != values[key]
        }
        for key in to_restore:
            spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, old_value in to_restore.items():
            if old_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it completes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {conf_key: "true"})


def release_executor_heaps(spark: SparkSession) -> None:
    """Request JVM garbage collection to release unused executor heap, using one short task per core.

    Otherwise the heap stays at its peak size from an earlier shuffle, and Python worker memory is
    allocated on top of that.
    """
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(0, n_cores, 1, n_cores).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def store(df: DataFrame, **metrics: str) -> MaterializedTable:
    """Materialize ``df``, record its row count as ``n``, and clean up its shuffle files."""
    with shuffle_cleanup(df.sparkSession):
        return save(df, n="count(*)", **metrics)


def store_from_wide_rows(df: DataFrame, **metrics: str) -> MaterializedTable:
    """Release executor heaps, then ``store`` a query that scans wide rows such as full texts.

    Rows are read and passed to Python in small batches. User-configured batch sizes are preserved.
    """
    spark, overrides = df.sparkSession, {}
    if spark.conf.get(READ_BATCH_SETTING, None) is None:
        overrides[READ_BATCH_SETTING] = str(TEXT_READ_BATCH_SIZE)
    if spark.conf.get(BATCH_BYTES_SETTING, None) == str(BATCH_BYTES):
        overrides[BATCH_BYTES_SETTING] = str(SMALL_BATCH_BYTES)
    release_executor_heaps(spark)
    with session_settings(spark, overrides):
        return store(df, **metrics)


def join_stored_table(
    df: DataFrame, table: MaterializedTable, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a narrow materialized table, broadcasting the table if it is small.

    The table must hold only numbers and strings. Above ``BROADCAST_BYTES`` both sides are shuffled,
    using a join that allows skewed keys to be split.
    """
    n_bytes = table["n"] * len(table.rows.columns) * BYTES_PER_VALUE
    string_cols = [name for name, dtype in table.rows.dtypes if dtype == "string"]
    if string_cols and 0 < n_bytes <= BROADCAST_BYTES:
        n_bytes += table.rows.agg(
            F.sum(F.octet_length(F.concat_ws("", *string_cols)))
        ).first()[0]
    return lookup(
        df,
        F.broadcast(table.rows) if n_bytes <= BROADCAST_BYTES else table.rows,
        on,
        how,
    )


def get_group_size_limit(spark: SparkSession, n_rows: int, max_size: int) -> int:
    """Return the size at which to split a group, based on rows per partition, up to ``max_size``."""
    rows_per_partition = n_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max_size, max(rows_per_partition, MIN_GROUP_LIMIT))
