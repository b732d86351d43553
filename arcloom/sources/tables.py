"""The input tables of a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.graph import Graph
from arcloom.sources import files

SCHEMAS = {
    "net_lines": "file_id bigint, pos bigint, text string",
    "net_files": (
        "file_id bigint, path string, network string, exported_at timestamp, received_at timestamp"
    ),
    "net_uploads": "upload_id bigint, path string, received_at timestamp, content binary",
    "manifests": "manifest_id bigint, file_id bigint, written_at timestamp, body string",
    "graph_vertices": "id bigint, name string, module bigint",
    "graph_edges": "src bigint, dst bigint, exitw double",
    "link_feed": (
        "event_id bigint, src bigint, dst bigint, weight double, "
        "event_at timestamp, received_at timestamp"
    ),
    "vertex_edits": (
        "edit_id bigint, id bigint, name string, module bigint, "
        "removed boolean, edited_at timestamp"
    ),
    "vertex_labels": "id bigint, topic string, holdout boolean",
    "landmarks": "id bigint",
    "store_tables": (
        "table_id bigint, path string, written_at timestamp, "
        "fields array<struct<name: string, type: string>>"
    ),
    "store_vertices": "table_id bigint, id bigint, name string, module bigint",
    "store_edges": "table_id bigint, src bigint, dst bigint, exitw double",
}

BYTES_PER_CORE_AND_BATCH = 256 << 20

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the files at ``path``, regardless of age, in micro-batches sized to the cluster."""
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    # File streams require a folder or a glob, so use a glob to also support single-file tables.
    folder, separator, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(folder + separator + "{" + name.replace(",", r"\,") + "}")


def read_stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Read a graph from the ``graph_vertices`` and ``graph_edges`` tables."""
    return Graph(
        read_table(spark, data_dir, "graph_vertices"),
        read_table(spark, data_dir, "graph_edges"),
    )
