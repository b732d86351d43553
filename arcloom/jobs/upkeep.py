"""Maintenance jobs: verify a stored graph, or compact many small ones into one pair of tables."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arcloom.graph import EDGE_COLUMNS, VERTEX_COLUMNS, Graph
from arcloom.operators.integrity import GraphStore, check_graphs, verify_graphs
from arcloom.operators.joins import lookup
from arcloom.operators.keyed import last_by
from arcloom.sources import files
from arcloom.sources.manifests import manifest_body, read_manifest
from arcloom.sources.scratch import materialize, temporary_tables
from arcloom.sources.stored import cluster_by_key, publish, write_table


def compact_store(manifests: DataFrame, store: GraphStore, folder: str) -> Graph:
    """Compact the latest intact graph of each file into one stored graph keyed by ``file_id``.

    ``<folder>/damaged`` lists the files that have manifests but no intact one, and
    ``<folder>/leftover`` lists the tables that no selected manifest references. Nothing is deleted.
    """
    latest_per_file = last_by(["file_id"], ["written_at", "manifest_id"])
    with temporary_tables(manifests.sparkSession):
        latest = materialize(
            latest_per_file(check_graphs(manifests, store).filter("intact"))
        )

        corrupt_files = (
            manifests.select("file_id").distinct().join(latest, "file_id", "left_anti")
        )
        write_table(corrupt_files, f"{folder}/damaged")
        referenced = latest.selectExpr(
            "explode(array(vertex_table, edge_table)) AS table_id"
        ).distinct()
        write_table(
            store.tables.join(referenced, "table_id", "left_anti"), f"{folder}/leftover"
        )

        def select_latest_rows(
            df: DataFrame, table_type: str, schema: Mapping[str, str]
        ) -> DataFrame:
            table_refs = latest.selectExpr(
                "file_id", "manifest_id", f"{table_type}_table AS table_id"
            )
            return lookup(df, table_refs, "table_id").select(
                "file_id", "manifest_id", *schema
            )

        compacted = Graph(
            select_latest_rows(store.vertices, "vertex", VERTEX_COLUMNS),
            select_latest_rows(store.edges, "edge", EDGE_COLUMNS),
        )
        return publish(cluster_by_key(compacted, "file_id"), folder)


def verify_graph(spark: SparkSession, manifest_path: str) -> Row:
    """Verify the graph referenced by a manifest file and return its ``verify_graphs`` row.

    Missing or unreadable tables are reported in the result. Only an incomplete manifest raises.
    """
    paths = read_manifest(spark, manifest_path)
    vertex_table, vertices = _load_store_table(spark, 1, paths[0], VERTEX_COLUMNS)
    edge_table, edges = _load_store_table(
        spark, 1 + (paths[0] != paths[1]), paths[1], EDGE_COLUMNS
    )
    store = GraphStore(vertex_table.union(edge_table).distinct(), vertices, edges)
    ids = spark.sql("SELECT 0L AS manifest_id, 0L AS file_id")
    with temporary_tables(spark):
        report = verify_graphs(
            ids.withColumn("body", F.lit(manifest_body(*paths))), store
        )
        return report.drop(*ids.columns).first()


def _load_store_table(
    spark: SparkSession, table_id: int, path: str, schema: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return a table's metadata (empty if missing) and rows (empty unless ``schema`` matches)."""
    null_columns = ", ".join(
        f"{dtype}(NULL) AS {name}" for name, dtype in schema.items()
    )
    rows = spark.sql(f"SELECT {null_columns} LIMIT 0")
    fields = F.lit(None)
    exists = files.exists(spark, path)
    table = _try_read_table(spark, path) if exists else None
    if table is not None:
        fields = F.array(
            *(F.struct(F.lit(name), F.lit(dtype)) for name, dtype in table.dtypes)
        )
        rows = table if dict(table.dtypes) == schema else rows
    metadata = spark.range(table_id, table_id + exists).select(
        F.col("id").alias("table_id"),
        F.lit(path).alias("path"),
        fields.cast("array<struct<name: string, type: string>>").alias("fields"),
    )
    return metadata, rows.selectExpr(f"{table_id}L AS table_id", *schema)


def _try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the Parquet table at ``path``, or ``None`` if a full scan fails."""
    try:
        table = spark.read.parquet(files.escape_glob(path))
        table.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError):
        return None
    return table
