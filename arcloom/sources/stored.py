"""Read and write stored graphs: Parquet vertex and edge tables referenced by a manifest."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arcloom.errors import CannotOpenError, StoredGraphError
from arcloom.graph import EDGE_COLUMNS, VERTEX_COLUMNS, Graph
from arcloom.sources import files
from arcloom.sources.manifests import manifest_body, read_manifest


class GraphPaths(NamedTuple):
    """Paths to a stored graph's manifest, vertex table and edge table."""

    manifest: str
    vertices: str
    edges: str

    @classmethod
    def under(cls, folder: str) -> GraphPaths:
        """Return the default layout, with all three paths under ``folder``."""
        return cls(f"{folder}/manifest.json", f"{folder}/vertices", f"{folder}/edges")


def write_vertices(vertices: DataFrame, path: str) -> None:
    """Write a vertex table as Parquet. Fails if ``path`` exists."""
    _validate_schema(vertices, VERTEX_COLUMNS, path).write.mode(
        "errorifexists"
    ).parquet(path)


def write_edges(edges: DataFrame, path: str) -> None:
    """Write an edge table as Parquet, keeping its schema if empty. Fails if ``path`` exists."""
    _validate_schema(edges, EDGE_COLUMNS, path).write.mode("errorifexists").parquet(
        path
    )


def write_graph(
    graph: Graph, manifest: str, vertices_path: str, edges_path: str
) -> None:
    """Write the vertices, then the edges, then the manifest, overwriting any existing manifest.

    The manifest is written last, so readers that see it can rely on both tables being complete.
    Nothing is written if either table's path exists.
    """
    spark = graph.vertices.sparkSession
    files.require_absent(spark, vertices_path, edges_path)
    write_vertices(graph.vertices, vertices_path)
    write_edges(graph.edges, edges_path)
    files.write_text(spark, manifest, manifest_body(vertices_path, edges_path))


def load_vertices(spark: SparkSession, path: str) -> DataFrame:
    """Read a vertex table and validate its schema."""
    return _validate_schema(_read_parquet(spark, path), VERTEX_COLUMNS, path)


def load_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge table and validate its schema."""
    return _validate_schema(_read_parquet(spark, path), EDGE_COLUMNS, path)


def load_graph(spark: SparkSession, manifest: str) -> Graph:
    """Load a stored graph from its manifest path."""
    vertices_path, edges_path = read_manifest(spark, manifest)
    return Graph(load_vertices(spark, vertices_path), load_edges(spark, edges_path))


def cluster_by_key(graphs: Graph, key: str) -> Graph:
    """Sort each partition by the graph key, so that loading one graph skips most of the data."""
    return Graph(
        graphs.vertices.sortWithinPartitions(key, "id"),
        graphs.edges.sortWithinPartitions(key, "src"),
    )


def publish(graph: Graph, folder: str) -> Graph:
    """Write ``graph`` to ``folder`` and return it reloaded from its manifest."""
    paths = GraphPaths.under(folder)
    write_graph(graph, *paths)
    return load_graph(graph.vertices.sparkSession, paths.manifest)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write any DataFrame as Parquet and read it back. Fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise CannotOpenError(path)
    return spark.read.parquet(files.escape_glob(path))


def _validate_schema(
    df: DataFrame, required: Mapping[str, str], path: str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    missing = [
        f"{name} {dtype}"
        for name, dtype in required.items()
        if dtypes.get(name) != dtype
    ]
    if missing:
        raise StoredGraphError(f"Table {path} lacks the columns: {', '.join(missing)}")
    return df
