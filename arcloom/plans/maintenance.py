"""Jobs that update, repair, split or export the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.graph import VERTEX_COLUMNS, Graph
from arcloom.jobs.export import export_lists, export_network
from arcloom.jobs.traffic import ComponentStore, EdgeStore
from arcloom.operators import editing, modules
from arcloom.plans.inputs import resolve_output_folder
from arcloom.sources.scratch import materialize
from arcloom.sources.stored import publish
from arcloom.sources.tables import read_stored_graph, read_table


def export_network_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the graph to the network file ``<output>/graph.net`` and return its numbered lines."""
    path = f"{resolve_output_folder(spark, output)}/graph.net"
    return export_network(read_stored_graph(spark, data_dir), path)


def export_adjacency_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write adjacency lists to ``<output>/lists.net`` and return one line per source."""
    path = f"{resolve_output_folder(spark, output)}/lists.net"
    return export_lists(read_table(spark, data_dir, "graph_edges"), path)


def upsert_edge_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the link feed into a stored copy of the edge table, counting each event once."""
    store = EdgeStore(spark, resolve_output_folder(spark, output))
    store.seed(read_table(spark, data_dir, "graph_edges"))
    store.merge(read_table(spark, data_dir, "link_feed"))
    return store.edges()


def update_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store connected components, update them from the link feed, and return old and new labels."""
    store = ComponentStore(spark, resolve_output_folder(spark, output))
    store.seed(read_stored_graph(spark, data_dir))
    store.merge(read_table(spark, data_dir, "link_feed"))
    return store.labels().toDF("id", "old_component", "new_component")


def apply_vertex_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the vertex edits, publish the graph, and return each vertex's status."""
    edits = read_table(spark, data_dir, "vertex_edits")
    edited = editing.apply_vertex_edits(read_stored_graph(spark, data_dir), edits)
    vertices, edges = _publish_with_report(edited, resolve_output_folder(spark, output))
    report = vertices.join(
        editing.count_incident_edges(edges, "n_edges"), "id", "left"
    ).fillna(0)
    return report.select("id", "name", "module", "n_edges", "status")


def adopt_dangling_ends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add missing edge endpoints as vertices, publish the graph, and report which were added."""
    repaired = editing.add_missing_endpoints(read_stored_graph(spark, data_dir))
    return _publish_with_report(repaired, resolve_output_folder(spark, output)).vertices


def extract_topic_subgraphs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one renumbered subgraph per topic, and return their edges."""
    labels = read_table(spark, data_dir, "vertex_labels")
    subgraphs = editing.build_topic_subgraphs(
        read_stored_graph(spark, data_dir), labels
    )
    return publish(subgraphs, resolve_output_folder(spark, output)).edges


def contract_modules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Contract each module to a single vertex, publish the graph, and return its edges."""
    contracted = modules.contract_modules(read_stored_graph(spark, data_dir))
    edges = publish(contracted, resolve_output_folder(spark, output)).edges
    return edges.selectExpr(
        "src AS src_module", "dst AS dst_module", "n_edges", "exitw"
    )


def _publish_with_report(graph: Graph, folder: str) -> Graph:
    """Publish a graph without its report-only vertex columns, but keep them in the result."""
    report = materialize(graph.vertices)
    return Graph(
        report,
        publish(Graph(report.select(*VERTEX_COLUMNS), graph.edges), folder).edges,
    )
