"""Local structure metrics for the stored graph: degrees, weights, triangles and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.algorithms import similarity, triangles
from arcloom.jobs.traffic import SourceSketches
from arcloom.operators import degrees, weights
from arcloom.plans.inputs import resolve_output_folder
from arcloom.sources.tables import read_stored_graph, read_table


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees and weighted degrees of every vertex, including isolated vertices."""
    return degrees.vertex_degrees(read_stored_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, for assessing heavy tails and degree assortativity."""
    return degrees.degree_distribution(read_stored_graph(spark, data_dir))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge opposite edges into undirected links and report which are reciprocal."""
    return weights.undirected_edges(read_table(spark, data_dir, "graph_edges"))


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities of a weighted random walk."""
    return weights.transition_probabilities(read_stored_graph(spark, data_dir))


def strongest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top three outgoing and incoming links by weight."""
    return weights.strongest_links(read_stored_graph(spark, data_dir))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate edge weight percentiles, for choosing a pruning threshold."""
    return weights.weight_percentiles(read_table(spark, data_dir, "graph_edges"))


def approx_distinct_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct source count per target in the feed, using stored daily sketches."""
    sketches = SourceSketches(spark, resolve_output_folder(spark, output))
    sketches.merge(read_table(spark, data_dir, "link_feed"))
    return sketches.distinct_sources()


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(read_stored_graph(spark, data_dir))


def link_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count common neighbours per link, to distinguish embedded links from local bridges."""
    return triangles.link_overlap(read_stored_graph(spark, data_dir))


def directed_motifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-vertex cycles and feed-forward loops, each with its minimum edge weight."""
    return triangles.directed_motifs(read_stored_graph(spark, data_dir))


def cocitation_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-citation network, linking vertices that the same sources point to."""
    return similarity.cocitation_network(read_stored_graph(spark, data_dir))


def similar_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices with nearly identical target sets, such as mirrors and aliases."""
    return similarity.similar_vertices(read_stored_graph(spark, data_dir))
