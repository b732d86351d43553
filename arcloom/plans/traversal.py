"""Jobs that traverse the stored graph: rankings, paths, distances and connectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.algorithms import (
    blocks,
    components,
    cores,
    distances,
    paths,
    ranking,
    reachability,
)
from arcloom.graph import Graph
from arcloom.plans.inputs import load_networks
from arcloom.sources.tables import read_stored_graph, read_table


def _load_graph_and_landmarks(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, DataFrame]:
    return read_stored_graph(spark, data_dir), read_table(spark, data_dir, "landmarks")


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each vertex."""
    graph = read_stored_graph(spark, data_dir)
    return graph.vertices.select("id", "name").join(ranking.pagerank(graph), "id")


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank (random walk with restart) from each landmark."""
    return ranking.personalized_pagerank(*_load_graph_and_landmarks(spark, data_dir))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's HITS hub and authority scores."""
    return ranking.hubs_and_authorities(read_stored_graph(spark, data_dir))


def landmark_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each landmark to every reachable vertex, with a path back."""
    return paths.landmark_hops(*_load_graph_and_landmarks(spark, data_dir))


def cheapest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted shortest-path cost from each landmark to every reachable vertex."""
    return paths.cheapest_paths(*_load_graph_and_landmarks(spark, data_dir))


def landmark_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betweenness centrality over the shortest paths from the landmarks."""
    return paths.landmark_betweenness(*_load_graph_and_landmarks(spark, data_dir))


def landmark_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subgraph within two hops of each landmark."""
    return paths.landmark_neighbourhoods(*_load_graph_and_landmarks(spark, data_dir))


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertex pairs within each distance from 1 to 12 hops."""
    return distances.hop_plot(read_stored_graph(spark, data_dir))


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the harmonic centrality of each vertex."""
    return distances.harmonic_centrality(read_stored_graph(spark, data_dir))


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's weakly connected components."""
    return components.weak_components(read_stored_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and each one's zone relative to the largest."""
    graph = read_stored_graph(spark, data_dir)
    return reachability.with_zones(graph, reachability.strong_components(graph))


def biconnected_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's bridges, articulation points and biconnected components."""
    return blocks.biconnected_blocks(read_stored_graph(spark, data_dir))


def components_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each valid network file, directly from its text."""
    return components.components_per_network(load_networks(spark, data_dir))


def maximum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximum-weight spanning tree for each connected component."""
    return components.maximum_spanning_forest(read_stored_graph(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's core number in the k-core decomposition."""
    return cores.core_numbers(read_stored_graph(spark, data_dir))
