"""Topic classification of unlabelled vertices by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.iteration import Adjacency, iterate
from arcloom.functions.columns import double, exprs
from arcloom.graph import Graph, symmetrize_links
from arcloom.operators.degrees import link_degrees
from arcloom.operators.joins import join_endpoint_attributes
from arcloom.sources.scratch import materialize

# Fixed-point scale for evidence (units per seed label), so that sums and ties are exact.
UNITS_PER_LABEL = 1 << 36


def classify_vertices(
    graph: Graph, labels: DataFrame, n_steps: int = 5, damping: float = 0.85
) -> DataFrame:
    """Predict ``(id, topic, confidence)`` for each vertex with no topic in ``labels (id, topic)``.

    Labels propagate over the simple graph, damped at each hop and normalized by the endpoint
    degrees so that hubs do not dominate their neighbours (Zhou et al., 2004). ``confidence`` is
    the predicted topic's share of the vertex's evidence. A vertex that receives no evidence falls
    back to the most frequent topic, with that topic's share of the labels as its confidence.
    """
    known_labels = labels.filter("topic IS NOT NULL").join(
        graph.vertices, "id", "left_semi"
    )
    seeds = materialize(
        known_labels.selectExpr("id", "topic", f"{UNITS_PER_LABEL}L AS seed")
    )
    links = materialize(graph.links())
    edges = join_endpoint_attributes(
        symmetrize_links(links), link_degrees(links), "degree"
    ).selectExpr(
        "src",
        "dst",
        f"{double(damping)} / sqrt(double(src_degree) * dst_degree) AS strength",
    )
    evidence_aggs = exprs(
        "sum(IF(own, seed, 0)) AS seed",
        "sum(IF(own, seed, ceil(evidence * strength))) AS evidence",
    )
    with Adjacency(edges) as adjacency:
        evidence = iterate(
            seeds.selectExpr("*", "seed AS evidence"),
            lambda state, _: adjacency.send(state)
            .groupBy("id", "topic")
            .agg(*evidence_aggs),
            max_steps=n_steps,
        )

    top_topic_aggs = exprs(
        "min(struct(-evidence, topic)).topic AS topic",
        "max(evidence) / sum(evidence) AS confidence",
    )
    prior = (
        seeds.groupBy("topic")
        .agg(F.expr("count(*) AS evidence"))
        .agg(*top_topic_aggs)
        .first()
    )
    unlabelled = graph.vertices.select("id").join(seeds, "id", "left_anti")
    return unlabelled.join(
        evidence.groupBy("id").agg(*top_topic_aggs), "id", "left"
    ).select(
        "id",
        F.coalesce("topic", F.lit(prior.topic)).alias("topic"),
        F.coalesce("confidence", F.lit(prior.confidence)).alias("confidence"),
    )
