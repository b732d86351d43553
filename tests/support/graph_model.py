"""Single-machine reference implementations for validating the distributed graph algorithms."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq

from tests.support.compare import collect_sorted_rows

Edge = tuple[int, int, float]


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read an input table as a sorted list of tuples."""
    return collect_sorted_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def read_valid_link_events(data_dir: str) -> list[tuple]:
    """Return ``(src, dst, event_at)`` for each valid event in the link feed."""
    return [
        (src, dst, event_at)
        for _, src, dst, weight, event_at, _ in read_table_rows(data_dir, "link_feed")
        if None not in (src, dst) and (weight is None or 0 <= weight < math.inf)
    ]


def _plogp(value: float) -> float:
    return value * math.log2(value) if value > 0 else 0.0


class SmallGraph:
    """In-memory weighted directed graph. Edges with an unknown endpoint are dropped."""

    def __init__(self, ids: Iterable[int], edges: Iterable[Edge]) -> None:
        self.ids = sorted(ids)
        self.targets = {vertex: {} for vertex in self.ids}
        self.neighbours = {vertex: set() for vertex in self.ids}
        self.edges = [
            edge
            for edge in edges
            if edge[0] in self.targets and edge[1] in self.targets
        ]
        for src, dst, weight in self.edges:
            self.targets[src][dst] = weight
            if src != dst:
                self.neighbours[src].add(dst)
                self.neighbours[dst].add(src)

    @classmethod
    def read(cls, data_dir: str) -> SmallGraph:
        ids = (row[0] for row in read_table_rows(data_dir, "graph_vertices"))
        return cls(ids, read_table_rows(data_dir, "graph_edges"))

    def hops(self, source: int, adjacency: dict | None = None) -> dict[int, int]:
        distances, queue = {source: 0}, [source]
        for vertex in queue:
            for target in (adjacency or self.targets)[vertex]:
                if target not in distances:
                    distances[target] = distances[vertex] + 1
                    queue.append(target)
        return distances

    def path_counts(self, source: int) -> dict[int, int]:
        hops = self.hops(source)
        counts = Counter({source: 1})
        for vertex in hops:
            for target in self.targets[vertex]:
                counts[target] += counts[vertex] * (hops[target] == hops[vertex] + 1)
        return counts

    def costs(self, source: int) -> dict[int, float]:
        settled, queue = {}, [(0.0, source)]
        while queue:
            cost, vertex = heapq.heappop(queue)
            if vertex not in settled:
                settled[vertex] = cost
                for target, weight in self.targets[vertex].items():
                    heapq.heappush(queue, (cost + weight, target))
        return settled

    def components(self) -> dict[int, int]:
        labels = {}
        for vertex in self.ids:
            if vertex not in labels:
                labels |= dict.fromkeys(self.hops(vertex, self.neighbours), vertex)
        return labels

    def cores(self) -> dict[int, int]:
        remaining = {
            vertex: set(neighbours) for vertex, neighbours in self.neighbours.items()
        }
        core_numbers, k = {}, 0
        while remaining:
            vertex = min(remaining, key=lambda candidate: len(remaining[candidate]))
            core_numbers[vertex] = k = max(k, len(remaining[vertex]))
            for neighbour in remaining.pop(vertex):
                remaining[neighbour].remove(vertex)
        return core_numbers

    def spanning_forest(self) -> list[Edge]:
        weights = defaultdict(float)
        for src, dst, weight in self.edges:
            weights[min(src, dst), max(src, dst)] += weight
        trees = {vertex: {vertex} for vertex in self.ids}
        forest_edges = []
        for lo, hi in sorted(weights, key=lambda edge: (-weights[edge], edge)):
            if hi not in trees[lo]:
                forest_edges.append((lo, hi, weights[lo, hi]))
                merged_tree = trees[lo] | trees[hi]
                trees |= dict.fromkeys(merged_tree, merged_tree)
        return forest_edges

    def steps(self) -> list[Edge]:
        out_weights = {
            vertex: sum(targets.values()) for vertex, targets in self.targets.items()
        }
        return [
            (src, dst, 0.85 * w / out_weights[src])
            for src, dst, w in self.edges
            if w > 0
        ]

    def pagerank(self) -> dict[int, float]:
        """Solve directly for the stationary distribution of the full transition matrix."""
        n_vertices = len(self.ids)
        vertex_index = {vertex: i for i, vertex in enumerate(self.ids)}
        transitions = np.zeros((n_vertices, n_vertices))
        for src, dst, probability in self.steps():
            transitions[vertex_index[dst], vertex_index[src]] = probability
        transitions += (1 - transitions.sum(axis=0)) / n_vertices
        scores = np.linalg.solve(
            np.eye(n_vertices) - transitions + 1, np.ones(n_vertices)
        )
        return dict(zip(self.ids, scores.tolist()))

    def module_flows(self, modules: dict[int, int]) -> tuple[dict, dict, float]:
        """Return per-module flows and exit flows, and the two-level map equation code length."""
        scores = self.pagerank()
        flows = defaultdict(float)
        exit_flows = defaultdict(float)
        for vertex, score in scores.items():
            flows[modules[vertex]] += score
        for src, dst, probability in self.steps():
            exit_flows[modules[src]] += (
                scores[src] * probability * (modules[src] != modules[dst])
            )
        code_length = _plogp(sum(exit_flows.values())) - sum(
            map(_plogp, scores.values())
        )
        code_length += sum(
            _plogp(exit_flows[m] + flows[m]) - 2 * _plogp(exit_flows[m]) for m in flows
        )
        return flows, exit_flows, code_length

    def modularity(self, modules: dict[int, int]) -> float:
        internal_degree, volumes = 0, Counter()
        for vertex, neighbours in self.neighbours.items():
            volumes[modules[vertex]] += len(neighbours)
            internal_degree += sum(
                modules[vertex] == modules[neighbour] for neighbour in neighbours
            )
        total_degree = volumes.total()
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )
