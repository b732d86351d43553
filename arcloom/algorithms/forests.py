"""Aggregations over the subtrees and root paths of a forest, in O(log depth) steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arcloom.functions.columns import exprs
from arcloom.operators.joins import lookup, union_by_name
from arcloom.sources.scratch import materialize, save


class Forest:
    """A forest of ``(id, parent)`` nodes, where roots have a null parent.

    ``by`` lists the grouping columns that distinguish multiple forests.

    Uses binary lifting: each node's ancestors are stored at strides 1, 2, 4, etc. Every distance is
    a unique sum of distinct strides, so one step per stride reaches each ancestor exactly once.
    """

    def __init__(self, nodes: DataFrame, by: Sequence[str] = ()) -> None:
        self.nodes, self._by = materialize(nodes), by
        self._strides: list[DataFrame] = []
        ancestors = self.nodes.filter("parent IS NOT NULL").selectExpr(
            *by, "id", "parent AS above"
        )
        while (stride := save(ancestors, n="count(*)"))["n"]:
            self._strides.append(stride.rows)
            next_ancestors = stride.rows.toDF(*by, "above", "further")
            joined = lookup(stride.rows, next_ancestors, ["above", *by])
            ancestors = joined.selectExpr(*by, "id", "further AS above")

    def over_subtrees(self, values: DataFrame, **aggs: str) -> DataFrame:
        """Aggregate each named column (sum, min or max) over each node and its descendants."""
        for stride in self._strides:
            messages = values.join(stride, [*self._by, "id"], "left").selectExpr(
                *self._by,
                *aggs,
                "explode(nvl2(above, array(id, above), array(id))) AS id",
            )
            values = self._folded(messages, aggs)
        return materialize(values.select(*self._by, "id", *aggs))

    def over_root_paths(self, values: DataFrame, **aggs: str) -> DataFrame:
        """Aggregate each named column (sum, min or max) over each node and its ancestors."""
        self_links = self.nodes.selectExpr(*self._by, "id", "id AS above")
        for stride in self._strides:
            ancestors = values.selectExpr(*self._by, "id AS above", *aggs)
            messages = lookup(
                union_by_name(self_links, stride), ancestors, ["above", *self._by]
            )
            values = self._folded(messages, aggs)
        return materialize(values.select(*self._by, "id", *aggs))

    def _folded(self, df: DataFrame, aggs: dict[str, str]) -> DataFrame:
        agg_exprs = (f"{func}({name}) AS {name}" for name, func in aggs.items())
        return df.groupBy(*self._by, "id").agg(*exprs(*agg_exprs))
