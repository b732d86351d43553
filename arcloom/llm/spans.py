"""Helpers for text spans: zero-based, half-open ``[start, end)`` intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from arcloom.functions.columns import exprs


def merge_spans(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each text, identified by ``keys``.

    Returns ``(*keys, spans, n_covered)``, with ``spans`` sorted by start offset.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans_df.selectExpr(
            *keys, "start", "end", f"IF(start <= {prev_max_end}, NULL, start) AS opens"
        )
        .selectExpr(*keys, "end", f"max(opens) OVER ({window_spec}) AS span_start")
        .groupBy(*keys, "span_start")
        .agg(*exprs("max(end) AS span_end"))
        .groupBy(*keys)
        .agg(
            *exprs(
                "sort_array(collect_list(struct(span_start AS start, span_end AS end))) AS spans",
                "sum(span_end - span_start) AS n_covered",
            )
        )
    )


def bind_sql_value(name: str, value: str, expression: str) -> str:
    """Return SQL that evaluates ``expression`` with ``name`` bound to ``value``.

    Inside a lambda, Spark re-evaluates an outer value for each element, which is quadratic for a
    long text with many spans. Binding the value ensures that it is evaluated only once.
    """
    return f"transform(array({value}), {name} -> {expression})[0]"
