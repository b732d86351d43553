"""Reducers that return one row per key. Each can be reapplied to its own output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs

Merge = Callable[[DataFrame], DataFrame]


def first_by(keys: list[str], order: list[str]) -> Merge:
    """Return a reducer that deduplicates by ``keys``, keeping the first row in ``order``."""
    return _deduplicate_by("min_by", keys, order)


def last_by(keys: list[str], order: list[str]) -> Merge:
    """Return a reducer that deduplicates by ``keys``, keeping the last row in ``order``."""
    return _deduplicate_by("max_by", keys, order)


def _deduplicate_by(agg_func: str, keys: list[str], order: list[str]) -> Merge:
    agg_expr = f"{agg_func}(struct(*), struct({', '.join(order)})) AS winner"
    return lambda df: df.groupBy(*keys).agg(F.expr(agg_expr)).select("winner.*")


def sum_by(keys: list[str]) -> Merge:
    """Return a reducer that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in df.columns if name not in keys
        )
        return df.groupBy(*keys).agg(*exprs(*sum_exprs)).select(*df.columns)

    return merge
