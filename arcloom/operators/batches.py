"""Look up the small subset of a large table's rows needed by a batch or frontier."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.operators.joins import lookup

# Maximum number of keys to broadcast, assuming two or three numeric columns per key.
BROADCAST_KEYS = 1_000_000
MAX_KEY_RANGES = 32


def join_with_auto_broadcast(
    table: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` to a narrow ``lookup_df`` with at most ``max_rows`` rows.

    Up to ``BROADCAST_KEYS`` rows, ``lookup_df`` is broadcast to avoid shuffling ``table``. Above
    that threshold, both sides are shuffled.
    """
    return lookup(
        table,
        F.broadcast(lookup_df) if max_rows <= BROADCAST_KEYS else lookup_df,
        on,
        how,
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` to ``keys``, whose columns must be integers.

    A few range predicates covering the keys are pushed down to the scan, which enables data
    skipping if the table is sorted.
    """
    keys = keys.dropna()
    n_keys = keys.count()
    if n_keys <= BROADCAST_KEYS:
        key_values = np.column_stack([column.to_numpy() for column in keys.toArrow()])
        range_predicates = (
            " AND ".join(
                map(
                    "{} BETWEEN {}L AND {}L".format,
                    keys.columns,
                    group.min(0),
                    group.max(0),
                )
            )
            for group in _split_key_ranges(key_values)
        )
        table = table.filter(" OR ".join(range_predicates) or "false")
    return join_with_auto_broadcast(
        table, keys.distinct(), n_keys, keys.columns, "left_semi"
    )


def _split_key_ranges(keys: np.ndarray) -> list[np.ndarray]:
    """Split keys into at most ``MAX_KEY_RANGES`` groups at the largest gaps in the first column."""
    keys = keys[np.argsort(keys[:, 0])]
    gaps = np.diff(keys[:, 0].astype(float))
    top_gap_indices = np.argsort(-gaps)[: MAX_KEY_RANGES - 1]
    return (
        np.split(keys, np.sort(top_gap_indices[gaps[top_gap_indices] > 0]) + 1)
        if len(keys)
        else []
    )
