"""Deterministic sampling of a bounded number of training examples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from arcloom.llm.runtime import store
from arcloom.operators.joins import lookup
from arcloom.operators.ordering import top_n_per_group
from arcloom.sources.scratch import MaterializedTable


def sample_ids(
    ids_df: DataFrame, limit: int, by: Sequence[str] = ()
) -> MaterializedTable:
    """Sample the ``limit`` rows with the smallest ``doc_id`` hash from each ``by`` group.

    A hash threshold first filters each group map-side to slightly more than ``limit`` rows, so the
    input of the task that ranks a group does not grow with the corpus size.
    """
    stratum_expr = f"xxhash64({', '.join(['0', *by])}) AS stratum"
    hash_expr = f"(xxhash64(doc_id) / {2**64}D + 0.5D) AS draw"
    hashed_ids = store(ids_df.selectExpr("*", stratum_expr, hash_expr))
    with_counts_df = lookup(
        hashed_ids.rows, hashed_ids.rows.groupBy("stratum").count(), "stratum"
    )
    candidates_df = with_counts_df.filter(
        f"draw * count <= {limit + 6 * math.isqrt(limit) + 30}"
    )
    sample = store(
        top_n_per_group(candidates_df, ["stratum"], "draw, doc_id", limit).select(
            *ids_df.columns
        )
    )
    hashed_ids.discard()
    return sample
