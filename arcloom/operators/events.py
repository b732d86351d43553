"""Validate link feed events: ``(event_id, src, dst, weight, event_at, received_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arcloom.operators.joins import join_endpoint_attributes

# Error code for an invalid event. Uses the same codes as line validation for network files.
EVENT_ERROR_EXPR = """
    CASE WHEN src IS NULL OR dst IS NULL OR isnan(weight) OR abs(weight) = double('inf')
         THEN 'BAD_EDGE'
         WHEN weight < 0 THEN 'NEGATIVE_WEIGHT' END"""
EVENT_WEIGHT_EXPR = "coalesce(weight, 1D)"


def get_valid_events(events: DataFrame) -> DataFrame:
    """Return events with non-null endpoints and a finite, non-negative weight, added as ``exitw``.

    A null weight defaults to 1. Events are not deduplicated.
    """
    return events.filter(f"{EVENT_ERROR_EXPR} IS NULL").selectExpr(
        "*", f"{EVENT_WEIGHT_EXPR} AS exitw"
    )


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return invalid events unchanged, with their error code added as ``verdict``."""
    return events.selectExpr("*", f"{EVENT_ERROR_EXPR} AS verdict").filter(
        "verdict IS NOT NULL"
    )


def validate_events(events: DataFrame, vertices: DataFrame) -> DataFrame:
    """Validate events, also checking that both endpoints exist in ``vertices``.

    Adds the result as ``verdict``, and sets ``exitw`` for ACCEPTED events.
    """
    known_ids = vertices.selectExpr("id", "true AS known")
    verdict_expr = f"coalesce({EVENT_ERROR_EXPR}, IF(src_known AND dst_known, 'ACCEPTED', 'ENDPOINT_RANGE'))"
    return (
        join_endpoint_attributes(events, known_ids, "known", how="left")
        .selectExpr(*events.columns, f"{verdict_expr} AS verdict")
        .selectExpr(
            "*", f"IF(verdict = 'ACCEPTED', {EVENT_WEIGHT_EXPR}, NULL) AS exitw"
        )
    )
