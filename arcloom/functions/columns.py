"""Small helpers for writing column expressions as Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, so that ``agg`` can be used like ``selectExpr``."""
    return [F.expr(expression) for expression in expressions]


def double(value: float | None) -> str:
    """Return SQL for a double literal or null. A bare ``0.5`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def plogp(value: str) -> str:
    """Return SQL for ``x * log2(x)``, defined as 0 at ``x = 0``."""
    return f"IF(({value}) > 0, ({value}) * log2({value}), 0D)"


def percent_decode(url: str) -> str:
    """Return SQL that percent-decodes a file URL, preserving plus signs."""
    return f"url_decode(replace({url}, '+', '%2B'))"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"
