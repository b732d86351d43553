"""Join and union helpers for skewed data, where a hub vertex or huge file may be a hot key.

Adaptive Query Execution (AQE) splits a skewed join partition across tasks, but only if both sides
were shuffled specifically for that join and no downstream operator relies on its partitioning. An
upstream or downstream aggregation or join on the same key silently disables the optimization.
These joins apply a join-specific mask to the first key on both sides. The matches are unchanged,
but the partitioning is not shared with any other operator, so AQE can always split it. Spark still
broadcasts a side that is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, allowing AQE to split hot keys.

    Join keys must be integers or strings. ``how`` is inner, left, left_semi or left_anti.
    """
    return _masked_join(
        rows,
        table,
        [on] if isinstance(on, str) else on,
        how,
        _get_join_key_mask(rows, table),
    )


def join_endpoint_attributes(
    edges: DataFrame,
    vertices: DataFrame,
    *columns: str,
    ends: Sequence[str] = ("src", "dst"),
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join vertex ``columns`` onto each endpoint in ``ends``, prefixing them as in ``src_name``.

    An inner join drops edges with an endpoint missing from ``vertices``. ``by`` lists additional
    join keys that identify the graph when the inputs contain several.
    """
    # Reuse one mask for all endpoints so the vertices are shuffled or broadcast only once.
    joined = edges
    mask = _get_join_key_mask(edges, vertices)
    for endpoint in ends:
        prefixed_cols = (f"{column} AS {endpoint}_{column}" for column in columns)
        attributes = vertices.selectExpr(*by, f"id AS {endpoint}", *prefixed_cols)
        joined = _masked_join(joined, attributes, [*by, endpoint], how, mask)
    return joined


def _get_join_key_mask(rows: DataFrame, table: DataFrame) -> int:
    """Derive a join key mask from the column names of both sides.

    The mask differs between adjacent joins but is stable across iterations, so compiled code is
    reused.
    """
    return crc32(repr((rows.columns, table.columns)).encode())


def _masked_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, mask: int
) -> DataFrame:
    first_key, *other_keys = keys
    is_string_key = isinstance(table.schema[first_key].dataType, StringType)
    mask_op = f"|| '{mask}'" if is_string_key else f"^ {mask}L"
    conditions = [f"({first_key} {mask_op}) = (table_{first_key} {mask_op})"]
    conditions += [f"{key} = table_{key}" for key in other_keys]
    key_aliases = {key: f"table_{key}" for key in keys}
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())
