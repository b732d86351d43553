"""Running aggregates, row numbering and top-N without moving a whole group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.operators.joins import lookup
from arcloom.sources.scratch import materialize, save

BLOCK_BITS = 16

_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}

AggregateSpecs = Mapping[str, tuple[str, str]]


def with_prefix_aggregates(
    rows: DataFrame,
    group_col: str,
    position_col: str,
    aggs: AggregateSpecs,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group (an exclusive prefix scan).

    ``aggs`` maps each output column to a function (``sum``, ``min`` or ``max``) and the SQL
    expression to aggregate. Rows are ordered by ``position_col``, a bigint unique within the group.

    A plain window would sort a whole group in one task. Instead, each window covers one block of
    ``2 ** block_bits`` positions and is combined with the totals of the preceding blocks. Those
    are computed recursively from one row per block, so no window exceeds the block size,
    regardless of group size or gaps between positions. The rows are shuffled once.
    """
    block_col = f"{position_col}_block"
    blocked = rows.selectExpr(
        "*", f"shiftright({position_col}, {block_bits}) AS {block_col}"
    )
    block_totals = save(
        _aggregate_totals(blocked, [group_col, block_col], aggs),
        most_per_group=f"least(count(*), max({block_col}) - min({block_col}) + 1)",
    )

    carry_aggs = {f"{name}_carry": (func, name) for name, (func, _) in aggs.items()}
    if block_totals["most_per_group"] <= 1 << block_bits:
        prefixes = _apply_prefix_window(
            block_totals.rows, [group_col], block_col, carry_aggs
        )
    else:
        prefixes = with_prefix_aggregates(
            block_totals.rows, group_col, block_col, carry_aggs, block_bits
        )
    prefixes = prefixes.selectExpr(group_col, block_col, *carry_aggs).dropna(
        "all", subset=list(carry_aggs)
    )

    combined_exprs = (
        f"{_COMBINE_TEMPLATES[func].format(name, f'{name}_carry')} AS {name}"
        for name, (func, _) in aggs.items()
    )
    return (
        _apply_prefix_window(blocked, [group_col, block_col], position_col, aggs)
        .join(prefixes, [group_col, block_col], "left")
        .selectExpr(*rows.columns, *combined_exprs)
    )


def _aggregate_totals(
    rows: DataFrame, keys: list[str], aggs: AggregateSpecs
) -> DataFrame:
    # Spark would sort all rows to compute the min or max of a struct. These values are sparse,
    # so grouping by them first lets a hash aggregation collapse all the other rows.
    min_max_inputs = [
        f"{expr} AS {name}" for name, (func, expr) in aggs.items() if func != "sum"
    ]
    sum_exprs = [
        f"sum({expr}) AS {name}" for name, (func, expr) in aggs.items() if func == "sum"
    ]
    preaggregated = rows.groupBy(*keys, *exprs(*min_max_inputs)).agg(
        *exprs("count(*)", *sum_exprs)
    )
    return preaggregated.groupBy(*keys).agg(
        *exprs(*(f"{func}({name}) AS {name}" for name, (func, _) in aggs.items()))
    )


def _apply_prefix_window(
    rows: DataFrame, keys: list[str], position_col: str, aggs: AggregateSpecs
) -> DataFrame:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"(PARTITION BY {', '.join(keys)} ORDER BY {position_col} {frame})"
    return rows.selectExpr(
        "*",
        *(
            f"{func}({expr}) OVER {window} AS {name}"
            for name, (func, expr) in aggs.items()
        ),
    )


def sort_with_positions(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by the unique key ``order`` and add a partition id ``part`` and a row id ``place``.

    Both increase with the sort order, and row ids are consecutive within a partition. The result
    is materialized because range partition boundaries are sampled and could otherwise differ
    between evaluations.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number column ``name``, sorted by ``order`` within each ``by`` group.

    The ``by`` columns must be non-null. Rows are sorted in parallel, and each partition is offset
    by the number of rows that precede it.
    """
    ordered = sort_with_positions(rows, [*by, *order])
    partition_stats = ordered.groupBy("part").agg(
        *exprs("count(*) AS n", "max(place) AS last")
    )
    # This unpartitioned window sees one row per shuffle partition, regardless of data size.
    offsets = partition_stats.selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - last AS shift"
    )
    numbered = ordered.join(F.broadcast(offsets), "part").selectExpr(
        *rows.columns, f"place + shift AS {name}"
    )
    if not by:
        return numbered
    group_offsets = numbered.groupBy(*by).agg(F.expr(f"min({name}) - 1 AS before"))
    return lookup(numbered, group_offsets, by).selectExpr(
        *rows.columns, f"{name} - before AS {name}"
    )


def explode_range(
    rows: DataFrame, end_col: str, name: str, run_length: int = 1 << 18
) -> DataFrame:
    """Explode each row into one row per value of ``name`` from 1 to ``end_col``, inclusive.

    Ranges are split into chunks of ``run_length`` and repartitioned across all cores, so a large
    range is generated in parallel. Otherwise Spark would process the few input rows in one task.
    """
    chunks = rows.filter(f"{end_col} > 0").selectExpr(
        "*", f"explode(sequence(1L, {end_col}, {run_length}L)) AS run_start"
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    sequence_expr = (
        f"sequence(run_start, least(run_start + {run_length - 1}, {end_col}))"
    )
    return repartitioned.selectExpr(
        *rows.columns, f"explode({sequence_expr}) AS {name}"
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order``, with their rank as ``place``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``limit`` rows
    for a hot key.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order}) AS place"
    )
    return rows.selectExpr("*", rank_expr).filter(f"place <= {limit}")
