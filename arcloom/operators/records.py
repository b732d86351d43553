"""Parse lines into vertex declarations, edges and validation errors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from arcloom.functions import grammar
from arcloom.functions.grammar import in_section
from arcloom.operators.sections import with_section_context

IS_VERTEX_LINE = f"(kind = 'data' AND {in_section(grammar.VERTEX_SECTIONS)})"
IS_PAIR_LINE = f"(kind = 'data' AND {in_section(grammar.PAIR_SECTIONS)})"
IS_LIST_LINE = f"(kind = 'data' AND {in_section(grammar.LIST_SECTIONS)})"
IS_UNKNOWN_LINE = f"(kind = 'data' AND NOT {in_section(grammar.KNOWN_SECTIONS)})"
_PRODUCES_EDGES = "(ids IS NOT NULL AND NOT signed)"


class LineCheck(NamedTuple):
    """A line-level validation rule: a SQL failure condition and an error message for the sender.

    The message may reference the offending id as ``%1$s`` and the valid id range as ``%2$s``.
    """

    condition: str
    message: str


# Checks are evaluated in order, and only the first failure is reported for each line.
LINE_CHECKS = {
    "UNKNOWN_SECTION": LineCheck(
        f"keyword NOT IN {grammar.KNOWN_SECTIONS}",
        "A header must be *Vertices, *Arcs, *Edges, *Arcslist or *Edgeslist",
    ),
    "REPEATED_VERTICES": LineCheck(
        "keyword = 'vertices' AND counted",
        "The file already has a *Vertices header",
    ),
    "BAD_VERTEX_COUNT": LineCheck(
        f"keyword <=> 'vertices' AND {grammar.VERTEX_COUNT} IS NULL",
        "*Vertices must be followed by the number of vertices and nothing else",
    ),
    "ORPHAN_LINE": LineCheck(
        "kind = 'data' AND section IS NULL",
        "Data stands above the first header",
    ),
    "BAD_VERTEX": LineCheck(
        f"{IS_VERTEX_LINE} AND id IS NULL",
        "Expected an id and a UTF-8 name in double quotes",
    ),
    "NEGATIVE_WEIGHT": LineCheck(
        "ids IS NOT NULL AND weight < 0",
        "A weight cannot be below zero",
    ),
    "BAD_EDGE": LineCheck(
        f"NOT {_PRODUCES_EDGES}"
        f" AND ({IS_PAIR_LINE} OR {IS_LIST_LINE} AND NOT {grammar.IS_LONE_TOKEN})",
        "Expected two ids and an optional plain decimal weight, or only ids in a list",
    ),
    "VERTEX_RANGE": LineCheck(
        "n_vertices IS NOT NULL AND id NOT BETWEEN 1 AND n_vertices",
        "Vertex %1$s is outside %2$s",
    ),
    "ENDPOINT_RANGE": LineCheck(
        f"{IS_PAIR_LINE} AND (NOT counted OR n_vertices IS NOT NULL"
        " AND (array_min(ids) < 1 OR array_max(ids) > n_vertices))",
        "The end %1$s is outside %2$s",
    ),
}


def parse_lines(lines: DataFrame, numbered: bool = False) -> DataFrame:
    """Parse each line of ``(file_id, pos, text)`` according to its section.

    Returns the columns of ``with_section_context`` plus the following, null where not applicable:

    - ``id`` and ``name`` of a well-formed vertex line;
    - ``src`` and ``targets`` of a well-formed pair or list line, and ``weight`` if specified;
    - ``fault``, an error code from ``LINE_CHECKS``.

    A line with out-of-range ids gets an error code, but is well-formed and keeps its values. Line
    numbering requires a shuffle, so set ``numbered`` only when a report needs line numbers.
    """
    section_lines = with_section_context(lines, numbered)
    has_edge_syntax = (
        f"{IS_PAIR_LINE} AND {grammar.IS_PAIR} OR {IS_LIST_LINE} AND {grammar.IS_LIST}"
    )
    # A generator such as inline blocks predicate pushdown. A filter would be pushed through a
    # plain projection, re-evaluating the pattern matching for every reference to these fields.
    fields_expr = f"""inline(array(struct(
        id,
        IF({grammar.has_no_overflow('numbers')}, numbers, NULL) AS ids,
        IF({IS_PAIR_LINE}, {grammar.PAIR_WEIGHT}, NULL) AS weight,
        {IS_PAIR_LINE} AND {grammar.PAIR_IS_SIGNED} AS signed)))"""
    error_cases = (
        f"WHEN {check.condition} THEN '{code}'" for code, check in LINE_CHECKS.items()
    )
    return (
        section_lines.selectExpr(
            "*",
            f"IF({IS_VERTEX_LINE}, {grammar.VERTEX_ID}, NULL) AS id",
            f"IF({has_edge_syntax}, {grammar.TOKENS}, NULL) AS tokens",
        )
        .selectExpr(
            "*",
            f"IF({IS_PAIR_LINE}, {grammar.PAIR_IDS}, {grammar.LIST_IDS}) AS numbers",
        )
        .selectExpr("* EXCEPT (id)", fields_expr)
        .selectExpr(
            *section_lines.columns,
            "id",
            f"IF(id IS NOT NULL, {grammar.VERTEX_NAME}, NULL) AS name",
            f"IF({_PRODUCES_EDGES}, ids[0], NULL) AS src",
            f"IF({_PRODUCES_EDGES}, slice(ids, 2, size(ids)), NULL) AS targets",
            f"IF({_PRODUCES_EDGES}, weight, NULL) AS weight",
            f"CASE {' '.join(error_cases)} END AS fault",
        )
    )


def parse_edge_candidates(classified: DataFrame) -> DataFrame:
    """Parse each data line as both a pair and a list, for use before its section is known.

    Adds ``pair_weight``, the weight as a pair line, and ``list_edges``, the edge count as a list
    line. Each is null if the line is malformed in that format.
    """
    is_unsigned_pair = f"{grammar.IS_PAIR} AND NOT {grammar.PAIR_IS_SIGNED}"
    is_pair = f"{is_unsigned_pair} AND {grammar.has_no_overflow(grammar.PAIR_IDS)}"
    is_list = f"{grammar.IS_LIST} AND {grammar.has_no_overflow(grammar.LIST_IDS)}"
    tokenized = classified.selectExpr(
        "*", f"IF(kind = 'data', {grammar.TOKENS}, NULL) AS tokens"
    )
    return tokenized.selectExpr(
        *classified.columns,
        f"IF({is_pair}, coalesce({grammar.PAIR_WEIGHT}, 1D), NULL) AS pair_weight",
        f"""CASE WHEN array_size(tokens) < 2 THEN 0L
                 WHEN {is_list} THEN array_size(tokens) - 1L END AS list_edges""",
    )


def declared_vertices(parsed: DataFrame) -> DataFrame:
    """Return ``(file_id, pos, id, name)`` for well-formed vertex lines.

    Duplicate and out-of-range ids are included.
    """
    well_formed = parsed.filter(f"{IS_VERTEX_LINE} AND id IS NOT NULL")
    return well_formed.select("file_id", "pos", "id", "name")


def union_edges(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the edges from all pair and list lines in one pass, keeping duplicates.

    ``pos`` identifies an edge's source line, and ``item_no`` its position within that line.
    ``weighted`` is true if ``exitw`` was specified rather than defaulted to 1. ``extra_cols``
    lists additional line columns to keep.
    """
    return parsed.selectExpr("*", "posexplode(targets) AS (item, dst)").selectExpr(
        "file_id",
        "pos",
        "item + 1L AS item_no",
        "section",
        *extra_cols,
        "src",
        "dst",
        "coalesce(weight, 1D) AS exitw",
        "weight IS NOT NULL AS weighted",
    )


def unweighted_edges(parsed: DataFrame) -> DataFrame:
    """Return the edges from two-field pair lines, each with weight 1."""
    return union_edges(parsed.filter(IS_PAIR_LINE)).filter("NOT weighted")


def weighted_edges(parsed: DataFrame) -> DataFrame:
    """Return the edges from pair lines that specify a weight as the third field."""
    return union_edges(parsed.filter(IS_PAIR_LINE)).filter("weighted")


def adjacency_edges(parsed: DataFrame) -> DataFrame:
    """Expand adjacency list lines into edges of weight 1 from the first id to each later id."""
    return union_edges(parsed.filter(IS_LIST_LINE))
