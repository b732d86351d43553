"""Classify and number the lines of each file, and assign them to sections.

Every function takes ``lines`` with the columns ``(file_id, pos, text)``, in any row order, where
``pos`` is unique within a file and increases in line order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions import grammar
from arcloom.functions.columns import exprs
from arcloom.operators.joins import lookup
from arcloom.operators.ordering import BLOCK_BITS, with_prefix_aggregates
from arcloom.sources.scratch import MaterializedTable, materialize, save

# Headers are broadcast only if their estimated size is within this threshold.
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_HEADER = 96

_SECTION_CONTEXT_COLUMNS = (
    "section",
    "header_pos",
    "section_no",
    "counted",
    "n_vertices",
)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (comment, blank, header or data) and, for headers, the lowercase ``keyword``."""
    return lines.selectExpr(
        "*", f"{grammar.KIND} AS kind", f"{grammar.KEYWORD} AS keyword"
    )


def drop_comments(lines: DataFrame) -> DataFrame:
    """Drop comments and blank lines, which are ignored in every section."""
    return lines.filter(f"{grammar.KIND} IN ('header', 'data')")


def section_headers(lines: DataFrame) -> DataFrame:
    """Return all headers as ``(file_id, pos, section, text)``, including unknown keywords."""
    candidates = lines.filter("startswith(text, '*')")
    headers = candidates.selectExpr(
        "file_id", "pos", f"{grammar.KEYWORD} AS section", "text"
    )
    return headers.filter("section IS NOT NULL")


def vertex_count(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, n_headers, n_vertices)`` for each file with a vertices header.

    ``n_vertices`` comes from the first vertices header and is null if that header is malformed.
    """
    headers = section_headers(lines).filter("section = 'vertices'")
    return headers.groupBy("file_id").agg(
        *exprs(
            "count(*) AS n_headers",
            f"min_by({grammar.VERTEX_COUNT}, pos) AS n_vertices",
        )
    )


def with_section_context(lines: DataFrame, numbered: bool = True) -> DataFrame:
    """Annotate each line with section context derived from the preceding lines.

    In addition to ``kind`` and ``keyword``, this adds:

    - ``section``, ``header_pos`` and ``section_no`` of the nearest preceding header (for a header
      line, the previous header);
    - ``counted``, whether a vertices header precedes the line, and the first one's ``n_vertices``;
    - ``line_no``, the 1-based line number, and ``record_no``, which excludes comments. Both are
      null unless ``numbered`` is true.

    This shuffles the lines once. The shuffle is avoided when ``numbered`` is false and the headers
    are small enough to broadcast, as they are for a typical large file.
    """
    if numbered:
        return _section_context_by_blocks(lines)
    headers = save(
        section_headers(lines).selectExpr(
            "* EXCEPT (text)", f"{grammar.VERTEX_COUNT} AS n"
        ),
        count="count(*)",
        size=f"coalesce(sum({BYTES_PER_HEADER} + length(section)), 0)",
    )
    can_broadcast = headers["size"] <= MAX_BROADCAST_BYTES
    annotated = (
        _section_context_by_broadcast(lines, headers)
        if can_broadcast
        else _section_context_by_blocks(lines)
    )
    return annotated.withColumns(
        dict.fromkeys(["line_no", "record_no"], F.expr("bigint(NULL)"))
    )


def _section_context_by_broadcast(
    lines: DataFrame, headers: MaterializedTable
) -> DataFrame:
    """Add section context by binary search over each file's broadcast header positions."""
    sorted_headers = "sort_array(collect_list(struct(pos, section)))"
    header_index = headers.rows.groupBy("file_id").agg(
        *exprs(
            f"{sorted_headers}.pos AS starts",
            f"{sorted_headers}.section AS sections",
            "min(IF(section = 'vertices', struct(pos, n), NULL)) AS first_count",
        )
    )
    joined = lines.join(F.broadcast(header_index), "file_id", "left").selectExpr(
        "*", "0 AS above"
    )
    for bit in reversed(range(headers["count"].bit_length())):
        step_expr = f"IF(get(starts, above + {(1 << bit) - 1}) < pos, {1 << bit}, 0)"
        joined = joined.withColumn("above", F.expr(f"above + {step_expr}"))
    # The generator stops predicate pushdown from copying the whole search into downstream filters.
    context_expr = """inline(array(struct(
        get(sections, above - 1) AS section,
        get(starts, above - 1) AS header_pos,
        bigint(above) AS section_no,
        (first_count.pos < pos) <=> true AS counted,
        IF(first_count.pos < pos, first_count.n, NULL) AS n_vertices)))"""
    annotated = classify_lines(joined.selectExpr(*lines.columns, context_expr))
    return annotated.select(
        *lines.columns, "kind", "keyword", *_SECTION_CONTEXT_COLUMNS
    )


def _section_context_by_blocks(lines: DataFrame) -> DataFrame:
    classified = classify_lines(lines).selectExpr(
        "*",
        "IF(keyword IS NOT NULL, struct(pos, keyword), NULL) AS as_header",
        f"IF(keyword = 'vertices', struct(pos, {grammar.VERTEX_COUNT} AS n), NULL) AS as_count",
        "IF(startswith(text, '%'), 0, 1) AS as_record",
    )
    aggregates = {
        "n_lines": ("sum", "1"),
        "n_records": ("sum", "as_record"),
        "n_headers": ("sum", "IF(as_header IS NULL, 0, 1)"),
        "last_header": ("max", "as_header"),
        "first_count": ("min", "as_count"),
    }
    return with_prefix_aggregates(classified, "file_id", "pos", aggregates).selectExpr(
        *lines.columns,
        "kind",
        "keyword",
        "last_header.keyword AS section",
        "last_header.pos AS header_pos",
        "n_headers AS section_no",
        "first_count IS NOT NULL AS counted",
        "first_count.n AS n_vertices",
        "n_lines + 1 AS line_no",
        "IF(kind = 'comment', NULL, n_records + 1) AS record_no",
    )


def line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``record_no``; the latter skips comments and is null for them."""
    return with_section_context(lines).select(*lines.columns, "line_no", "record_no")


def assign_sections(lines: DataFrame) -> DataFrame:
    """Return data lines with ``section`` and ``header_pos``, both null before the first header."""
    data_lines = with_section_context(lines, numbered=False).filter("kind = 'data'")
    return data_lines.select(*lines.columns, "section", "header_pos")


def sectioned_records(lines: DataFrame) -> DataFrame:
    """Return data lines with their line and record numbers, section and header line number.

    The text is shuffled once, by block, and joined with aggregates of the preceding blocks.
    """
    block_lines = classify_lines(lines).selectExpr(
        "*", f"shiftright(pos, {BLOCK_BITS}) AS block"
    )
    window = "OVER (PARTITION BY file_id, block ORDER BY pos ROWS UNBOUNDED PRECEDING)"
    header_expr = "IF(kind = 'header', struct(line_no, keyword), NULL)"
    return (
        block_lines.repartition("file_id", "block")
        .join(_compute_block_prefixes(block_lines), ["file_id", "block"], "left")
        .selectExpr(
            "*",
            f"coalesce(lines_above, 0) + count(*) {window} AS line_no",
            f"coalesce(records_above, 0) + count_if(kind <> 'comment') {window} AS record_no",
        )
        .selectExpr(
            "*", f"coalesce(max({header_expr}) {window}, header_above) AS header"
        )
        .filter("kind = 'data'")
        .selectExpr(
            "file_id",
            "line_no",
            "record_no",
            "header.keyword AS section",
            "header.line_no AS header_line_no",
            "text",
        )
    )


def _compute_block_prefixes(block_lines: DataFrame) -> DataFrame:
    """Compute the line count, record count and last header preceding each block.

    The first block of each file is omitted.
    """
    blocks = block_lines.groupBy("file_id", "block").agg(
        *exprs(
            "collect_list(pos) AS places",
            "count_if(kind <> 'comment') AS n_records",
            "max(IF(keyword IS NULL, NULL, struct(pos, keyword))) AS last",
        )
    )
    last_header = "struct(block, size(filter(places, pos -> pos <= last.pos)) AS line_no, last.keyword)"
    totals = blocks.selectExpr(
        "file_id",
        "block",
        "size(places) AS n",
        "n_records",
        f"nvl2(last, {last_header}, NULL) AS header",
    )
    aggregates = {
        "lines_above": ("sum", "n"),
        "records_above": ("sum", "n_records"),
        "last": ("max", "header"),
    }
    prefixes = with_prefix_aggregates(
        materialize(totals), "file_id", "block", aggregates
    )
    line_offsets = prefixes.selectExpr(
        "file_id", "block AS header_block", "lines_above AS before"
    )
    later_blocks = prefixes.filter("lines_above > 0").selectExpr(
        "*", "last.block AS header_block"
    )
    return lookup(
        later_blocks, line_offsets, ["file_id", "header_block"], "left"
    ).selectExpr(
        "file_id",
        "block",
        "lines_above",
        "records_above",
        "struct(before + last.line_no AS line_no, last.keyword) AS header_above",
    )


def section_index(lines: DataFrame) -> DataFrame:
    """Return one row per section with its position range and line counts."""
    # Emit each header twice: once to close the previous section and once to open its own.
    exploded = with_section_context(lines).selectExpr(
        "*", "explode(IF(kind = 'header', array(false, true), array(false))) AS opens"
    )
    sections = exploded.groupBy(
        *exprs("file_id", "section_no + int(opens) AS section_no")
    ).agg(
        *exprs(
            "max(pos) FILTER (WHERE opens) AS pos",
            "max(pos) FILTER (WHERE kind = 'header' AND NOT opens) AS next_pos",
            "max(keyword) FILTER (WHERE opens) AS section",
            "count_if(kind = 'data') AS n_data_lines",
            "count_if(kind IN ('comment', 'blank')) AS n_skipped",
        )
    )
    return sections.filter("section_no > 0").selectExpr(
        "* EXCEPT (n_data_lines, n_skipped)",
        f"{grammar.in_section(grammar.KNOWN_SECTIONS)} AS known",
        "n_data_lines",
        "n_skipped",
    )
