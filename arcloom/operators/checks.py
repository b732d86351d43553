"""Format checks as queries: each returns all offending rows instead of stopping at the first.

The checks take the result of ``parse_lines`` and return violations with the columns
``(file_id, pos, line_no, record_no, text, code, severity, vertex_id, bad_id, message)``. The four
columns about the line are null for a fault of the whole file. ``vertex_id`` is an id that is
declared twice, and ``bad_id`` is that or the line's first id that is out of range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.operators.joins import lookup, union_by_name
from arcloom.operators.records import IS_LIST_LINE, LINE_CHECKS, declared_vertices
from arcloom.operators.sections import vertex_count

_IS_OUT_OF_RANGE = "least(src, array_min(targets)) < 1 OR greatest(src, array_max(targets)) > n_vertices"
# An adjacency list line may precede the vertices header, in which case N is not yet known.
MAY_DANGLE = (
    f"({IS_LIST_LINE} AND src IS NOT NULL AND (NOT counted OR {_IS_OUT_OF_RANGE}))"
)

_BAD_ID_EXPR = """
    CASE WHEN fault = 'VERTEX_RANGE' THEN id
         WHEN fault = 'ENDPOINT_RANGE' THEN IF(src BETWEEN 1 AND n_vertices, targets[0], src) END"""
_ID_RANGE_EXPR = "coalesce('[1,' || n_vertices || ']', 'any range, as no *Vertices header stands above')"

_LOCATION_COLUMNS = ("pos", "line_no", "record_no")
_LINE_LOCATION_EXPRS = (*_LOCATION_COLUMNS, "make_valid_utf8(text) AS text")
_FILE_LOCATION_EXPRS = (
    *(f"bigint(NULL) AS {name}" for name in _LOCATION_COLUMNS),
    "string(NULL) AS text",
)


def _build_violations(
    df: DataFrame,
    location_exprs: tuple[str, ...],
    code: str,
    message: str,
    severity: str = "error",
    vertex_id: str = "NULL",
    bad_id: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        "file_id",
        *location_exprs,
        f"{code} AS code",
        f"'{severity}' AS severity",
        f"bigint({vertex_id}) AS vertex_id",
        f"bigint({bad_id}) AS bad_id",
        f"{message} AS message",
    )


def find_invalid_lines(parsed: DataFrame, *codes: str) -> DataFrame:
    """Return line-level errors matching ``codes``, or all of them if no codes are given."""
    when_clauses = (
        f"WHEN '{code}' THEN '{check.message}'" for code, check in LINE_CHECKS.items()
    )
    invalid_lines = parsed.filter(
        F.col("fault").isin(*codes) if codes else "fault IS NOT NULL"
    )
    message = f"format_string(CASE fault {' '.join(when_clauses)} END, {_BAD_ID_EXPR}, {_ID_RANGE_EXPR})"
    return _build_violations(
        invalid_lines, _LINE_LOCATION_EXPRS, "fault", message, bad_id=_BAD_ID_EXPR
    )


def unknown_sections(parsed: DataFrame) -> DataFrame:
    """Return section headers that do not use one of the five supported keywords."""
    return find_invalid_lines(parsed, "UNKNOWN_SECTION")


def orphan_lines(parsed: DataFrame) -> DataFrame:
    """Return data lines that precede their file's first header."""
    return find_invalid_lines(parsed, "ORPHAN_LINE")


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Return count, vertex and edge lines with invalid syntax or numeric overflow."""
    return find_invalid_lines(parsed, "BAD_VERTEX_COUNT", "BAD_VERTEX", "BAD_EDGE")


def negative_weights(parsed: DataFrame) -> DataFrame:
    """Return otherwise well-formed pair lines that have a negative weight."""
    return find_invalid_lines(parsed, "NEGATIVE_WEIGHT")


def vertex_range_check(parsed: DataFrame) -> DataFrame:
    """Return vertex lines whose id is outside 1..N."""
    return find_invalid_lines(parsed, "VERTEX_RANGE")


def find_dangling_list_lines(parsed: DataFrame) -> DataFrame:
    """Return warnings for list lines with an endpoint outside 1..N. Conversion keeps these edges."""
    candidates = parsed.filter(MAY_DANGLE)
    vertex_counts = (
        vertex_count(parsed)
        .filter("n_vertices IS NOT NULL")
        .select("file_id", "n_vertices")
    )
    dangling = lookup(candidates.drop("n_vertices"), vertex_counts, "file_id").filter(
        _IS_OUT_OF_RANGE
    )
    first_bad_id = (
        "filter(array_prepend(targets, src), n -> n < 1 OR n > n_vertices)[0]"
    )
    message = f"'The list gives an edge whose end ' || {first_bad_id} || ' is outside ' || {_ID_RANGE_EXPR}"
    return _build_violations(
        dangling,
        _LINE_LOCATION_EXPRS,
        "'ENDPOINT_RANGE'",
        message,
        "warning",
        bad_id=first_bad_id,
    )


def endpoint_range_check(parsed: DataFrame) -> DataFrame:
    """Report endpoints outside 1..N as errors on pair lines and warnings on list lines."""
    return union_by_name(
        find_invalid_lines(parsed, "ENDPOINT_RANGE"), find_dangling_list_lines(parsed)
    )


def find_missing_vertex_headers(
    parsed: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Return files with no vertices header, including empty files that appear only in ``listed``."""
    keywords = parsed.select("file_id", "keyword")
    if listed is not None:
        keywords = keywords.unionByName(
            listed.select("file_id"), allowMissingColumns=True
        )
    header_flags = keywords.groupBy("file_id").agg(
        F.expr("bool_or(keyword <=> 'vertices') AS found")
    )
    message = "'The file has no *Vertices header'"
    return _build_violations(
        header_flags.filter("NOT found"),
        _FILE_LOCATION_EXPRS,
        "'MISSING_VERTICES'",
        message,
    )


def vertex_section_check(
    parsed: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Return violations for files that do not have exactly one vertices header."""
    return union_by_name(
        find_invalid_lines(parsed, "REPEATED_VERTICES"),
        find_missing_vertex_headers(parsed, listed),
    )


def duplicate_vertices(parsed: DataFrame) -> DataFrame:
    """Return ids declared more than once in a file, even if the names match."""
    duplicates = (
        declared_vertices(parsed).groupBy("file_id", "id").count().filter("count > 1")
    )
    message = "concat('Vertex ', id, ' is declared ', count, ' times')"
    return _build_violations(
        duplicates,
        _FILE_LOCATION_EXPRS,
        "'DUPLICATE_VERTEX'",
        message,
        vertex_id="id",
        bad_id="id",
    )


def find_errors(parsed: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return all errors in all files. A file is valid if and only if it has no errors."""
    return union_by_name(
        find_invalid_lines(parsed),
        find_missing_vertex_headers(parsed, listed),
        duplicate_vertices(parsed),
    )


def find_violations(parsed: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Return all errors and warnings."""
    return union_by_name(find_errors(parsed, listed), find_dangling_list_lines(parsed))


def get_first_violation(violations: DataFrame) -> DataFrame:
    """Return the first error that blocks conversion of each file.

    Precedence is the earliest invalid line, then a missing header, then the smallest duplicate id.
    """
    first_error_expr = "min_by(struct(*), struct(pos IS NULL, pos, vertex_id)) AS first"
    return (
        violations.filter("severity = 'error'")
        .groupBy("file_id")
        .agg(F.expr(first_error_expr))
        .select("first.*")
    )


def with_line_numbers(first_violations: DataFrame, parsed: DataFrame) -> DataFrame:
    """Populate the line and record numbers of one violation per file by counting lines up to it."""
    end_positions = first_violations.filter("pos IS NOT NULL").selectExpr(
        "file_id", "pos AS end"
    )
    prefix_lines = lookup(
        parsed.select("file_id", "pos", "kind"), end_positions, "file_id"
    ).filter("pos <= end")
    line_numbers = prefix_lines.groupBy("file_id").agg(
        *exprs("count(*) AS line_no", "count_if(kind <> 'comment') AS record_no")
    )
    unnumbered = first_violations.drop("line_no", "record_no")
    return unnumbered.join(line_numbers, "file_id", "left").select(
        *first_violations.columns
    )
