"""Line grammar of the network text format, as Spark SQL over a column named ``text``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Section header keywords, grouped by the type of line the section contains.
VERTEX_SECTIONS = ("vertices",)
PAIR_SECTIONS = ("arcs", "edges")
LIST_SECTIONS = ("arcslist", "edgeslist")
EDGE_SECTIONS = PAIR_SECTIONS + LIST_SECTIONS
KNOWN_SECTIONS = VERTEX_SECTIONS + EDGE_SECTIONS
UNDIRECTED_SECTIONS = ("edges", "edgeslist")

# Java regexes for each line type. In Java, "." does not match U+0085, U+2028 or U+2029, and "\d"
# and "\s" are ASCII only. Possessive quantifiers keep matching linear and prevent a stack
# overflow on lists with millions of targets.
BLANK_LINE = r"\A[ \t]*+\z"
HEADER_LINE = r"\A\*([A-Za-z]++).*+\z"
COUNT_LINE = r"\A(?i)\*vertices[ \t]++(\d++)\z"
VERTEX_LINE = r'\A[ \t]*+(\d++)[ \t]++"(?=.*+\z)(.*)"'
PAIR_LINE = r"\A[ \t]*+\d++[ \t]++\d++(?:[ \t]++-?(?:\d++\.?\d*+|\.\d++))?[ \t]*+\z"
LIST_LINE = r"\A\s*+[+-]?\d++(?:\s++[+-]?\d++)++\s*+\z"
LONE_TOKEN_LINE = r"\A\s*+\S*+\s*+\z"
LINE_BREAK = r"[\r\n\x{85}\x{2028}\x{2029}]"


def in_section(keywords: tuple[str, ...]) -> str:
    """Return a SQL predicate that checks whether ``section`` is one of ``keywords``."""
    return f"section IN ({', '.join(map(repr, keywords))})"


def _matches(pattern: str) -> str:
    return f"text RLIKE r'{pattern}'"


def _extract_group(pattern: str, group: int = 1) -> str:
    # Unlike regexp_extract, this returns null on no match, so downstream casts do not throw.
    return f"get(regexp_extract_all(text, r'{pattern}', {group}), 0)"


# Keywords are ASCII. lower() also works, but takes seconds per executor to load Unicode tables.
_LOWERCASE_KEYWORD = f"translate({_extract_group(HEADER_LINE)}, '{ascii_uppercase}', '{ascii_lowercase}')"
KEYWORD = f"IF(startswith(text, '*'), {_LOWERCASE_KEYWORD}, NULL)"
KIND = f"""
    CASE WHEN startswith(text, '%') THEN 'comment'
         WHEN startswith(text, '*') AND {_matches(HEADER_LINE)} THEN 'header'
         WHEN {_matches(BLANK_LINE)} THEN 'blank'
         ELSE 'data' END"""

VERTEX_COUNT = f"try_cast({_extract_group(COUNT_LINE)} AS bigint)"
VERTEX_ID = (
    f"IF(is_valid_utf8(text), try_cast({_extract_group(VERTEX_LINE)} AS bigint), NULL)"
)
VERTEX_NAME = _extract_group(VERTEX_LINE, 2)

# A line with a negative weight still matches as a pair, so the specific error can be reported.
IS_PAIR = _matches(PAIR_LINE)
IS_LIST = _matches(LIST_LINE)
IS_LONE_TOKEN = _matches(LONE_TOKEN_LINE)
TOKENS = r"regexp_extract_all(text, r'\S++', 0)"

# The expressions below expect a ``tokens`` column, produced by TOKENS from a matching line.
PAIR_IDS = "try_cast(slice(tokens, 1, 2) AS array<bigint>)"
PAIR_WEIGHT = "CAST(get(tokens, 2) AS double)"
PAIR_IS_SIGNED = "coalesce(startswith(get(tokens, 2), '-'), false)"
LIST_IDS = "try_cast(tokens AS array<bigint>)"


def has_no_overflow(ids: str) -> str:
    """Return SQL checking that ``ids`` is an array with no overflow nulls, which sort first."""
    return f"get(sort_array({ids}), 0) IS NOT NULL"
