"""Pure-Python reference parser and validator for a single small network file."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import takewhile
from string import ascii_letters, digits

UNICODE_LINE_BREAKS = set("\x85\u2028\u2029")
KEYWORDS = {"vertices", "arcs", "edges", "arcslist", "edgeslist"}


def _parse_integer(token: str, signed: bool = False) -> int | None:
    unsigned = token[1:] if signed and token[:1] in ("+", "-") else token
    if unsigned and set(unsigned) <= set(digits) and -(2**63) <= int(token) < 2**63:
        return int(token)
    return None


def _is_decimal(token: str) -> bool:
    without_point = token.replace(".", "", 1)
    return bool(without_point) and set(without_point) <= set(digits)


def _tokenize(line: str, separators: str = "\t") -> list[str]:
    normalized = line.translate(dict.fromkeys(map(ord, separators), " "))
    return [token for token in normalized.split(" ") if token]


def _parse_keyword(line: str) -> str:
    if not line.startswith("*") or UNICODE_LINE_BREAKS & set(line):
        return ""
    return "".join(takewhile(ascii_letters.__contains__, line[1:])).lower()


@dataclass
class Network:
    """A parsed file. ``faults`` lists its errors in order as ``(line_no, code, vertex_id)``."""

    n: int | None = None
    counted: bool = False
    declared: list[tuple[int, str]] = field(default_factory=list)
    raw_edges: list[tuple[int, int, float]] = field(default_factory=list)
    faults: list[tuple[int | None, str, int | None]] = field(default_factory=list)

    @classmethod
    def of(cls, lines: list[str]) -> Network:
        network = cls()
        keywords = [_parse_keyword(line) for line in lines]
        for index, line in enumerate(lines):
            if line.startswith("%") or not _tokenize(line):
                continue
            section = next(filter(None, reversed(keywords[:index])), None)
            error_code = (
                network._header(line)
                if keywords[index]
                else network._data(line, section)
            )
            if error_code:
                network.faults.append((index + 1, error_code, None))
        if not network.counted:
            network.faults.append((None, "MISSING_VERTICES", None))
        counts = Counter(vertex for vertex, _ in network.declared)
        network.faults += [
            (None, "DUPLICATE_VERTEX", v) for v in sorted(counts) if counts[v] > 1
        ]
        return network

    def vertices(self) -> list[tuple[int, str, int]]:
        names = dict(self.declared)
        return [
            (vertex, names.get(vertex, str(vertex)), vertex)
            for vertex in range(1, self.n + 1)
        ]

    def edges(self) -> list[tuple[int, int, float]]:
        weights = defaultdict(float)
        for src, dst, weight in self.raw_edges:
            weights[src, dst] += weight
        return [(*pair, weight) for pair, weight in weights.items()]

    def _outside(self, *ids: int) -> bool:
        return self.n is not None and not all(1 <= vertex <= self.n for vertex in ids)

    def _header(self, line: str) -> str | None:
        if _parse_keyword(line) != "vertices":
            return None if _parse_keyword(line) in KEYWORDS else "UNKNOWN_SECTION"
        if self.counted:
            return "REPEATED_VERTICES"
        count_text = line[len("*vertices") :]
        self.counted = True
        self.n = (
            _parse_integer(count_text.lstrip(" \t"))
            if count_text[:1] in (" ", "\t")
            else None
        )
        return "BAD_VERTEX_COUNT" if self.n is None else None

    def _data(self, line: str, section: str | None) -> str | None:
        if section not in KEYWORDS:
            return None if section else "ORPHAN_LINE"
        if section == "vertices":
            return self._vertex(line)
        return self._list(line) if section.endswith("list") else self._pair(line)

    def _vertex(self, line: str) -> str | None:
        id_text, _, remainder = line.partition('"')
        vertex = (
            _parse_integer(id_text.strip(" \t"))
            if id_text[-1:] in (" ", "\t")
            else None
        )
        if vertex is None or '"' not in remainder or UNICODE_LINE_BREAKS & set(line):
            return "BAD_VERTEX"
        self.declared.append((vertex, remainder.rpartition('"')[0]))
        return "VERTEX_RANGE" if self._outside(vertex) else None

    def _pair(self, line: str) -> str | None:
        tokens = _tokenize(line)
        endpoints = [_parse_integer(token) for token in tokens[:2]]
        weight = "".join(tokens[2:]) or "1"
        if (
            len(tokens) not in (2, 3)
            or None in endpoints
            or not _is_decimal(weight.removeprefix("-"))
        ):
            return "BAD_EDGE"
        if weight.startswith("-"):
            return "NEGATIVE_WEIGHT" if float(weight) < 0 else "BAD_EDGE"
        self.raw_edges.append((*endpoints, float(weight)))
        return (
            "ENDPOINT_RANGE" if not self.counted or self._outside(*endpoints) else None
        )

    def _list(self, line: str) -> str | None:
        ids = [
            _parse_integer(token, signed=True) for token in _tokenize(line, "\t\v\f")
        ]
        if len(ids) > 1 and None in ids:
            return "BAD_EDGE"
        self.raw_edges += [(ids[0], target, 1.0) for target in ids[1:]]
        return None
