"""A collection of network files, parsed once and validated per file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.graph import Graph
from arcloom.operators import checks
from arcloom.operators.assembly import assemble_graphs, merge_edges, mirror_edges
from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.operators.records import declared_vertices, parse_lines, union_edges
from arcloom.operators.sections import vertex_count
from arcloom.sources.scratch import materialize


def materialize_parsed_lines(lines: DataFrame, numbered: bool = False) -> DataFrame:
    """Materialize the output of ``parse_lines`` for jobs that read it several times.

    Raw text is retained only for headers and lines that a check may report.
    """
    text = F.expr(
        f"IF(kind = 'header' OR fault IS NOT NULL OR {checks.MAY_DANGLE}, text, NULL)"
    )
    parsed = parse_lines(lines, numbered).drop("header_pos", "section_no")
    return materialize(parsed.withColumn("text", text))


@dataclass(frozen=True)
class Networks:
    """The ``parsed`` lines of a set of files, with one validation result per file in ``verdicts``.

    A result contains ``n_vertices`` if the file is valid, and otherwise the columns of its first
    violation. All graph views below include valid files only.
    """

    parsed: DataFrame
    verdicts: DataFrame

    @classmethod
    def from_lines(
        cls, lines: DataFrame, listed_files: DataFrame | None = None
    ) -> Networks:
        """Parse and validate ``(file_id, pos, text)``.

        Files in ``listed_files`` that have no lines are treated as empty.
        """
        parsed = materialize_parsed_lines(lines)
        first_violations = checks.get_first_violation(
            checks.find_errors(parsed, listed_files)
        )
        results = first_violations.join(
            vertex_count(parsed), "file_id", "full"
        ).selectExpr(
            *first_violations.columns,
            "IF(code IS NULL, n_vertices, NULL) AS n_vertices",
        )
        return cls(parsed, materialize(results))

    def only(self, files: DataFrame) -> Networks:
        """Filter the collection to the ``file_id`` values in ``files``."""
        return Networks(self.parsed, self.verdicts.join(files, "file_id", "left_semi"))

    def valid(self) -> DataFrame:
        """Return ``(file_id, n_vertices)`` for files that passed validation."""
        return self.verdicts.filter("code IS NULL").select("file_id", "n_vertices")

    def rejected(self) -> DataFrame:
        """Return the first violation of each invalid file."""
        first_violations = self.verdicts.filter("code IS NOT NULL").drop(
            "n_vertices", "severity"
        )
        return checks.with_line_numbers(first_violations, self.parsed)

    def declared(self) -> DataFrame:
        """Return the explicitly declared vertices."""
        return lookup(
            declared_vertices(self.parsed), self.valid(), "file_id", "left_semi"
        )

    def raw_edges(self, mirrored: bool = False) -> DataFrame:
        """Return unmerged edges. With ``mirrored``, ``*Edges`` sections emit both directions."""
        edges = union_edges(lookup(self.parsed, self.valid(), "file_id", "left_semi"))
        return mirror_edges(edges) if mirrored else edges

    def edges(self, mirrored: bool = False) -> DataFrame:
        """Return merged edges as ``(file_id, src, dst, exitw)``."""
        return merge_edges(self.raw_edges(mirrored))

    def graphs(self, mirrored: bool = False) -> Graph:
        """Return the vertex and edge tables, keyed by ``file_id``."""
        return assemble_graphs(self.declared(), self.raw_edges(mirrored), self.valid())

    def bounded_edges(self) -> DataFrame:
        """Return merged edges with ``n_vertices`` and a ``sound`` flag (both endpoints in 1..N)."""
        edges = lookup(union_edges(self.parsed), self.valid(), "file_id")
        return merge_edges(edges, "n_vertices").selectExpr(
            "*", "least(src, dst) >= 1 AND greatest(src, dst) <= n_vertices AS sound"
        )

    def triplets(self) -> DataFrame:
        """Return merged edges with their endpoint names, which are null for ids outside 1..N.

        Names of implicit vertices are derived inline, so the cost does not depend on N.
        """
        edges = self.bounded_edges()
        named_edges = join_endpoint_attributes(
            edges, self.declared(), "name", by=["file_id"], how="left"
        )
        name_exprs = (
            f"IF({endpoint} BETWEEN 1 AND n_vertices, coalesce({endpoint}_name, string({endpoint})), NULL)"
            f" AS {endpoint}_name"
            for endpoint in ("src", "dst")
        )
        return named_edges.selectExpr("file_id", "src", "dst", "exitw", *name_exprs)
