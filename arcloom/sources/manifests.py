"""JSON manifests that reference a stored graph's vertex and edge tables, and their catalogues."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.errors import StoredGraphError
from arcloom.operators.joins import lookup
from arcloom.sources import files

# Manifest keys, in serialisation order.
VERTEX_KEY = "Vertex File"
EDGE_KEY = "Edge File"

MAX_MANIFEST_BYTES = 1 << 20

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MARK = "~"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def manifest_body(vertices_path: str, edges_path: str) -> str:
    """Return the manifest JSON, with both paths exactly as given."""
    return (
        json.dumps({VERTEX_KEY: vertices_path, EDGE_KEY: edges_path}, indent=4) + "\n"
    )


def read_manifest(spark: SparkSession, path: str) -> tuple[str, str]:
    """Read the vertex and edge table paths from the manifest file at ``path``."""
    content = files.read_bytes(spark, path, MAX_MANIFEST_BYTES + 1)
    if len(content) > MAX_MANIFEST_BYTES:
        raise StoredGraphError(f"{path} is too large to be a manifest")
    try:
        manifest = json.loads(content)
        table_paths = manifest[VERTEX_KEY], manifest[EDGE_KEY]
    except (ValueError, KeyError, TypeError) as error:
        raise StoredGraphError(f"Manifest {path} is not complete: {error!r}") from error
    if not all(
        isinstance(table_path, str) and table_path for table_path in table_paths
    ):
        raise StoredGraphError(
            f"Manifest {path} is not complete: it must hold two paths"
        )
    return table_paths


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each manifest's ``body``, adding ``complete``, ``vertex_path`` and ``edge_path``.

    A manifest is complete if its whole body is one strictly valid JSON object with a non-empty
    string under both keys. Both paths are null otherwise.
    """
    # Spark's JSON parser coerces any value to a string. Prefix every string literal, including
    # keys, with a marker to distinguish real strings from coerced values.
    marked_body = f"""regexp_replace(body, r'{_JSON_STRING}', '"{_MARK}$1"')"""
    keys = [f"`{_MARK}{key}`" for key in (VERTEX_KEY, EDGE_KEY)]
    schema = f"fields struct<{keys[0]}: string, {keys[1]}: string>, broken string"
    vertex_path, edge_path = (f"parsed.fields.{key}" for key in keys)
    # The parser also ignores trailing content after the first value. To reject it, require the
    # body to parse both as an object field and as the only element of an array.
    parsed = F.from_json(
        F.expr(f"""'{{"fields":' || {marked_body} || '}}'"""), schema, _STRICT_JSON
    )
    is_complete = f"""
        parsed.broken IS NULL AND json_array_length('[' || body || ']') = 1
        AND {vertex_path} LIKE '{_MARK}_%' AND {edge_path} LIKE '{_MARK}_%'"""
    return (
        manifests.withColumn("parsed", parsed)
        .selectExpr("*", f"coalesce({is_complete}, false) AS complete")
        .selectExpr(
            "* EXCEPT (parsed)",
            f"IF(complete, substring({vertex_path}, 2), NULL) AS vertex_path",
            f"IF(complete, substring({edge_path}, 2), NULL) AS edge_path",
        )
    )


def build_manifest_catalogue(manifests: DataFrame) -> DataFrame:
    """Parse ``(manifest_id, file_id, written_at, body)`` and flag each file's current manifest.

    The most recently written manifest is current, even if incomplete. Ties go to the highest ID.
    """
    latest = manifests.groupBy("file_id").agg(
        F.expr("max(struct(written_at, manifest_id)).manifest_id AS current_id")
    )
    return parse_manifests(lookup(manifests, latest, "file_id")).selectExpr(
        "* EXCEPT (body, current_id)", "manifest_id = current_id AS is_current"
    )
