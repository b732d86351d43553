"""Read and decode network files uploaded as raw bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcloom.sources.folders import read_tree


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read small files under ``folder`` as ``(upload_id, path, content)``, numbered in path order.

    Unreadable files have null content.
    """
    whole_files = read_tree(spark, folder, piece_bytes=None)
    return whole_files.selectExpr("file_id AS upload_id", "path", "content")


def split_chunks_into_lines(chunks: DataFrame) -> DataFrame:
    """Split ``(file_id, start, content)`` into ``(file_id, pos, text)``, numbered from start + 1.

    Lines end at LF, CRLF or CR, and one byte-order mark (BOM) is stripped from the start of a file.
    Splitting is done in Latin-1, where each byte is one character, so ``text`` preserves the
    original bytes even if they are not valid UTF-8.
    """
    has_bom = "start = 0 AND substring(content, 1, 3) = X'EFBBBF'"
    latin1_text = f"decode(IF({has_bom}, substring(content, 4), content), 'ISO-8859-1')"
    lines_expr = (
        rf"regexp_extract_all({latin1_text}, r'(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)', 1)"
    )
    exploded = chunks.selectExpr(
        "file_id", "start", f"posexplode({lines_expr}) AS (place, line)"
    )
    return exploded.selectExpr(
        "file_id",
        "start + place + 1 AS pos",
        "CAST(encode(line, 'ISO-8859-1') AS string) AS text",
    )


def split_uploads_into_lines(uploads: DataFrame) -> DataFrame:
    """Split deduplicated uploads into lines. ``file_id`` is the upload ID; ``pos`` starts at 1."""
    return split_chunks_into_lines(
        uploads.selectExpr("upload_id AS file_id", "0L AS start", "content")
    )


def decode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Decode deduplicated uploads into lines and byte counts. Invalid UTF-8 gives null ``text``."""
    return split_uploads_into_lines(uploads).selectExpr(
        "file_id AS upload_id",
        "pos AS line_no",
        "try_validate_utf8(text) AS text",
        "CAST(octet_length(text) AS bigint) AS n_bytes",
    )
