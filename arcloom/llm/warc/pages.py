"""Write a table of pages to WARC archives, deduplicating large payloads, and read it back."""

from __future__ import annotations

import base64
import re
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.llm.runtime import join_stored_table, store
from arcloom.llm.warc.source import read_records, register
from arcloom.operators.joins import lookup, union_by_name

MIN_REVISIT_BYTES = 1000

# Header values defined by the WARC standard for HTTP responses and identical-payload revisits.
HTTP_RESPONSE = "application/http; msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PLACEHOLDER_URL = "about:blank"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    **options: int,
) -> None:
    """Append one WARC record to ``output_dir`` for each ``(page_id, url, html)`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and the others as revisits. ``options`` are passed to the data source.

    Null HTML becomes an empty payload, and long pages are not truncated. A null or empty URL
    becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows produce duplicate records. Null ids sort first.
    """
    register(pages.sparkSession)
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"coalesce(nullif(make_valid_utf8(string(url)), ''), '{_PLACEHOLDER_URL}') AS url",
        "binary(coalesce(string(html), '')) AS body",
    ).selectExpr("*", "sha2(body, 256) AS content")
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    originals = store(
        normalized.filter(f"length(body) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*exprs("max(page_id) AS original", "count(*) AS n_pages"))
        .filter("n_pages > 1 AND original IS NOT NULL")
    )
    flagged = join_stored_table(normalized, originals, "content", "left").withColumn(
        "revisits", F.expr("original IS NOT NULL AND NOT original <=> page_id")
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    flagged.select(
        F.expr("IF(revisits, 'revisit', 'response') AS record_type"),
        F.expr(f"{_record_id_expr('page_id')} AS record_id"),
        F.lit(date).alias("date"),
        F.arrow_udf(_escape_header_urls, "string")("url").alias("target_uri"),
        F.arrow_udf(_format_sha1_digests, "string")(F.sha1("body")).alias(
            "payload_digest"
        ),
        F.expr(f"IF(revisits, {_record_id_expr('original')}, NULL) AS refers_to"),
        F.expr(f"IF(revisits, '{REVISIT_PROFILE}', NULL) AS profile"),
        F.expr("string(page_id) AS page_id"),
        F.lit(HTTP_RESPONSE).alias("content_type"),
        F.concat(F.lit(_HTTP_HEAD), F.length("body")).alias("http_head"),
        F.expr("IF(revisits, NULL, body) AS payload"),
    ).write.format("warc").options(**options).mode("append").save(output_dir)


def read_pages(spark: SparkSession, input_dir: str, **payload_exprs: str) -> DataFrame:
    """Read a directory's responses and revisits as ``(page_id, url, record_type, refers_to, html)``.

    Each revisit resolves to the id and payload of its response, or nulls if the response is
    missing. To replace ``html`` with other columns, pass named SQL expressions over ``payload``;
    only their results are materialized and shuffled.
    """
    payload_exprs = payload_exprs or {"html": "string(payload)"}
    header_columns = ["record_type", "record_id", "refers_to", "page_id", "target_uri"]
    page_exprs = [
        "try_cast(page_id AS bigint) AS page_id",
        "target_uri AS url",
        "record_type",
    ]
    derived_exprs = (f"{sql} AS {name}" for name, sql in payload_exprs.items())
    responses = read_records(
        spark, input_dir, [*header_columns, "payload"], "record_type = 'response'"
    )
    responses = store(
        responses.selectExpr("record_id", *page_exprs, *derived_exprs)
    ).rows
    revisits = read_records(spark, input_dir, header_columns, "record_type = 'revisit'")
    revisits = store(revisits.selectExpr("refers_to AS record_id", *page_exprs)).rows
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", *payload_exprs
    )
    resolved = lookup(
        revisits, originals.dropDuplicates(["record_id"]), "record_id", "left"
    )
    pages = union_by_name(responses, resolved)
    return pages.select("page_id", "url", "record_type", "refers_to", *payload_exprs)


def _record_id_expr(page_id: str) -> str:
    """Build SQL for a name-based UUID, so a revisit can derive its response's id without a join."""
    digest_expr = f"md5(concat_ws(' ', string({page_id}), content))"
    uuid_pattern = "(.{8})(.{4}).(...).(...)(.+)"
    return f"regexp_replace({digest_expr}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _escape_header_urls(urls: pa.Array) -> pa.Array:
    unsafe_chars = re.compile(r"[\x00-\x20\x7f]")
    return pa.array(
        [
            unsafe_chars.sub(lambda match: quote(match[0]), url)
            for url in urls.to_pylist()
        ]
    )


def _format_sha1_digests(digests: pa.Array) -> pa.Array:
    encoded = (
        base64.b32encode(bytes.fromhex(digest)).decode()
        for digest in digests.to_pylist()
    )
    return pa.array([f"sha1:{digest}" for digest in encoded])
