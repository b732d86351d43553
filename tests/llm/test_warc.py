"""Tests for WARC I/O: round trips, predicate pushdown, and file layouts used by other tools."""

import gzip
import hashlib
import io
from base64 import b32encode
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from arcloom.llm import warc
from arcloom.llm.warc import records
from arcloom.llm.warc.source import WarcReader
from arcloom.llm.warc.splits import open_split
from tests.llm.support import (
    assert_same_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import make_df, get_physical_plan, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"

# A synthetic crawl with a folded header, a chunked body and a payload that looks like a record.
WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"WARC-IP-Address: 192.0.2.1\r\nContent-Type: application/http\r\nContent-Length: 68\r\n\r\n"
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    b"3\r\n<p>\r\n3\r\nhi!\r\n0\r\n\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\n"
    b"Content-Length: 14\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
]
WARC_FILES = {
    "plain.warc": b"".join(WARC_RECORDS),
    "whole.warc.gz": gzip.compress(b"".join(WARC_RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, WARC_RECORDS)),
    "_lengths.warc.gz": b"".join(
        records.encode_gzip_member(record, 6) for record in WARC_RECORDS
    ),
}


def scanned(content, predicate=lambda headers: True, with_blocks=True):
    return list(
        records.scan_records(
            io.BufferedReader(io.BytesIO(content)), predicate, with_blocks
        )
    )


@pytest.fixture(scope="module")
def crawl_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("crawl")
    for name, content in {**WARC_FILES, "unfinished.warc.gz.open": b"?"}.items():
        (directory / name).write_bytes(content)
    return str(directory)


def test_all_file_layouts_yield_same_records(spark, crawl_dir):
    columns = ["position", "record_type", "target_uri", "ip_address", "payload"]
    expected = [
        (0, "warcinfo", None, None, b"info"),
        (1, "response", "http://a.example/", "192.0.2.1", b"<p>hi!"),
        (2, "resource", "ftp://b.example/", None, b"\r\n\r\nWARC/1.0\r\n"),
    ]
    assert_same_records(
        warc.read_records(spark, crawl_dir, columns), expected * len(WARC_FILES)
    )
    first_record = warc.read_records(spark, f"{crawl_dir}/plain.warc").first()
    assert first_record.headers == {"warc-type": "warcinfo", "content-length": "4"}


@pytest.mark.parametrize(
    ("condition", "positions"),
    [
        ("record_type IN ('response', 'warcinfo')", [0, 1]),
        ("NOT startswith(target_uri, 'http:')", [2]),
        ("target_uri IS NULL", [0]),
        ("target_uri > 'g' AND position > 0", [1]),
    ],
)
def test_predicate_pushdown(spark, crawl_dir, condition, positions):
    df = warc.read_records(spark, crawl_dir, where=condition).select("position")

    assert sorted(row.position for row in df.collect()) == sorted(
        positions * len(WARC_FILES)
    )
    post_scan_filters = "".join(
        line for line in get_physical_plan(df).splitlines() if " Filter " in line
    )
    assert (
        "record_type" not in post_scan_filters and "target_uri" not in post_scan_filters
    )


def test_dataframe_is_reusable_across_queries(spark, crawl_dir):
    pushdown_df = warc.read_records(spark, crawl_dir, where="record_type <> 'warcinfo'")
    plain_df = (
        spark.read.format("warc").load(crawl_dir).filter("record_type <> 'warcinfo'")
    )

    for df in (pushdown_df, plain_df):
        assert df.filter("record_type = 'response'").union(df).count() == 3 * len(
            WARC_FILES
        )
        assert df.count() == 2 * len(WARC_FILES)


def test_reader_returns_unsupported_filters_and_plans_partitions(crawl_dir):
    schema = StructType.fromDDL("record_type string, position bigint")
    header_filter = datasource.EqualTo(("record_type",), "x")
    position_filter = datasource.EqualTo(("position",), 1)

    assert list(
        WarcReader(crawl_dir, schema, 1).pushFilters([header_filter, position_filter])
    ) == [position_filter]
    assert [
        len(partition.splits)
        for partition in WarcReader(crawl_dir, schema, 1).partitions()
    ] == [1] * 4
    assert [
        len(partition.splits)
        for partition in WarcReader(crawl_dir, schema, 9999).partitions()
    ] == [4]


def scan_records_in_ranges(content, split_size):
    file = pa.BufferReader(content)
    byte_ranges = pairwise([*range(0, len(content), split_size), len(content)])
    splits = (open_split(file, start, end) for start, end in byte_ranges)
    return [
        record[1:]
        for split in splits
        for record in records.scan_records(split, lambda _: True, True)
    ]


@pytest.mark.parametrize("name", WARC_FILES)
def test_reads_each_record_once_for_any_split_size(name):
    expected = [record[1:] for record in scanned(WARC_FILES[name])]
    for split_size in range(1, len(WARC_FILES[name]) + 1):
        assert scan_records_in_ranges(WARC_FILES[name], split_size) == expected


@pytest.mark.parametrize("pack", [bytes, lambda record: gzip.compress(record, 0)])
def test_split_boundary_inside_nested_archive_raises(pack):
    nested_archive = b"".join(map(pack, WARC_RECORDS))
    content = pack(records.encode_record([("WARC-Type", "resource")], nested_archive))

    assert [block for _, _, block in scanned(content)] == [nested_archive]
    with pytest.raises(records.WarcFormatError):
        scan_records_in_ranges(content, 100)


def test_large_file_is_split_across_partitions(spark, tmp_path):
    rows = [
        (("resource", "metadata")[n % 2], generate_text(n, 40 * n).encode())
        for n in range(60)
    ]
    encoded = [
        records.encode_record([("WARC-Type", record_type)], payload)
        for record_type, payload in rows
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(encoded))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, encoded)))
    (tmp_path / "empty.warc").touch()

    columns = ["record_type", "payload", "position"]
    condition = "record_type = 'resource'"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        result_df = warc.read_records(
            spark, str(tmp_path), columns, condition, split_files=True
        )

    assert_same_records(result_df, [(*row, None) for row in rows[::2]] * 2)
    assert result_df.selectExpr("spark_partition_id()").distinct().count() > 6


def test_skipped_payload_is_not_decompressed():
    large_record = records.encode_record(
        [("WARC-Type", "resource")], generate_text(1, 50_000).encode()
    )
    member = records.encode_gzip_member(large_record, 6)
    # Corrupt the end of the first gzip member so that decompressing it would fail.
    content = (
        member[:-500] + b"\xff" * 500 + records.encode_gzip_member(WARC_RECORDS[0], 6)
    )

    matched_records = scanned(
        content, lambda headers: headers["warc-type"] == "warcinfo"
    )

    assert [(position, block) for position, _, block in matched_records] == [
        (1, b"info")
    ]
    assert len(scanned(content, with_blocks=False)) == 2
    with pytest.raises(records.WarcFormatError):
        scanned(content)


@pytest.mark.parametrize("with_blocks", [True, False])
@pytest.mark.parametrize("name", WARC_FILES)
def test_truncated_archive_raises(name, with_blocks):
    with pytest.raises(records.WarcFormatError):
        scanned(WARC_FILES[name][:-12], with_blocks=with_blocks)


@pytest.mark.parametrize("level", [0, 1])
def test_pages_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, level):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = generate_text(1, 200_000)
    url = "http://a.example/é"
    rows = [
        (1, url, large_html),
        (3, url, large_html),
        (3, url, large_html),
        (None, url, large_html),
    ]
    rows += [
        (4, url, small_html),
        (5, url, small_html),
        (6, None, None),
        (7, "a b\r\nc", ""),
        (8, url, long_text),
    ]
    output_dir = tmp_path / "an archive"

    pages_df = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    warc.write_pages(pages_df, f"file:{output_dir}", level=level, fileBytes=600)

    expected = [(n, url, "revisit", 3, large_html) for n in (1, None)]
    responses = rows[1:3] + rows[4:6] + rows[8:]
    expected += [(n, url, "response", None, html) for n, _, html in responses]
    expected.append((6, "about:blank", "response", None, ""))
    expected.append((7, "a%20b%0D%0Ac", "response", None, ""))
    assert_same_records(warc.read_pages(spark, str(output_dir)), expected)

    decompress = gzip.decompress if level else bytes
    written_bytes = b"".join(
        decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert written_bytes.count(large_html.encode()) == 2
    assert (
        written_bytes.count(
            b"sha1:" + b32encode(hashlib.sha1(large_html.encode()).digest())
        )
        == 4
    )


def test_empty_table(spark, tmp_path):
    warc.write_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert warc.read_pages(spark, str(tmp_path / "none")).isEmpty()
