"""Edge-case test inputs. All data is synthetic, including the malformed lines and bytes."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise, permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from arcloom.sources.tables import SCHEMAS

MAX_INT64 = 2**63 - 1

VALID_LINES = {
    "vertices": [
        '1 "a"',
        '\t02  "" 0.5 0.5',
        '3 "a" ic "Red"',
        '4 " \\"é😀 "',
        '5 "5"',
        '6 "\uffff"',
    ],
    "pairs": [
        "1 2",
        " 2\t1 ",
        "001 3 .5",
        "3 3 0",
        "4 5 5.",
        "5 6 0.1",
        "6 1 25000000\t",
        "1 2 007.250",
    ],
    "lists": [
        "1 2 2 3",
        "+2\v-7\f0",
        "x",
        "\f",
        "3",
        f"1 {MAX_INT64} {-MAX_INT64 - 1}",
        " 4 4 ",
        "a\u2028",
    ],
}
HEADERS = {
    "pairs": ["*Arcs", "*edges", '*ARCS :1 "x"', "*Edges2"],
    "lists": ["*Arcslist", "*EDGESLIST ", "*Edgeslist 4"],
}
SKIPPED_LINES = ["", " \t", "%", "%*Vertices 3", "% \u2028"]
EDGE_CASE_LINES = [
    "*",
    "* Arcs",
    " *Arcs",
    "*Arcs\x85",
    "*Network x",
    "*Verticeslist 4",
    "*Vertices",
    "*Vertices 6 ",
    "*Vertices6",
    "*Vertices 6 3",
    "*vertices\t0",
    f"*Vertices {MAX_INT64 + 1}",
    "*Arcſ",
    " % x",
    '1"a"',
    '1 "a',
    "1 a",
    '+1 "a"',
    '0 "z"',
    '7 "z"',
    '1 "b"',
    '1 "a"\u2029',
    '1 "a\x85"',
    f'{MAX_INT64 + 1} "a"',
    '٣ "a"',
    "1",
    "1 ",
    "1 2 3 4",
    "1 2 -1",
    "1 9 -.5",
    "1 2 -0.0",
    "1 2 +1",
    "1 2 1e3",
    "1 2 1.2.3",
    "1 2 .",
    "1 2 NaN",
    "1 2 2d",
    "1\v2",
    "1\xa02",
    "1.0 2",
    "-1 2",
    "0 1",
    "1 7",
    f"1 {MAX_INT64 + 1}",
    f"{MAX_INT64 + 1} 1 -1",
    "1 x",
    "1 --2",
    "1 2\u2028",
    "1 2\x00",
    "１ 2",
]


def generate_random_network(rng: random.Random) -> list[str]:
    """Generate a small network file. About half have malformed, missing or misplaced lines."""
    sections = [
        ["*Vertices 6", *rng.sample(VALID_LINES["vertices"], rng.randint(0, 6))]
    ]
    for section_type in rng.choices(list(HEADERS), k=rng.randint(0, 4)):
        lines = rng.choices(
            VALID_LINES[section_type] + SKIPPED_LINES, k=rng.randint(0, 6)
        )
        sections.append([rng.choice(HEADERS[section_type]), *lines])
    if rng.random() < 0.2:
        rng.shuffle(sections)
    lines = [line for section in sections for line in section if rng.random() > 0.02]
    for edge_case_line in rng.choices(EDGE_CASE_LINES, k=rng.choice([0, 0, 1, 5])):
        lines.insert(rng.randint(0, len(lines)), edge_case_line)
    return lines


def generate_random_networks(count: int, seed: int = 0) -> dict[int, list[str]]:
    """Generate ``count`` random network files, keyed by file ids -1, -2 and so on."""
    rng = random.Random(seed)
    return {-number: generate_random_network(rng) for number in range(1, count + 1)}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Copy each input table from ``source_dir`` to ``output_dir``, appending edge-case rows."""
    rng = random.Random(1)
    extra_rows = _make_edge_case_ingest_rows(rng) | _make_edge_case_graph_rows(rng)
    storage_rows = _make_edge_case_storage_rows(rng)
    extra_rows |= storage_rows | {
        "manifests": extra_rows["manifests"] + storage_rows["manifests"]
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True)) for row in extra_rows[name]
        ]
        extra_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )


def _pick_boundary_timestamp(rng: random.Random) -> datetime:
    """Pick one of a few timestamps on or just before a day or window boundary."""
    offset = timedelta(hours=6 * rng.randrange(5), microseconds=-rng.randrange(2))
    return datetime(2024, 3, 10, tzinfo=timezone.utc) + offset


def _make_edge_case_ingest_rows(rng: random.Random) -> dict[str, list[tuple]]:
    lines_by_file = generate_random_networks(150, seed=2)
    manifest_bodies = [
        None,
        "",
        "[]",
        '{"Vertex File": "v", "Edge File": "e"}',
        '{"Vertex File": 1}',
    ]
    uploads = []
    for upload_id, lines in lines_by_file.items():
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        text = rng.choice(["", "", "\ufeff", "\ufeff\ufeff"]) + line_ending.join(lines)
        content = (text + line_ending * rng.randrange(3)).encode()
        content = content.replace(
            rng.choice([b"\xa9", b"x", b"?"]), rng.choice([b"\xff", b"\x85"])
        )
        uploads += [
            (upload_id, f"/odd/{upload_id % 9}", _pick_boundary_timestamp(rng), content)
        ] * rng.randint(1, 2)
    uploads += [
        (-200 - n, "/odd/1", _pick_boundary_timestamp(rng), c)
        for n, c in enumerate([None, b"", b"\n"])
    ]
    return {
        "net_lines": [
            (file_id, (index - 3) * [1, 30_000, 2**50][file_id % 3], line)
            for file_id, lines in lines_by_file.items()
            for index, line in enumerate(lines)
        ],
        "net_files": [
            (
                -n,
                "/odd",
                rng.choice([None, "", "a", "A", "a "]),
                exported_at,
                _pick_boundary_timestamp(rng),
            )
            for n in range(10, 160)
            for exported_at in [rng.choice([None, _pick_boundary_timestamp(rng)])]
        ],
        "net_uploads": uploads,
        "manifests": [
            (
                -n,
                -rng.randrange(170),
                _pick_boundary_timestamp(rng),
                rng.choice(manifest_bodies),
            )
            for n in range(1, 200)
        ],
    }


def _make_edge_case_graph_rows(rng: random.Random) -> dict[str, list[tuple]]:
    ids = [*range(-24, 0), MAX_INT64, -MAX_INT64 - 1]
    names = ["", " a ", 'say "x"', "two\r\nlines\x85\u2028", "é😀", "same", "same"]
    pairs = {
        *permutations(range(-5, 0), 2),
        *pairwise([-6, -7, -8, -6, -9, -10, -9, -11, MAX_INT64, -MAX_INT64 - 1]),
        *((src, dst) for src in (-12, -13, -14) for dst in range(-19, src - 2)),
        *[(-20, -20), (-21, 777_777), (777_777, -22), (777_777, 777_777), (-1, 1)],
    }
    weights = [0.0, 0.0, 1.0, 1.0, 0.1, 2.0, 1e-7]
    candidate_ids = [*ids, 1, 2, 777_777, 888_888, None]
    event_weights = [
        None,
        0.0,
        -0.0,
        0.5,
        -1.0,
        float("nan"),
        float("inf"),
        float("-inf"),
        2.0,
        2.0,
    ]
    events = [
        (
            -n,
            *rng.choices(candidate_ids[14:], k=2),
            rng.choice(event_weights),
            _pick_boundary_timestamp(rng),
            _pick_boundary_timestamp(rng),
        )
        for n in range(1, 150)
    ]
    edits = [
        (
            -n,
            rng.choice(candidate_ids),
            rng.choice([None, *names]),
            module,
            n % 4 == 0,
            _pick_boundary_timestamp(rng),
        )
        for n, module in enumerate(rng.choices([None, -1, 1, 999_999], k=80), start=1)
    ]
    return {
        "graph_vertices": [
            (v, rng.choice(names), rng.choice([v, -1, 1, 999_999])) for v in ids
        ],
        "graph_edges": [(*pair, rng.choice(weights)) for pair in sorted(pairs)],
        "link_feed": events + events[::3],
        "vertex_edits": edits + edits[::3],
        "vertex_labels": [
            (v, rng.choice([None, "", "odd", "Odd"]), v % 5 == 0)
            for v in [*ids, 777_777]
        ],
        "landmarks": [(-6,), (-20,), (-24,), (777_777,)],
    }


def _make_edge_case_storage_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Build tables shared by many manifests. Every second table has deliberately corrupt rows."""
    vertex_schema = [("module", "bigint"), ("id", "bigint"), ("name", "string")]
    edge_schema = [("src", "bigint"), ("dst", "bigint"), ("exitw", "double")]
    invalid_schemas = [
        None,
        [],
        [*vertex_schema[:2], None],
        [*edge_schema, edge_schema[0]],
        [("ID", "bigint"), *vertex_schema[::2]],
    ]
    schemas = dict(
        enumerate([vertex_schema] * 8 + [edge_schema] * 8 + invalid_schemas, start=-21)
    )
    ids = [None, -1, 0, 1, 2, 2, MAX_INT64]
    weights = [None, -0.0, -1.0, float("nan"), float("inf")]
    vertices, edges = [], []
    for table_id in schemas:
        vertices += [(table_id, n + 1, "", 1) for n in range(table_id % 5)]
        edges += [(table_id, n, n + 1, 0.5 * n) for n in range(table_id % 3)]
        for _ in range(table_id % 2 * 3):
            vertices.append(
                (table_id, rng.choice(ids), rng.choice([None, "a"]), rng.choice(ids))
            )
            edges.append((table_id, *rng.choices(ids, k=2), rng.choice(weights)))

    def make_manifest_body() -> str:
        table_ids = rng.randrange(-22, -12), rng.randrange(-14, 0)
        return json.dumps(
            dict(zip(["Vertex File", "Edge File"], map('/é"{}'.format, table_ids)))
        )

    return {
        "store_tables": [
            (n, f'/é"{n}', _pick_boundary_timestamp(rng), fields)
            for n, fields in schemas.items()
        ],
        "store_vertices": vertices,
        "store_edges": edges,
        "manifests": [
            (-n, -500 - n % 40, _pick_boundary_timestamp(rng), make_manifest_body())
            for n in range(500, 700)
        ],
    }
