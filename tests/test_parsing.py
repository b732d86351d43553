"""Tests for parsing and validating many small files in one batch."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arcloom.operators import checks, sections
from arcloom.operators.networks import Networks, materialize_parsed_lines
from arcloom.operators.records import LINE_CHECKS, parse_lines, union_edges
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.network_model import Network
from tests.support.samples import generate_random_networks
from tests.support.spark import make_df, make_lines_df, get_physical_plan

# Synthetic invalid files: (text, code of the first error, line number of that error).
INVALID_CASES = [
    ("*Network g\n*Vertices 1", "UNKNOWN_SECTION", 1),
    ("*Vertices 1\n*Vertices 1", "REPEATED_VERTICES", 2),
    ("*Vertices 6 3", "BAD_VERTEX_COUNT", 1),
    ("*Vertices 6 ", "BAD_VERTEX_COUNT", 1),
    ("% c\n1 2\n*Vertices 2", "ORPHAN_LINE", 2),
    ("*Vertices 1\n1 a", "BAD_VERTEX", 2),
    ("*Vertices 2\n*Arcs\n1 2 -1", "NEGATIVE_WEIGHT", 3),
    ("*Vertices 2\n*Arcs\n1 2 -0", "BAD_EDGE", 3),
    ("*Vertices 2\n*Arcs\n1 2 1e3", "BAD_EDGE", 3),
    ("*Vertices 2\n*Arcs\n1 2 1.2.3", "BAD_EDGE", 3),
    ("*Vertices 2\n*Arcslist\n1 x", "BAD_EDGE", 3),
    ('*Vertices 1\n0 "a"', "VERTEX_RANGE", 2),
    ("*Vertices 2\n*Arcs\n1 3", "ENDPOINT_RANGE", 3),
    ("*Arcs\n1 2\n*Vertices 2", "ENDPOINT_RANGE", 2),
    ("% only a comment", "MISSING_VERTICES", None),
    ('*Vertices 1\n1 "a"\n1 "a"', "DUPLICATE_VERTEX", None),
    ('*Vertices 1\n1 "a"\n1 "a"\n*Arcs\nx', "BAD_EDGE", 5),
]
# Unusual but valid files: (text, expected vertex names, expected edges).
VALID_CASES = [
    ('*Vertices 3\n2 "b"', ["1", "b", "3"], []),
    ("*Vertices 0", [], []),
    (
        "*Vertices 2\n*Arcs\n1 2 .5\n*Edges\n1 2\n*Arcslist\n1 2 2",
        ["1", "2"],
        [(1, 2, 3.5)],
    ),
    ("*Vertices 1\n*Arcs\n1 1 0", ["1"], [(1, 1, 0.0)]),
    (
        '*Vertices 3\n1 "a b" 0.1 0.2\n2 ""\n3 "a" ic "Red"',
        ["a b", "", 'a" ic "Red'],
        [],
    ),
    ("*Vertices 2\n*Arcslist\n1 9\nx", ["1", "2"], [(1, 9, 1.0)]),
    ("*Arcslist\n1 2\n*Vertices 2", ["1", "2"], [(1, 2, 1.0)]),
    ('*VERTICES\t2\n*arcs :1 "r"\n\t1\t2\t', ["1", "2"], [(1, 2, 1.0)]),
    ('*Vertices 1\n\n\t\n1 "a"', ["a"], []),
    ("*Vertices 1\n*Arcslist\n1" + " 1" * 100_000, ["1"], [(1, 1, 100_000.0)]),
]
EXAMPLES = [case[0] for case in INVALID_CASES + VALID_CASES]
LINES_BY_FILE = generate_random_networks(1500) | {
    n: text.split("\n") for n, text in enumerate(EXAMPLES)
}
MODELS = {file_id: Network.of(lines) for file_id, lines in LINES_BY_FILE.items()}
EXPECTED_ERRORS = [
    (file_id, *error) for file_id, model in MODELS.items() for error in model.faults
]


@pytest.fixture(scope="module")
def listed(spark):
    return make_df(spark, [(file_id,) for file_id in LINES_BY_FILE], "file_id bigint")


@pytest.fixture(scope="module")
def networks(spark, listed):
    return Networks.from_lines(make_lines_df(spark, LINES_BY_FILE, gap=20_000), listed)


@pytest.fixture(scope="module")
def parsed(spark):
    return materialize_parsed_lines(
        make_lines_df(spark, LINES_BY_FILE, gap=20_000), numbered=True
    )


@pytest.fixture(scope="module")
def tables(networks):
    return [collect_sorted_rows(df) for df in networks.graphs()]


@pytest.fixture(scope="module")
def first_faults(networks):
    return collect_sorted_rows(
        networks.rejected().select("file_id", "line_no", "code", "vertex_id")
    )


@pytest.mark.parametrize(("text", "code", "line_no"), INVALID_CASES)
def test_invalid_file_reports_first_error(first_faults, text, code, line_no):
    assert [row[1:3] for row in first_faults if row[0] == EXAMPLES.index(text)] == [
        (line_no, code)
    ]


@pytest.mark.parametrize(
    ("text", "names", "edges"), VALID_CASES, ids=range(len(VALID_CASES))
)
def test_unusual_valid_file_parses_to_expected_graph(tables, text, names, edges):
    actual = [
        [row[1:] for row in table if row[0] == EXAMPLES.index(text)] for table in tables
    ]

    assert actual == [[(n, name, n) for n, name in enumerate(names, start=1)], edges]


def test_random_file_errors_match_reference_model(parsed, listed, first_faults):
    errors_df = checks.find_errors(parsed, listed).select(
        "file_id", "line_no", "code", "vertex_id"
    )

    assert {row[2] for row in EXPECTED_ERRORS} > set(LINE_CHECKS)
    assert_same_rows(errors_df, EXPECTED_ERRORS)
    expected_first_errors = [
        (file_id, *model.faults[0]) for file_id, model in MODELS.items() if model.faults
    ]
    assert_same_rows(first_faults, expected_first_errors)


def test_random_file_graphs_match_reference_model(tables):
    valid_models = {
        file_id: model for file_id, model in MODELS.items() if not model.faults
    }

    assert len(valid_models) > 400
    assert_same_rows(
        tables[0],
        [(n, *row) for n in valid_models for row in valid_models[n].vertices()],
    )
    assert_same_rows(
        tables[1], [(n, *row) for n in valid_models for row in valid_models[n].edges()]
    )


@pytest.mark.parametrize(
    ("check", "codes"),
    [
        (checks.unknown_sections, {"UNKNOWN_SECTION"}),
        (checks.vertex_section_check, {"REPEATED_VERTICES", "MISSING_VERTICES"}),
        (checks.orphan_lines, {"ORPHAN_LINE"}),
        (checks.malformed_rows, {"BAD_VERTEX_COUNT", "BAD_VERTEX", "BAD_EDGE"}),
        (checks.vertex_range_check, {"VERTEX_RANGE"}),
        (checks.endpoint_range_check, {"ENDPOINT_RANGE"}),
        (checks.negative_weights, {"NEGATIVE_WEIGHT"}),
        (checks.duplicate_vertices, {"DUPLICATE_VERTEX"}),
    ],
)
def test_each_check_reports_only_its_error_codes(parsed, check, codes):
    errors_df = check(parsed).filter("severity = 'error' AND message <> ''")

    assert_same_rows(
        errors_df.select("file_id", "line_no", "code", "vertex_id"),
        [row for row in EXPECTED_ERRORS if row[2] in codes and LINES_BY_FILE[row[0]]],
    )


def test_section_context_shuffle_fallback_matches_broadcast(spark, monkeypatch):
    many_headers_file = {1: ["x", "*Vertices 2", *["*Arcs", "1 2", "*Arcslist"] * 700]}
    lines_df = make_lines_df(
        spark, generate_random_networks(100) | many_headers_file, gap=20_000
    )
    broadcast_df = sections.with_section_context(lines_df, numbered=False)
    monkeypatch.setattr(sections, "MAX_BROADCAST_BYTES", 2)
    shuffled_df = sections.with_section_context(lines_df, numbered=False)

    assert "pos_block" not in get_physical_plan(
        broadcast_df
    ) and "pos_block" in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_parsing_uses_no_python_udfs(spark):
    assert "Python" not in get_physical_plan(
        parse_lines(make_lines_df(spark, {1: ["*Vertices 1"]}))
    )


def test_triplets_do_not_expand_a_huge_vertex_count(spark):
    max_long = 2**63 - 1
    lines_df = make_lines_df(
        spark, {1: [f"*Vertices {max_long}", '1 "a"', "*Arcslist", f"1 {max_long} 0"]}
    )

    assert_same_rows(
        Networks.from_lines(lines_df).triplets(),
        [(1, 1, max_long, 1.0, "a", str(max_long)), (1, 1, 0, 1.0, "a", None)],
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.integers(0, 2**63 - 1), st.lists(st.integers(0, 2**63 - 1)), min_size=3
    )
)
def test_edge_list_and_adjacency_list_parse_to_same_edges(spark, adjacency):
    pairs = [(src, dst) for src in adjacency for dst in adjacency[src]]
    lines_by_file = {
        1: ["*Arcs", *(f"{src} {dst}" for src, dst in pairs)],
        2: [
            "*Arcslist",
            *(" ".join(map(str, [src, *adjacency[src]])) for src in adjacency),
        ],
    }
    edges_df = union_edges(parse_lines(make_lines_df(spark, lines_by_file)))

    assert_same_rows(
        edges_df.select("file_id", "src", "dst", "exitw"),
        [(file_id, *pair, 1.0) for file_id in lines_by_file for pair in pairs],
    )
