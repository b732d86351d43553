"""Tests that every job expressible in SQL matches its DuckDB reference query."""

from importlib.resources import files

import pytest

from arcloom.plans import sql
from arcloom.plans.catalogue import get_builtin_jobs
from tests.support.compare import assert_same_rows, run_sql

SQL_NAMES = [
    entry.name[:-4] for entry in files(sql).iterdir() if entry.name.endswith(".sql")
]
# Maps each job to its reference query. Write jobs reuse the query for the data they write,
# since writing a result must not change it.
SQL_NAME_BY_JOB = {name: name for name in sorted(SQL_NAMES)} | {
    "write_vertices": "initial_modules",
    "write_edges": "merge_edges",
    "write_graph": "read_graph_triplets",
}
JOBS = get_builtin_jobs()


@pytest.mark.parametrize(
    ("name", "result"),
    [pytest.param(name, (JOBS[name], "odd_dir"), id=name) for name in SQL_NAME_BY_JOB],
    indirect=["result"],
)
def test_job_matches_reference_query(name, result, odd_dir):
    expected = run_sql(sql.get_job_sql(SQL_NAME_BY_JOB[name]), odd_dir)

    assert expected.num_rows > 0
    assert [
        column for column in result.column_names if column != "message"
    ] == expected.column_names
    assert_same_rows(result.select(expected.column_names), expected)
