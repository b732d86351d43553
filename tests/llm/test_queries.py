"""Tests for the built-in reports on sample tables, using reference SQL and held-out labels."""

import html
import re

import pyarrow.parquet as pq
import pytest

from arcloom.llm import queries, statements
from tests.support.compare import assert_same_rows, run_sql
from tests.support.spark import with_job_result

SQL_BY_QUERY = {
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: statements.ARCHIVED_PAGES_SQL,
}


def read_column_by_key(data_dir, table, key, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key]: row[column] for row in rows}


def compute_holdout_accuracy(result, column, labels):
    eval_rows = [
        row for row in result.to_pylist() if row["held_out"] and row["doc_id"] in labels
    ]
    return sum(row[column] == labels[row["doc_id"]] for row in eval_rows) / len(
        eval_rows
    )


@pytest.mark.parametrize(
    ("sql", "result"),
    [
        pytest.param(sql, (job, "medium_dir"), id=job.__name__)
        for job, sql in SQL_BY_QUERY.items()
    ],
    indirect=["result"],
)
def test_report_matches_reference_sql(sql, result, medium_dir):
    expected = run_sql(sql, medium_dir)

    assert expected.num_rows > 0 and result.column_names == expected.column_names
    assert_same_rows(result, expected)


@with_job_result(queries.quality_scores, "medium_dir")
def test_quality_held_out_accuracy(result, medium_dir):
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    assert compute_holdout_accuracy(result, "predicted", labels) > 0.98


@with_job_result(queries.document_languages, "medium_dir")
def test_language_held_out_accuracy(result, medium_dir):
    languages = read_column_by_key(medium_dir, "documents", "doc_id", "lang")
    assert compute_holdout_accuracy(result, "lang_pred", languages) > 0.98


@with_job_result(queries.page_texts, "medium_dir")
def test_page_texts_match_article_content(result, medium_dir):
    pages = read_column_by_key(medium_dir, "pages", "page_id", "html")

    assert result.num_rows == len(pages)
    for row in result.to_pylist():
        article = re.search(
            "<article>(.*)</article>", pages[row["page_id"]], re.DOTALL
        )[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["text"], row["n_chars"]) == (expected, len(expected))
