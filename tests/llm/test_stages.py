"""Tests for the pipeline stages on a synthetic corpus with injected bad documents."""

import pytest

import corpus_pipeline
from arcloom.llm import stages
from tests.llm.support import (
    assert_same_records,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.spark import make_df

NAMES, STAGES = zip(*corpus_pipeline.STAGES)
QUESTION = generate_text(700, 25)
CLEAN_DOCUMENTS = [(n, generate_text(n, 60 + n)) for n in range(90)]
# Deliberately corrupted texts.
LOW_QUALITY_DOCUMENTS = [
    (n, generate_text(n, 50).replace(" ", "$$$ ")) for n in range(100, 140)
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    injected_docs = [
        (200, CLEAN_DOCUMENTS[1][1].capitalize()),
        (201, CLEAN_DOCUMENTS[2][1] + " more"),
    ]
    injected_docs.append(
        (202, f"{generate_text(701, 40)} {QUESTION} {generate_text(702, 40)}")
    )
    labels = [(n, 1) for n, _ in CLEAN_DOCUMENTS[:70]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCUMENTS[:25]
    ]
    benchmark_items = [(1, QUESTION), (2, generate_text(-3, 12))]
    tables = {
        "documents": make_documents_df(
            spark, CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + injected_docs
        ),
        "labels": make_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_df(spark, benchmark_items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_drops_bad_documents_and_packs_the_rest(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)

    token_counts = packed_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(row.doc_id for row in token_counts) == [0, *range(2, 90), 200]
    assert all(n_tokens == n_packed for _, n_tokens, n_packed in token_counts)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        # None of the edge-case rows are labelled, so there is no training data.
        (stages.keep_good, []),
        (stages.drop_exact_copies, [(9000, None), (8999, generate_text(-2, 90))]),
        (
            stages.drop_near_copies,
            [
                (9001, ""),
                (9002, " \n\t"),
                (8999, generate_text(-2, 90)),
                (8998, max(generate_text(-3, 90), generate_text(-4, 90))),
            ],
        ),
        (stages.drop_contaminated, [(8998, generate_text(-3, 90))]),
    ],
    ids=NAMES[:-1],
)
def test_filters_leave_retained_edge_case_rows_unchanged(
    spark, data_dir, stage, dropped
):
    docs_df = make_documents_df(spark, make_edge_case_documents()).withColumnRenamed(
        "key", "a `dotted.name`"
    )
    expected = make_edge_case_documents()
    for row in dropped:
        expected.remove(row)

    filtered_df = stage(spark, docs_df, data_dir)

    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_records(
        filtered_df, [(*row, *["x"] * (len(docs_df.columns) - 2)) for row in expected]
    )


@pytest.mark.parametrize("stage", STAGES, ids=NAMES)
def test_empty_table(spark, data_dir, stage):
    assert stage(
        spark, make_documents_df(spark, []).select("doc_id", "text"), data_dir
    ).isEmpty()
