"""Synthetic text and small DataFrames for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.spark import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id checksum data start end row count digest score bucket shard label kept spans file words "
    "class_id keep_id predicted held_out length offset host depth n_hit payload key"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators tolerate column name collisions."""
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``(doc_id, text)`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "?!",
        "\0",
        "Ünï 字 \U0001f600",
        generate_text(-1, 120_000),
    ]
    duplicate_row = (first_id - 1, generate_text(-2, 90))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, generate_text(-3, 90)),
        (first_id - 2, generate_text(-4, 90)),
        (None, generate_text(-5, 90)),
    ]


def merge_into_spans(positions: Iterable[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    spans: list[dict[str, int]] = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"start": position, "end": position + 1})
    return spans


def assert_same_records(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Values may be nested."""
    actual_rows = [tuple(record.values()) for record in actual.toArrow().to_pylist()]
    actual_rows = sorted(actual_rows, key=repr)
    expected_rows = sorted(expected, key=repr)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            raise AssertionError(
                f"found {actual_row!r:.500} where {expected_row!r:.500} was expected"
            )
    assert len(actual_rows) == len(expected_rows)
