"""Tests for substring deduplication, checked against a brute-force count of sliding windows."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arcloom.llm.queries import repeated_passages
from arcloom.llm.repeats import group_equal_suffixes, remove_duplicate_substrings
from tests.llm.support import (
    assert_same_records,
    make_documents_df,
    merge_into_spans,
    make_edge_case_documents,
    generate_text,
)


def compute_expected_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for _, data in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, data), doc_windows in zip(texts, windows):
        start_spans = merge_into_spans(
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        )
        removed_positions = {
            pos
            for span in start_spans
            for pos in range(span["start"], span["end"] + length - 1)
        }
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        yield doc_id, len(data), len(removed_positions), merge_into_spans(
            removed_positions
        ), remaining_bytes


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=120),
    st.integers(1, 20),
)
def test_radix_sort_returns_duplicate_windows_in_order(values, depth):
    data = bytes(values + values[:25])
    suffixes = np.arange(len(data) - depth + 1)
    counts = Counter(data[pos : pos + depth] for pos in suffixes)

    positions, group_starts = group_equal_suffixes(
        np.frombuffer(data, np.uint8), suffixes, 0 * suffixes, depth
    )

    duplicates = sorted(window for window in counts.elements() if counts[window] > 1)
    assert [data[pos : pos + depth] for pos in positions] == duplicates
    assert [data[pos : pos + depth] for pos in positions[group_starts]] == sorted(
        set(duplicates)
    )


def test_length_threshold_and_edge_case_rows(spark):
    passage = generate_text(1, 200)
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"{generate_text(2, 100)}[{passage[:400]}]{generate_text(3, 100)}"),
        (3, f"({passage[500:899]})"),
        (4, f"[{passage[500:899]}]"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "tick tock " * 3000),
        # These two halves would form a duplicate if matches could cross document boundaries.
        (8, generate_text(4, 100)[:200]),
        (9, generate_text(4, 100)[200:400]),
        (10, generate_text(4, 100)[:400]),
        # These differ in the second byte of a UTF-8 character, so the match ends mid-character.
        (11, generate_text(5, 100) + "é"),
        (12, generate_text(5, 100) + "è"),
        *make_edge_case_documents(),
    ]
    assert_same_records(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        compute_expected_repeats(rows, 400),
    )


def test_report_measures_passages_in_bytes_not_words(spark, tmp_path):
    many_words = generate_text(1, 59)
    few_words = generate_text(2, 40, vocabulary=10**12)
    assert len(many_words) + 2 < 400 <= len(few_words)
    texts = [
        f"<{many_words}>",
        f"[{many_words}]",
        f"<{few_words}>",
        f"[{few_words}]",
        None,
    ]
    deduped_texts = [*texts[:2], "<>", "[]", ""]
    removed_counts = [0, 0, len(few_words), len(few_words), 0]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = [
        (
            doc_id,
            len(text or ""),
            n_removed,
            int(n_removed > 0),
            sha256(deduped.encode()).hexdigest(),
        )
        for doc_id, (text, n_removed, deduped) in enumerate(
            zip(texts, removed_counts, deduped_texts)
        )
    ]
    assert_same_records(repeated_passages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("length", [5, 30])
def test_hot_buckets_are_split_without_changing_the_result(spark, length):
    rng = random.Random(length)
    common_text = generate_text(1, 9)
    rare_texts = [generate_text(seed, 4) for seed in range(2, 60)]
    rows = [
        (
            doc_id,
            f"{rng.choice(rare_texts)} {common_text[: rng.choice([25, 60])]} {generate_text(-doc_id, 5)}",
        )
        for doc_id in range(200)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows, partitions=16), length, runs_per_shard=4
    )
    assert_same_records(result_df, compute_expected_repeats(rows, length))


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
