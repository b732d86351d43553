"""Test benchmark decontamination against a brute-force comparison of every window."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arcloom.llm import decontamination
from arcloom.llm.arrays import lengths_to_offsets
from arcloom.llm.decontamination import find_contamination
from arcloom.llm.hashing import mix, winnow
from tests.llm.support import (
    assert_same_records,
    make_documents_df,
    merge_into_spans,
    make_edge_case_documents,
    generate_text,
)
from tests.support.spark import NO_BROADCAST, make_df, settings

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[words[pos : pos + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in ngram_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= ngram_index[words[pos : pos + length]]
        yield doc_id, len(words), len(hit_positions), merge_into_spans(
            hit_positions
        ), sorted(map(str, matched_ids - {None}))


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30)),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_each_window_has_one_content_defined_fingerprint(
    items, ngram_size, extra_width
):
    values = [value for item in items for value in item]
    offsets = lengths_to_offsets(np.array([len(item) for item in items], int))
    window_size = ngram_size + extra_width

    runs = winnow(mix(np.array(values, int)), offsets, window_size, ngram_size)

    selections, window_starts = {}, []
    for _, run_start, count, ngram_pos, fingerprint in zip(*runs):
        for pos in range(run_start, run_start + count):
            selection = (ngram_pos - pos, fingerprint)
            assert (
                selections.setdefault(tuple(values[pos : pos + window_size]), selection)
                == selection
            )
            window_starts.append(pos)
    bounds = zip(offsets, offsets[1:])
    assert window_starts == [
        pos for start, end in bounds for pos in range(start, end - window_size + 1)
    ]


def test_detects_injected_passages_and_handles_edge_cases(spark):
    question = generate_text(1, 30).split()
    items = [
        (2, " ".join(question)),
        (2, " ".join(question)),
        (10, " ".join(question[15:]) + " " + generate_text(2, 9)),
        (3, "Café, au lait!"),
        (4, "solitary"),
        (5, None),
        (6, "..."),
        (None, generate_text(3, 12)),
    ]
    rows = [
        (
            1,
            f"{generate_text(4, 50)} {' '.join(question[3:13])} {generate_text(5, 50)}",
        ),
        (
            2,
            f"{generate_text(6, 50)} {' '.join(question[3:12])} {generate_text(7, 50)}",
        ),
        (3, "--\n".join(question).upper()),
        (4, "CAFÉ au lait, CAFé_AU_LAIT, solitaryness"),
        (5, f"solitary {generate_text(8, 5)} {generate_text(3, 12)} solitary"),
        (6, f"{generate_text(9, 150_000)} {' '.join(question[:10])}"),
        *make_edge_case_documents(),
    ]
    result = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_records(result, compute_expected_contamination(rows, items, 10))


@pytest.mark.parametrize("cells", [1, decontamination.SCREEN_CELLS])
def test_handles_hash_ties_regardless_of_prefilter_size(spark, monkeypatch, cells):
    monkeypatch.setattr(decontamination, "SCREEN_CELLS", cells)
    rng = random.Random(7)
    items = [
        (seed, generate_text(seed, rng.randint(4, 14), vocabulary=3))
        for seed in range(25)
    ]
    rows = [
        (seed, generate_text(-seed, rng.randint(0, 80), vocabulary=3))
        for seed in range(1, 120)
    ]
    with settings(spark, NO_BROADCAST):
        result = find_contamination(
            make_documents_df(spark, rows), make_df(spark, items, ITEMS_SCHEMA), 7
        )
        assert_same_records(result, compute_expected_contamination(rows, items, 7))


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
    result = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_same_records(result, [(1, 2, 0, [], [])])
