"""Tests for packing: ids vs. the tokenizer, bins vs. naive first-fit, and a lossless round trip."""

import os
import time
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arcloom.llm import tokens
from arcloom.llm.packing import (
    reduce_padding,
    first_fit_decreasing,
    pack_documents,
    build_padded_sequences,
)
from arcloom.llm.tokens import Encoder, borrowed_encoder
from tests.llm.support import (
    assert_same_records,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

LENGTHS = st.lists(st.integers(1, 16), max_size=60)
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\rab'sé1.\0\x1c\x85\xa0\u2003\u3000…字\U0001f600",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoder_is_reused_until_idle_timeout(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "_IDLE_SECONDS", 0.5)
    tokenizer_json = Path(tokenizer_path).read_text()
    instances = []
    for delay in (0, 0, 1.5):
        time.sleep(delay)
        with borrowed_encoder(tokenizer_json) as encoder:
            instances.append(encoder)

    assert instances[0] is instances[1] is not instances[2]


@given(LENGTHS)
def test_first_fit_decreasing_matches_linear_search(lengths):
    bins = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        candidates = [
            items
            for items in bins
            if sum(lengths[i] for i in items) + lengths[item] <= 16
        ]
        if candidates:
            candidates[0].append(item)
        else:
            bins.append([item])

    assert [
        [chunk.item for chunk in chunks] for chunks in first_fit_decreasing(lengths, 16)
    ] == bins


@given(LENGTHS)
def test_reduce_padding_preserves_tokens_and_minimizes_bins(lengths):
    bins = first_fit_decreasing(lengths, 16)
    compacted = reduce_padding(bins, 16, 0)

    positions = [
        (item, start + n)
        for chunks in compacted
        for item, start, size in chunks
        for n in range(size)
    ]
    assert sorted(positions) == [
        (item, n) for item, size in enumerate(lengths) for n in range(size)
    ]
    assert len(compacted) == -(-sum(lengths) // 16)
    assert all(0 < sum(chunk.length for chunk in chunks) <= 16 for chunks in compacted)
    assert reduce_padding(bins, 16, 0.5) == bins


def test_round_trip_with_edge_case_rows_across_groups(spark, tokenizer_path):
    rows = [
        (n, generate_text(n, n % 150)) for n in range(400)
    ] + make_edge_case_documents()
    options = {"end_id": 0, "sequence_length": 256, "text_bytes_per_group": 150_000}
    packed_df = pack_documents(
        make_documents_df(spark, rows), tokenizer_path, **options
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    seq_lengths = defaultdict(int)
    for chunk in chunks:
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(ids, chunk.start)
        )
        assert (
            chunk.offset == seq_lengths[chunk.sequence_id]
            and chunk.length == len(ids) > 0
        )
        seq_lengths[chunk.sequence_id] += chunk.length

    assert actual == expected
    assert max(seq_lengths.values()) == 256 and sum(
        seq_lengths.values()
    ) > 0.99 * 256 * len(seq_lengths)
    assert len({sequence_id >> 32 for sequence_id in seq_lengths}) > 3
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1], 5), tokenizer_path, **options
    )
    assert_same_records(repacked_df, map(tuple, chunks))


@pytest.mark.parametrize(
    ("text", "ids"), [("a b", [64, 275, 0, *[7] * 5]), ("a", [64, 0])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer_path, text, ids
):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, text)]), tokenizer_path, 0, sequence_length=8
    )
    [sequence] = build_padded_sequences(
        packed_df, pad_id=7, sequence_length=8
    ).collect()

    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids and sequence.offsets == [
        0
    ]


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(make_documents_df(spark, []), tokenizer_path, 0).isEmpty()
