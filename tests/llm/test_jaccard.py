"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from arcloom.llm import jaccard
from arcloom.llm.jaccard import (
    SimilarityConfig,
    _BandedJoin,
    cluster_near_duplicates,
    find_similar_pairs,
    cluster_by_similarity,
)
from arcloom.llm.minhash import Banding, compute_band_hashes
from arcloom.llm.words import NON_WHITESPACE, Words
from tests.llm.support import (
    assert_same_records,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def tokenize(text):
    return tuple((text or "").encode().lower().split())


def make_shingles(text):
    words = tokenize(text)
    return {words[pos : pos + 5] for pos in range(max(1, len(words) - 4))}


def all_links(rows):
    shingles = [make_shingles(text) for _, text in rows]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingles[left] & shingles[right])
        if (
            similarity := n_shared
            / (len(shingles[left]) + len(shingles[right]) - n_shared)
        ) >= 0.8:
            yield left, right, similarity


def compute_expected_near_duplicates(rows):
    rows_with_id = [row for row in rows if row[0] is not None]
    n_links = [0] * len(rows_with_id)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows_with_id}
    for left, right, _ in all_links(rows_with_id):
        n_links[left] += 1
        n_links[right] += 1
        merged_cluster = (
            clusters[rows_with_id[left][0]] | clusters[rows_with_id[right][0]]
        )
        clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
    tokenized_texts = [tokenize(text) for _, text in rows_with_id]
    for (doc_id, _), count, words in zip(rows_with_id, n_links, tokenized_texts):
        yield doc_id, min(clusters[doc_id]), count, tokenized_texts.count(words) - 1
    yield from [(None, None, 0, 0)] * (len(rows) - len(rows_with_id))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowd():
    """A large near-duplicate cluster around the threshold, a chain of edits, and non-duplicates."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_text(1, 200), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    chain = [generate_text(2, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts += chain + [
        generate_text(3, 120) + " " + generate_text(seed, 60) for seed in range(10, 50)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_banding_uses_longest_bands_that_meet_target_recall():
    banding = Banding.for_recall(0.8, 0.999, 128)

    assert banding == (18, 5)
    assert (
        Banding(17, 5).recall(0.8) < 0.999 and Banding(128 // 6, 6).recall(0.8) < 0.999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(generate_text(seed, n_words).split())
        for seed in range(500)
        for n_words in (104, 84)
    ]
    words = Words.split(pa.array(texts), NON_WHITESPACE)

    bands = compute_band_hashes(words.hashes(), words.offsets, 5, Banding(38, 6))

    collisions = bands[::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, rel=0.05)
    assert (
        collisions.any(axis=1).all() and len(np.unique(bands[::2])) == bands[::2].size
    )


def test_handles_threshold_boundary_duplicates_and_edge_cases(spark):
    rows = [
        # The first pair shares exactly 80 of 100 n-grams; the second shares 79.
        (1, generate_text(1, 104)),
        (2, generate_text(1, 84)),
        (3, generate_text(2, 104)),
        (4, generate_text(2, 83)),
        (5, generate_text(1, 104).upper().replace(" ", " \n")),
        (6, "two words"),
        (7, "Two  words"),
        (8, "two words more"),
        (9, generate_text(-1, 110_000)),
        (10, generate_text(-3, 90)),
        (11, generate_text(-4, 90)),
        *make_edge_case_documents(),
    ]
    assert_same_records(
        cluster_by_similarity(make_documents_df(spark, rows)),
        compute_expected_near_duplicates(rows),
    )


@pytest.mark.parametrize("texts_per_block", [8, 1024])
def test_finds_all_links_regardless_of_block_size(spark, crowd, texts_per_block):
    config = SimilarityConfig(texts_per_block=texts_per_block)
    result = cluster_by_similarity(make_documents_df(spark, crowd), config)
    assert_same_records(result, compute_expected_near_duplicates(crowd))


def test_tile_size_is_bounded_for_large_cluster(spark, crowd):
    join = _BandedJoin(
        make_documents_df(spark, crowd), SimilarityConfig(texts_per_block=8)
    )
    tiles = join.tiles(join.blocks(join.members))
    assert (
        tiles.groupBy("low_block", "high_block").count().filter("count > 40").isEmpty()
    )


def test_clusters_are_unchanged_without_link_counting(spark, crowd):
    result = cluster_near_duplicates(
        make_documents_df(spark, crowd), SimilarityConfig(texts_per_block=4)
    )
    assert_same_records(
        result, [row[:2] for row in compute_expected_near_duplicates(crowd)]
    )


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Record the number of rows returned by each call to ``_BandedJoin.tiles``."""
    original_tiles, row_counts = _BandedJoin.tiles, []

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(_BandedJoin, "tiles", spy_on_tiles)
    return row_counts


def test_clustering_scales_linearly_for_large_cluster(spark, sent_to_tiles):
    rows = [(n, f"{generate_text(1, 300)} own{n}") for n in range(3000)]

    result = cluster_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(texts_per_block=32)
    )

    assert_same_records(result, [(n, 0) for n, _ in rows])
    assert sum(sent_to_tiles) < 3 * len(rows)


def test_link_counting_scales_linearly_for_dense_cluster(spark, sent_to_tiles):
    rng = random.Random(7)
    texts = [apply_random_edits(generate_text(1, 200), 1, rng) for _ in range(600)]
    texts += [
        apply_random_edits(generate_text(1, 200), n_edits, rng)
        for n_edits in (3, 3, 4, 4, 5)
    ] + texts[:20]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[2]), (None, texts[3])]

    result = cluster_by_similarity(
        make_documents_df(spark, rows), SimilarityConfig(texts_per_block=16)
    )

    assert_same_records(result, compute_expected_near_duplicates(rows))
    assert sum(sent_to_tiles) < 3 * len(rows)


def test_finds_similar_pairs_among_distinct_texts(spark, crowd):
    distinct_docs = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(crowd)}.values()
    )
    expected = [
        (distinct_docs[a][0], distinct_docs[b][0], score)
        for a, b, score in all_links(distinct_docs)
    ]

    result = find_similar_pairs(
        make_documents_df(spark, crowd), SimilarityConfig(texts_per_block=32)
    )
    assert_same_records(result, expected)


def test_empty_table(spark):
    assert cluster_by_similarity(make_documents_df(spark, [])).isEmpty()


def test_joins_each_text_once_per_bucket_regardless_of_block_count(spark, monkeypatch):
    # Generate a synthetic cluster of near-duplicates.
    words_expr = "array_join(transform(sequence(1, 200), at -> concat('w', at)), ' ')"
    docs = spark.range(140).selectExpr(
        "id AS doc_id", f"concat({words_expr}, ' end', id) AS text"
    )
    join = jaccard._BandedJoin(docs, jaccard.SimilarityConfig(texts_per_block=2))
    blocks = join.blocks(join.members)
    original_lookup = jaccard.lookup
    lookup_results = []
    monkeypatch.setattr(
        jaccard,
        "lookup",
        lambda *args: lookup_results.append(original_lookup(*args))
        or lookup_results[-1],
    )

    link_counts = join.tally(blocks, "true")

    assert blocks["most_parts"] > 64
    assert max(joined.count() for joined in lookup_results) <= 3 * blocks["n"]
    assert link_counts.groupBy().sum("n_links").first()[0] == 140 * 139
