"""Tests for the quality classifier's held-out accuracy and FTRL update rule."""

import math

import numpy as np
import pyarrow as pa
import pytest

from arcloom.llm import ftrl
from arcloom.llm.quality import HashedNgrams, fit_quality
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import make_df

LABELS_SCHEMA = "doc_id bigint, label int"


def example(seed):
    """Return a synthetic (text, label) pair, corrupting every fourth text in one of three ways."""
    words = generate_text(seed, 20 + seed % 90).split()
    if seed % 4:
        return " ".join(words), 1
    uppercased = [f"{word.upper()}!!" for word in words]
    pipe_delimited = [f"{word} |" for word in words]
    corrupted_variants = ([words[0]] * len(words), uppercased, pipe_delimited)
    return " ".join(corrupted_variants[seed % 3]), 0


def fit_sample_model(spark, seeds, partitions=3, **options):
    rows = [(seed, example(seed)[0]) for seed in seeds] + make_edge_case_documents()
    labels = [(seed, example(seed)[1]) for seed in seeds]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (9000, 0), (9006, 1), (77777, 0)]
    labels_df = with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    return fit_quality(make_documents_df(spark, rows, partitions), labels_df, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit_sample_model(spark, range(400))


def test_ftrl_update_matches_published_formula():
    hyperparams = ftrl.Hyperparams(alpha=0.5, beta=1.0, l1=0.3, l2=0.2)
    optimizer = ftrl.Ftrl(2, hyperparams)
    z = 0.0
    n = 0.0
    weight = 0.0
    for gradient in (0.2, 0.5, -0.1, -2.0, 0.4):
        optimizer.update(np.array([1]), np.array([gradient]))
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n += gradient**2
        denominator = (1 + math.sqrt(n)) / 0.5 + 0.2
        weight = 0 if abs(z) <= 0.3 else (math.copysign(0.3, z) - z) / denominator

        assert optimizer.weights() == pytest.approx([0, weight], abs=1e-6)


def test_ngrams_do_not_cross_document_boundaries():
    batch_features, offsets = HashedNgrams(max_n=3).extract(
        pa.array(["a b", "", "b c d"])
    )
    single_features, _ = HashedNgrams(max_n=3).extract(pa.array(["b c d"]))

    assert (
        offsets.tolist() == [0, 2, 2, 5]
        and (batch_features[:, 2:] == single_features).all()
    )


def test_held_out_accuracy(spark, model):
    held_out_df = make_documents_df(
        spark, [(seed, example(seed)[0]) for seed in range(1000, 1400)]
    )
    scores = held_out_df.select("doc_id", model.score(spark)).collect()

    assert (
        np.mean([(score >= 0.5) == example(seed)[1] for seed, score in scores]) > 0.99
    )


def test_predict_does_not_truncate_long_text(model):
    text_with_spam_suffix = generate_text(1, 3000) + " " + "spam " * 60_000
    spam_score, clean_score = model.predict(
        pa.array([text_with_spam_suffix, generate_text(1, 3000)])
    )
    assert spam_score < 0.5 < clean_score


def test_scores_edge_case_rows(spark, model):
    scores = (
        make_documents_df(spark, make_edge_case_documents())
        .select("doc_id", model.score(spark))
        .collect()
    )

    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001] == dict(scores)[9002]


def test_sharded_training_is_independent_of_input_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ftrl, "SHARD_BYTES", 20_000)
    model_a, model_b = (
        fit_sample_model(spark, range(400), n, max_examples=150, epochs=2)
        for n in (1, 5)
    )
    texts, labels = zip(*map(example, range(1000, 1200)))

    assert np.allclose(model_a.weights, model_b.weights, atol=1e-5)
    assert np.mean((model_a.predict(pa.array(texts)) >= 0.5) == labels) > 0.97


def test_untrained_model_scores_one_half(spark):
    untrained = fit_quality(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )

    assert (
        make_documents_df(spark, [(1, "a")]).select(untrained.score(spark)).first()[0]
        == 0.5
    )
    assert make_documents_df(spark, []).select(untrained.score(spark)).collect() == []
