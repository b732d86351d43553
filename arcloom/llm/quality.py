"""Score text quality with logistic regression on hashed word n-grams.

Each word contributes two tokens: its surface form and its shape (the character classes of its first
and last bytes). A word identical to the previous one is replaced by a repeat marker. Shapes and
repeat markers generalise to out-of-vocabulary words. Feature values are relative frequencies, so
scoring is a single sparse dot product regardless of text length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.llm import arrays, ftrl
from arcloom.llm.hashing import BASE, mix
from arcloom.llm.runtime import select_id_and_text, join_stored_table
from arcloom.llm.sampling import sample_ids
from arcloom.llm.words import NON_WHITESPACE, Words
from arcloom.sources.tasks import prepare_python_tasks

MAX_EXAMPLES = 30_000
HYPERPARAMS = ftrl.Hyperparams(alpha=1.0, beta=0.05, l1=0.002, l2=0.001)
BATCH_SIZE = 16
MIN_STEPS = 150


def _byte_class(character: str) -> str:
    if character in string.ascii_uppercase:
        return "A"
    if character in string.digits:
        return "0"
    return "a" if character.isalpha() or not character.isascii() else character


_BYTE_CLASSES = np.array(
    [ord(_byte_class(chr(byte))) for byte in range(256)], np.uint64
)
_REPEAT_HASHES = mix(np.arange(2), seed=1)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word and shape n-grams of up to ``max_n`` tokens into ``2 ** bits`` features."""

    max_n: int = 2
    bits: int = 19

    def extract(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of feature indices and the per-text word offsets.

        The matrix has one row per n-gram type. Each column holds the n-grams ending at one word.
        """
        words = Words.split(texts, NON_WHITESPACE, lower=False)
        first_word_idx = words.offsets[:-1][words.counts > 0]

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[first_word_idx] = 1
            return shifted

        word_hashes = words.hashes()
        first_class, last_class = (
            _BYTE_CLASSES[words.data[idx]] for idx in (words.starts, words.ends - 1)
        )
        shape_hashes = mix(first_class << 8 | last_class)
        is_repeat = word_hashes == lag(word_hashes)
        word_hashes[is_repeat], shape_hashes[is_repeat] = _REPEAT_HASHES
        features = []
        for tokens in (word_hashes, shape_hashes):
            features.append(tokens)
            for _ in range(1, self.max_n):
                features.append(lag(features[-1]) * BASE + tokens)
        return (np.stack(features) >> 64 - self.bits).view(np.int64), words.offsets


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model. ``weights`` holds the feature weights, then the intercept."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that ``text_col`` is high quality, using only its full text.

        Null texts and texts without words are scored from the intercept alone.
        """
        prepare_python_tasks(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = arrays.slice_batches([pa.record_batch({"text": texts})], "text")
            return pa.array(
                np.concatenate(
                    [broadcast_model.value.predict(batch["text"]) for batch in batches]
                )
            )

        return quality(F.coalesce(F.col(text_col).cast("string"), F.lit("")))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the quality score of each text."""
        features, offsets = self.ngrams.extract(texts)
        return _predict_probabilities(self.weights[features], offsets, self.weights[-1])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
    ngrams: HashedNgrams = HashedNgrams(),
) -> QualityModel:
    """Train on the documents labelled in ``labels (doc_id, label)``, where 1 is good and 0 is bad.

    Up to ``max_examples`` full documents are sampled by id hash. Null ids and other label values
    are skipped, and conflicting labels resolve to the minimum. With no training examples, every
    score is 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(label) AS label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    model = ftrl.Ftrl((1 << ngrams.bits) + 1, HYPERPARAMS)
    examples = join_stored_table(
        texts, sample_ids(valid_labels, max_examples), "doc_id"
    )
    return QualityModel(
        ngrams, ftrl.train(model, examples, partial(_train_shard, ngrams), epochs)
    )


def _predict_probabilities(
    weights: np.ndarray, offsets: np.ndarray, intercept: float
) -> np.ndarray:
    totals = arrays.segment_sums(weights.sum(axis=0, dtype=float), offsets)
    margins = totals / np.maximum(np.diff(offsets), 1) + intercept
    return (1 + np.tanh(margins / 2)) / 2


def _train_shard(
    ngrams: HashedNgrams,
    model: ftrl.Ftrl,
    examples: pa.Table,
    random: np.random.Generator,
) -> None:
    extracted = [
        ngrams.extract(chunk["text"])
        for chunk in arrays.slice_batches(examples.to_batches(), "text")
    ]
    features = np.hstack([chunk_features for chunk_features, _ in extracted])
    n_words = np.concatenate([np.diff(offsets) for _, offsets in extracted])
    labels = examples["label"].to_numpy()
    offsets = arrays.lengths_to_offsets(n_words)
    for batch in ftrl.mini_batches(len(labels), BATCH_SIZE, MIN_STEPS, random):
        lengths = n_words[batch]
        batch_features = features[:, arrays.expand_ranges(offsets[batch], lengths)]
        weight_idx, inverse = arrays.distinct(batch_features)
        weight_idx = np.append(weight_idx, 1 << ngrams.bits)
        weights = model.weights(weight_idx)

        errors = (
            _predict_probabilities(
                weights[inverse], arrays.lengths_to_offsets(lengths), weights[-1]
            )
            - labels[batch]
        )
        word_errors = np.repeat(errors / np.maximum(lengths, 1), lengths)
        gradient = np.bincount(inverse.ravel(), np.tile(word_errors, len(inverse)))
        model.update(weight_idx, np.append(gradient, errors.sum()))
