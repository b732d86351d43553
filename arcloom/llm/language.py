"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, character n-grams and lexicon language. Learned
transition scores use neighbouring words to disambiguate words such as "de" or "in", and the
forward-backward algorithm computes per-word marginal probabilities given the whole text. A document
is assigned the language with the largest expected share of its words.

Labels are only available per document, so code-switched training chains are synthesised by
concatenating spans from documents in different languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.functions.columns import exprs
from arcloom.llm import arrays, ftrl
from arcloom.llm.crf import LinearChainBatch
from arcloom.llm.hashing import RollingHash, mix
from arcloom.llm.runtime import select_id_and_text, join_stored_table, store
from arcloom.llm.sampling import sample_ids
from arcloom.llm.words import LETTERS, Words
from arcloom.sources.tasks import Batches, map_batches

UNDETERMINED = "und"

EXAMPLES_PER_LANGUAGE = 1000
LEXICON_SIZE = 200_000
AFFIX_LENGTHS = (1, 2, 3)
NGRAM_LENGTHS = (1, 2, 3)
FEATURE_BITS = 16

# Confidence bucket boundaries for the share of a word's occurrences in its most frequent language.
LEXICON_CONFIDENCE_THRESHOLDS = (0.6, 0.9)

HYPERPARAMS = ftrl.Hyperparams(alpha=0.1, beta=1.0, l1=0.5, l2=5.0)
CHAIN_WORDS = 48
WORDS_PER_SWITCH = 24
CHAINS_PER_BATCH = 64
MIN_STEPS = 60

# Larger than the default, because each slice takes one step per word of its longest text.
_SLICE_BYTES = 3 << 20
_VALID_TEXT = "make_valid_utf8(text)"


class _Tokens(NamedTuple):
    """Words containing at least one letter. ``kinds`` indexes into the lowercase ``spellings``."""

    spellings: pa.Array
    kinds: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = Words.split(texts, LETTERS)
        encoded = words.spellings().dictionary_encode()
        vocab = encoded.dictionary.cast(pa.string())
        word_ids = encoded.indices.to_numpy()
        has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(
            zero_copy_only=False
        )
        valid_idx = np.flatnonzero(has_letter[word_ids])
        offsets = np.searchsorted(valid_idx, words.offsets)
        words = Words(
            words.data, words.starts[valid_idx], words.ends[valid_idx], offsets
        )
        return cls(pc.utf8_lower(vocab), word_ids[valid_idx], words)


@dataclass(frozen=True)
class WordFeatures:
    """Feature extractor. ``entries`` encodes each lexicon word's language and confidence bucket."""

    listed: pa.Array
    entries: np.ndarray

    def extract(self, vocab: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of hashed features and the per-word offsets into it."""
        text = arrays.flatten(vocab)[0].tobytes().decode()
        hashes = RollingHash(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        lengths = pc.utf8_length(vocab).to_numpy().astype(np.int64)
        starts = arrays.lengths_to_offsets(lengths)[:-1]

        lexicon_idx = pc.index_in(vocab, self.listed).fill_null(-1).to_numpy()
        per_word = [np.append(self.entries, -1)[lexicon_idx]]
        for length in AFFIX_LENGTHS:
            affix = np.minimum(length, lengths)
            ends = starts + lengths
            per_word += [
                hashes.between(starts, starts + affix),
                hashes.between(ends - affix, ends),
            ]
        feature_groups = [(values, np.ones_like(lengths)) for values in per_word]
        for length in NGRAM_LENGTHS:
            counts = np.maximum(lengths - length + 1, 0)
            feature_groups.append(
                (hashes.grams(length)[arrays.expand_ranges(starts, counts)], counts)
            )

        offsets = arrays.lengths_to_offsets(sum(counts for _, counts in feature_groups))
        features = np.empty(offsets[-1], np.int32)
        write_pos = offsets[:-1]
        for seed, (values, counts) in enumerate(feature_groups):
            features[arrays.expand_ranges(write_pos, counts)] = (
                mix(values, seed) >> 64 - FEATURE_BITS
            )
            write_pos = write_pos + counts
        return features, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with per-language feature weights and a language transition matrix."""

    languages: list[str]
    features: WordFeatures
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, docs: DataFrame) -> DataFrame:
        """Predict ``(doc_id, lang, score, segments)`` for each row, using only its full text.

        ``score`` is the expected share of words in ``lang``; ties are broken by language name.
        ``segments`` lists runs of words in the same language as ``(lang, start, end, n_words)``,
        with UTF-8 byte offsets. Null texts and texts without letters get ``und`` with score 0, as
        do all texts if the model has no languages. Null and duplicate ids are passed through.
        """
        predict = partial(
            _predict_languages, model=docs.sparkSession.sparkContext.broadcast(self)
        )
        return map_batches(
            select_id_and_text(docs).withColumn("text", F.expr(_VALID_TEXT)),
            predict,
            "doc_id long, lang string, score double, "
            "segments array<struct<lang: string, start: long, end: long, n_words: long>>",
        )


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    lexicon_size: int = LEXICON_SIZE,
    epochs: int = 2,
) -> LanguageModel:
    """Build the lexicon and train the CRF on ``docs (doc_id, text, lang)``.

    Up to ``examples_per_language`` full documents per language are sampled by id hash. Rows with a
    null in any of the three columns are skipped.
    """
    labelled = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS label", "text"
    )
    sampled_ids = sample_ids(
        labelled.select("doc_id", "label").dropna(), examples_per_language, ["label"]
    )
    sampled_docs = join_stored_table(
        labelled.dropna(), sampled_ids, ["doc_id", "label"], "left_semi"
    )
    examples = store(sampled_docs.withColumn("text", F.expr(_VALID_TEXT))).rows

    languages = sorted(
        row.label for row in examples.select("label").distinct().collect()
    )
    features = _build_lexicon(examples, languages, lexicon_size)
    n_languages = len(languages)
    n_features = 1 << FEATURE_BITS
    model = ftrl.Ftrl((n_features + n_languages) * n_languages, HYPERPARAMS)
    weights = ftrl.train(
        model, examples, partial(_train_shard, features, languages), epochs
    )
    weights = weights.reshape(n_features + n_languages, n_languages)
    return LanguageModel(
        languages, features, weights[:n_features].T.copy(), weights[n_features:]
    )


def _build_lexicon(
    examples: DataFrame, languages: list[str], size: int
) -> WordFeatures:
    """Map each of the most common words to the language in which it occurs most often."""
    word_counts = map_batches(
        examples, _count_words, "word string, label string, n long"
    )
    lexicon = (
        word_counts.groupBy("word", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(*exprs("max(struct(n, label)) AS most", "sum(n) AS total"))
        # Drop words seen only once or twice to avoid label leakage.
        .filter("total > 2")
        .orderBy(F.desc("total"), "word")
        .limit(size)
        .selectExpr("word", "most.label", "most.n / total AS share")
        .toArrow()
    )
    confidence = np.searchsorted(
        LEXICON_CONFIDENCE_THRESHOLDS, lexicon["share"].to_numpy()
    )
    entries = (
        _encode_labels(lexicon["label"], languages)
        * (len(LEXICON_CONFIDENCE_THRESHOLDS) + 1)
        + confidence
    )
    return WordFeatures(lexicon["word"].combine_chunks(), entries)


def _encode_labels(labels: pa.ChunkedArray, languages: list[str]) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages, pa.string())).to_numpy()


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        vocab, word_ids, words = _Tokens.of(batch["text"])
        labels = batch["label"].take(arrays.segment_ids(words.offsets))
        occurrences = pa.table({"word": vocab.take(word_ids), "label": labels})
        counts = occurrences.group_by(["word", "label"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _train_shard(
    word_features: WordFeatures,
    languages: list[str],
    model: ftrl.Ftrl,
    examples: pa.Table,
    random: np.random.Generator,
) -> None:
    """Train on one shard, using the CRF loss gradient: expected minus observed counts."""
    vocab, word_ids, words = _Tokens.of(examples["text"].combine_chunks())
    features, offsets = word_features.extract(vocab)
    n_features, n = np.diff(offsets), len(languages)
    labels = np.repeat(_encode_labels(examples["label"], languages), words.counts)
    train_chains = _build_training_chains(len(word_ids), random)
    for batch in ftrl.mini_batches(
        len(train_chains), CHAINS_PER_BATCH, MIN_STEPS, random
    ):
        targets, input_ids = (
            labels[train_chains[batch]],
            word_ids[train_chains[batch]].ravel(),
        )
        feature_ids, inverse = arrays.distinct(
            features[arrays.expand_ranges(offsets[input_ids], n_features[input_ids])]
        )
        weight_idx = np.append(feature_ids, (1 << FEATURE_BITS) + np.arange(n))[
            :, None
        ] * n + np.arange(n)
        weights = model.weights(weight_idx)

        emissions = _compute_emissions(
            weights.T, inverse, arrays.lengths_to_offsets(n_features[input_ids])
        )
        chains = LinearChainBatch(
            emissions, weights[-n:], np.arange(len(batch) + 1) * CHAIN_WORDS
        )
        errors = chains.marginals() - np.eye(n)[targets.ravel()]
        feature_grad = [
            np.bincount(inverse, np.repeat(error, n_features[input_ids]))
            for error in errors.T
        ]
        transition_counts = np.bincount(
            (targets[:, :-1] * n + targets[:, 1:]).ravel(), minlength=n * n
        )
        transition_grad = chains.expected_transitions() - transition_counts.reshape(
            n, n
        )
        model.update(
            weight_idx, np.vstack([np.column_stack(feature_grad), transition_grad])
        )


def _build_training_chains(n_words: int, random: np.random.Generator) -> np.ndarray:
    """Shuffle random-length spans of word indices and reshape them into fixed-length chains."""
    span_ids = np.cumsum(random.random(n_words) < 1 / WORDS_PER_SWITCH)
    order = np.argsort(random.permutation(n_words + 1)[span_ids], kind="stable")
    return np.resize(order, (-(-n_words // CHAIN_WORDS), CHAIN_WORDS))


def _compute_emissions(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [arrays.segment_sums(row.take(features), offsets) for row in weights]
    )


def _word_probabilities(model: LanguageModel, tokens: _Tokens) -> np.ndarray:
    if not model.languages:
        return np.zeros((len(tokens.kinds), 1), np.float32)
    emissions = _compute_emissions(
        model.weights, *model.features.extract(tokens.spellings)
    )
    chains = LinearChainBatch(
        emissions.take(tokens.kinds, 0), model.transitions, tokens.words.offsets
    )
    return chains.marginals()


def _predict_languages(batches: Batches, model: Broadcast) -> Batches:
    languages = pa.array([*model.value.languages, UNDETERMINED])
    for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
        tokens = _Tokens.of(batch["text"])
        words, probs = tokens.words, _word_probabilities(model.value, tokens)
        per_language = [
            arrays.segment_sums(row.astype(float), words.offsets) for row in probs.T
        ]
        totals = np.column_stack(per_language)

        word_labels = probs.argmax(axis=1)
        doc_idx = arrays.segment_ids(words.offsets)
        run_offsets = arrays.group_offsets(word_labels, doc_idx)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        text_start = arrays.flatten(batch["text"])[1][doc_idx[first]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang": languages.take(
                    np.where(words.counts, totals.argmax(axis=1), len(languages) - 1)
                ),
                "score": np.minimum(
                    totals.max(axis=1) / np.maximum(words.counts, 1), 1
                ),
                "segments": arrays.to_list_column(
                    doc_idx[first],
                    len(batch),
                    lang=languages.take(word_labels[first]),
                    start=words.starts[first] - text_start,
                    end=words.ends[last] - text_start,
                    n_words=np.diff(run_offsets),
                ),
            }
        )
