"""Tests for language identification: forward-backward vs. brute force, and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from arcloom.llm.crf import LinearChainBatch
from arcloom.llm.language import fit_languages
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support.spark import make_df

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Three synthetic languages. All of them use the word "de".
SYLLABLES = {
    "aa": "ka ki tu mo ri sa nö".split(),
    "bb": "eau ment que ri oi ç sa".split(),
    "cc": "да ле ши но ва".split(),
}


def generate_language_text(language, n_words, rng):
    def generate_word():
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(
        "de" if rng.random() < 0.15 else generate_word() for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_language_text(lang, 80, rng), lang)
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    rows += [rows[0], (500, None, "dd"), (501, "words", None), (None, "words", "ee")]
    rows.append((502, "", "aa"))
    return fit_languages(
        with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 3, 3, 4, 10, 13])
    emissions = rng.normal(0, 2, (13, 3))
    transitions = rng.normal(0, 2, (3, 3))

    marginals = np.zeros((13, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        labellings = np.array(list(product(range(3), repeat=end - start)), int)
        scores = emissions[np.arange(start, end), labellings].sum(axis=1)
        weights = np.exp(
            scores + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        for labels, probability in zip(labellings, weights / weights.sum()):
            marginals[np.arange(start, end), labels] += probability
            np.add.at(transition_counts, (labels[:-1], labels[1:]), probability)

    chains = LinearChainBatch(emissions, transitions, offsets)
    assert np.allclose(chains.marginals(), marginals, atol=1e-5)
    assert np.allclose(chains.expected_transitions(), transition_counts, atol=1e-4)


def test_learned_transitions_favour_same_language(model):
    assert model.languages == ["aa", "bb", "cc"]
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    true_langs = list(SYLLABLES) * 50
    rows = [
        (n, generate_language_text(lang, rng.randint(6, 40), rng).title())
        for n, lang in enumerate(true_langs)
    ]

    labelled = model.label(make_documents_df(spark, rows)).collect()

    assert np.mean([row.lang == true_langs[row.doc_id] for row in labelled]) > 0.99
    assert np.mean([row.score for row in labelled]) > 0.95


def test_segments_code_switched_text_using_context(spark, model):
    text_by_lang = {
        "aa": "kamo tuki de de kitu moka",
        "cc": "дале де de шино",
        "bb": "eauque de mentoi",
    }
    text = " — ".join(text_by_lang.values()) + "!"

    row = model.label(make_documents_df(spark, [(1, text)])).first()

    actual = [
        (segment.lang, text.encode()[segment.start : segment.end].decode())
        for segment in row.segments
    ]
    assert actual == list(text_by_lang.items())
    assert row.lang == "aa" and row.score == pytest.approx(6 / 13, abs=0.05)


def test_labels_edge_case_rows(spark, model):
    rng = random.Random(3)
    mixed_text = (
        generate_language_text("aa", 20_000, rng)
        + " "
        + generate_language_text("bb", 40_000, rng)
    )
    rows = [(1, None), (2, ""), (3, "12 … \U0001f600 ?"), (4, mixed_text), (5, "字")]
    rows += [(6, "дале"), (6, "дале"), (None, "kamo tuki")]

    labelled = model.label(make_documents_df(spark, rows)).collect()

    actual = {row.doc_id: (row.lang, row.score) for row in labelled}
    assert len(labelled) == len(rows) and all(0 <= row.score <= 1 for row in labelled)
    assert actual[1] == actual[2] == actual[3] == ("und", 0)
    assert actual[4] == ("bb", pytest.approx(2 / 3, abs=0.02))
    assert (
        actual[5][0] in SYLLABLES and actual[6][0] == "cc" and actual[None][0] == "aa"
    )


def test_empty_tables(spark, model):
    untrained = fit_languages(make_df(spark, [], LABELLED_SCHEMA))

    assert model.label(make_documents_df(spark, [])).isEmpty()
    assert untrained.label(make_documents_df(spark, [(1, "kamo")])).first()[:3] == (
        1,
        "und",
        0,
    )
