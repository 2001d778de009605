"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from tallyray.llm import jobs
from tallyray.llm.language import LanguageModel, viterbi_decode, fit_language_model
from tests.llm.corpus import EDGE_CASE_DOCS, documents, random_words
from tests.support import read_rows

# Synthetic languages: two that share a script and some letters, and two with distinct scripts.
ALPHABETS = {
    "early": "abcdefghij",
    "late": "ghijstuvwx",
    "greek": "αβγδεζηθ",
    "han": "日本語のにはを",
}


def random_text(language, seed, count):
    return " ".join(random_words(seed, count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_text(lang, seed, 200), lang)
        for lang in ALPHABETS
        for seed in range(3)
    ]
    rows += [
        (9, random_text("greek", 9, 900), None),
        *((*row, "early") for row in EDGE_CASE_DOCS[:3]),
    ]
    return LanguageModel.from_table(
        fit_language_model(documents(spark, rows, ", lang string")).to_table(spark)
    )


def test_viterbi_decode_matches_brute_force():
    lengths = np.array([3, 0, 6, 1, 6, 4])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1], axis=1):
        path_scores = {
            path: emissions[list(path), range(len(path))].sum()
            - 0.7 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=emissions.shape[1])
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi_decode(scores, lengths, 0.7).tolist() == expected


def test_spans_split_on_language_change_but_not_on_isolated_word(spark, model):
    segments = [
        ("late", f"{random_text('late', 5, 40)} cab {random_text('late', 6, 40)} stu")
    ]
    segments += [
        ("early", f"abc {random_text('early', 7, 30)}"),
        ("greek", "ΑΒΓ"),
        ("han", "日本語の本"),
    ]
    text = "🙂 " + " – ".join(words for _, words in segments) + "!"
    row = model.identify(documents(spark, [(1, text)])).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    letter_fraction = sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.lang_pred, row.score, row.key) == (
        "late",
        pytest.approx(letter_fraction),
        "mine",
    )


def test_spans_keep_combining_marks_with_base_letters(spark):
    hindi = "हिन्दी भाषा में"
    french = "un cafe\u0301"
    model = fit_language_model(
        documents(spark, [(1, hindi, "hi"), (2, french, "fr")], ", lang string")
    )
    mixed, no_letters = model.identify(
        documents(spark, [(1, f"\u0301{hindi} {french}."), (2, "\u0301 1\u20e3")])
    ).collect()
    assert [(span.lang, mixed.text[span.start : span.end]) for span in mixed.spans] == [
        ("hi", hindi),
        ("fr", french),
    ]
    assert (no_letters.lang_pred, no_letters.spans) == ("und", [])


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = model.identify(
        documents(
            spark, [*EDGE_CASE_DOCS, (1, "שלום"), (2, random_text("late", 1, 60_000))]
        )
    ).collect()
    assert (
        len(rows) == len(EDGE_CASE_DOCS) + 2
        and rows[-1].lang_pred == "late"
        and rows[-2].score == pytest.approx(0.25)
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert model.identify(documents(spark, [])).collect() == []
    empty_model = fit_language_model(documents(spark, [], ", lang string"))
    assert {
        row.lang_pred
        for row in empty_model.identify(documents(spark, EDGE_CASE_DOCS)).collect()
    } == {"und"}


def test_held_out_accuracy_on_generated_documents(spark, data):
    labels = {row[0]: row[2] for row in read_rows(data("sf0.01"), "documents")}
    rows = jobs.identify_languages(spark, data("sf0.01")).filter("held_out").collect()
    assert (
        len(rows) > 200
        and np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.98
    )
