"""Tests for Bloom filter language identification, using synthetic languages."""

import random
import re
import string

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_sorted_tuples
from wakeline.llm.language_id import NGRAM_LENGTHS, fit, identify_languages

# Use enough languages that each filter slot needs more than one byte.
LANGUAGES = [f"l{i}" for i in range(11)]


def make_language_text(language, seed, words=40):
    rng = random.Random(language)
    return random_text(
        seed,
        words,
        ["".join(rng.choices(string.ascii_lowercase + "éжλ", k=3)) for _ in range(8)],
    )


def training_docs(spark):
    langs = [*LANGUAGES * 20, None, "empty"]
    rows = [
        (n, make_language_text(lang, n) if lang != "empty" else None)
        for n, lang in enumerate(langs)
    ]
    return documents(spark, rows, lang=langs)


def extract_ngrams(text):
    normalized = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return [
        normalized[start : start + length]
        for length in NGRAM_LENGTHS
        for start in range(len(normalized) - length + 1)
    ]


@pytest.fixture(scope="module")
def filters(spark):
    return fit(training_docs(spark))


def test_identifies_unseen_texts_regardless_of_lang_column(spark, filters):
    rows = [
        (n, make_language_text(LANGUAGES[n % 11], f"new {n}", words=4).upper())
        for n in range(110)
    ]
    predictions = identify_languages(documents(spark, rows, lang=["l0"] * 110), filters)
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred") == [
        (n, LANGUAGES[n % 11]) for n in range(110)
    ]


def test_score_is_fraction_of_matching_ngrams(spark):
    training_text = "The cat sat, on the mat."
    filters = fit(documents(spark, [(1, training_text)], lang=["en"]))
    texts = [training_text, "a", "on", "?? the 7 dogs\nsat", "", "mat", "ünknown"]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    scores = [
        score
        for _, _, score in collect_sorted_tuples(identify_languages(docs, filters))
    ]
    expected = [
        np.mean(
            [ngram in extract_ngrams(training_text) for ngram in extract_ngrams(text)]
            or 0
        )
        for text in texts
    ]
    assert scores == pytest.approx(expected, abs=1e-6)


def test_score_corrects_for_false_positives_in_saturated_filter(spark):
    narrow_text = random_text("narrow", 40, list("жзиклмнп"))
    unknown_text = random_text("foreign", 40, list("αβγδεζηθικμνξοπρστυφ"))
    rows = [
        (1, random_text("wide", 130, list(string.ascii_lowercase))),
        (2, narrow_text),
    ]
    filters = fit(documents(spark, rows, lang=["wide", "narrow"]), slot_bits=10)
    # On raw hit counts, the saturated filter would outscore the one that truly matches half the text.
    assert filters.false_positive_rates[0] > 0.6
    ((_, language, score),) = collect_sorted_tuples(
        identify_languages(
            documents(spark, [(1, f"{narrow_text} {unknown_text}")]), filters
        )
    )
    assert (language, score) == ("narrow", pytest.approx(0.5, abs=0.06))


def test_handles_null_empty_duplicate_and_long_documents(spark, filters):
    short_text = make_language_text("l3", 1)
    long_text = (
        f"{make_language_text('l1', 1, 1000)} {make_language_text('l2', 2, 200_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ²_!"),
        (None, short_text),
        (4, short_text),
        (4, short_text),
        (5, long_text),
    ]
    predictions = identify_languages(documents(spark, rows), filters)
    expected = [
        (None, "l3"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "l3"),
        (4, "l3"),
        (5, "l2"),
    ]
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred") == expected
    assert (
        collect_sorted_tuples(predictions.filter("lang_pred = 'und'"), "score")
        == [(0.0,)] * 3
    )


def test_tie_break_prefers_language_with_more_training_text(spark):
    docs = documents(spark, enumerate(["same"] * 3), lang=["a", "b", "b"])
    assert (
        collect_sorted_tuples(identify_languages(docs, fit(docs)), "lang_pred")
        == [("b",)] * 3
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_docs = documents(spark, [], lang=[])
    filters = fit(empty_docs)
    assert identify_languages(empty_docs, filters).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "text")]), filters)
    ) == [(1, "und", 0.0)]
