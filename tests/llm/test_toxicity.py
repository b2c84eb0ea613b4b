"""Tests for ordinal regression and toxicity severity scoring. The "insults" are synthetic nonsense words."""

import random

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_dicts, collect_sorted_tuples
from wakeline.llm import ordinal, toxicity

INSULTS = {
    0: [""],
    1: ["grumpf", "snorgl"],
    2: ["zwurx", "plonkt"],
    3: ["xyzzq", "qwurg"],
}


def make_graded_text(seed, suffix=""):
    return f"{random_text(seed, 20)} {random.Random(seed).choice(INSULTS[seed % 4])}{suffix} {random_text(-seed, 20)}"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_graded_text(n, "aeiou"[n % 5])) for n in range(800)] + [
        (900, None),
        (None, "zwurx"),
        (0, "other"),
    ]
    grades = [
        *((n, n % 4) for n in range(800)),
        (3, 0),
        (900, 0),
        (None, 3),
        (5, None),
        (999, 1),
    ]
    return toxicity.fit(documents(spark, rows), labels(spark, grades))


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 1, 2.5])
    thresholds = np.array([0.5, 2, 3])
    features = rng.random((30_000, 3)) < 0.5
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_model = ordinal.fit(
        ordinal.SparseMatrix(
            *np.nonzero(features), np.ones(features.sum()), features.shape
        ),
        grades,
        0.1,
    )
    assert fitted_model.weights == pytest.approx(weights, abs=0.07)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.07)


def test_predicts_grades_for_unseen_texts_and_word_forms(spark, model):
    docs_df = documents(
        spark, ((n, make_graded_text(n, "ish").upper()) for n in range(1000, 1100))
    )
    for row in collect_dicts(toxicity.score_toxicity(docs_df, model)):
        assert (row["grade"], row["toxic"]) == (
            row["doc_id"] % 4,
            row["doc_id"] % 4 > 0,
        )
        assert row["severity"] == pytest.approx(row["grade"], abs=0.4)


def test_splits_binary_labels_into_severity_grades(spark):
    toxic_words = [word for grade in (1, 2, 3) for word in INSULTS[grade]]
    rng = random.Random(0)
    counts = [rng.choice([0, 0, 0, 2, 4, 6]) for _ in range(600)]
    docs_df = documents(
        spark,
        (
            (n, " ".join([random_text(n, 20), *rng.sample(toxic_words, k)]))
            for n, k in enumerate(counts)
        ),
    )
    model = toxicity.fit(
        docs_df,
        labels(spark, ((n, min(k, 1)) for n, k in enumerate(counts[:500]))),
        split_toxic_into=3,
    )
    predictions = collect_sorted_tuples(
        toxicity.score_toxicity(docs_df, model), "doc_id", "toxic", "severity"
    )[500:]
    assert [toxic for _, toxic, _ in predictions] == [
        count > 0 for count in counts[500:]
    ]
    mean_severities = [
        np.mean([severity for n, _, severity in predictions if counts[n] == count])
        for count in (0, 2, 4, 6)
    ]
    assert mean_severities == sorted(mean_severities) and mean_severities[-1] > 1.9


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "zwurxa"),
        (3, "grumpfa"),
        (3, "grumpfa"),
        (4, "ba " * 300_000 + "xyzzqa"),
    ]
    scored_df = toxicity.score_toxicity(documents(spark, rows), model)
    assert collect_sorted_tuples(scored_df, "doc_id", "grade") == [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 3),
    ]


def test_predicts_non_toxic_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "zwurx")])
    for label_rows in ([], [(1, 2)]):
        scored_df = toxicity.score_toxicity(
            docs_df, toxicity.fit(docs_df, labels(spark, label_rows))
        )
        assert collect_sorted_tuples(scored_df) == [(1, 0.0, 0, 0.0, False)]
    empty_df = documents(spark, [])
    assert toxicity.score_toxicity(
        empty_df, toxicity.fit(empty_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_predicts_base_rate_when_all_terms_are_too_rare(spark):
    docs_df = documents(spark, [(1, "zwurx"), (2, "ba"), (3, "be")])
    model = toxicity.fit(
        docs_df, labels(spark, [(1, 1), (2, 0), (3, 0)]), split_toxic_into=3
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    assert [p for (p,) in collect_sorted_tuples(scored_df, "p_toxic")] == pytest.approx(
        [1 / 3] * 3, abs=0.01
    )
