"""Tests for the quadratic discriminant classifier against the reference formula. Low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_sorted_tuples
from wakeline.llm.quality_classifier import (
    FEATURE_NAMES,
    fit,
    filter_high_quality,
    score_documents,
)

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
)


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    num_features = len(FEATURE_NAMES)
    features = np.concatenate(
        [rng.normal(0.3, 1.5, (40, num_features)), rng.normal(0, 1, (80, num_features))]
    )
    class_samples = features[:40], features[40:]
    features_df = spark.createDataFrame(
        list(enumerate(features.tolist())), "doc_id long, statistics array<double>"
    )
    model = fit(
        features_df,
        labels(spark, ((n, int(n >= 40)) for n in range(120))),
        pooling=0.25,
        shrinkage=0.2,
    )

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    densities = []
    for samples, class_cov in zip(class_samples, covariances):
        pooled_cov = (covariances[0] + 2 * covariances[1]) / 3
        shrunk_cov = 0.8 * (0.75 * class_cov + 0.25 * pooled_cov) + 0.2 * np.diag(
            features.var(axis=0)
        )
        centered = features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            features_df.select("doc_id", model.score("statistics"))
        )
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    texts = [random_text(n, 20 + n) for n in range(240)]
    docs_df = documents(
        spark,
        (
            (n, TEXT_CORRUPTIONS[n // 4 % 3](text) if n % 4 == 0 else text)
            for n, text in enumerate(texts)
        ),
    )
    filtered_df = filter_high_quality(
        docs_df, labels(spark, ((n, int(n % 4 > 0)) for n in range(240) if n % 7 < 4))
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(240) if n % 4
    ]


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        (1, random_text(1, 50)),
        (2, TEXT_CORRUPTIONS[0](random_text(2, 50))),
        (3, None),
        (4, ""),
        (None, "?"),
        (5, "x"),
        (5, "x"),
    ]
    rows.append((6, random_text("long", 200_000)))
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (99, 0)]
    )
    scores = collect_sorted_tuples(score_documents(documents(spark, rows), labels_df))
    assert [doc_id for doc_id, _ in scores] == [None, 1, 2, 3, 4, 5, 5, 6]
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[2] < 0.5 < dict(scores)[1] and dict(scores)[3] == pytest.approx(
        dict(scores)[4]
    )


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b c")])
    for label_rows, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        assert [
            score
            for _, score in collect_sorted_tuples(
                score_documents(docs_df, labels(spark, label_rows))
            )
        ] == pytest.approx([prior] * 2)
    assert score_documents(documents(spark, []), labels(spark, [(1, 1)])).isEmpty()
