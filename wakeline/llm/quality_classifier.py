"""Document quality scoring from text features, using regularised quadratic discriminant analysis (Friedman 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from wakeline.llm.steps import settle
from wakeline.llm.texts import (
    DIGIT,
    LOWER,
    OTHER,
    SPACE,
    UPPER,
    TextBuffer,
    as_lists,
    character_kinds,
    hash_spans,
    hash_windows,
    make_text_udf,
    find_runs,
)

MIN_QUALITY_SCORE = 0.7

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_without_letters",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
)
# Ordinary prose punctuation. Any other character that is not a letter, digit or whitespace counts as a symbol.
PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿、。，"
# Pseudocounts that smooth the ratios, so that very short texts do not become outliers.
PADDING_WORDS, PADDING_CHARACTERS = 10, 50


def extract_document_features(text: Column | str) -> Column:
    """Compute the ``FEATURE_NAMES`` vector over the full text: log-scaled sizes and arcsine-square-root ratios."""
    return make_text_udf(_compute_features, "array<double>")(text)


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. The covariance is factored once; ``whitener`` is the inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, samples: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square(
            (samples - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, features: Column | str) -> Column:
        """Return the probability that a document is high quality, given its ``extract_document_features`` vector."""

        @arrow_udf("double")
        def posterior(vectors: pa.Array) -> pa.Array:
            samples = _as_matrix(vectors)
            return pa.array(
                0.5
                + 0.5
                * np.tanh(
                    (self.good.log_density(samples) - self.poor.log_density(samples))
                    / 2
                )
            )

        return posterior(features)


def fit(
    features: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows of ``features`` (``doc_id``, ``statistics``) whose ``quality`` in ``labels`` is 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal of
    overall variances by ``shrinkage``. Conflicting labels resolve to the minimum. If either class has no
    examples, every score is the Laplace-smoothed fraction of positive labels, or 0.5 with no labels.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    examples = features.select("doc_id", "statistics").join(valid_labels, "doc_id")
    moment_sums = (
        examples.mapInArrow(_compute_moments, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_idx, total in moment_sums.collect():
        moments.flat[flat_idx] = total

    class_counts = moments[:, 0, 0]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(len(FEATURE_NAMES)), np.eye(len(FEATURE_NAMES)), p)
                for p in priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    # The variance floor stops a feature that was constant in training from dominating the score.
    target = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-2)
    )
    shrunk = [
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled) + shrinkage * target
        for cov in covariances
    ]
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``labels`` and return ``doc_id`` and a ``score`` from 0 to 1 for each row.

    The score depends only on the text, which is never truncated; null text is scored as empty. Duplicate
    rows are each scored and used for training. Rows without an id or label are scored but excluded from
    training. Other columns are ignored, and empty input yields empty output.
    """
    features = _materialize_features(docs)
    return features.select(
        "doc_id", fit(features, labels).score("statistics").alias("score")
    )


def filter_high_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose ``score_documents`` score is at least ``min_score``, keeping all columns.

    Features are recomputed to avoid shuffling the text in a join with the scores.
    """
    return docs.filter(
        fit(_materialize_features(docs), labels).score(
            extract_document_features("text")
        )
        >= min_score
    )


def _materialize_features(docs: DataFrame) -> DataFrame:
    """Materialize the features so that extraction and fitting do not each hold a Python worker in the same task."""
    return settle(
        docs.select("doc_id", extract_document_features("text").alias("statistics")),
        "statistics",
    )


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class Gram matrices of ``(1, features)``, each holding the count, sums and second moments."""
    for batch in batches:
        samples = np.insert(_as_matrix(batch["statistics"]), 0, 1.0, axis=1)
        samples_by_class = [
            samples[batch["quality"].to_numpy() == quality] for quality in (0, 1)
        ]
        totals = np.ravel(
            [class_samples.T @ class_samples for class_samples in samples_by_class]
        )
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_features(column: pa.Array) -> pa.Array:
    texts = TextBuffer.as_code_points(column)
    kinds = texts.classify(character_kinds)
    is_punctuation = texts.classify(
        lambda characters: np.isin(characters, list(PUNCTUATION))
    )
    starts, ends = find_runs(kinds != SPACE)
    doc_idx = texts.owners(starts)
    hashes = hash_spans(texts.units, starts, ends)
    n_words = texts.count(starts) + PADDING_WORDS
    n_chars = texts.total(kinds != SPACE) + PADDING_CHARACTERS

    def scaled_char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(texts.total(mask) / n_chars))

    def scaled_word_ratio(match_doc_idx: np.ndarray) -> np.ndarray:
        return np.arcsin(
            np.sqrt(np.bincount(match_doc_idx, minlength=len(column)) / n_words)
        )

    def find_repeated_ngram_docs(n: int) -> np.ndarray:
        ngram_hashes = hash_windows(hashes, n)
        start_doc_idx = doc_idx[: len(ngram_hashes)]
        keys = np.sort(
            (start_doc_idx << 40 | (ngram_hashes >> 24).astype(np.int64))[
                start_doc_idx == doc_idx[n - 1 :]
            ]
        )
        return keys[1:][keys[1:] == keys[:-1]] >> 40

    features = {
        "words": np.log(n_words),
        "word_length": np.log(n_chars / n_words),
        "words_per_line": np.log1p(n_words / texts.total(texts.units == ord("\n"))),
        "capitals": scaled_char_ratio(kinds == UPPER),
        "digits": scaled_char_ratio(kinds == DIGIT),
        "punctuation": scaled_char_ratio(is_punctuation),
        "symbols": scaled_char_ratio((kinds == OTHER) & ~is_punctuation),
        "short_words": scaled_word_ratio(doc_idx[ends - starts <= 3]),
        "words_without_letters": scaled_word_ratio(
            doc_idx[np.maximum.reduceat(kinds, starts) < LOWER]
        ),
        "stuttered_words": scaled_word_ratio(
            doc_idx[1:][(hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])]
        ),
        "repeated_words": scaled_word_ratio(find_repeated_ngram_docs(1)),
        "repeated_phrases": scaled_word_ratio(find_repeated_ngram_docs(3)),
    }
    return as_lists(
        np.stack([features[name] for name in FEATURE_NAMES], axis=1).ravel(),
        [len(FEATURE_NAMES)] * len(column),
    )
