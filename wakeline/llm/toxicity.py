"""Toxicity severity scoring using ordinal regression on words and word stems."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from wakeline.llm import ordinal
from wakeline.llm.steps import settle, text_or_empty
from wakeline.llm.texts import (
    LOWER,
    TextBuffer,
    as_lists,
    character_kinds,
    hash_spans,
    make_text_udf,
    find_runs,
    text_slices,
)

# Prefixes of these lengths are terms in addition to the full word, so that inflected forms share features.
STEM_LENGTHS = range(4, 9)
# Minimum ratio of a term's document frequency in toxic vs. harmless texts for it to be a candidate feature.
MIN_LIFT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``terms`` holds the term hash for each feature of ``regression``."""

    terms: np.ndarray
    regression: ordinal.OrdinalModel

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``severity`` (expected grade), ``grade`` (median) and ``p_toxic`` (P(grade > 0))."""

        def predict(texts: pa.Array) -> pa.Array:
            exceedance = self.regression.exceedance(_build_features(texts, self.terms))
            columns = [
                exceedance.sum(axis=1),
                (exceedance >= 0.5).sum(axis=1, dtype=np.int32),
                exceedance[:, 0],
            ]
            return pa.StructArray.from_arrays(columns, ["severity", "grade", "p_toxic"])

        return make_text_udf(predict, "severity double, grade int, p_toxic double")(
            text
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    split_toxic_into: int = 1,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``grade``: 0 for harmless, then 1, 2, ... for increasing severity).

    Uses at most ``max_examples`` labelled documents, sampled by hash, and the ``max_terms`` terms most
    associated with toxicity. Texts are deduplicated, keeping the highest grade, and rows with a null id or
    grade are dropped. Without both harmless and toxic examples, the model never predicts toxicity.

    For binary labels, ``split_toxic_into`` bins the toxic examples into that many grades of roughly
    equal size, based on their scores from an initial binary fit.
    """
    valid_labels = labels.select("doc_id", col("grade").cast("int")).filter(
        "doc_id IS NOT NULL AND grade >= 0"
    )
    doc_grades = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(broadcast(doc_grades.limit(max_examples)), "doc_id")
    examples = settle(
        examples.groupBy("text").agg(F.max("grade").alias("grade")), "toxicity-examples"
    )
    n_toxic, n_harmless = examples.agg(
        count_if(col("grade") > 0), count_if(col("grade") == 0)
    ).first()
    if not n_toxic or not n_harmless:
        return ToxicityModel(
            np.zeros(0, np.int64), ordinal.OrdinalModel(np.zeros(0), np.array([np.inf]))
        )

    terms = _select_terms(examples, n_toxic, n_harmless, max_terms)
    features, grades = _build_training_matrix(examples, terms)
    regression = ordinal.fit(features, grades, penalty)
    if split_toxic_into > 1:
        scores = features.times(regression.weights)
        cutoffs = np.quantile(
            scores[grades > 0],
            np.arange(1, split_toxic_into) / split_toxic_into,
            method="lower",
        )
        regression = ordinal.fit(
            features,
            (1 + np.searchsorted(np.unique(cutoffs), scores)) * (grades > 0),
            penalty,
        )
    is_active = regression.weights > 0
    return ToxicityModel(
        terms[is_active],
        ordinal.OrdinalModel(regression.weights[is_active], regression.thresholds),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the fields of ``model.assess`` and a ``toxic`` flag (``p_toxic >= 0.5``) for each row.

    Scores depend only on the text, which is never truncated. Null and empty texts have no terms and get the
    minimum severity. Rows are processed independently, so duplicate rows and null ids are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    scored_docs = docs.select(
        "doc_id", model.assess("text").alias("assessment")
    ).select("doc_id", "assessment.*")
    return scored_docs.withColumn("toxic", col("grade") > 0)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    buffer = TextBuffer.as_code_points(pc.utf8_lower(texts))
    starts, ends = find_runs(buffer.classify(character_kinds) >= LOWER)
    rows = [buffer.owners(starts)]
    hashes = [hash_spans(buffer.units, starts, ends)]
    for length in STEM_LENGTHS:
        is_longer = ends - starts > length
        rows.append(rows[0][is_longer])
        hashes.append(
            hash_spans(buffer.units, starts[is_longer], starts[is_longer] + length)
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _build_features(texts: pa.Array, terms: np.ndarray) -> ordinal.SparseMatrix:
    """Build a sparse document-term matrix of log-scaled term frequencies, ``log2(1 + count)``."""
    rows, hashes = _extract_terms(texts)
    term_ids = pc.index_in(pa.array(hashes), pa.array(terms)).fill_null(-1).to_numpy()
    cells, counts = np.unique_counts((rows << 32 | term_ids)[term_ids >= 0])
    return ordinal.SparseMatrix(
        *np.divmod(cells, 1 << 32), np.log2(1 + counts), (len(texts), len(terms))
    )


def _build_training_matrix(
    examples: DataFrame, terms: np.ndarray
) -> tuple[ordinal.SparseMatrix, np.ndarray]:
    """Collect the features and grades of all examples, in an order that does not depend on partitioning."""

    def featurize(texts: pa.Array) -> pa.Array:
        rows, term_ids, values, _ = _build_features(texts, terms)
        entries = pa.StructArray.from_arrays(
            [term_ids.astype(np.int32), values.astype(np.float32)], ["term", "value"]
        )
        return as_lists(entries, np.bincount(rows, minlength=len(texts)))

    entries_col = make_text_udf(featurize, "array<struct<term: int, value: float>>")(
        "text"
    ).alias("entries")
    table = (
        examples.select(xxhash64("text").alias("order"), "grade", entries_col)
        .toArrow()
        .sort_by("order")
    )
    columns = (
        pc.list_parent_indices(table["entries"]),
        *pc.list_flatten(table["entries"]).flatten(),
    )
    matrix = ordinal.SparseMatrix(
        *(column.to_numpy() for column in columns), (len(table), len(terms))
    )
    return matrix, table["grade"].to_numpy()


def _select_terms(
    examples: DataFrame, n_toxic: int, n_harmless: int, limit: int
) -> np.ndarray:
    """Select the top ``limit`` terms by chi-square association with toxicity, among those with lift >= ``MIN_LIFT``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                rows, hashes = _extract_terms(batch["text"][chunk])
                terms, term_ids = np.unique(hashes, return_inverse=True)
                rows, term_ids = np.divmod(
                    np.unique_counts(rows << 32 | term_ids).values, 1 << 32
                )
                is_toxic = batch["grade"][chunk].to_numpy()[rows] > 0
                counts = [
                    np.bincount(term_ids[mask], minlength=len(terms))
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch([terms, *counts], ["term", "toxic", "harmless"])

    toxic = col("toxic")
    harmless = col("harmless")
    counts = examples.mapInArrow(
        count_terms, "term long, toxic long, harmless long"
    ).groupBy("term")
    counts = counts.agg(F.sum(toxic).alias("toxic"), F.sum(harmless).alias("harmless"))
    candidates = counts.filter(
        (toxic > 1) & (toxic * n_harmless >= MIN_LIFT * harmless * n_toxic)
    )
    doc_freq = (toxic + harmless) / (n_toxic + n_harmless)
    chi_square = F.pow(toxic / n_toxic - harmless / n_harmless, 2) / (
        doc_freq * (1 - doc_freq)
    )
    return (
        candidates.orderBy(chi_square.desc(), "term")
        .limit(limit)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )
