"""Queries that apply each corpus operator to a whole dataset. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from wakeline.llm import language_id, packing, quality_classifier, toxicity
from wakeline.llm.capture_index import build_capture_index
from wakeline.llm.decontamination import flag_contaminated
from wakeline.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from wakeline.llm.line_dedup import dedup_lines
from wakeline.llm.quality_rules import apply_rules
from wakeline.llm.secret_scan import TAGGED_KIND, scan_for_secrets
from wakeline.llm.warc import read_archives, write_archives
from wakeline.session import new_scratch_path

# The pages table has no fetch timestamps; a fixed one keeps the archives reproducible.
CRAWLED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = quality_classifier.score_documents(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= quality_classifier.MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_for_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TAGGED_KIND),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_rules(read_table(spark, data_dir, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each with its position in the merged index."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "warc"),
        CRAWLED_AT,
    )
    return build_capture_index(read_archives(archives)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_no",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity from 0 to 3, using a model trained on binary labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.score_toxicity(docs, toxicity.fit(docs, labels, split_toxic_into=3))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents to evaluate the filters."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
