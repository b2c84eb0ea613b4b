"""End-to-end tests for the corpus queries against reference SQL, plain Python or held-out labels."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from tests.llm.support import documents
from tests.llm.test_jaccard_join import brute_force_groups
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table,
    collect_sorted_tuples,
)
from wakeline.llm import queries, queries_sql, toxicity
from wakeline.llm.__main__ import main


@pytest.fixture(scope="module")
def corpus(test_data):
    return str(test_data / "sf0.01")


def index_by_doc_id(rows):
    return {row["doc_id"]: row for row in rows}


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_rule_verdicts, queries_sql.TEXT_COUNTS),
        (queries.archived_pages, queries_sql.ARCHIVE_RECORDS),
    ],
    ids=["text counts", "archive records"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, pq.read_table(f"{corpus}/{name}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        collect_dicts(query(spark, corpus).select(*expected.column_names)),
        expected.to_pylist(),
    )


def test_packing_overhead_is_within_half_a_percent(spark, corpus):
    packed_df = queries.packed_pieces(spark, corpus)
    num_sequences, num_tokens = packed_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_tokens / 2048 <= num_sequences <= 1.005 * num_tokens / 2048


def test_near_duplicate_groups_match_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_table(data_dir, "documents")]
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_groups(rows, 3, 90)


def test_flags_documents_containing_benchmark_items_as_contaminated(spark, corpus):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalize_text(item["text"]) for item in read_table(corpus, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_table(corpus, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, corpus), "doc_id", "contaminated"
        )
        == expected
    )


def test_secret_digests_and_spans_cover_regex_matches(spark, corpus):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = index_by_doc_id(collect_dicts(queries.secret_findings(spark, corpus)))
    for row in read_table(corpus, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, row["text"], re.ASCII)
            if len(match[group]) >= min_length
        )
        result = findings[row["doc_id"]]
        expected_spans = [span for *_, span in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert result["n_assign"] + result["n_access"] + result["n_hex"] == len(
            expected_spans
        )
        assert set(expected_spans) <= set(result["spans"].split(","))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test values.
    cases = [
        ("🙂 db_Password = 'abcd1234'", (1, 0, 0), "assign:5:25"),
        ("token:AKIA0123456789AB", (1, 1, 0), "assign:0:22,access:6:22"),
        (f"{'0' * 31}apikey={'f' * 32}", (1, 0, 2), "hex:0:32,assign:31:70,hex:38:70"),
        ("password = seven77", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents(spark, enumerate(text for text, _, _ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = index_by_doc_id(
        collect_dicts(queries.secret_findings(spark, str(tmp_path)))
    )
    for doc_id, (_, expected_counts, expected_spans) in enumerate(cases):
        row = findings[doc_id]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == expected_counts
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("tagged")
            )
            == expected_spans
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_quality_classifier_accuracy_on_held_out_labels(spark, corpus):
    predictions = index_by_doc_id(collect_dicts(queries.quality_scores(spark, corpus)))
    assert all(
        row["held_out"] == (fold(doc_id, 4) == 2) for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in read_table(corpus, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert sum(
        predictions[label["doc_id"]]["predicted"] == label["quality"]
        for label in held_out
    ) >= 0.97 * len(held_out)


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    predictions = index_by_doc_id(
        collect_dicts(queries.predicted_languages(spark, corpus))
    )
    assert all(
        row["held_out"] == (fold(doc_id, 3) == 1) for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_table(corpus, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.99 * len(held_out)


def test_toxicity_false_positive_rate_and_recall_on_held_out_labels(spark, test_data):
    docs_df, labels_df = (
        queries.read_table(spark, test_data / "sf0.1", name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", col("toxic").alias("grade"))
    is_held_out = col("doc_id") % 4 == 0
    scored_df = toxicity.score_toxicity(
        docs_df,
        toxicity.fit(docs_df, labels_df.filter(~is_held_out), split_toxic_into=3),
    )
    grouped_by_grade = (
        scored_df.select("doc_id", "toxic")
        .join(labels_df.filter(is_held_out), "doc_id")
        .groupBy("grade")
    )
    positive_rates = dict(
        collect_sorted_tuples(grouped_by_grade.agg(avg(col("toxic").cast("int"))))
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_dedup_lines_command_writes_one_row_per_document(spark, corpus, tmp_path):
    main(["dedup-lines", "--data", corpus, "--output", f"{tmp_path}/cleaned"])
    output_rows = pq.read_table(f"{tmp_path}/cleaned").to_pylist()
    lines = [
        line for row in output_rows for line in row["text"].split("\n") if line.strip()
    ]
    assert len(output_rows) == len(read_table(corpus, "documents"))
    assert (
        len(lines)
        == len(set(lines))
        == sum(row["n_lines"] - row["n_removed"] for row in output_rows)
    )
