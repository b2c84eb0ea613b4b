"""Summarize stored dead letters and determine which ones to replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    substring_index,
    when,
)

from wakeline.functions.text import digest, mask_numbers
from wakeline.functions.times import utc_date
from wakeline.operators.envelopes import is_valid, valid_envelopes
from wakeline.operators.lookups import find_existing_ids
from wakeline.operators.skew import with_group_aggregates


def triage(dead_letters: DataFrame) -> DataFrame:
    """Summarize dead letters by day and error signature (the error's first line with numbers masked)."""
    signature = mask_numbers(substring_index("error_text", "\n", 1))
    signatures = dead_letters.select(
        "letter_id",
        "failed_at",
        signature.alias("signature"),
        digest("raw_text").alias("text"),
    )
    return (
        signatures.distinct()
        .groupBy(utc_date("failed_at").alias("failed_date"), "signature")
        .agg(
            count("*").alias("letter_count"),
            count_distinct("text").alias("distinct_texts"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.min(struct("failed_at", "letter_id"))["letter_id"].alias(
                "first_letter_id"
            ),
        )
    )


def with_sample_dead_letters(summary: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Add ``first_raw_text`` and ``first_error_text`` to each ``triage`` row as a sample."""
    columns = ("letter_id", "raw_text", "error_text")
    samples = dead_letters.select(
        *(col(name).alias(f"first_{name}") for name in columns)
    )
    return summary.join(samples.dropDuplicates(["first_letter_id"]), "first_letter_id")


def replay_outcomes(decoded: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each distinct decoded dead letter as invalid, present (in ``raw``), repeat or replayed."""
    letter_id = col("letter_id")
    valid = valid_envelopes(decoded).select(
        letter_id, "event_id", "business_key", "event_timestamp"
    )
    # Union in the event IDs that are already stored, as marker rows with a null letter_id.
    existing_ids = find_existing_ids(raw, valid).join(
        valid.select("event_id").distinct(), "event_id"
    )
    combined = valid.unionByName(existing_ids, allowMissingColumns=True)
    event_aggs = bool_or(letter_id.isNull()).alias("is_stored"), F.min(letter_id).alias(
        "first_letter"
    )
    outcome = (
        when(col("is_stored"), "present")
        .when(letter_id > col("first_letter"), "repeat")
        .otherwise("replayed")
    )
    annotated = with_group_aggregates(
        combined, ["event_id"], *event_aggs, spread_by="letter_id"
    ).filter(letter_id.isNotNull())
    invalid = decoded.filter(~is_valid()).select(
        letter_id, lit("invalid").alias("outcome"), "reason"
    )
    return invalid.unionByName(
        annotated.select(*valid.columns, outcome.alias("outcome")),
        allowMissingColumns=True,
    )
