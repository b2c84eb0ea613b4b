"""Replay dead-letter records into the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from wakeline.operators.dead_letters import replay_outcomes
from wakeline.operators.envelopes import decode, raw_events, rejects
from wakeline.schemas import DEAD_LETTER, RAW
from wakeline.session import cached, materialize, run_together
from wakeline.sources.records import append_records, read_records
from wakeline.sources.tables import Table


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON dead-letter records written by any job. Manually created records only need ``raw_text``."""
    dead_letters_df = read_records(spark, path, DEAD_LETTER)
    return dead_letters_df.withColumn(
        "letter_id", coalesce("letter_id", xxhash64("raw_text"))
    )


def replay_dead_letters(
    dead_letters_df: DataFrame,
    raw_path: str,
    rejects_path: str,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append valid dead-letter events missing from the raw table, and return the outcome of each record.

    Records that are still invalid are written once each to ``rejects_path``. Replay is idempotent.
    """
    spark = dead_letters_df.sparkSession
    raw_table = Table(spark, raw_path, RAW)
    with cached(
        decode(
            dead_letters_df.select(
                "letter_id", col("raw_text").alias("body")
            ).distinct()
        )
    ) as decoded_df:
        outcomes_df = materialize(
            replay_outcomes(decoded_df, raw_table.read()), "replay-outcomes"
        )
        replayed_ids_df = outcomes_df.filter(col("outcome") == "replayed").select(
            "letter_id"
        )
        existing_rejects_df = read_records(spark, rejects_path, DEAD_LETTER).select(
            "letter_id"
        )
        events_df = raw_events(decoded_df, run_time).join(
            replayed_ids_df, "letter_id", "left_semi"
        )
        new_rejects_df = rejects(decoded_df, "letter_id", run_time).join(
            existing_rejects_df, "letter_id", "left_anti"
        )
        run_together(
            spark,
            lambda: raw_table.append(events_df),
            lambda: append_records(new_rejects_df, rejects_path),
        )
    return outcomes_df
