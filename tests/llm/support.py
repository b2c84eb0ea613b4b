"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi bo da de di ka ko la le li lo ma me mi na ne no ra re ri sa se si ta te to va ve".split()

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    a at block component_id count grade identity item_id kept key label lang_pred length line lines n_words node offset
    owner page payload peers piece row row_key score size spans start statistics template toxic words
""".split()


def random_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a string of ``n_words`` random lowercase words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    **extra_columns: list,
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any extra string columns and the ``CLASHING_COLUMNS``."""
    rows = list(rows)
    string_columns = {"text": [text for _, text in rows], **extra_columns}
    arrays = {"doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64())}
    arrays |= {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    return with_clashing_columns(spark.createDataFrame(pa.table(arrays)).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
