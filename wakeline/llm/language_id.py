"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions
and are stored together, with one bit per language in every slot, so a few lookups return the bitmask
of all languages that contain an n-gram. The predicted language is the one with the highest hit rate,
after correcting for the false positive rate implied by its filter's fill ratio.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    shiftright,
    struct,
)

from wakeline.llm.steps import settle, share, text_or_empty
from wakeline.llm.texts import (
    TextBuffer,
    hash_windows,
    offsets,
    make_text_udf,
    text_slices,
)

UNDETERMINED = "und"
NGRAM_LENGTHS = (3, 5)
MAX_LANGUAGES = 512

# Three disjoint 21-bit fields of an n-gram's hash determine its slots.
_FIELD_SHIFTS = (0, 21, 42)
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. ``slots`` has a row of bytes per slot, one bit per language."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, column: pa.Array) -> pa.Array:
        ngrams, counts, has_letter = _hash_ngrams(column)
        masks = np.full((len(ngrams), self.slots.shape[1]), 0xFF, np.uint8)
        for shift in _FIELD_SHIFTS:
            masks &= self.slots.take(ngrams >> shift & len(self.slots) - 1, axis=0)

        # Column 0 represents UNDETERMINED and has the top score only if the model has no languages.
        scores = np.full((len(column), 1 + len(self.languages)), -np.inf)
        for bit, fp_rate in enumerate(self.false_positive_rates):
            hits = _count_bits(
                np.packbits(masks[:, bit // 8] & 1 << bit % 8), offsets(counts.ravel())
            )
            hit_rate = hits.reshape(counts.shape).sum(axis=0) / np.maximum(
                counts.sum(axis=0), 1
            )
            scores[:, 1 + bit] = (hit_rate - fp_rate) / max(1 - fp_rate, 1e-9)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1) * has_letter
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1) * has_letter],
            ["lang_pred", "score"],
        )


def fit(
    docs: DataFrame,
    slot_bits: int = 20,
    min_rate: float = 5e-6,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Count the n-grams of all rows with a ``lang`` and a ``text``, and build filters of ``2 ** slot_bits`` slots.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_rate``, which bounds the
    entry count, and at least ``min_ratio`` times its highest in any language, which excludes quoted foreign text.
    """
    if not 0 < slot_bits <= _FIELD_SHIFTS[1]:
        raise ValueError(f"slot_bits must be from 1 to {_FIELD_SHIFTS[1]}")
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = settle(
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    lang_totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    languages = [row.lang for row in lang_totals]
    bit = (
        (array_position(lit(languages).cast("array<string>"), col("lang")) - 1)
        .cast("int")
        .alias("bit")
    )
    rate = col("n") / get(
        lit([float(row.n) for row in lang_totals]).cast("array<double>"), bit
    )
    ngram_rates = counts.select(
        "gram", struct(rate.alias("rate"), bit).alias("use")
    ).filter(col("use.rate") >= min_rate)
    ngram_rates = ngram_rates.groupBy("gram").agg(
        collect_list("use").alias("uses"), F.max("use.rate").alias("top")
    )
    selected_ngrams = ngram_rates.select("gram", "top", inline("uses")).filter(
        col("rate") >= min_ratio * col("top")
    )

    slots = np.zeros((1 << slot_bits, (len(languages) + 7) // 8), np.uint8)
    slot_indices = array(
        *(
            shiftright("gram", shift).bitwiseAND(len(slots) - 1).cast("int")
            for shift in _FIELD_SHIFTS
        )
    )
    cells = selected_ngrams.select(explode(slot_indices).alias("slot"), "bit").groupBy(
        "slot", shiftright("bit", 3).alias("byte")
    )
    cells = cells.agg(expr("bit_or(shiftleft(1, bit % 8))").alias("bits")).toArrow()
    slots[cells["slot"].to_numpy(), cells["byte"].to_numpy()] = cells["bits"].to_numpy()
    fill_ratios = np.array(
        [(slots[:, bit // 8] >> bit % 8 & 1).mean() for bit in range(len(languages))]
    )
    return LanguageFilters(languages, slots, fill_ratios ** len(_FIELD_SHIFTS))


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``, the estimated fraction of its n-grams in that language.

    Predictions use the full text and ignore other columns. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model has no languages. Ties go to the language with more training
    text. Rows are scored independently, so duplicate rows and null ids pass through.
    """
    shared_filters = share(docs.sparkSession, filters)
    predict_udf = make_text_udf(
        lambda texts: shared_filters.value.predict(texts),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", predict_udf("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _hash_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram hashes grouped by length and then text, the group sizes, and a mask of texts with letters.

    Letters are lowercased. Runs of non-letters and text boundaries are normalized to a single separator.
    """
    texts = TextBuffer.as_code_points(pc.utf8_lower(column))
    is_letter = texts.classify(np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    units = np.concatenate(
        [np.zeros(1, np.uint32), (texts.units * is_letter)[keep_mask]]
    )
    sizes = texts.total(keep_mask)
    ends, ngrams, counts = np.cumsum(sizes), [], []
    for length in NGRAM_LENGTHS:
        hashes = hash_windows(units, length).view(np.int64)
        cross_boundary = (ends[:, None] - np.arange(1, length - 1)).ravel()
        ngrams.append(
            np.delete(
                hashes,
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(hashes))],
            )
        )
        counts.append(np.maximum(sizes + 2 - length, 0))
    return np.concatenate(ngrams), np.array(counts), sizes > 0


def _count_bits(packed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the set bits between consecutive bit offsets in ``bounds``."""
    packed = np.append(packed, np.uint8(0))
    byte_offsets, bit_offsets = np.divmod(bounds, 8)
    prefix_counts = offsets(np.bitwise_count(packed))[byte_offsets] + np.bitwise_count(
        packed[byte_offsets] >> (8 - bit_offsets)
    )
    return np.diff(prefix_counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts per language and n-gram, pre-aggregating about a million entries at a time within the task."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns({"n_sum": "n"}).to_batches()

    pending: list[pa.Table] = []
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        for language in pc.unique(rows["lang"]):
            ngrams, counts = np.unique_counts(
                _hash_ngrams(rows["text"].filter(pc.equal(rows["lang"], language)))[0]
            )
            pending.append(
                pa.table(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )
            )
        if sum(map(len, pending)) > _MAX_BUFFERED_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)
