"""Detect benchmark contamination in documents, even where an item's numbers, names and units have been changed.

Texts are normalized to templates: lowercased words, with a typed placeholder for each number, name and unit.
Sliding windows (n-grams) of the templates are joined by hash. Windows that align an item with a document at
the same offset count if their substitutions are consistent: each item value maps to a single document value,
and distinct names stay distinct. For example, "Ann walks 3 km" matches "Bo walks 7 miles".

Names are detected by capitalization. To match copies whose case was changed, every text has a
second template that treats names as ordinary words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    flatten,
    inline,
    least,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.steps import row_key, settle, text_or_empty
from wakeline.llm.texts import (
    DIGIT,
    LOWER,
    UPPER,
    TextBuffer,
    as_lists,
    character_kinds,
    hash_spans,
    hash_windows,
    hash_words,
    offsets,
    find_runs,
    text_slices,
)
from wakeline.operators.lookups import KeyPrefilter

WINDOW_TOKENS = 8
MIN_TOKENS = 13
# A fixed 16 MB bitmap, independent of benchmark size, filters out nearly all non-matching windows before the join.
PREFILTER_BITS = 1 << 27

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure and currency, and common sentence-initial words that are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot feet
    yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint quart gallon acre hectare
    ms s sec second min minute h hr hour day week month year mph kph degree percent cent dollar euro yen rupee
""".split()
SENTENCE_OPENERS = """
    a after all an and as at before but by each every find for from he her his how if in it its no of on she so that
    the their then there these they this to we what when where which while who why with you
""".split()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return one row per document and matched item: ``row_key``, ``item_id``, ``coverage``, ``reparameterised``, and a span.

    An item matches if exact or consistently substituted windows cover ``min_tokens`` of its tokens, or all of a
    shorter item; ``coverage`` is the covered fraction. ``start`` and ``end`` span the windows, in code points. Null
    items never match, nor do items shorter than ``window`` tokens, which are indistinguishable from chance matches.
    """
    item_key = struct("item_id", xxhash64(text_or_empty()).alias("text_hash"))
    items = benchmark.select(
        item_key.alias("owner"), text_or_empty().alias("text")
    ).distinct()
    item_windows = settle(_extract_windows(items, window), "benchmark-windows")
    doc_windows = _extract_windows(
        docs.select(row_key().alias("owner"), text_or_empty().alias("text")),
        window,
        _broadcast_prefilter(item_windows),
    )
    covered_count = size(array_distinct(flatten(collect_set("covered")))).alias(
        "covered"
    )
    return (
        _compute_alignments(
            doc_windows.alias("doc").join(item_windows.alias("item"), "template")
        )
        .groupBy("row_key", "item_key", "n_tokens")
        .agg(
            covered_count,
            bool_or("changed").alias("reparameterised"),
            *_span_aggregates(),
        )
        .filter(col("covered") >= least("n_tokens", lit(min_tokens)))
        .withColumn("coverage", col("covered") / col("n_tokens"))
        .select(
            "row_key", "item_key.item_id", "coverage", "reparameterised", "start", "end"
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and highest-coverage match from ``find_leaks``.

    Texts are searched in full, regardless of length. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Duplicate rows and rows without an ID are each evaluated on their own text, and
    duplicate items count once. Coverage ties go to the highest item ID. Other columns are ignored.
    """
    best_match = F.max(
        struct("coverage", "item_id", "reparameterised", "start", "end")
    ).alias("best")
    matches = (
        find_leaks(docs, benchmark, **match_options)
        .groupBy("row_key")
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(matches, "row_key", "left")
        .select(
            "doc_id", col("best").isNotNull().alias("contaminated"), "n_items", "best.*"
        )
        .fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    leaked_keys = settle(
        find_leaks(docs, benchmark, **match_options).select("row_key").distinct(),
        "leaks",
    )
    keyed = docs.select(struct("*").alias("row"), row_key().alias("row_key"))
    prefilter = KeyPrefilter(leaked_keys, "row_key")
    false_positives = prefilter.possible_matches(keyed).join(
        leaked_keys, "row_key", "left_anti"
    )
    return prefilter.others(keyed).unionByName(false_positives).select("row.*")


def _compute_alignments(matches: DataFrame) -> DataFrame:
    """Return the ``covered`` item tokens for each offset at which windows align an ``item`` with a ``doc``.

    If the placeholder substitutions are inconsistent, only exactly matching windows count.
    """

    def build_token(kind: Column, index: Column) -> Column:
        item_value = col("item.values")[index].alias("was")
        doc_value = col("doc.values")[index].alias("now")
        return struct(
            (col("item.position") + index).alias("at"),
            kind.alias("kind"),
            item_value,
            doc_value,
        )

    def maps_uniquely(source_col: str, condition: Column) -> Column:
        """Check that each ``source_col`` value maps to a single value on the other side, where ``condition`` holds."""
        values, pairs = (
            collect_set(when(condition, value))
            for value in (col(source_col), xxhash64("was", "now"))
        )
        return size(values) == size(pairs)

    tokens = matches.select(
        col("doc.owner").alias("row_key"),
        col("item.owner").alias("item_key"),
        "item.n_tokens",
        (col("doc.position") - col("item.position")).alias("shift"),
        "doc.start",
        "doc.end",
        (col("doc.values") == col("item.values")).alias("is_literal"),
        inline(transform("item.kinds", build_token)),
    )
    is_consistent = maps_uniquely("was", col("kind") != WORD) & maps_uniquely(
        "now", col("kind") == NAME
    )
    exact_positions = collect_set(when(col("is_literal"), col("at")))
    alignments = tokens.groupBy("row_key", "item_key", "n_tokens", "shift").agg(
        when(is_consistent, collect_set("at"))
        .otherwise(exact_positions)
        .alias("covered"),
        (is_consistent & ~bool_and("is_literal")).alias("changed"),
        *_span_aggregates(),
    )
    return alignments.filter(size("covered") > 0)


def _span_aggregates() -> list[Column]:
    return [F.min("start").alias("start"), F.max("end").alias("end")]


def _broadcast_prefilter(windows: DataFrame) -> Broadcast:
    bit = pmod("template", lit(PREFILTER_BITS))
    mask = call_function("shiftleft", lit(1).cast("long"), (bit % 64).cast("int"))
    words = (
        windows.groupBy(shiftright(bit, 6).alias("at"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(PREFILTER_BITS // 64, "<i8")
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_windows(
    texts: DataFrame, width: int, prefilter: Broadcast | None = None
) -> DataFrame:
    """Extract the template windows of each ``owner``'s ``text``, keeping only those that pass ``prefilter`` if given."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                tokens = _Tokens(batch["text"][chunk])
                for kinds, window_starts, templates in tokens.templates(width):
                    if prefilter is not None:
                        bit = (templates % PREFILTER_BITS).astype(np.int32)
                        is_candidate = (
                            prefilter.value.take(bit >> 3) >> (bit & 7) & 1 == 1
                        )
                        window_starts = window_starts[is_candidate]
                        templates = templates[is_candidate]
                    row_indices = tokens.owners[window_starts]
                    token_indices = (window_starts[:, None] + np.arange(width)).ravel()
                    yield pa.record_batch(
                        {
                            "owner": batch["owner"][chunk].take(row_indices),
                            "template": templates.view(np.int64),
                            "n_tokens": tokens.counts[row_indices],
                            "position": window_starts
                            - offsets(tokens.counts)[row_indices],
                            "start": tokens.starts[window_starts],
                            "end": tokens.ends[window_starts + width - 1],
                            "kinds": as_lists(
                                kinds[token_indices], [width] * len(window_starts)
                            ),
                            "values": as_lists(
                                tokens.values[token_indices].view(np.int64),
                                [width] * len(window_starts),
                            ),
                        }
                    )

    columns_ddl = "template long, n_tokens long, position long, start long, end long, kinds array<byte>, values array<long>"
    return texts.mapInArrow(
        extract_partition,
        f"owner {texts.schema['owner'].dataType.simpleString()}, {columns_ddl}",
    )


class _Tokens:
    """The alphanumeric tokens in a batch of texts, with their kinds and the hashes of their lowercased values."""

    def __init__(self, column: pa.Array):
        texts = TextBuffer.as_code_points(column)
        char_kinds = texts.classify(character_kinds)
        in_token = char_kinds >= DIGIT
        # A period or comma between digits is part of the number.
        between_digits = (
            np.flatnonzero((char_kinds[:-2] == DIGIT) & (char_kinds[2:] == DIGIT)) + 1
        )
        in_token[between_digits] |= np.isin(
            texts.units[between_digits], [ord("."), ord(",")]
        )
        starts, ends = find_runs(in_token)

        self.counts = texts.count(starts)
        self.owners = texts.owners(starts)
        self.starts, self.ends = (
            starts - texts.bounds[self.owners],
            ends - texts.bounds[self.owners],
        )
        self.values = hash_spans(
            TextBuffer.as_code_points(pc.utf8_lower(column)).units, starts, ends
        )

        self.kinds = np.full(len(starts), WORD, np.int8)
        capitalized = np.flatnonzero(
            (char_kinds[starts] == UPPER) & (char_kinds[ends - 1] == LOWER)
        )
        self.kinds[
            capitalized[~_is_in_vocabulary(self.values[capitalized], SENTENCE_OPENERS)]
        ] = NAME
        self.kinds[
            (char_kinds[starts] == DIGIT) | _is_in_vocabulary(self.values, NUMBER_WORDS)
        ] = NUMBER
        after_number = (
            np.flatnonzero(
                (self.kinds[:-1] == NUMBER) & (self.owners[:-1] == self.owners[1:])
            )
            + 1
        )
        self.kinds[
            after_number[
                _is_in_vocabulary(
                    self.values[after_number], [*UNITS, *(f"{unit}s" for unit in UNITS)]
                )
            ]
        ] = UNIT

    def templates(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token kinds, window start indices and window hashes, without and with name placeholders.

        A window that is mostly placeholders would match any numeric table, so it keeps its literal values.
        """
        num_windows = max(len(self.values) - width + 1, 0)
        within_text = self.owners[:num_windows] == self.owners[width - 1 :]

        def count_per_window(mask: np.ndarray) -> np.ndarray:
            return sum(
                mask[offset : offset + num_windows].astype(np.int16)
                for offset in range(width)
            )

        def hash_templates(kinds: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
            return hash_windows(
                np.where(kinds == WORD, self.values, kinds.astype(np.uint64)), width
            )[window_starts]

        base_kinds = np.where(self.kinds == NAME, np.int8(WORD), self.kinds)
        mostly_words = 2 * count_per_window(base_kinds != WORD) <= width
        has_names = (count_per_window(self.kinds == NAME) > 0) & (
            2 * count_per_window(self.kinds != WORD) <= width
        )
        for kinds, selected in (
            (base_kinds, mostly_words),
            (np.zeros_like(base_kinds), ~mostly_words),
            (self.kinds, has_names),
        ):
            if len(window_starts := np.flatnonzero(within_text & selected)):
                yield kinds, window_starts, hash_templates(kinds, window_starts)


def _is_in_vocabulary(hashes: np.ndarray, words: list[str]) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(hash_words(words))).to_numpy(
        zero_copy_only=False
    )
