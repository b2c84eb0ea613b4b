"""Heuristic quality rules whose limits adapt to each language and source. Everything runs in the JVM.

What is a normal word length or share of symbols differs between languages and sites. So a document
is held against its peers: it fails a rule if it lies far outside their quartiles. Unlike a fixed
percentile, that rejects nothing from a source that is all clean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wakeline.llm import quantile_sketch
from wakeline.llm.steps import settle, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule's measure, and the least spread assumed for it: most texts have no symbols at all,
# and one more than none must not be an outlier.
RULES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / n_words", 0.025),
    "capitals": ("n_capitals / word_chars", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, ``lang``, ``source``, counts over its whole text, and ``base_failed``.

    Words are separated by ASCII white space. ``n_dup_lines`` counts the lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words inside any three in a row that occur twice. A text fails
    outright if it has under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` per cent are repeats.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parts = struct(
        array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    identity = ["doc_id", col("lang").cast("string"), col("source").cast("string")]
    # Inlining a single struct keeps the optimizer from splitting the text anew for every word.
    split = docs.select(*identity, text_or_empty().alias("text")).select(
        "*", inline(array(parts))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > 3, _count_repeated_ngram_words(words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    measured = split.select(
        *identity, *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return measured.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def rule_sketches(measured: DataFrame) -> DataFrame:
    """A quantile sketch per ``lang``, ``source`` and ``rule`` of all documents that did not fail outright."""
    values = measured.filter("NOT base_failed").select(
        "lang", "source", explode(_rule_metrics()).alias("rule", "value")
    )
    return quantile_sketch.sketch(values, ["lang", "source", "rule"], "value")


def limits(
    sketches: DataFrame, spreads: float = 4.0, min_peers: int = 100
) -> DataFrame:
    """For each ``lang``, ``source`` and ``rule``: ``low`` and ``high``, so many ``spreads`` outside the quartiles.

    A source with under ``min_peers`` documents takes the merged sketch of its language, and a language
    with so few that of the corpus. Null is a language and a source like any other.
    """
    groups = sketches.select("lang", "source", "rule").distinct()
    levels = []
    for keys in (["lang", "source", "rule"], ["lang", "rule"], ["rule"]):
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        quartiles = quartiles.filter(
            col("count") >= (min_peers if "lang" in keys else 0)
        )
        levels.append("by_" + "_".join(keys))
        quartiles = quartiles.select(
            struct(*keys).alias("peers"), struct("q1", "q3").alias(levels[-1])
        )
        groups = groups.withColumn("peers", struct(*keys)).join(
            quartiles, "peers", "left"
        )

    q1 = coalesce(*levels)["q1"]
    q3 = coalesce(*levels)["q3"]
    least_spread = map_from_arrays(
        lit(list(RULES)), lit([spread for _, spread in RULES.values()])
    )[col("rule")]
    margin = spreads * greatest(q3 - q1, least_spread)
    return groups.select(
        "lang",
        "source",
        "rule",
        (q1 - margin).alias("low"),
        (q3 + margin).alias("high"),
    )


def apply_rules(
    docs: DataFrame, spreads: float = 4.0, min_peers: int = 100
) -> DataFrame:
    """What ``measure`` gives, the ``failed_rules`` whose ``limits`` the row is outside, and whether it is ``kept``.

    Null and empty texts have no words and fail outright; texts of any length are measured whole. A value
    equal to a limit passes. Every row counts and gets a result, also repeated ones and those with a
    null id, language or source. Other columns are ignored, and no rows give no rows.
    """
    measured = settle(compute_text_metrics(docs), "measures")
    sketches = settle(rule_sketches(measured), "rule-sketches")
    peers = struct("lang", "source").alias("peers")
    limit = struct("rule", "low", "high")
    by_peers = (
        limits(sketches, spreads, min_peers)
        .groupBy(peers)
        .agg(collect_list(limit).alias("limits"))
    )
    # Written out, the limits have a known size to be broadcast by; beyond it, a hot source's join is split.
    joined = measured.select("*", peers).join(
        settle(by_peers, "rule-limits"), "peers", "left"
    )

    outside = F.filter(
        "limits",
        lambda limit: ~_rule_metrics()[limit["rule"]].between(
            limit["low"], limit["high"]
        ),
    )
    failed = when(col("base_failed"), array()).otherwise(sort_array(outside["rule"]))
    judged = joined.select(*measured.columns, failed.alias("failed_rules"))
    return judged.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def _rule_metrics() -> Column:
    return map_from_arrays(
        lit(list(RULES)), array(*(expr(formula) for formula, _ in RULES.values()))
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting packed (hash, position) numbers is quick and leaves few windows, whose words are then compared."""

    def window_at(start: Column) -> list[Column]:
        return [get(words, start + place) for place in range(3)]

    def packed(start: Column) -> Column:
        return shiftleft(F.hash(*window_at(start)).cast("long"), 32) + start

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        )

    suspects = _find_duplicates(
        transform(sequence(lit(0), size(words) - 3), packed),
        lambda n: shiftright(n, 32),
    )
    repeats = _find_duplicates(
        transform(suspects, spelled), lambda window: window["words"]
    )
    covered = transform(
        repeats, lambda window: sequence(window["start"], window["start"] + 2)
    )
    return size(array_distinct(flatten(covered)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose ``key``, by which they sort, occurs more than once."""

    def beside_their_like(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, at: key(value).isin(
                *(key(get(ordered, at + by)) for by in (-1, 1))
            ),
        )

    # Passing the sorted array through a lambda has it computed once.
    return flatten(transform(array(sort_array(values)), beside_their_like))
