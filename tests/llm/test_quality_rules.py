"""Tests for text metrics, quantile sketches and adaptive thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, sort_rows, random_text
from tests.support import collect_sorted_tuples
from wakeline.llm import quantile_sketch
from wakeline.llm.quality_rules import apply_rules, compute_text_metrics

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    rng, alphabet = random.Random(5), [
        *"aab#|é🙂",
        " ",
        " ",
        "\n",
        "\r",
        "\v",
        "\xa0",
        "\x1f",
        " ",
    ]
    half_repeated_text = " ".join([*map(str, range(15)), *map(str, range(45))])
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(200)]
    long_text = random_text(2, 200_000)
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        half_repeated_text,
        half_repeated_text[:-3],
        random_text(1, 49),
        random_text(1, 50),
        long_text,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs_df = documents(spark, rows, lang=[None] * len(rows), source=[None] * len(rows))
    result_df = apply_rules(docs_df)
    assert collect_sorted_tuples(result_df, "doc_id", *COUNT_COLUMNS) == sort_rows(
        (doc_id, *brute_force_counts(text or "")) for doc_id, text in rows
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_query_plans_contain_no_python_udfs(spark, capsys):
    docs_df = documents(spark, [(1, "text")], lang=["en"], source=["web"])
    for df in (compute_text_metrics(docs_df), apply_rules(docs_df)):
        df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = [0.0] * 100 + np.random.default_rng(0).lognormal(0, 2, 900).tolist()
    schema = "whole string, part int, x double"
    df = spark.createDataFrame(
        [("all", n % 7, value) for n, value in enumerate(values)], schema
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["whole", "part"], "x"), ["whole"]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        quantile_sketch.sketch(df, ["whole"], "x")
    )
    quantiles = {"low": 0.05, "median": 0.5, "high": 0.99}
    (estimates,) = collect_sorted_tuples(
        quantile_sketch.estimate_quantiles(merged_df, ["whole"], quantiles), *quantiles
    )
    assert estimates == pytest.approx(
        np.quantile(values, list(quantiles.values()), method="inverted_cdf"), rel=0.0101
    )


def test_thresholds_adapt_to_peer_group(spark):
    def make_symbol_heavy_text(seed):
        return random_text(seed, 80).replace(" ", " #", 40)

    rows = [("en", "forum", make_symbol_heavy_text(n)) for n in range(20)] + [
        ("en", "news", random_text(n, 80)) for n in range(200)
    ]
    rows += [(None, None, make_symbol_heavy_text(n)) for n in range(12)]
    peer_groups = [
        ("en", "forum"),
        ("en", "news"),
        ("en", "small source"),
        (None, "small source"),
        ("rare", "forum"),
    ]
    langs, sources, texts = zip(
        *rows, *((*group, make_symbol_heavy_text("probe")) for group in peer_groups)
    )
    result_df = apply_rules(
        documents(spark, enumerate(texts), lang=langs, source=sources), min_peers=10
    )
    assert collect_sorted_tuples(
        result_df.where("NOT kept"), "lang", "source", "failed_rules"
    ) == [
        ("en", "news", ["symbols"]),
        ("en", "small source", ["symbols"]),
        ("rare", "forum", ["symbols"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [], lang=[], source=[])).isEmpty()
