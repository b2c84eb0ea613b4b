"""Tests for the Jaccard similarity join against a brute-force reference, plus connected components and tiling."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, sort_rows, random_text
from tests.support import collect_sorted_tuples
from wakeline.llm import jaccard_join, tiles
from wakeline.llm.components import connected_components
from wakeline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_groups(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width, 0) + 1)
            }
            - {()}
        )
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    component_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


def make_near_duplicates(rng, count):
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    texts = [
        random_text(seed, rng.randint(8, 70), ["a", "b", "c"]).split()
        for seed in range(12)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            new_words = random_text(rng.random(), rng.randint(0, 2), ["a", "b"]).split()
            words[position : position + rng.randint(0, 2)] = new_words
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 75)])
def test_clusters_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(tiles, "TILE_SIDE", 4)
    rng = random.Random(percent)
    long_text = random_text("long", 30_000)
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "One\t\vtwo ",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 500,
        "x " * 9,
    ]
    texts = [*make_near_duplicates(rng, 300), *edge_cases]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[0],
        (None, texts[1]),
        (None, "alone"),
        (rows[2][0], "another text under a used id"),
    ]
    docs = documents(spark, [*rows, (900, long_text), (901, f"{long_text} more")])
    clusters = cluster_near_duplicates(docs, SimilarityConfig(width, percent))
    assert collect_sorted_tuples(clusters)[:-2] == brute_force_groups(
        rows, width, percent
    )
    assert collect_sorted_tuples(clusters, "doc_id", "component_id")[-2:] == [
        (900, 900),
        (901, 900),
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = random_text("edge", 13).split()
    rows = [
        (1, " ".join(words[:11])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[2:])),
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows), SimilarityConfig(3, 90))
    ) == [(1, 9, 1), (2, 10, 1), (3, 9, 3)]


def test_large_cluster_avoids_all_pairs_and_duplicate_verification(spark, monkeypatch):
    def verify_spy(pairs, *args, verify=jaccard_join._verify):
        verified_pairs.extend(collect_sorted_tuples(pairs))
        return verify(pairs, *args)

    verified_pairs = []
    words = random_text("crowd", 200).split()
    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(600)
    ]
    assert set(
        collect_sorted_tuples(
            cluster_near_duplicates(documents(spark, rows), SimilarityConfig(3, 90)),
            "component_id",
        )
    ) == {(0,)}
    assert len(set(verified_pairs)) == len(verified_pairs) < 20 * len(rows)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text("kept", 60)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, ""),
        (9, None),
        (10, "other"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        (3, f"{text} more"),
        (8, ""),
        (9, None),
        (10, "other"),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(40)] + [(1000, n) for n in range(1001, 1100)]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).groupBy("label")
    assert collect_sorted_tuples(
        components.agg(F.min("node"), F.count("*")).drop("label")
    ) == [(0, 41), (1000, 100)]


def test_tiling_compares_each_pair_sharing_a_key_exactly_once(spark, monkeypatch):
    def list_pairs(postings, pairs):
        for left, right in pairs:
            yield pa.table(
                {"left": postings["id"].take(left), "right": postings["id"].take(right)}
            )

    monkeypatch.setattr(tiles, "TILE_SIDE", 3)
    rows = [(n, n % 2 if n < 40 else n, n % 3 > 0, n % 5 > 0) for n in range(45)]
    postings = spark.createDataFrame(
        rows, "id long, key long, probes boolean, indexed boolean"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        compared_pairs = collect_sorted_tuples(
            tiles.compare_in_tiles(postings, "id", list_pairs, "left long, right long")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert compared_pairs == [
        (a[0], b[0])
        for a in rows
        for b in rows
        if a != b and a[1] == b[1] and a[2] and b[3]
    ]
