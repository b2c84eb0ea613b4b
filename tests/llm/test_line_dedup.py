"""Tests for line deduplication against a brute-force, all-pairs Levenshtein reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, random_text
from tests.support import collect_sorted_tuples
from wakeline.llm import fitted_segments, line_dedup, tiles
from wakeline.llm.edit_distance import LineBatch
from wakeline.llm.line_dedup import FuzzyMatchConfig, dedup_lines, drop_repeated_lines


def levenshtein_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def edited(line, n_edits, rng):
    for _ in range(n_edits):
        position = rng.choice([0, len(line), *[rng.randint(0, len(line))] * 4])
        line = (
            line[:position]
            + rng.choice(["", "a", "b", "é", "🙂"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("limit", [0, 1, 3, 8, 31])
def test_banded_edit_distance_matches_full_levenshtein(limit):
    rng = random.Random(limit)
    originals = ["".join(rng.choices("abé", k=rng.randrange(90))) for _ in range(400)]
    variants = [edited(line, rng.randint(0, 3 * limit + 2), rng) for line in originals]
    within_limit = LineBatch(pa.array(originals + variants)).are_within(
        limit, np.arange(400), np.arange(400, 800)
    )
    assert within_limit.tolist() == [
        levenshtein_distance(left, right) <= limit
        for left, right in zip(originals, variants)
    ]


@pytest.mark.parametrize(
    "nearness",
    [FuzzyMatchConfig(), FuzzyMatchConfig(1, 2), FuzzyMatchConfig(5, 6)],
    ids=str,
)
def test_removes_only_exact_and_near_duplicates_of_earlier_lines(
    spark, monkeypatch, nearness
):
    monkeypatch.setattr(tiles, "TILE_SIDE", 4)
    rng = random.Random(nearness.max_edits)
    lines = [
        "".join(rng.choices("abcdefgh", k=rng.randint(1, nearness.min_chars + 14)))
        for _ in range(120)
    ]
    lines += [
        edited(line, rng.randint(0, nearness.max_edits + 3), rng) for line in lines * 2
    ] + ["", " \t"] * 5
    rng.shuffle(lines)

    def is_fuzzy_match(left, right):
        is_candidate = (
            min(len(left), len(right)) >= nearness.min_chars
            and abs(len(left) - len(right)) <= nearness.max_edits
        )
        return is_candidate and levenshtein_distance(left, right) <= nearness.max_edits

    rows, expected, seen = [], [], []
    for doc_id, start in enumerate(range(0, len(lines), 6)):
        doc_lines, retained_lines, n_near = lines[start : start + 6], [], 0
        for line in doc_lines:
            is_near_duplicate = (
                line.strip()
                and line not in seen
                and any(is_fuzzy_match(line, earlier) for earlier in seen)
            )
            retained_lines += [] if line in seen or is_near_duplicate else [line]
            seen += [line] if line.strip() else []
            n_near += bool(is_near_duplicate)
        rows.append((doc_id, "\n".join(doc_lines)))
        n_lines = sum(bool(line.strip()) for line in doc_lines)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                n_lines,
                len(doc_lines) - len(retained_lines),
                n_near,
            )
        )
    assert (
        collect_sorted_tuples(dedup_lines(documents(spark, rows[::-1]), nearness))
        == expected
    )
    assert sum(row[-1] for row in expected) > 20


@pytest.fixture
def undecided(monkeypatch):
    """Record the ids of documents whose lines are compared against an entire candidate bucket."""

    def compare_spy(postings, *args):
        doc_ids.update(collect_sorted_tuples(postings.filter("probes"), "doc_id"))
        return tiles.compare_in_tiles(postings, *args)

    doc_ids = set()
    monkeypatch.setattr(line_dedup, "compare_in_tiles", compare_spy)
    return doc_ids


def test_large_near_duplicate_cluster_needs_few_full_bucket_scans(spark, undecided):
    rows = [
        (doc_id, f"This is page {doc_id:03x} of the same long and tiresome catalogue.")
        for doc_id in range(4000)
    ]
    assert collect_sorted_tuples(
        dedup_lines(documents(spark, rows)).filter("n_near = 0"), "doc_id"
    ) == [(0,)]
    assert 0 < len(undecided) < 40


def make_templated_lines(count, alphabet, code_length, rng):
    """Generate distinct lines from one template. About a fifth are lightly edited copies, mostly with altered codes."""
    codes = ["".join(rng.choices(alphabet, k=code_length)) for _ in range(count)]
    codes += [edited(code, rng.randint(1, 4), rng) for code in codes[: count // 5]]
    lines = [
        f"Your parcel has left the depot under the code {code} today" for code in codes
    ]
    lines += [edited(line, rng.randint(1, 4), rng) for line in lines[: count // 20]]
    rng.shuffle(lines)
    return list(dict.fromkeys(lines))


def brute_force_near_duplicates(lines):
    later, earlier = np.tril_indices(len(lines), -1)
    return [
        (index,)
        for index in np.unique(
            later[LineBatch(pa.array(lines)).are_within(3, later, earlier)]
        ).tolist()
    ]


def test_deduplicates_templated_lines_without_all_pairs_comparison(spark, undecided):
    lines = make_templated_lines(1000, "0123456789abcdef", 16, random.Random(0))
    near_duplicates = dedup_lines(documents(spark, enumerate(lines))).filter(
        "n_near = 1"
    )
    assert collect_sorted_tuples(
        near_duplicates, "doc_id"
    ) == brute_force_near_duplicates(lines)
    assert len(undecided) < len(lines) / 10


def test_repeated_resegmentation_finds_all_near_duplicates(spark, monkeypatch):
    def recut_spy(buckets, bounds):
        bounds_per_pass.append(bounds)
        return fitted_segments.recut(buckets, bounds)

    bounds_per_pass = []
    monkeypatch.setattr(line_dedup, "recut", recut_spy)
    monkeypatch.setattr(tiles, "TILE_SIDE", 4)
    monkeypatch.setattr(fitted_segments, "PAIRS_PER_POSTING", 1)
    lines = make_templated_lines(500, "ab🙂", 18, random.Random(1))
    near_duplicates = dedup_lines(documents(spark, enumerate(lines))).filter(
        "n_near = 1"
    )
    assert collect_sorted_tuples(
        near_duplicates, "doc_id"
    ) == brute_force_near_duplicates(lines)
    assert len(bounds_per_pass) > 1


def test_each_fitted_segment_overlaps_the_variable_region():
    lines = np.zeros((100, 60), np.uint32)
    lines[:, 40:48] = np.arange(100)[:, None]
    bounds, collision_rate = fitted_segments.find_best_bounds(lines, 4)
    assert bounds == [0, 42, 44, 46, 60] and collision_rate < 0.1
    assert fitted_segments.find_best_bounds(lines[:, :43], 4)[1] >= 1


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_line = random_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "first\nfirst\n\nown"),
        (None, "first"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(5, long_line), (6, f"x{long_line}y\nend"), (7, "line\n" * 50_000)]
    assert collect_sorted_tuples(dedup_lines(documents(spark, rows))) == [
        (None, "first", 1, 0, 0),
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
        (3, "\nown", 3, 2, 0),
        (4, "twice", 1, 0, 0),
        (4, "twice", 1, 0, 0),
        (5, long_line, 1, 0, 0),
        (6, "end", 2, 1, 1),
        (7, "line\n", 50_000, 49_999, 0),
    ]


def test_drops_documents_with_only_duplicate_lines_and_preserves_columns(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "b\n\na"), (3, "b\nc"), (4, None)])
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "line") == [
        (1, "a\nb", "extra"),
        (3, "c", "extra"),
        (4, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
