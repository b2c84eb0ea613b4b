"""Tests for tokenization, document splitting and sequence packing."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, random_text
from tests.support import collect_dicts, collect_sorted_tuples
from wakeline.llm import tokenizing
from wakeline.llm.packing import (
    PackingPlan,
    assemble_sequences,
    pack_bins,
    pack,
    tokenize_into_pieces,
)

EDGE_CASE_FRAGMENTS = [
    *"ab's.<|>1é中🙂\0",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "　",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_encoder_matches_tokenizer_on_cache_overflow(ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "CACHED_IDS", 5000)
    encoder = tokenizing.Encoder(tokenizing.default_tokenizer_path())
    rng = random.Random(1)
    for _ in range(300):
        texts = [
            None,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
                for _ in range(20)
            ),
        ]
        texts = texts[: rng.randint(1, 21)]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(ids_of, texts))


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.Encoder(
            tokenizing.default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k")
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_is_optimally_filled_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for contents, n_bins in pack_bins(Counter(lengths), 20):
        for _ in range(n_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            totals = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(contents) == max(total for total in totals if total <= 20)
            assert Counter(contents) <= remaining
            remaining -= Counter(contents)
    assert not remaining


def test_plan_beats_first_fit_and_stays_compact_for_large_corpora():
    # First-fit decreasing would pair 5 with 4 and use three bins where two suffice.
    assert (
        PackingPlan({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10).sequence_count
        == 2 * 10**12
    )


def test_sequences_contain_all_document_tokens_without_gaps(spark, ids_of):
    rows = [(n, random_text(n, n)) for n in range(60)] + [
        (70, random_text("long", 20_000))
    ]
    rows += [
        (80, None),
        (81, ""),
        (None, "no id"),
        (82, "twice"),
        (82, "twice"),
        (83, " a" * 63),
        (84, " a" * 64),
    ]
    packed = pack(tokenize_into_pieces(documents(spark, rows), capacity=64), 64)
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed))
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected.update(
            (doc_id, n, start, tuple(ids[start:end]))
            for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )
    actual = Counter()
    for piece in collect_dicts(packed):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        actual[
            piece["doc_id"], piece["piece"], piece["start"], tuple(ids.tolist())
        ] += 1
    assert actual == expected

    sequence_lengths = [len(sequence["ids"]) // 4 for sequence in sequences.values()]
    assert max(sequence_lengths) == 64
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= -(-sum(sequence_lengths) // 64) + 1


def test_packs_equal_length_pieces_together_and_preserves_columns(spark):
    schema = "doc_id int, piece int, length int, row string, offset string"
    pieces = spark.createDataFrame([(n, 0, 5, "x", "old") for n in range(99)], schema)
    packed = pack(pieces, 10)
    assert collect_sorted_tuples(packed, "sequence_id", "offset", "row") == [
        (n // 2, n % 2 * 5, "x") for n in range(99)
    ]
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack(pieces, 4)


def test_empty_input_returns_no_pieces(spark):
    assert pack(tokenize_into_pieces(documents(spark, []))).isEmpty()
