"""Token features for the secret tagger: token shape, neighbouring tokens and file type."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.texts import (
    DIGIT,
    LOWER,
    OTHER,
    SPACE,
    UPPER,
    TextBuffer,
    character_kinds,
    hash_spans,
    hash_words,
    find_runs,
)

# Keywords that indicate a secret in code and configuration.
SECRET_KEYWORDS = """
    apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd secret token
""".split()

# Bit flags for the characters within a token, and for those in the gap between tokens.
_SMALL = 1
_CAPITAL = 2
_NUMERAL = 4
_NOT_HEX = 8
_NOT_ASCII = 16
_BLANK = 1
_BREAK = 2
_ASSIGNS = 4
_QUOTE = 8
_JOINS = 16
_MARK = 32

_LENGTH_CLASS = np.searchsorted(
    [3, 5, 8, 12, 16, 24, 32], np.arange(33), "right"
).astype(np.int32)
_TEMPLATE_SIZE = 1 << 12
_TEMPLATE_COUNT = 15
FEATURE_COUNT = _TEMPLATE_COUNT * _TEMPLATE_SIZE


class Tokens(NamedTuple):
    """Alphanumeric tokens and their features. Each line with at least one token forms a sequence."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    features: np.ndarray


def tokenize(column: pa.Array) -> Tokens:
    """Tokenize a batch of texts and extract token features. Offsets are in code points, relative to each text."""
    texts = TextBuffer.as_code_points(column)
    char_flags = texts.classify(_token_properties)
    gap_flags = texts.classify(_gap_properties)
    starts, ends = find_runs(char_flags > 0)
    doc_idx = texts.owners(starts)
    if not len(starts):
        return Tokens(
            doc_idx, starts, ends, starts, np.zeros((_TEMPLATE_COUNT, 0), np.int32)
        )

    gap_after = np.bitwise_or.reduceat(gap_flags, starts).astype(np.int32)
    gap_after[gap_after & _BREAK > 0] = _BREAK
    gap_before = np.roll(gap_after, 1)
    line_starts = np.flatnonzero(gap_before == _BREAK)
    line_ends = np.flatnonzero(gap_after == _BREAK)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[line_starts] = 0
        return shifted

    def lead(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[line_ends] = 0
        return shifted

    token_flags = np.bitwise_or.reduceat(char_flags, starts)
    char_class = char_flags & (_SMALL | _CAPITAL | _NUMERAL)
    transitions = np.add.reduceat(
        (char_class != np.roll(char_class, 1)) & (char_class > 0),
        starts,
        dtype=np.int32,
    )
    shape = _shape(token_flags, ends - starts)
    # Tokens joined by the separators found in keys (+/_.-) also get a shape feature for the whole span.
    heads = np.flatnonzero(gap_before != _JOINS)
    span_sizes = np.diff(heads, append=len(starts))
    span_shape = _shape(
        np.bitwise_or.reduceat(token_flags, heads),
        ends[heads + span_sizes - 1] - starts[heads],
    )
    span_shape = np.repeat(
        span_shape << 3 | np.minimum(np.add.reduceat(transitions - 1, heads) // 2, 7),
        span_sizes,
    )

    hashes = hash_spans(
        TextBuffer.as_code_points(pc.ascii_lower(column)).units, starts, ends
    )
    word_bucket = (hashes >> 52).astype(np.int32)
    follows_keyword = lag(
        pc.is_in(pa.array(hashes), pa.array(hash_words(SECRET_KEYWORDS)))
        .cast(pa.int32())
        .to_numpy()
    )
    n_lines = texts.total(gap_flags == _BREAK)
    assignment_bucket = np.searchsorted(
        [0.25, 0.75], texts.total(gap_flags == _ASSIGNS) / n_lines
    )
    digit_bucket = np.searchsorted(
        [0.02, 0.1], texts.total(char_class == _NUMERAL) / np.diff(texts.bounds)
    )
    file_type = (3 * assignment_bucket + digit_bucket)[doc_idx]

    templates = [
        shape,
        np.minimum(transitions, 15),
        span_shape << 1 | (gap_before == _JOINS),
        span_shape << 1 | follows_keyword,
        gap_before << 1 | follows_keyword,
        lag(follows_keyword) << 6 | gap_before,
        gap_after,
        word_bucket,
        lag(word_bucket),
        lag(lag(word_bucket)),
        lead(word_bucket),
        lag(shape),
        lead(shape),
        file_type << 6 | gap_before,
        file_type << 5 | token_flags,
    ]
    features = (
        np.array(templates, np.int32)
        + _TEMPLATE_SIZE * np.arange(_TEMPLATE_COUNT, dtype=np.int32)[:, None]
    )
    doc_starts = texts.bounds[doc_idx]
    return Tokens(
        doc_idx,
        starts - doc_starts,
        ends - doc_starts,
        line_ends - line_starts + 1,
        features,
    )


def _shape(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return flags.astype(np.int32) << 3 | _LENGTH_CLASS.take(lengths, mode="clip")


def _token_properties(characters: np.ndarray) -> np.ndarray:
    kinds = character_kinds(characters)
    char_class = np.select(
        [kinds == LOWER, kinds == UPPER, kinds == DIGIT], [_SMALL, _CAPITAL, _NUMERAL]
    )
    charset_flags = _NOT_HEX * ~np.isin(
        characters, list("0123456789abcdefABCDEF")
    ) + _NOT_ASCII * (characters > "\x7f")
    return np.where(char_class > 0, char_class + charset_flags, 0).astype(np.uint8)


def _gap_properties(characters: np.ndarray) -> np.ndarray:
    kinds = character_kinds(characters)
    delimiter_masks = [
        np.isin(characters, list(delimiters))
        for delimiters in ("\n", "=:", "\"'`", "+/_.-")
    ]
    flags = [_BREAK, _ASSIGNS, _QUOTE, _JOINS, _BLANK, _MARK]
    return np.select([*delimiter_masks, kinds == SPACE, kinds == OTHER], flags).astype(
        np.uint8
    )
