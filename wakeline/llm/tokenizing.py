"""Byte-level BPE tokenization with a cache, so that frequent words are encoded only once."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wakeline.llm.texts import as_blobs, hash_spans, offsets, expand_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

CACHE_SLOTS = 1 << 21
CACHED_IDS = 1 << 23
FRAGMENTS_PER_CALL = 1 << 12


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across the start of a word, so text can be split there into fragments
    that are encoded independently. Their token ids are cached in a fixed-size table keyed by 64-bit hash.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        splitter = config["pre_tokenizer"] or {}
        is_plain = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        if config["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._may_cut = _build_safe_split_table(
            [token["content"] for token in config["added_tokens"]]
        )
        self._hashes = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        bounds = offsets([len(text) for text in encoded])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[bounds] = True
        # A newline between two printable characters is a single-byte token, so split after it too.
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        is_split[
            newlines[
                is_split[newlines]
                & (data[newlines + 1] > 0x20)
                & (data[newlines + 1] < 0x7F)
            ]
            + 1
        ] = True

        splits = np.flatnonzero(is_split)
        starts, lengths = self._look_up(data, splits[:-1], splits[1:])
        return self._ids[expand_ranges(starts, lengths)], np.diff(
            offsets(lengths)[np.searchsorted(splits, bounds)]
        )

    def _look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each fragment's offset and token count in ``_ids``, encoding any cache misses."""
        if self._hashes is None or self._used + len(data) > len(self._ids):
            self._hashes, self._spans = np.zeros(CACHE_SLOTS, np.uint64), np.zeros(
                (CACHE_SLOTS, 2), np.int32
            )
            self._ids, self._used = np.zeros(max(CACHED_IDS, len(data)), np.uint32), 0
        hashes = hash_spans(data, starts, ends)
        slots = (hashes % CACHE_SLOTS).astype(np.int64)
        spans = self._spans.take(slots, axis=0)

        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        sizes = ends[new_idx] - starts[new_idx]
        fragments = (
            as_blobs(data[expand_ranges(starts[new_idx], sizes)], offsets(sizes))
            .cast(pa.string())
            .to_pylist()
        )
        spans[misses] = self._remember(fragments)[inverse]

        new_idx = new_idx[np.unique(slots[new_idx], return_index=True)[1]]
        self._hashes[slots[new_idx]], self._spans[slots[new_idx]] = (
            hashes[new_idx],
            spans[new_idx],
        )
        return spans[:, 0], spans[:, 1]

    def _remember(self, fragments: list[str]) -> np.ndarray:
        ids, lengths = [], [np.zeros(0, np.int64)]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = fragments[start : start + FRAGMENTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        bounds = offsets(np.concatenate(lengths)) + self._used
        self._ids[self._used : bounds[-1]] = list(chain.from_iterable(ids))
        self._used = bounds[-1]
        return np.stack([bounds[:-1], np.diff(bounds)], axis=1)


def _build_safe_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which the tokenizer always starts a new word."""
    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.encode())
    # Find bytes that never end a whitespace character: printable ASCII and most UTF-8 continuation bytes.
    space_last_bytes = {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
    non_space_bytes = [
        byte
        for byte in [*range(0x21, 0x7F), *range(0x90, 0xC0)]
        if byte not in space_last_bytes
    ]
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(non_space_bytes, list(b" \n"))] = True
    can_split[np.ix_(letters, punctuation)] = True
    for token in map(str.encode, special_tokens):
        can_split[list(token[:-1]), list(token[1:])] = False
    return can_split.ravel()
