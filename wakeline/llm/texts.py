"""Array views of text batches for vectorized scanning and hashing, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Bytes of text a task processes at a time. Intermediate arrays can take up to 100x the size of the text.
SLICE_BYTES = 1 << 19
LONG_SPAN_BYTES = 128

OTHER, SPACE, DIGIT, LOWER, UPPER = range(5)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TextBuffer(NamedTuple):
    """Concatenated texts, each followed by a newline. Nulls are treated as empty strings."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def as_bytes(cls, texts: pa.Array) -> TextBuffer:
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        return cls(
            np.frombuffer(b"\n".join([*encoded, b""]), np.uint8),
            offsets([len(t) + 1 for t in encoded]),
        )

    @classmethod
    def as_code_points(cls, texts: pa.Array) -> TextBuffer:
        decoded = [text or "" for text in texts.to_pylist()]
        units = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32)
        return cls(units, offsets([len(text) + 1 for text in decoded]))

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall in each text. ``positions`` must be sorted ascending."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.count(positions))

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Count the code units selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)

    def classify(self, classifier: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a vectorized character classifier to every code point using a lookup table."""
        return classifier(
            np.arange(self.units.max(initial=0) + 1, dtype=np.uint32).view("U1")
        ).take(self.units)


def character_kinds(characters: np.ndarray) -> np.ndarray:
    """Classify each character as ``UPPER``, ``LOWER`` (any other letter), ``DIGIT``, ``SPACE`` or ``OTHER``."""
    is_letter = np.strings.isalpha(characters)
    masks = [
        is_letter & np.strings.isupper(characters),
        is_letter,
        np.strings.isdecimal(characters),
    ]
    return np.select(
        [*masks, np.strings.isspace(characters)], [UPPER, LOWER, DIGIT, SPACE], OTHER
    ).astype(np.uint8)


def offsets(lengths) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive non-empty slices whose total weight, excluding the first element, is below ``limit``."""
    splits = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *splits.tolist(), len(weights)])
        if end > start
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, without splitting any text."""
    return chunk_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that processes a text column one slice at a time."""

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in text_slices(texts)])

    return lambda text: apply(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def as_lists(values: np.ndarray | pa.Array, lengths) -> pa.Array:
    """Split ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def as_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``values`` at ``bounds`` along its first axis and return the raw bytes as an Arrow binary array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * row_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate ``blobs`` and decode them as a flat array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which each output bit depends on every input bit."""
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32


def hash_spans(units: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``units``. Short spans use a vectorized path, eight bytes at a time."""
    data = np.concatenate([units.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    pos = starts * units.itemsize
    sizes = (ends - starts) * units.itemsize
    hashes = mix64(
        sizes.astype(np.uint64) * _HASH_MULTIPLIER
        ^ uint64_view[pos] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )

    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_SPAN_BYTES, 8):
        next_block = (
            uint64_view[pos[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_block)
        pending = pending[sizes[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[pos[span] : pos[span] + sizes[span]]
        )
    return hashes


def hash_words(words: list[str]) -> np.ndarray:
    """Hash the code points of each word with ``hash_spans``."""
    buffer = TextBuffer.as_code_points(pa.array(words, pa.string()))
    return hash_spans(buffer.units, buffer.bounds[:-1], buffer.bounds[1:] - 1)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)
