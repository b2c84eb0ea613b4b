"""Vectorized, banded bit-parallel edit distance for pairs of lines (Myers 1999, Hyyrö 2003)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.texts import TextBuffer

# The band of 2 * max_edits + 1 diagonals must fit in one machine word.
MAX_EDITS = 31

_STRIDE = 32
_COLUMNS_PER_BATCH = 8


class LineBatch:
    """A batch of lines stored as code points for pairwise comparison."""

    def __init__(self, lines: pa.Array | pa.ChunkedArray):
        texts = TextBuffer.as_code_points(lines)
        self._units = np.pad(texts.units, _STRIDE)
        self._starts = texts.bounds[:-1] + _STRIDE
        self._lengths = np.diff(texts.bounds) - 1

    def are_within(self, max_edits: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the line index pairs whose Levenshtein distance is at most ``max_edits``."""
        is_match = np.abs(self._lengths[a] - self._lengths[b]) <= max_edits
        a, b = a[is_match], b[is_match]
        start_a = self._starts[a]
        start_b = self._starts[b]
        length_a = self._lengths[a]
        length_b = self._lengths[b]

        min_length = np.minimum(length_a, length_b)
        size = len(self._units)
        prefix_len = _common_prefix_length(self._units, start_a, start_b, min_length)
        suffix_len = _common_prefix_length(
            self._units[::-1],
            size - start_a - length_a,
            size - start_b - length_b,
            min_length - prefix_len,
        )
        common_len = prefix_len + suffix_len
        distance = self._banded(
            max_edits,
            start_a + prefix_len,
            length_a - common_len,
            start_b + prefix_len,
            length_b - common_len,
        )
        is_match[is_match] = distance <= max_edits
        return is_match

    def _banded(
        self, max_edits: int, row_start, row_count, column_start, column_count
    ) -> np.ndarray:
        """Return the edit distance of each pair of spans if it is at most ``max_edits``, or else some larger value.

        Bit ``k`` represents the cell ``k - max_edits`` rows below the main diagonal. Only the diagonal ending
        in the last cell is accumulated. It is non-decreasing, so a pair is pruned once it exceeds ``max_edits``.
        """
        distance = np.abs(row_count - column_count)
        last_diagonal = np.uint64(1) << (max_edits + row_count - column_count).astype(
            np.uint64
        )
        pairs = np.flatnonzero(column_count > 0)
        vert_neg = np.full(len(pairs), (1 << max_edits) - 1, np.uint64)
        vert_pos, offset = ~vert_neg, 0
        while len(pairs):
            step = max(_COLUMNS_PER_BATCH, 1024 // len(pairs))
            columns = np.arange(offset, offset + step)[:, None]
            column_chars = self._units.take(column_start[pairs] + columns, mode="clip")
            row_chars = self._units.take(
                row_start[pairs]
                + np.arange(offset - max_edits, offset + step + max_edits)[:, None],
                mode="clip",
            )
            masks = sum(
                (row_chars[k : k + step] == column_chars).astype(np.uint64) << k
                for k in range(2 * max_edits + 1)
            )
            for diag_zero in masks:
                diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos | vert_neg
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                horiz_neg = diag_zero & vert_pos
                vert_pos = horiz_neg | ~(diag_zero >> 1 | horiz_pos)
                vert_neg = diag_zero >> 1 & horiz_pos
            distance[pairs] += (
                (masks & last_diagonal[pairs] == 0) & (columns < column_count[pairs])
            ).sum(axis=0)
            offset += step
            is_active = (distance[pairs] <= max_edits) & (column_count[pairs] > offset)
            pairs = pairs[is_active]
            vert_pos = vert_pos[is_active]
            vert_neg = vert_neg[is_active]
        return distance


def _common_prefix_length(
    units: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of the spans starting at ``a`` and ``b``, capped at ``limit``."""
    windows = sliding_window_view(units, _STRIDE)
    prefix_len = np.zeros(len(a), np.int64)
    pairs = np.flatnonzero(limit > 0)
    while len(pairs):
        mismatches = (
            windows[a[pairs] + prefix_len[pairs]]
            != windows[b[pairs] + prefix_len[pairs]]
        )
        has_mismatch = mismatches.any(axis=1)
        prefix_len[pairs] += np.where(has_mismatch, mismatches.argmax(axis=1), _STRIDE)
        pairs = pairs[~has_mismatch & (prefix_len[pairs] < limit[pairs])]
    return np.minimum(prefix_len, limit)
