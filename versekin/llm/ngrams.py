"""Count character n-grams within word boundaries.

A word is a run of letters and combining marks, lowercased and padded with a space on each side.
N-grams are identified by their hash. Long texts are processed in windows and the counts are summed.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NGRAM_BITS = 40

_SPACE = ord(" ")
_HASH_FILTER_SIZE = 2**18
_WINDOW_SIZE = 2**18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_ngrams(
    texts: pa.Array, sizes: range, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, n-gram hash, count) arrays for each text, sorted by row and hash.

    If ``wanted`` is given, only those n-grams are returned, and a hash prefilter is applied before
    counting.
    """
    code_points, offsets = _extract_word_code_points(texts, padding=sizes.stop)
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    if wanted is not None:
        hash_filter[wanted % _HASH_FILTER_SIZE] = True
    counter = KeyCounter()
    for start in range(0, offsets[-1], _WINDOW_SIZE):
        n_positions = min(_WINDOW_SIZE, offsets[-1] - start)
        window = code_points[start : start + n_positions + sizes.stop]
        rows = np.arange(len(texts)).repeat(
            np.diff(offsets.clip(start, start + n_positions))
        )
        in_word = window != _SPACE
        hashes = np.zeros(n_positions, np.uint64)
        keys = []
        for size in range(1, sizes.stop):
            hashes += window[size - 1 :][:n_positions]
            hashes *= _HASH_MULTIPLIER
            if size <= 2:
                is_valid = in_word[:n_positions] | in_word[size - 1 :][:n_positions]
            else:
                is_valid = in_word[size - 2 :][:n_positions] & (
                    is_valid if size > 3 else True
                )
            if size in sizes:
                ngrams = (hashes >> (64 - NGRAM_BITS)).view(np.int64)
                if wanted is None:
                    indices = np.flatnonzero(is_valid)
                else:
                    indices = np.flatnonzero(
                        is_valid & hash_filter[ngrams & (_HASH_FILTER_SIZE - 1)]
                    )
                keys.append(rows[indices] << NGRAM_BITS | ngrams[indices])
        counter.add(*np.unique(np.concatenate(keys), return_counts=True))
    keys, counts = counter.totals()
    rows = keys >> NGRAM_BITS
    ngrams = keys & (2**NGRAM_BITS - 1)
    selection = slice(None) if wanted is None else np.isin(ngrams, wanted)
    return rows[selection], ngrams[selection], counts[selection]


class KeyCounter:
    """Accumulates counts by key, merging the partial counts whenever they double in size."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add a batch of counts. ``keys`` must be unique and in ascending order."""
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * len(self.parts[0][0]) + _WINDOW_SIZE:
            self.parts = [self.totals()]
            self.size = len(self.parts[0][0])

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys in ascending order and the total count for each."""
        if len(self.parts) == 1:
            return self.parts[0]
        keys, counts = np.hstack([np.empty((2, 0), np.int64), *self.parts])
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64)


def _extract_word_code_points(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and the offsets of the texts.

    Non-word characters are replaced with spaces, and each text is prefixed with a space.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    offsets = np.cumsum([0, *(len(text) + 1 for text in lowercased)])
    code_points = np.frombuffer(
        " ".join(["", *lowercased, " " * padding]).encode("utf-32-le"), "<u4"
    )
    char_map = np.zeros(code_points.max() + 1, np.uint32)
    char_map[code_points] = _SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = code_point
    return char_map[code_points], offsets
