"""Multi-pattern matching over a sequence of symbols (Wu and Manber 1994)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BLOCK_SIZE = 3
_LANE_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """A Wu-Manber matcher for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(_BLOCK_SIZE, self.length)
        self.bits = min(max(16, (2 * patterns.size).bit_length()), 26)

        # Shift table: how far a window ending in a given block can advance without missing a match.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(2**self.bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(self.block, self.length + 1):
            self.shifts[self._hash(patterns[:, end - self.block : end])] = (
                self.length - end
            )

        buckets = self._bucket(patterns)
        self.by_bucket = buckets.argsort(kind="stable")
        self.buckets = buckets[self.by_bucket]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (start offsets, pattern indices) for all matches, including overlapping ones."""
        if len(symbols) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = sliding_window_view(symbols, self.length)
        starts = self._stops(windows)
        buckets = self._bucket(windows[starts])
        bucket_pos, bucket_end = (
            self.buckets.searchsorted(buckets, side) for side in ("left", "right")
        )
        pattern_indices = np.full(len(starts), -1)
        pending = np.flatnonzero(bucket_pos < bucket_end)
        while len(pending):
            candidates = self.by_bucket[bucket_pos[pending]]
            is_match = (self.patterns[candidates] == windows[starts[pending]]).all(
                axis=1
            )
            pattern_indices[pending[is_match]] = candidates[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return starts[pattern_indices >= 0], pattern_indices[pattern_indices >= 0]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Find the offsets of zero-shift windows, using a vectorized scan with a cursor per lane."""
        cursors = np.arange(0, len(windows), _LANE_SIZE)
        lane_ends = np.minimum(cursors + _LANE_SIZE, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self.shifts[self._hash(windows[cursors, -self.block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_starts)

    def _bucket(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix and prefix block hashes into a bucket key for each window."""
        return self._hash(windows[:, -self.block :]) << 32 | self._hash(
            windows[:, : self.block]
        )

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(blocks), np.uint64)
        for column in blocks.T:
            hashes = (hashes + column.astype(np.uint64)) * _HASH_MULTIPLIER
        return hashes >> (64 - self.bits)
