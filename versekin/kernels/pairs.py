"""Lists of scored pairs between two blocks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from versekin.kernels.arrays import slice_by_size

# Ranking needs several working copies of the pairs, so large inputs are ranked in row batches.
_RANKING_BATCH_SIZE = 2**16
_MAX_RANKINGS = 16


class Pairs(NamedTuple):
    """Parallel arrays of left row indices, right row indices and cosine similarities."""

    rows: np.ndarray
    columns: np.ndarray
    cosines: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[Pairs]) -> Pairs:
        """Concatenate one or more batches of pairs."""
        return cls(*map(np.concatenate, zip(*batches)))

    def select(self, indexer: np.ndarray) -> Pairs:
        """Select pairs by boolean mask or index array."""
        return self._make(values[indexer] for values in self)

    def renumbered(self, rows: np.ndarray, columns: np.ndarray) -> Pairs:
        """Map indices within a subset of rows and columns back to indices in the full blocks."""
        return self._replace(rows=rows[self.rows], columns=columns[self.columns])

    def best(self, k: int, scale: float, groups: np.ndarray | None = None) -> Pairs:
        """Return the top ``k`` pairs per row by rounded ``cosine * scale``, then by lowest column.

        If ``groups`` gives a group id per column, only a row's best pair in each group is ranked.
        """
        if not len(self.rows):
            return self
        if len(self.rows) <= 2 * _RANKING_BATCH_SIZE:
            return self._best(k, scale, groups)
        batch_size = max(_RANKING_BATCH_SIZE, len(self.rows) // _MAX_RANKINGS)
        slices = slice_by_size(np.bincount(self.rows), batch_size)
        batches = (
            np.flatnonzero((self.rows >= s.start) & (self.rows < s.stop))
            for s in slices
        )
        return self.joined(
            self.select(idx)._best(k, scale, groups) for idx in batches if len(idx)
        )

    def _best(self, k: int, scale: float, groups: np.ndarray | None) -> Pairs:
        scores = np.rint(self.cosines * scale).astype(np.int64)
        order = _argsort_by_keys(self.rows, -scores, self.columns)
        if groups is not None:
            row_group_keys = _build_composite_key(self.rows, groups[self.columns])
            _, first_indices = np.unique(row_group_keys[order], return_index=True)
            order = order[np.sort(first_indices)]
        ranked = self.select(order)
        return ranked.select(ranked.places() < k)

    def raise_floors(self, thresholds: np.ndarray, k: int) -> None:
        """Given ranked pairs, raise each row's threshold in place to its k-th cosine, if any."""
        kth_best = self.select(self.places() == k - 1)
        thresholds[kth_best.rows] = np.maximum(
            thresholds[kth_best.rows], kth_best.cosines
        )

    def places(self) -> np.ndarray:
        """Return each pair's zero-based position within its row. Pairs must be sorted by row."""
        counts = np.bincount(self.rows)
        return np.arange(len(self.rows)) - (counts.cumsum() - counts)[self.rows]


def rebatch_pairs(batches: Iterable[Pairs], batch_size: int) -> Iterator[Pairs]:
    """Coalesce pairs into non-empty batches of about ``batch_size``, preserving order."""
    pending, count = [], 0
    for batch in batches:
        pending.append(batch)
        count += len(batch.rows)
        if count >= batch_size:
            yield Pairs.joined(pending)
            pending, count = [], 0
    if count:
        yield Pairs.joined(pending)


def distinct(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices. Values must be below ``limit``."""
    present = np.bincount(values, minlength=limit) > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[values]


def label_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest node id in its component. ``edges`` has shape (2, n)."""
    root = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _argsort_by_keys(*keys: np.ndarray) -> np.ndarray:
    """Argsort lexicographically, using a single sort if the keys fit in one integer."""
    if math.prod(int(np.ptp(key)) + 1 for key in keys) < 2**63:
        return np.argsort(_build_composite_key(*keys))
    return np.lexsort(keys[::-1])


def _build_composite_key(*keys: np.ndarray) -> np.ndarray:
    """Pack the keys into one integer key that preserves their lexicographic order."""
    shifted = [key - key.min() for key in keys]
    return np.ravel_multi_index(shifted, [key.max() + 1 for key in shifted])
