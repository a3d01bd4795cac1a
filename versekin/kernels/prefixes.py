"""Prefix filtering: blocking keys that highly similar sparse unit vectors are guaranteed to share.

Order all slots globally by ascending frequency. The slots two vectors share must account for at
least ``cosine ** 2`` of each vector's squared norm. If the first two shared slots are ``a`` and
``b``, then ``a`` plus all slots from ``b`` onwards also meets that bound. Each vector therefore
gets a key for every such pair of its slots, and the key ``(a, a)`` if ``a`` alone meets the bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from versekin.kernels.arrays import SparseRows, chunks, spans, sparse_flatnonzero
from versekin.kernels.pairs import Pairs

SKETCH_BINS = 128

_SKETCH_SCALE = 254
_NORM_TOLERANCE = 1e-5
_PRODUCTS_PER_BATCH = 2**20
_SKETCHES_PER_BATCH = 2**11


class Prefixes(NamedTuple):
    """Prefix keys, stored as (row, first slot, range of second slots in ``ordered_slots``)."""

    rows: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    n_keys: np.ndarray
    ordered_slots: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseRows, doc_freqs: np.ndarray, min_cosine: float
    ) -> Prefixes:
        """Build prefix keys. Inaccurate per-slot ``doc_freqs`` affect speed, but not recall."""
        vectors = vectors.sorted_by(
            doc_freqs.take(vectors.slots, mode="clip") << 32 | vectors.slots
        )
        squares = vectors.weights.astype(np.float64) ** 2
        min_sq_norm = min_cosine**2 - _NORM_TOLERANCE
        prefix_sums = np.append(0, squares.cumsum())
        row_ids = vectors.owners()
        ends = (vectors.starts + vectors.lengths)[row_ids]
        (first_idx,) = np.nonzero(prefix_sums[ends] - prefix_sums[:-1] >= min_sq_norm)
        squares = squares[first_idx]
        ends = ends[first_idx]
        starts = first_idx + (squares < min_sq_norm)
        stops = prefix_sums.searchsorted(
            prefix_sums[ends] + squares - min_sq_norm, "right"
        ).clip(starts, ends)
        return cls(
            row_ids[first_idx],
            vectors.slots[first_idx],
            starts,
            stops - starts,
            vectors.slots,
        )

    def select(self, indexer: np.ndarray | slice) -> Prefixes:
        """Return the keys for the selected first-slot entries."""
        return Prefixes(*(values[indexer] for values in self[:-1]), self.ordered_slots)

    def seconds(self) -> SparseRows:
        """Return the second slots paired with each first slot."""
        slots = self.ordered_slots[spans(self.starts, self.n_keys)]
        return SparseRows(self.n_keys, slots, slots)


def group_rows_by_shared_key(
    first_slots: np.ndarray, second_slots: SparseRows
) -> SparseRows:
    """Return the sorted row indices for each key shared by multiple rows."""
    row_ids = second_slots.owners()
    keys = first_slots.astype(np.int64)[row_ids] << 32 | second_slots.slots
    order = keys.argsort(kind="stable")
    sizes = np.diff(np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1)))
    return SparseRows(sizes, row_ids[order], order).take(np.flatnonzero(sizes > 1))


def build_quantized_sketches(vectors: SparseRows) -> np.ndarray:
    """Build a sketch of each vector, quantized to one byte per bin by rounding up."""
    return np.ceil(vectors.folded(SKETCH_BINS) * _SKETCH_SCALE).astype(np.uint8)


def find_candidate_pairs(
    groups: SparseRows, sketches: np.ndarray, min_cosine: float
) -> Iterator[Pairs]:
    """Yield within-group pairs whose sketch upper bound reaches ``min_cosine``, with that bound."""
    threshold = (min_cosine - _NORM_TOLERANCE) * _SKETCH_SCALE**2
    for _, members, _ in groups.by_length(_SKETCHES_PER_BATCH):
        group_sketches = sketches.take(members, axis=0).astype(np.float32)
        for batch in chunks(
            members.shape[1], max(1, _PRODUCTS_PER_BATCH // members.size)
        ):
            products = group_sketches[:, batch] @ group_sketches[:, batch.start :].mT
            cells = sparse_flatnonzero(products > threshold)
            group, *positions = np.unravel_index(cells, products.shape)
            left_ids, right_ids = (
                members[group, batch.start + pos] for pos in positions
            )
            bounds = products.take(cells).astype(np.float64) / _SKETCH_SCALE**2
            yield Pairs(left_ids, right_ids, bounds).select(left_ids < right_ids)
