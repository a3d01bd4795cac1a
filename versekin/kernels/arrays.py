"""Views of Arrow columns as dense and sparse matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return to_native_dtype_matrix(vectors).astype(np.float64, copy=False)


def to_native_dtype_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix, preserving its dtype."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, optionally keeping only entries where mask is true."""
    lengths = (
        np.full(len(matrix), matrix.shape[1]) if mask is None else mask.sum(axis=1)
    )
    offsets = np.append(0, lengths.cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel() if mask is None else matrix[mask]
    )


def normalize_rows(matrix: np.ndarray, min_norm: float = 1e-12) -> np.ndarray:
    """L2-normalize each row. Rows with a norm below ``min_norm`` become zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms >= min_norm)


def chunks(count: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` that cover ``count`` items."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets, start = np.append(0, sizes.cumsum()), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, flush_bytes: float = np.inf
) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``max_rows``, flushing early at ``flush_bytes``."""
    pending = None
    for batch in batches:
        pending = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        while len(pending) >= max_rows:
            yield pending[:max_rows]
            pending = pending[max_rows:]
        if pending and pending.nbytes >= flush_bytes:
            yield pending
            pending = None
    if pending:
        yield pending


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Return the flat indices of true values in a sparse mask, scanning eight bytes at a time."""
    flat = mask.ravel()
    words = flat[: len(flat) & -8].view(np.uint64)
    tail = flat[len(flat) & -8 :]
    (word_idx,) = (words != 0).nonzero()
    (byte_idx,) = words[word_idx].view(bool).nonzero()
    return np.append(
        8 * word_idx[byte_idx >> 3] + (byte_idx & 7), 8 * len(words) + tail.nonzero()[0]
    )


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to its indices, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


class SparseRows:
    """CSR-style matrix: row ``i`` has ``lengths[i]`` column indices (``slots``) and weights."""

    def __init__(self, lengths: np.ndarray, slots: np.ndarray, weights: np.ndarray):
        self.lengths = lengths.astype(np.int64, copy=False)
        self.slots = slots.astype(np.int64, copy=False)
        self.weights = weights
        self.starts = np.cumsum(self.lengths) - self.lengths

    @classmethod
    def from_arrow(cls, slots: pa.Array, weights: pa.Array | None = None) -> SparseRows:
        """Build from Arrow list columns of indices and weights. Weights default to 1."""
        indices = pc.list_flatten(slots).to_numpy()
        values = (
            np.ones(len(indices))
            if weights is None
            else pc.list_flatten(weights).to_numpy()
        )
        return cls(pc.list_value_length(slots).to_numpy(), indices, values)

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        """Select rows by index, in the order given."""
        entries = spans(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.slots[entries], self.weights[entries]
        )

    def only(self, mask: np.ndarray) -> SparseRows:
        """Keep only the entries where ``mask`` is true."""
        if mask.all():
            return self
        offsets = np.append(0, mask.cumsum())
        lengths = offsets[self.starts + self.lengths] - offsets[self.starts]
        return SparseRows(lengths, self.slots[mask], self.weights[mask])

    def narrowed(self, column_mask: np.ndarray) -> SparseRows:
        """Keep the columns where ``column_mask`` is true, and reindex them from 0."""
        if column_mask.all():
            return self
        subset = self.only(column_mask[self.slots])
        return SparseRows(
            subset.lengths, (np.cumsum(column_mask) - 1)[subset.slots], subset.weights
        )

    def places(self) -> np.ndarray:
        """Return each entry's zero-based position within its row."""
        return np.arange(len(self.slots)) - np.repeat(self.starts, self.lengths)

    def norms(self) -> np.ndarray:
        """Return the L2 norm of each row."""
        return np.sqrt(np.bincount(self.owners(), self.weights**2, len(self)))

    def folded(self, bins: int) -> np.ndarray:
        """Bucket columns by index modulo ``bins`` and return each row's L2 norm per bucket.

        The dot product of two such sketches is an upper bound on that of the rows (Cauchy-Schwarz).
        """
        squared_norms = np.bincount(
            self.owners() * bins + self.slots % bins, self.weights**2, len(self) * bins
        )
        return np.sqrt(squared_norms.astype(np.float32)).reshape(len(self), bins)

    def sorted_by(self, keys: np.ndarray) -> SparseRows:
        """Return a copy with each row's entries stable-sorted by ascending key."""
        order = np.arange(len(keys))
        for _, entries, row_keys in SparseRows(
            self.lengths, order.copy(), keys
        ).by_length(2**16):
            order[entries] = np.take_along_axis(
                entries, row_keys.argsort(kind="stable"), axis=1
            )
        return SparseRows(self.lengths, self.slots[order], self.weights[order])

    def lists(self, values: np.ndarray) -> pa.ListArray:
        """Group per-entry values into an Arrow array with one list per row."""
        offsets = np.append(self.starts, len(values)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values)

    def dense(self, n_columns: int) -> np.ndarray:
        """Convert to a dense matrix."""
        matrix = np.zeros((len(self), n_columns))
        matrix[self.owners(), self.slots] = self.weights
        return matrix

    def by_length(
        self, max_entries: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of equal-length, non-empty rows as (row indices, 2-D slots and weights)."""
        for length in np.unique(self.lengths[self.lengths > 0]):
            rows = np.flatnonzero(self.lengths == length)
            for batch in chunks(len(rows), max(1, max_entries // length)):
                entries = self.starts[rows[batch], None] + np.arange(length)
                yield rows[batch], self.slots[entries], self.weights[entries]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Identical rows give bitwise-identical results."""
        product = np.zeros((len(self), matrix.shape[1]))
        for rows, slots, weights in self.by_length(2**17 // max(1, matrix.shape[1])):
            product[rows] = np.einsum(
                "re,rec->rc", weights.astype(matrix.dtype), matrix[slots]
            )
        return product
