"""An inverted index of one block of sparse vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from versekin.kernels.arrays import SparseRows, slice_by_size, spans, sparse_flatnonzero
from versekin.kernels.pairs import Pairs

_POSTINGS_PER_BATCH = 2**17
_CELLS_PER_BATCH = 2**19
_MAX_PAGE_SIZE = 128

# Use a dense accumulator when there are fewer than this many output cells per posting read.
_CELLS_PER_POSTING = 64


class Postings:
    """Posting lists of (row, weight) entries for each of ``width`` slots.

    Lists are stored in fixed-size pages, with the last page zero-padded, so a read copies a few
    pages instead of looking up every entry. Entries marked ``minor`` come last.
    """

    def __init__(
        self,
        block: SparseRows,
        width: int,
        minor: np.ndarray | bool = False,
        dtype: type = float,
    ):
        sort_keys = 2 * block.slots + minor
        order = sort_keys.astype(np.min_scalar_type(2 * width)).argsort(kind="stable")
        n_major, n_minor = np.bincount(sort_keys, minlength=2 * width).reshape(-1, 2).T
        lengths = n_major + n_minor
        self.page = int(
            np.clip(
                len(order) // (8 * np.count_nonzero(lengths) + 1), 1, _MAX_PAGE_SIZE
            )
        )
        self.n_pages, self.n_major_pages = -(-lengths // self.page), -(
            -n_major // self.page
        )
        self.starts = self.n_pages.cumsum() - self.n_pages
        shape = (self.n_pages.sum(), self.page)
        positions = spans(self.starts * self.page, lengths)
        rows = np.arange(len(block), dtype=np.min_scalar_type(len(block))).repeat(
            block.lengths
        )
        self.rows = np.zeros(shape, rows.dtype)
        self.weights = np.zeros(shape, dtype)
        self.rows.ravel()[positions] = rows[order]
        self.weights.ravel()[positions] = block.weights.astype(dtype, copy=False)[order]
        self.n_rows = len(block)

    def products(
        self,
        queries: SparseRows,
        thresholds: np.ndarray,
        minor: np.ndarray | bool = False,
        partial_sums: np.ndarray | None = None,
    ) -> Iterator[Pairs]:
        """Yield pairs whose dot product exceeds the query's threshold, in batches of queries.

        Thresholds must be non-negative, so only the posting lists of a query's slots are read.
        For its ``minor`` entries, pages containing only minor entries are skipped.
        If a ``partial_sums`` matrix is given, accumulation starts from its values.
        """
        n_pages = np.where(
            minor, self.n_major_pages[queries.slots], self.n_pages[queries.slots]
        )
        first_pages = self.starts[queries.slots]
        indptr = np.append(queries.starts, len(n_pages))
        offsets = np.append(0, n_pages.cumsum())[indptr] * self.page
        costs = np.diff(offsets)
        weights = queries.weights.astype(self.weights.dtype, copy=False)
        n_cells = len(queries) * self.n_rows
        thresholds = thresholds.astype(weights.dtype)
        use_dense = (
            partial_sums is not None or n_cells < _CELLS_PER_POSTING * costs.sum()
        )
        if use_dense:
            batch_size = max(1, _CELLS_PER_BATCH // self.n_rows)
            costs = np.maximum(costs, -(-_POSTINGS_PER_BATCH // batch_size))
            accumulator = np.empty((batch_size, self.n_rows), weights.dtype)
        for batch in slice_by_size(costs, _POSTINGS_PER_BATCH):
            entries = slice(indptr[batch.start], indptr[batch.stop])
            page_counts = n_pages[entries]
            batch_offsets = offsets[batch.start : batch.stop + 1] - offsets[batch.start]
            pages = spans(first_pages[entries], page_counts)
            columns = self.rows.take(pages, axis=0)
            terms = self.weights.take(pages, axis=0)
            terms *= weights[entries].repeat(page_counts)[:, None]
            columns, terms = columns.ravel(), terms.ravel()
            if use_dense:
                sums = accumulator[: batch.stop - batch.start]
                sums[:] = 0 if partial_sums is None else partial_sums[batch]
                for row, (start, stop) in zip(sums, pairwise(batch_offsets.tolist())):
                    np.add.at(
                        row, columns[start:stop].astype(np.intp), terms[start:stop]
                    )
                cells = sparse_flatnonzero(sums > thresholds[batch, None])
                sums = sums.take(cells)
            else:
                row_offsets = (np.arange(len(batch_offsets) - 1) * self.n_rows).repeat(
                    np.diff(batch_offsets)
                )
                cells, inverse = np.unique(row_offsets + columns, return_inverse=True)
                sums = np.bincount(inverse, terms).astype(np.float64)
            pairs = Pairs(cells // self.n_rows + batch.start, cells % self.n_rows, sums)
            yield pairs if use_dense else pairs.select(sums > thresholds[pairs.rows])
