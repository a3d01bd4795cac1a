"""Cosine similarity join between two blocks of sparse unit vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from versekin.kernels.arrays import SparseRows, chunks, spans
from versekin.kernels.pairs import Pairs, distinct, rebatch_pairs
from versekin.kernels.postings import Postings

PAIRS_PER_BATCH = 2**18

_MAX_DENSE_ENTRIES = 2**20
_BOUNDS_PER_BATCH = 2**22
_BOUND_TOLERANCE = 1e-3
_SKETCH_BINS = 64
_GRADES, _GRADES_PER_DOUBLING = 48, 4

# Maximum squared norm of a vector's residual, as a fraction of the threshold. The rest of the
# threshold must come from the keys, and a single slot shared by chance is rarely enough.
_RESIDUAL_FRACTION = 0.6

# Number of left rows sampled to estimate which slots are common. Does not affect the result.
_SAMPLE_ROWS = 2048

# Reading a posting costs about as much as 250 terms of a matrix product, and using a matrix
# product at all adds an overhead of a fraction of a read per pair.
_COMMON_SLOT_FRACTION = 1 / 250
_MIN_READS_SAVED = 0.4
_MAX_COMMON_SLOTS = 384

# The dot product of two vectors with this norm fits in 16 bits. Rounding up n weights adds at most
# sqrt(n) to the norm, which leaves too few quantization levels for vectors with very many slots.
_QUANTIZED_NORM = 255
_MAX_QUANTIZED_SLOTS = 4096


def close_pairs(
    left: SparseRows,
    right: SparseRows,
    thresholds: np.ndarray,
    pair_filter: Callable[[Pairs], Pairs] = Pairs._make,
) -> Iterator[Pairs]:
    """Yield filtered pairs whose cosine exceeds the left row's non-negative threshold."""
    left, right, width = project_to_shared_slots(left, right)
    candidates = find_pairs_by_upper_bound(left, right, width, thresholds)
    return _verify_candidates(candidates, left, right, width, thresholds, pair_filter)


class IndexedBlock:
    """A right block that is indexed once and probed by many left blocks."""

    def __init__(self, right: SparseRows, floor: float):
        self.used = _get_used_slot_mask(right, 1)
        self.right, self.width = right.narrowed(self.used), max(1, int(self.used.sum()))
        self.floor, self.index = floor, None

    def close_pairs(
        self, left: SparseRows, pair_filter: Callable[[Pairs], Pairs] = Pairs._make
    ) -> Iterator[Pairs]:
        """Yield filtered pairs whose cosine exceeds the non-negative threshold ``floor``."""
        padding = max(0, left.slots.max(initial=0) + 1 - len(self.used))
        left, thresholds = left.narrowed(np.pad(self.used, (0, padding))), np.full(
            len(left), self.floor
        )
        if (
            not self.floor
            or not len(left.slots)
            or left.lengths.max() > _MAX_QUANTIZED_SLOTS
        ):
            return close_pairs(left, self.right, thresholds, pair_filter)
        self.index = self.index or _BoundIndex(left, self.right, self.width, self.floor)
        candidates = self.index.pairs(left, thresholds)
        return _verify_candidates(
            candidates, left, self.right, self.width, thresholds, pair_filter
        )


def find_pairs_by_upper_bound(
    left: SparseRows, right: SparseRows, width: int, thresholds: np.ndarray
) -> Iterator[Pairs]:
    """Yield candidate pairs whose cosine upper bound reaches the threshold, with that bound.

    Each vector is split into *keys*, with high weight and low document frequency, and a low-norm
    residual (Bayardo, Ma and Srikant 2007). Keys probe an index of all slots, while residuals only
    probe an index of keys, which skips the long posting lists of common words. This omits the dot
    product of the two residuals, which is at most the product of their norms. The few pairs that
    pass this filter get a tighter bound from sketches of their residuals.

    Slots whose posting lists most pairs would still read use a dense matrix product instead.
    """
    if not len(left.slots) or not len(right.slots):
        return
    if thresholds.min():
        yield from _BoundIndex(left, right, width, thresholds.min()).pairs(
            left, thresholds
        )
    else:
        yield from Postings(right, width).products(left, thresholds)


class _BoundIndex:
    """Right-side index for ``find_pairs_by_upper_bound``.

    Tuned for query rows similar to ``left`` and valid for thresholds of at least ``floor``.
    """

    def __init__(self, left: SparseRows, right: SparseRows, width: int, floor: float):
        self.energy = _RESIDUAL_FRACTION * floor
        self.holders = np.bincount(right.slots, minlength=width)
        sample = left.take(slice(None, None, 1 + len(left) // _SAMPLE_ROWS))
        sample_residual_mask = _get_residual_mask(sample, self.holders, self.energy)
        residual_mask = _get_residual_mask(
            right, np.bincount(left.slots, minlength=width), self.energy
        )
        self.common = _get_common_slot_mask(
            sample, sample_residual_mask, right, residual_mask, width
        )
        right, residual_mask, self.sketches, self.matrix = _split(
            right, residual_mask, self.common
        )
        self.longest_rest = np.linalg.norm(self.sketches, axis=1).max()

        # Bounds only need float32, or small integers when there are few terms.
        max_nnz = max(left.lengths.max(), right.lengths.max())
        self.rounded = not self.common.any() and max_nnz <= _MAX_QUANTIZED_SLOTS
        right, self.scale = _quantize_up(right) if self.rounded else (right, 1)
        self.postings = Postings(
            right, width, residual_mask, np.uint16 if self.rounded else np.float32
        )

    def pairs(self, left: SparseRows, thresholds: np.ndarray) -> Iterator[Pairs]:
        """Yield candidate pairs, batching left rows so working copies stay in the CPU cache."""
        n_right = len(self.sketches)
        batch_size = min(len(left), _BOUNDS_PER_BATCH // n_right + 1)
        if self.common.any():
            buffer = np.empty((batch_size, n_right), np.float32)
        else:
            buffer, batch_size = None, 4 * batch_size
        for batch in chunks(len(left), batch_size):
            queries = left.take(batch)
            if not len(queries.slots):
                continue
            residual_mask = _get_residual_mask(queries, self.holders, self.energy)
            queries, residual_mask, sketches, matrix = _split(
                queries, residual_mask, self.common
            )
            queries, scale = _quantize_up(queries) if self.rounded else (queries, 1)
            residual_bounds = np.linalg.norm(sketches, axis=1) * self.longest_rest
            cutoffs = (
                scale
                * self.scale
                * np.clip(thresholds[batch] - residual_bounds - _BOUND_TOLERANCE, 0, 1)
            )
            partial_sums = None
            if buffer is not None:
                partial_sums = np.matmul(
                    matrix, self.matrix.T, out=buffer[: len(queries)]
                )
            for pairs in rebatch_pairs(
                self.postings.products(queries, cutoffs, residual_mask, partial_sums),
                PAIRS_PER_BATCH,
            ):
                sketch_bounds = _compute_sketch_products(
                    sketches, self.sketches, pairs.rows, pairs.columns
                )
                bounds = pairs.cosines / (scale * self.scale) + sketch_bounds
                pairs = Pairs(pairs.rows + batch.start, pairs.columns, bounds)
                yield pairs.select(bounds + _BOUND_TOLERANCE > thresholds[pairs.rows])


def _verify_candidates(
    candidates: Iterator[Pairs],
    left: SparseRows,
    right: SparseRows,
    width: int,
    thresholds: np.ndarray,
    pair_filter: Callable[[Pairs], Pairs],
) -> Iterator[Pairs]:
    for pairs in map(pair_filter, rebatch_pairs(candidates, PAIRS_PER_BATCH)):
        # With a zero threshold there are no residuals, so the bound is already the exact cosine.
        if thresholds.min() > 0:
            pairs = pairs._replace(
                cosines=compute_pair_products(left, right, width, *pairs[:2])
            )
        yield pairs.select(pairs.cosines > thresholds[pairs.rows])


def rowwise_dot_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Return the dot products of corresponding rows. Slots must be sorted in ascending order."""
    left_keys, right_keys = (side.owners() << 32 | side.slots for side in (left, right))
    positions = right_keys.searchsorted(left_keys)
    matched = np.append(right_keys, -1)[positions] == left_keys
    terms = left.weights[matched] * right.weights[positions[matched]]
    return np.bincount(left_keys[matched] >> 32, terms, len(left)).astype(np.float64)


def project_to_shared_slots(
    left: SparseRows, right: SparseRows
) -> tuple[SparseRows, SparseRows, int]:
    """Return both blocks projected onto their shared slots, and the resulting width."""
    width = max(left.slots.max(initial=0), right.slots.max(initial=0)) + 1
    shared = _get_used_slot_mask(left, width) & _get_used_slot_mask(right, width)
    return left.narrowed(shared), right.narrowed(shared), max(1, int(shared.sum()))


def compute_pair_products(
    left: SparseRows,
    right: SparseRows,
    width: int,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute exact dot products for the given pairs, which must be sorted by ``rows``.

    For rows paired with much of the right block, such as duplicate texts, a dense matrix product
    is cheaper than per-entry lookups.
    """
    products = np.zeros(len(rows))
    batch_size = max(1, _MAX_DENSE_ENTRIES // width)
    table = np.zeros(min(batch_size, len(left)) * width, left.weights.dtype)
    high_fanout = np.bincount(rows)[rows] > len(right) / 10
    for mask, dot_fn in (
        (high_fanout, _dot_by_matmul),
        (~high_fanout, partial(_dot_by_lookup, table=table)),
    ):
        pair_indices = np.flatnonzero(mask)
        left_ids, inverse = distinct(rows[pair_indices], len(left))
        for batch in chunks(len(left_ids), batch_size):
            span = slice(*np.searchsorted(inverse, [batch.start, batch.stop]))
            indices = pair_indices[span]
            block = left.take(left_ids[batch])
            products[indices] = dot_fn(
                block, right, width, inverse[span] - batch.start, columns[indices]
            )
    return products


def _get_residual_mask(
    block: SparseRows, doc_freqs: np.ndarray, max_sq_norm: float
) -> np.ndarray:
    """Flag each row's lowest-scoring entries, keeping their squared norm below ``max_sq_norm``.

    Entries are scored by squared weight over document frequency and bucketed to avoid a sort.
    """
    squares = block.weights**2
    scores = (
        squares.astype(np.float32) / (doc_freqs + 1).astype(np.float32)[block.slots]
        + 1e-30
    )
    buckets = _GRADES_PER_DOUBLING * np.log2(scores / scores.mean()) + _GRADES / 2
    cells = block.owners() * _GRADES + buckets.clip(0, _GRADES - 1).astype(np.uint8)
    prefix_sums = (
        np.bincount(cells, squares, len(block) * _GRADES)
        .reshape(-1, _GRADES)
        .cumsum(axis=1)
    )
    return (prefix_sums < max_sq_norm).take(cells)


def _get_common_slot_mask(
    left: SparseRows,
    left_residual_mask: np.ndarray,
    right: SparseRows,
    right_residual_mask: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag slots that are cheaper in a matrix product than in the index, if they save enough."""
    slot_arrays = (
        left.slots,
        right.slots,
        left.slots[left_residual_mask],
        right.slots[right_residual_mask],
    )
    n_left, n_right, n_left_residual, n_right_residual = (
        np.bincount(slots, minlength=width) for slots in slot_arrays
    )
    reads_per_pair = (n_left * n_right - n_left_residual * n_right_residual) / (
        len(left) * len(right)
    )
    common_mask = reads_per_pair > _COMMON_SLOT_FRACTION
    common_mask[reads_per_pair.argsort()[:-_MAX_COMMON_SLOTS]] = False
    return common_mask & (reads_per_pair[common_mask].sum() > _MIN_READS_SAVED)


def _split(
    block: SparseRows, residual_mask: np.ndarray, common_mask: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows without common slots, residual mask, residual sketches, dense common slots)."""
    matrix = np.zeros((len(block), common_mask.sum()), np.float32)
    if common_mask.any():
        common_block = block.narrowed(common_mask)
        sparse_mask = ~common_mask[block.slots]
        matrix[common_block.owners(), common_block.slots] = common_block.weights
        block = block.only(sparse_mask)
        residual_mask = residual_mask[sparse_mask]
    residuals = SparseRows(block.lengths, block.slots, block.weights * residual_mask)
    return block, residual_mask, residuals.folded(_SKETCH_BINS), matrix


def _quantize_up(block: SparseRows) -> tuple[SparseRows, float]:
    """Quantize absolute weights by rounding up, and return the rows and the scale factor."""
    scale = (_QUANTIZED_NORM - np.sqrt(block.lengths.max())) / max(
        1, block.norms().max()
    )
    quantized = np.ceil(np.abs(block.weights) * scale).astype(np.uint16)
    return SparseRows(block.lengths, block.slots, quantized), scale


def _compute_sketch_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    for batch in chunks(len(rows), 256):
        left_batch = left.take(rows[batch], axis=0)
        right_batch = right.take(columns[batch], axis=0)
        np.vecdot(left_batch, right_batch, out=products[batch])
    return products


def _dot_by_lookup(
    left: SparseRows,
    right: SparseRows,
    width: int,
    rows: np.ndarray,
    columns: np.ndarray,
    table: np.ndarray,
) -> np.ndarray:
    """Compute dot products using ``table`` as a dense scratch buffer for the left rows.

    The buffer must be all zeros on entry and is reset before returning.
    """
    flat_indices = left.owners() * width + left.slots
    table[flat_indices] = left.weights
    products = np.empty(len(rows))
    for batch in chunks(len(rows), 512):
        lengths = right.lengths[columns[batch]]
        entries = spans(right.starts[columns[batch]], lengths)
        left_weights = table.take(
            (rows[batch] * width).repeat(lengths) + right.slots.take(entries)
        )
        terms = np.zeros(len(entries) + 1)
        np.multiply(
            left_weights, right.weights.take(entries), out=terms[:-1], dtype=np.float64
        )
        products[batch] = np.add.reduceat(terms, lengths.cumsum() - lengths) * (
            lengths > 0
        )
    table[flat_indices] = 0
    return products


def _dot_by_matmul(
    left: SparseRows,
    right: SparseRows,
    width: int,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    used = _get_used_slot_mask(left, width)
    matrix = left.narrowed(used).dense(used.sum())
    right_ids, inverse = distinct(columns, len(right))
    products = [
        matrix @ right.take(right_ids[batch]).narrowed(used).dense(used.sum()).T
        for batch in chunks(len(right_ids), max(1, _MAX_DENSE_ENTRIES // width))
    ]
    return np.hstack(products)[rows, inverse]


def _get_used_slot_mask(block: SparseRows, width: int) -> np.ndarray:
    return np.bincount(block.slots, minlength=width) > 0
