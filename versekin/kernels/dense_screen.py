"""Quantized prefilter that prunes most dense pairs with half the FLOPs and no false negatives.

Coordinates are quantized to integers so that a dot product takes 12 bits. A float32 represents
24-bit integers exactly, so one matmul scores two queries per output element. The error in each
dot product is bounded using the norms of the quantization errors (Cauchy-Schwarz).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from versekin.kernels.arrays import chunks, sparse_flatnonzero

# Maximum norm of a quantized vector. In high dimensions, rounding error alone would reach it.
_QUANTIZED_NORM = 55
_MAX_DIMENSIONS = 512
_MAX_NORM = 1.001

# Each packed score is read as two int16s. The low half is offset so the largest product just fits.
# A very negative product wraps around to a high value, which only causes a false positive.
_LOW_UNIT, _HIGH_UNIT = 2**4, 2**16
_LOW_HALF_OFFSET = 2**11 - 1 - _QUANTIZED_NORM**2

_QUERIES_PER_BATCH = 1024
_CANDIDATES_PER_BATCH = 1024


def prefilter_pairs(
    queries: np.ndarray,
    query_indices: np.ndarray,
    thresholds: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows, columns) for a superset of the ``query_indices`` pairs meeting their threshold.

    The selected queries and all candidates must satisfy ``can_prefilter``.
    """
    quantized = np.ones((len(candidates), candidates.shape[1] + 1), np.float32)
    scale, errors = _quantize(candidates, quantized[:, :-1])
    shape = min(len(quantized), _CANDIDATES_PER_BATCH), _QUERIES_PER_BATCH
    buffers = [np.empty(shape, dtype).ravel() for dtype in (np.float32, "<i4", bool)]
    for query_batch in chunks(len(query_indices), _QUERIES_PER_BATCH):
        indices = query_indices[query_batch]
        packed, cutoffs = _pack_queries(
            queries[indices], thresholds[indices] * scale, errors.max()
        )
        for candidate_batch in chunks(len(quantized), shape[0]):
            n_scores = len(quantized[candidate_batch]) * len(packed)
            scores, int_scores = (
                buffer[:n_scores].reshape(-1, len(packed)) for buffer in buffers[:2]
            )
            int_scores[:] = np.matmul(quantized[candidate_batch], packed.T, out=scores)
            mask = buffers[2][: len(scores) * len(cutoffs)].reshape(len(scores), -1)
            np.greater_equal(
                int_scores.view("<i2")[:, : len(cutoffs)], cutoffs, out=mask
            )
            columns, rows = np.divmod(sparse_flatnonzero(mask), len(cutoffs))
            yield indices[rows], columns + candidate_batch.start


def can_prefilter(vectors: np.ndarray) -> np.ndarray:
    """Return a mask of rows within the prefilter's norm (about 1) and dimension limits."""
    return (lengths(vectors) <= _MAX_NORM) & (vectors.shape[1] <= _MAX_DIMENSIONS)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row without a temporary copy of the matrix."""
    return np.sqrt(np.vecdot(vectors, vectors))


def _quantize(vectors: np.ndarray, out: np.ndarray) -> tuple[float, np.ndarray]:
    """Quantize the rows into ``out``. Return the scale factor and each row's error norm."""
    scale = _QUANTIZED_NORM - 1.5
    errors = np.empty(len(vectors))
    while True:
        for batch in chunks(len(vectors), 256):
            scaled = vectors[batch] * scale
            out[batch] = np.rint(scaled)
            errors[batch] = lengths(scaled - out[batch])
        if not (lengths(out) > _QUANTIZED_NORM).any():
            return scale, errors
        scale -= 1


def _pack_queries(
    queries: np.ndarray, thresholds: np.ndarray, max_error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pack two queries per row and return them with each query's int16 score cutoff.

    ``thresholds`` and ``max_error`` (the largest candidate error norm) use the candidates' scale.
    """
    n_queries = len(queries)
    quantized = np.zeros((n_queries + n_queries % 2, queries.shape[1] + 1), np.float32)
    scale, errors = _quantize(queries, quantized[:n_queries, :-1])
    cutoffs = np.floor(thresholds * scale - (errors + max_error) * _QUANTIZED_NORM)
    quantized[::2, -1], cutoffs[::2] = _LOW_HALF_OFFSET, _LOW_UNIT * (
        cutoffs[::2] + _LOW_HALF_OFFSET
    )
    # Allow for the borrow from the high half when the low half is negative.
    cutoffs[1::2] -= 1
    packed = _LOW_UNIT * quantized[::2] + _HIGH_UNIT * quantized[1::2]
    return packed, cutoffs.clip(-(2**15), 2**15 - 1).astype(np.int16)
