"""Top-k similarity search between blocks of dense query and candidate vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np

from versekin.kernels.arrays import SparseRows, chunks, spans, sparse_flatnonzero
from versekin.kernels.dense_screen import lengths, can_prefilter, prefilter_pairs
from versekin.kernels.pairs import Pairs, distinct, rebatch_pairs

_PRODUCTS_PER_BATCH = 2**21
_PAIRS_PER_BATCH = 2**16
_FLOAT32_TOLERANCE = 1e-4

# Prefiltering a query is worthwhile only if few of the sampled candidates pass the filter.
_TRIAL_CANDIDATES, _FEW_PASSING = 256, 4
_MIN_SCREENED_QUERIES = 1024
_MIN_SCREENED_CANDIDATES = 4096


def find_top_k_candidates(
    queries: np.ndarray,
    thresholds: np.ndarray,
    excluded: SparseRows,
    candidates: np.ndarray,
    tags: np.ndarray,
    k: int,
) -> Iterator[Pairs]:
    """Yield the pairs that may be in each query's top ``k``, one batch of queries at a time.

    They include its best matches for ``k`` distinct tags, but none clearly below its threshold.
    Each query's row in ``excluded`` stores, as slots, the tags it must not match.
    Pairs are selected in float32, then rescored in float64.
    """
    tag_order = np.argsort(tags)
    tags = tags[tag_order]
    candidates_f32 = candidates.astype(np.float32, copy=False)[tag_order]
    bucket_starts = np.unique(
        np.searchsorted(tags, tags[:: max(1, len(tags) // (3 * k))])
    )
    excluded_rows = excluded.owners()
    excluded_tags = excluded.slots
    excluded_starts = np.searchsorted(tags, excluded_tags)
    excluded_lengths = (
        np.searchsorted(tags, excluded_tags, side="right") - excluded_starts
    )

    max_norm = np.fmax.reduce(lengths(candidates))
    shape = (min(len(queries), max(128, _PRODUCTS_PER_BATCH // len(tags))), len(tags))
    score_buffer = np.empty(shape, dtype=np.float32)
    mask_buffer = np.empty(shape, dtype=bool)
    for batch in chunks(len(queries), shape[0]):
        vectors = queries[batch].astype(np.float64, copy=False)
        scores = np.matmul(
            vectors.astype(np.float32),
            candidates_f32.T,
            out=score_buffer[: len(vectors)],
        )
        entries = slice(*np.searchsorted(excluded_rows, [batch.start, batch.stop]))
        offsets = (excluded_rows[entries] - batch.start) * len(tags)
        scores.ravel()[
            spans(offsets + excluded_starts[entries], excluded_lengths[entries])
        ] = -np.inf

        tolerance = _FLOAT32_TOLERANCE * np.fmax(1, lengths(vectors) * max_norm)
        cutoffs = (
            np.maximum(thresholds[batch], _top_k_lower_bound(scores, bucket_starts, k))
            - tolerance
        )
        mask = np.greater(
            scores, cutoffs.astype(np.float32)[:, None], out=mask_buffer[: len(vectors)]
        )
        rows, sorted_columns = np.divmod(sparse_flatnonzero(mask), len(tags))
        columns = tag_order[sorted_columns]
        yield Pairs(
            rows + batch.start,
            columns,
            _compute_exact_products(vectors, candidates, rows, columns),
        )


def should_prefilter(
    queries: np.ndarray, thresholds: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of queries whose thresholds are selective enough to justify prefiltering."""
    (columns,) = can_prefilter(candidates).nonzero()
    mask = (
        np.isfinite(thresholds)
        & can_prefilter(queries)
        & (len(columns) >= _MIN_SCREENED_CANDIDATES)
    )
    if mask.sum() >= _MIN_SCREENED_QUERIES:
        sample = candidates[columns[:: len(columns) // _TRIAL_CANDIDATES]]
        sample_pairs = prefilter_pairs(
            queries, np.flatnonzero(mask), thresholds, sample
        )
        n_passing = sum(
            np.bincount(rows, minlength=len(mask)) for rows, _ in sample_pairs
        )
        mask &= n_passing <= _FEW_PASSING
    return mask & (mask.sum() >= _MIN_SCREENED_QUERIES)


def find_prefiltered_candidates(
    queries: np.ndarray,
    query_indices: np.ndarray,
    thresholds: np.ndarray,
    excluded: SparseRows,
    candidates: np.ndarray,
    tags: np.ndarray,
) -> Iterator[Pairs]:
    """Yield pairs for ``query_indices``, skipping those excluded or clearly below the threshold."""
    unique_tags, tag_codes = np.unique(tags, return_inverse=True)
    positions = unique_tags.searchsorted(excluded.slots).clip(max=len(unique_tags) - 1)
    excluded_keys = (excluded.owners() * len(unique_tags) + positions)[
        unique_tags[positions] == excluded.slots
    ]
    thresholds = thresholds - _FLOAT32_TOLERANCE

    def filter_by_threshold(rows: np.ndarray, columns: np.ndarray) -> Pairs:
        scores = _compute_pair_products(queries, candidates, rows, columns)
        return Pairs(rows, columns, scores).select(scores > thresholds[rows])

    filtered = starmap(
        filter_by_threshold,
        prefilter_pairs(queries, query_indices, thresholds, candidates),
    )
    for pairs in rebatch_pairs(filtered, _PAIRS_PER_BATCH):
        pair_keys = pairs.rows * len(unique_tags) + tag_codes[pairs.columns]
        rows, columns, _ = pairs.select(~np.isin(pair_keys, excluded_keys))
        yield Pairs(
            rows,
            columns,
            _compute_pair_products(queries, candidates, rows, columns, np.float64),
        )


def _top_k_lower_bound(
    scores: np.ndarray, bucket_starts: np.ndarray, k: int
) -> np.ndarray | float:
    """Lower-bound each row's k-th best score over distinct tags. No tag may span two buckets."""
    if len(bucket_starts) < k:
        return -np.inf
    return np.partition(np.maximum.reduceat(scores, bucket_starts, axis=1), -k)[:, -k]


def _compute_exact_products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute dot products per pair, unless the pairs are dense enough that a matmul is cheaper."""
    unique_columns, inverse = distinct(columns, len(candidates))
    if 40 * len(rows) >= len(queries) * len(unique_columns):
        return (queries @ candidates[unique_columns].astype(np.float64, copy=False).T)[
            rows, inverse
        ]
    return _compute_pair_products(queries, candidates, rows, columns)


def _compute_pair_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    products = np.empty(len(rows))
    for batch in chunks(len(rows), 256):
        left = queries.take(rows[batch], axis=0)
        right = candidates.take(columns[batch], axis=0)
        products[batch] = np.vecdot(left, right, dtype=dtype)
    return products
