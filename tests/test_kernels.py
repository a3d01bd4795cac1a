"""Compare the numerical kernels with plain matrix products on generated blocks with many ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from versekin.kernels import kmeans
from versekin.kernels.arrays import SparseRows
from versekin.kernels.dense_best import find_top_k_candidates
from versekin.kernels.pairs import Pairs
from versekin.kernels.sparse_pairs import close_pairs, rowwise_dot_products

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
sizes = st.sampled_from([1, 2, 17, 300])


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        (matrix != 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix != 0]
    )


def add_duplicate_rows(rng: np.random.Generator, matrix: np.ndarray) -> np.ndarray:
    matrix[rng.random(len(matrix)) < 1 / 3] = matrix[0]
    matrix[rng.random(len(matrix)) < 0.05] = 0
    return brute_force.l2_normalize(matrix)


@hypothesis_settings
@given(
    rng_strategy, sizes, sizes, st.sampled_from([0.0, 0.2, 0.395, 0.8]), st.booleans()
)
def test_close_pairs_returns_exactly_the_pairs_above_threshold(
    rng, n_left, n_right, threshold, is_self_join
):
    shape = (n_left + n_right, 600)
    matrix = add_duplicate_rows(
        rng, rng.random(shape) ** 4 * (rng.random(shape) < 0.03)
    )
    left = matrix[:n_left]
    right = left if is_self_join else matrix[n_left:]
    thresholds = threshold + np.where(rng.random(n_left) < 0.3, 0.15, 0)
    batches = close_pairs(to_sparse_rows(left), to_sparse_rows(right), thresholds)
    result = [pair for batch in batches for pair in zip(*batch)]

    cosines = left @ right.T
    above_threshold = cosines > thresholds[:, None]
    assert [pair[:2] for pair in result] == list(zip(*above_threshold.nonzero()))
    np.testing.assert_allclose(
        [pair[2] for pair in result], cosines[above_threshold], atol=1e-14
    )


@hypothesis_settings
@given(rng_strategy, sizes)
def test_rowwise_dot_products_match_numpy(rng, n_rows):
    left, right = rng.random((2, n_rows, 40)) * (rng.random((2, n_rows, 40)) < 0.1)
    np.testing.assert_allclose(
        rowwise_dot_products(to_sparse_rows(left), to_sparse_rows(right)),
        np.vecdot(left, right),
    )


@hypothesis_settings
@given(rng_strategy, sizes, sizes, st.sampled_from([1, 10]), st.booleans())
def test_dense_candidates_include_exact_top_k(
    rng, n_queries, n_candidates, k, one_per_tag
):
    points = add_duplicate_rows(rng, rng.normal(size=(n_queries + n_candidates, 8)))
    queries = points[:n_queries]
    candidates = points[n_queries:]
    tags, excluded_tags = (
        np.maximum(0, rng.integers(-20, 40, n)) for n in (n_candidates, n_queries)
    )
    thresholds = np.full(n_queries, -2)
    exclusions = SparseRows(np.ones(n_queries), excluded_tags, excluded_tags)
    result = Pairs.joined(
        find_top_k_candidates(queries, thresholds, exclusions, candidates, tags, k)
    )
    result = result.best(k, 1e9, tags if one_per_tag else None)

    expected = []
    seen_groups = [set() for _ in queries]
    allowed = excluded_tags[:, None] != tags
    ranking = brute_force.get_top_k_matches(
        queries @ candidates.T, allowed, n_candidates
    )
    for row, column, _ in ranking:
        group = tags[column] if one_per_tag else column
        if len(seen_groups[row]) < k and group not in seen_groups[row]:
            seen_groups[row].add(group)
            expected.append((row, column))
    assert list(zip(result.rows, result.columns)) == expected


def test_dense_search_preserves_row_indices_across_batches():
    points = brute_force.l2_normalize(np.random.default_rng(0).normal(size=(3000, 16)))
    no_exclusions = to_sparse_rows(np.zeros((3000, 1)))
    batches = list(
        find_top_k_candidates(
            points, np.full(3000, -2), no_exclusions, points, np.arange(3000), 1
        )
    )
    top_matches = Pairs.joined(batches).best(1, 1e9)
    assert len(batches) > 1
    assert (
        top_matches.rows.tolist() == top_matches.columns.tolist() == list(range(3000))
    )


@hypothesis_settings
@given(rng_strategy, sizes)
def test_duplicate_sparse_rows_have_bitwise_identical_projections(rng, n_rows):
    matrix = add_duplicate_rows(
        rng, rng.random((n_rows, 90)) * (rng.random((n_rows, 90)) < 0.4)
    )
    projection_matrix = rng.normal(size=(90, 7))
    product = to_sparse_rows(matrix).times(projection_matrix)
    np.testing.assert_allclose(product, matrix @ projection_matrix, atol=1e-13)
    assert len(np.unique(product, axis=0)) == len(np.unique(matrix, axis=0))


@hypothesis_settings
@given(rng_strategy, sizes)
def test_initial_centroids_are_distinct_and_capped_by_unique_points(rng, n_rows):
    points = add_duplicate_rows(rng, rng.normal(size=(n_rows, 5)))
    centroids = kmeans.init_centroids(points, 20, seed=1)
    assert len(np.unique(centroids, axis=0)) == min(20, len(np.unique(points, axis=0)))
