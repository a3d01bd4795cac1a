"""Tests for similarity lower bounds (floors) and prefiltering in exact dense search.

All vectors are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import entries
from tests.test_dense_search import make_vectors_df, make_clustered_vectors
from tests.test_search_volume import make_dense_table
from versekin.kernels.arrays import SparseRows
from versekin.kernels.dense_screen import prefilter_pairs
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import exact_neighbours
from versekin.sources.workspace import checkpoint


@pytest.fixture
def floors_used(monkeypatch) -> list[np.ndarray]:
    """Capture the initial similarity lower bounds of each full scan, ordered by query ID."""
    captured_bounds = []
    original_scan = DenseScan.everywhere

    def scan_spy(self, queries, *args):
        captured_bounds.append(queries.toArrow().sort_by("id")["floor"].to_numpy())
        return original_scan(self, queries, *args)

    monkeypatch.setattr(DenseScan, "everywhere", scan_spy)
    return captured_bounds


@pytest.mark.parametrize("dimensions", [1, 2, 92, 100, 512])
def test_prefilter_keeps_all_pairs_at_or_above_lower_bound(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1101, dimensions))
    vectors[:200] = np.where(rng.random((200, dimensions)) < 0.1, -1, 1)
    vectors[200:300], vectors[300:304] = -vectors[:100], 0
    vectors = brute_force.l2_normalize(vectors)
    cosines = vectors @ vectors.T
    row_indices = np.arange(len(vectors))
    lower_bounds = np.sort(cosines)[
        row_indices, rng.choice([0, 50, 500, -50, -10, -1], len(row_indices))
    ]
    passed = np.zeros(cosines.shape, dtype=bool)
    for pairs in prefilter_pairs(vectors, row_indices, lower_bounds, vectors):
        passed[pairs] = True
    assert passed[cosines >= lower_bounds[:, None]].all()


def test_block_search_with_lower_bounds_is_exact_with_fewer_dot_products(monkeypatch):
    product_counts, original_matmul = [], np.matmul

    def matmul_spy(left, right, **kwargs):
        product_counts.append(len(left) * right.shape[1])
        return original_matmul(left, right, **kwargs)

    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 100)) + 2 * np.tile(
        rng.normal(size=(200, 100)), (30, 1)
    )
    vectors = brute_force.l2_normalize(vectors)
    vectors[::200], vectors[7], vectors[[8, 5000]] = (
        vectors[0],
        0,
        1e5 * vectors[[8, 4999]],
    )
    block = make_dense_table(vectors)
    vectors = vectors.astype(np.float32).astype(float)
    cosines = vectors[:1501] @ vectors.T
    query_ids = np.arange(1501)
    cosines[query_ids, query_ids] = -np.inf
    top_ids = np.argsort(-cosines.round(9), kind="stable")[:, :10]

    monkeypatch.setattr(np, "matmul", matmul_spy)
    exclusions = SparseRows(np.ones(1501), query_ids, query_ids)
    lower_bounds = cosines[query_ids, top_ids[:, -1]]
    actual = pa.concat_tables(
        DenseScan()._search_block(block[:1501], exclusions, block, lower_bounds)
    )
    np.testing.assert_array_equal(
        actual["similar_id"].to_numpy().reshape(-1, 10), top_ids
    )
    assert sum(product_counts) < 0.6 * cosines.size


def test_large_search_uses_initial_lower_bounds_and_stays_exact(spark, floors_used):
    vectors = make_clustered_vectors(900, 9, 0.3)
    tags = np.arange(900) // 2
    vectors[::40], vectors[[5, 700]] = vectors[0], 0
    df = checkpoint(make_vectors_df(spark, vectors, tags))
    neighbours_df = exact_neighbours(
        df.filter("id < 150"), df, DenseScan(3, block_rows=120)
    )
    allowed = tags[:150, None] != tags
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors[:150] @ vectors.T, allowed, 3
    )
    assert np.median(floors_used[0]) > 0.9


def test_lower_bounds_respect_one_per_tag(spark, floors_used):
    vectors = make_clustered_vectors(800, 20, 0.2)
    tags = np.arange(800) % 40
    cosines = vectors[:130] @ vectors.T
    is_best_in_tag = cosines == np.tile(cosines.reshape(130, 20, 40).max(axis=1), 20)
    df = checkpoint(make_vectors_df(spark, vectors, tags))
    neighbours_df = exact_neighbours(
        df.filter("id < 130"), df, DenseScan(2, one_per_tag=True, block_rows=120)
    )
    allowed = is_best_in_tag & (tags[:130, None] != tags)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(cosines, allowed, 2)
    assert len(floors_used[0]) == 130


def test_excluded_matches_do_not_increase_lower_bounds(spark, floors_used):
    vectors = make_clustered_vectors(800, 9, 0.3)
    tags = np.arange(800)
    cosines = vectors[:130] @ vectors.T
    allowed = (-cosines).argsort().argsort() > np.arange(130)[:, None] % 8
    exclusions_df = spark.createDataFrame(
        pa.table(list((~allowed).nonzero()), names=["id", "tag"])
    )
    df = checkpoint(make_vectors_df(spark, vectors, tags))
    neighbours_df = exact_neighbours(
        df.filter("id < 130"), df, DenseScan(3, block_rows=120), exclusions_df
    )
    assert entries(neighbours_df) == brute_force.get_top_k_matches(cosines, allowed, 3)
    assert 0 < np.isfinite(floors_used[0]).sum() < 130
