"""Tests for batched joins, using synthetic vectors."""

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import entries, get_shuffle_file_sizes
from tests.test_distribution import get_executed_plan
from tests.test_search_volume import make_sparse_table
from versekin.operators import buckets, tiles
from versekin.operators.signatures import Signature, signature_join
from versekin.operators.sparse_scan import SparseScan
from versekin.operators.sparse_search import SparseSearch
from versekin.sources.workspace import checkpoint


def make_vector_clusters(n_clusters: int, cluster_size: int) -> np.ndarray:
    """Generate clusters of unit vectors that share 30 features with slightly different weights."""
    rng = np.random.default_rng(0)
    matrix = np.zeros((n_clusters, 3000))
    indices = rng.random(matrix.shape).argsort()[:, :30]
    np.put_along_axis(matrix, indices, rng.random(indices.shape), axis=1)
    matrix = matrix.repeat(cluster_size, axis=0)
    return brute_force.l2_normalize(matrix * rng.uniform(0.9, 1.1, matrix.shape))


def test_large_join_cleans_up_vector_shuffle_files(spark):
    matrix = make_vector_clusters(40, 10)
    table = make_sparse_table(matrix)
    vectors = checkpoint(spark.createDataFrame(table))
    before = get_shuffle_file_sizes(spark)
    pairs = signature_join(
        vectors, 400, Signature(2, 12), SparseScan(0.395, 2e9, 3, 40)
    )
    neighbours = SparseSearch.within_distance().rank(pairs, 3)
    cosines = matrix @ matrix.T
    allowed = (cosines > 0.395) & ~np.eye(400, dtype=bool)
    assert entries(neighbours) == brute_force.get_top_k_matches(
        cosines, allowed, 3, 2e9
    )
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in before
    )
    assert remaining_bytes < table.nbytes


def test_candidate_pairs_with_multiple_shared_keys_are_emitted_once(spark, monkeypatch):
    candidate_dfs = []
    search_tiles = tiles.search_tiles

    def spy_search_tiles(*args):
        candidate_dfs.append(search_tiles(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(tiles, "search_tiles", spy_search_tiles)
    matrix = make_vector_clusters(30, 3)
    vectors = checkpoint(spark.createDataFrame(make_sparse_table(matrix)))
    pairs = signature_join(
        vectors, 90, Signature(2, 12), SparseScan(0.395, 2e9, None, 100)
    )
    expected = {
        (a, b): c
        for (a, b), c in np.ndenumerate(matrix @ matrix.T)
        if a != b and c > 0.395
    }
    assert {row[:2]: row.cosine for row in pairs.collect()} == pytest.approx(expected)
    assert sum(df.count() for df in candidate_dfs) == len(expected) // 2


@pytest.mark.parametrize("is_small", [True, False])
def test_bucket_assignment_join_shuffles_vectors_only_above_broadcast_limit(
    spark, monkeypatch, capsys, is_small
):
    if not is_small:
        monkeypatch.setattr(buckets, "MAX_BROADCAST_ROWS", 5)
    matrix = make_vector_clusters(10, 3)
    vectors = checkpoint(spark.createDataFrame(make_sparse_table(matrix)))
    candidates = spark.range(29).selectExpr(
        "id", "id + 1 AS similar_id", "id % 4 AS home"
    )
    pairs = buckets.verify_candidate_pairs(candidates, vectors, 0.395, 60, 100)
    assert ("SortMergeJoin" in get_executed_plan(pairs, capsys)) != is_small
    expected = {(i, i + 1): matrix[i] @ matrix[i + 1] for i in range(29) if i % 3 < 2}
    assert {row[:2]: row.cosine for row in pairs.collect()} == pytest.approx(expected)
