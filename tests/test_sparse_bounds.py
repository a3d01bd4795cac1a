"""Tests for the similarity upper bounds used by exact text search, using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.test_kernels import to_sparse_rows
from tests.test_search_volume import make_sparse_table
from versekin.kernels.pairs import Pairs
from versekin.kernels.postings import Postings
from versekin.kernels.sparse_pairs import (
    find_pairs_by_upper_bound,
    close_pairs,
    compute_pair_products,
)
from versekin.operators import passes
from versekin.operators.sparse_scan import SparseScan


def test_upper_bound_prunes_most_pairs_sharing_one_high_weight_term():
    rng = np.random.default_rng(0)
    shape = (1000, 5000)
    matrix = brute_force.l2_normalize(rng.random(shape) * (rng.random(shape) < 0.01))
    matrix[np.arange(1000), np.arange(1000) // 10] = 0.5
    matrix = brute_force.l2_normalize(matrix)
    block = to_sparse_rows(matrix)
    cosines = matrix @ matrix.T
    candidates = Pairs.joined(
        find_pairs_by_upper_bound(block, block, 5000, np.full(1000, 0.395))
    )
    assert (
        candidates.cosines > cosines[candidates.rows, candidates.columns] - 1e-5
    ).all()
    assert (cosines[candidates.rows, candidates.columns] > 0.395).sum() == (
        cosines > 0.395
    ).sum()
    assert len(candidates.rows) < 1.2 * (cosines > 0.395).sum()


def test_pair_products_handle_empty_rows_and_multiple_batches():
    rng, shape = np.random.default_rng(0), (300, 9000)
    matrix = rng.random(shape) * (rng.random(shape) < 0.02)
    matrix[::3] = 0
    rows, columns = (rng.random((300, 300)) < 0.05).nonzero()
    result = compute_pair_products(
        to_sparse_rows(matrix), to_sparse_rows(matrix), 9000, rows, columns
    )
    np.testing.assert_allclose(result, (matrix @ matrix.T)[rows, columns], atol=1e-13)


def test_inverted_index_for_short_texts_uses_four_bytes_per_entry(monkeypatch):
    indexes = []

    def spy_postings(*args):
        indexes.append(Postings(*args))
        return indexes[-1]

    monkeypatch.setattr("versekin.kernels.sparse_pairs.Postings", spy_postings)
    rng, shape = np.random.default_rng(0), (500, 2000)
    matrix = brute_force.l2_normalize(
        rng.normal(size=shape) ** 3 * (rng.random(shape) < 0.005)
    )
    block = to_sparse_rows(matrix)
    cosines = matrix @ matrix.T
    thresholds = np.maximum(np.sort(cosines)[:, -2] - 1e-9, 0.2)
    result = Pairs.joined(close_pairs(block, block, thresholds))
    np.testing.assert_array_equal(result[:2], (cosines > thresholds[:, None]).nonzero())
    assert [index.rows.itemsize + index.weights.itemsize for index in indexes] == [4]


@pytest.mark.parametrize("length", [1, 2, 1000, 4096, 4097])
def test_quantized_upper_bound_does_not_overflow_for_identical_texts(length):
    matrix = np.eye(200, 200 + length)
    matrix[0] = np.arange(200 + length) >= 200
    block = to_sparse_rows(brute_force.l2_normalize(matrix))
    result = Pairs.joined(close_pairs(block, block, np.full(200, 0.999)))
    assert result.rows.tolist() == result.columns.tolist() == list(range(200))


def test_broadcast_block_is_indexed_once_per_task(spark, monkeypatch):
    tasks, indexes = [], []

    def spy_postings(*args):
        indexes.append(Postings(*args))
        return indexes[-1]

    monkeypatch.setattr(passes, "run_passes", lambda *args: tasks.append(args[3]))
    monkeypatch.setattr("versekin.kernels.sparse_pairs.Postings", spy_postings)
    rng, shape = np.random.default_rng(0), (400, 300)
    matrix = rng.random(shape) ** 4 * (rng.random(shape) < 0.05)
    matrix[:100, 250:] = matrix[:100, ::7] = 0
    matrix = brute_force.l2_normalize(matrix)
    table = make_sparse_table(matrix)
    SparseScan(0.395, 2e9, 400, 100).within(spark.createDataFrame(table))
    result = pa.concat_tables(
        tasks[0](table[:100], (table[i : i + 100] for i in (100, 200, 300)))
    )
    result = result.to_pandas().query("id < 100").sort_values(["id", "similar_id"])
    expected = (matrix[:100] @ matrix[100:].T > 0.395).nonzero()
    np.testing.assert_array_equal([result.id, result.similar_id - 100], expected)
    assert len(indexes) == 1
