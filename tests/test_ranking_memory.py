"""Tests for the memory usage of top-k ranking, using synthetic scores."""

import tracemalloc

import numpy as np

from versekin.kernels.pairs import Pairs


def test_ranking_peak_memory_is_below_input_size():
    rng = np.random.default_rng(0)
    cosines = rng.integers(20, size=(30000, 30)) / 20
    flat_indices = rng.permutation(cosines.size)
    pairs = Pairs(
        3 * (flat_indices // 30), flat_indices % 30, cosines.take(flat_indices)
    )
    tracemalloc.start()
    try:
        top_matches = pairs.best(3, 1e9)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(top_matches.rows, 3 * np.arange(30000).repeat(3))
    np.testing.assert_array_equal(
        top_matches.columns, np.argsort(-cosines, kind="stable")[:, :3].ravel()
    )
    assert peak_bytes < sum(values.nbytes for values in pairs)
