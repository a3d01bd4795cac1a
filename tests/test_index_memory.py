"""Tests for index search memory usage. All vectors are synthetic."""

import numpy as np
import pyarrow as pa

from tests import brute_force
from tests.test_search_volume import make_dense_table, measure_peak_memory
from versekin.operators.dense_scan import _batch_comparisons_by_reach


def test_queries_are_routed_to_cells_without_copying_the_block():
    vectors = brute_force.l2_normalize(
        np.random.default_rng(0).normal(size=(32768, 100))
    )
    queries = make_dense_table(vectors).append_column(
        "reach", [np.full(len(vectors), 0.4)]
    )
    batches = _batch_comparisons_by_reach(
        queries, pa.table({"cell": np.arange(40)}), vectors[:40]
    )
    actual, peak_bytes = measure_peak_memory(
        pa.table({"row": row_indices}) for row_indices, _ in batches
    )
    np.testing.assert_array_equal(
        actual["row"], (vectors[:40] @ vectors.T >= 0.4).nonzero()[1]
    )
    assert peak_bytes < queries.nbytes / 2
