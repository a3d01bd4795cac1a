"""Tests for the memory a task retains between blocks, using synthetic artist names."""

import numpy as np
import pyarrow as pa

from versekin.operators.passes import accumulate_top_matches


def test_only_top_matches_stay_in_memory_between_blocks():
    names = pa.chunked_array([[f"{number:0200}" for number in range(2000)]])
    rows, ranks = np.divmod(np.arange(20000), 10)
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes = []

    def search(offset, thresholds):
        retained_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        columns = names.take(rows), names.take(offset + ranks), np.ones(len(rows))
        return [pa.table(list(columns), names=["id", "similar_id", "cosine"])]

    top_matches, _ = accumulate_top_matches(names, [20, 0, 10, 30], search, 10, 1e9)
    assert top_matches["id"].equals(names.take(rows))
    assert top_matches["similar_id"].equals(names.take(ranks))
    assert max(retained_bytes) < 1.5 * top_matches.nbytes
