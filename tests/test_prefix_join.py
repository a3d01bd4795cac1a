"""Tests for the exact prefix join at high similarity thresholds, using synthetic vectors."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.comparing import entries
from tests.test_kernels import hypothesis_settings, rng_strategy, to_sparse_rows
from tests.test_search_volume import make_sparse_table
from versekin.kernels.prefixes import (
    Prefixes,
    build_quantized_sketches,
    group_rows_by_shared_key,
    find_candidate_pairs,
)
from versekin.operators.prefix_join import PrefixJoin
from versekin.operators.sparse_scan import SparseScan
from versekin.operators.sparse_search import SparseSearch
from versekin.sources.workspace import checkpoint


def make_vector_variants(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    """Generate groups of four unit vectors (1-60 features) ranging from dissimilar to identical."""
    shape = (n_rows // 4, 3000)
    is_nonzero = rng.random(shape).argsort() < rng.choice(
        [1, 2, 5, 20, 60], (shape[0], 1)
    )
    matrix = (
        is_nonzero * rng.random(shape) ** rng.choice([0, 1, 4], (shape[0], 1))
    ).repeat(4, 0)
    matrix *= rng.uniform(0.5, 1.5, matrix.shape) * (rng.random(matrix.shape) < 0.85)
    return brute_force.l2_normalize(matrix + 0.4 * (rng.random(matrix.shape) < 0.0005))


@hypothesis_settings
@given(rng_strategy, st.sampled_from([0.7, 0.8, 0.99]), st.sampled_from([1, 3000]))
def test_similar_vectors_share_a_prefix_key_for_any_feature_order(
    rng, threshold, n_frequencies
):
    matrix = make_vector_variants(rng, 80)
    keys = Prefixes.of(
        to_sparse_rows(matrix), rng.integers(9, size=n_frequencies), threshold
    )
    groups = group_rows_by_shared_key(keys.firsts, keys.seconds())
    sketches = build_quantized_sketches(to_sparse_rows(matrix))
    batches = find_candidate_pairs(groups, sketches[keys.rows], threshold)
    candidates = {
        pair
        for batch in batches
        for pair in zip(keys.rows[batch.rows], keys.rows[batch.columns])
    }
    assert candidates >= set(zip(*np.triu(matrix @ matrix.T >= threshold, 1).nonzero()))
    assert len(candidates) < 0.1 * 80 * 79 / 2


def test_multi_block_join_is_exact_without_full_scan(spark, monkeypatch):
    monkeypatch.setattr(
        SparseScan, "within", lambda *_: pytest.fail("All blocks were compared")
    )
    matrix = make_vector_variants(np.random.default_rng(0), 400)
    vectors = spark.createDataFrame(make_sparse_table(matrix))
    cosines = matrix @ matrix.T
    vectors = vectors.withColumn("tag", vectors.id % 3)
    tags = np.arange(400) % 3
    allowed = (cosines > 0.8) & (tags[:, None] != tags)
    search = SparseSearch(0.8, block_rows=45)
    pairs = search.pairs(vectors).collect()
    expected = {pair: cosines[pair] for pair in zip(*np.triu(allowed).nonzero())}
    assert len(pairs) == len(expected) > 100
    assert {row[:2]: row.cosine for row in pairs} == pytest.approx(expected, abs=1e-12)
    assert entries(search.neighbours(vectors, 2)) == brute_force.get_top_k_matches(
        cosines, allowed, 2
    )


def test_skewed_key_is_tiled_without_losing_pairs(spark):
    matrix = brute_force.l2_normalize(np.random.default_rng(0).random((60, 4)))
    vectors = checkpoint(spark.createDataFrame(make_sparse_table(matrix)))
    scan = SparseScan(0.8, 1e9, None, 6)
    pairs = (
        PrefixJoin(scan, np.zeros(1, np.int64), copies=2000).within(vectors).collect()
    )
    above_threshold = np.triu(matrix @ matrix.T > 0.8, 1)
    assert sorted(row[:2] for row in pairs) == list(zip(*above_threshold.nonzero()))
    assert PrefixJoin.if_cheaper(scan, vectors, 60) is None
    assert PrefixJoin.if_cheaper(replace(scan, min_cosine=0.4), vectors, 60) is None
