"""Tests for sparse search. Small blocks force as many passes and tiles as a large corpus would."""

import logging
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import entries
from versekin.defaults import MAX_CHARS
from versekin.kernels.arrays import to_list_array
from versekin.operators.sampling import RecallEstimate
from versekin.operators.signatures import Signature, signature_join
from versekin.operators.sparse_scan import SparseScan
from versekin.operators.sparse_search import SparseSearch
from versekin.sources.workspace import checkpoint


def get_expected_neighbours(cosines, threshold=0.395) -> list:
    ids, values = cosines.index, cosines.to_numpy()
    allowed = (values > threshold) & ~np.eye(len(ids), dtype=bool)
    top_matches = brute_force.get_top_k_matches(values, allowed, 10, 2e9)
    return [(ids[row], ids[column], rank) for row, column, rank in top_matches]


@pytest.mark.parametrize("n_pairs", [10, 400], ids=["rare pairs", "many pairs"])
def test_search_finds_pairs_missed_by_signatures(spark, n_pairs):
    # Synthetic vectors: each pair shares 150 low-weight features, but none of its top 24.
    rng, n_rows = np.random.default_rng(0), 2500
    indices = rng.random((n_rows, 5000)).argsort()[:, :198]
    indices[1 : 2 * n_pairs : 2, :174] = np.delete(
        indices[: 2 * n_pairs : 2], range(150, 174), axis=1
    )
    order = indices[:, :174].argsort()
    weights = brute_force.l2_normalize(np.where(order < 150, 1, 1.1))
    indices = np.take_along_axis(indices, order, axis=1).astype(np.int32)
    table = pa.table(
        {
            "id": range(n_rows),
            "slots": to_list_array(indices),
            "weights": to_list_array(weights),
        }
    )
    pairs = SparseSearch(0.8, recall=0.95).pairs(spark.createDataFrame(table))
    expected = [(2 * i, 2 * i + 1) for i in range(n_pairs)]
    assert sorted(row[:2] for row in pairs.collect()) == expected


def test_high_recall_lower_bound_requires_many_queries(spark):
    def make_pairs(n_pairs, n_queries):
        return spark.range(n_pairs).selectExpr(
            f"id % {n_queries} AS id", "id AS similar_id"
        )

    assert RecallEstimate.of(make_pairs(0, 1), make_pairs(9, 1)).assured == 0
    assert RecallEstimate.of(make_pairs(3000, 3), make_pairs(3000, 3)).assured < 0.4
    assert (
        0.87
        < RecallEstimate.of(make_pairs(1000, 1000), make_pairs(900, 1000)).assured
        < 0.88
    )


def test_signature_join_matches_on_single_dominant_feature(spark):
    rows = [
        (i, i, [0, *range(20 * i, 20 * i + 16)], [0.8, *[0.15] * 16]) for i in (1, 2)
    ]
    schema = "id bigint, tag bigint, slots array<int>, weights array<double>"
    scan = SparseScan(0.395, 2e9, None, 200)
    pairs = signature_join(
        spark.createDataFrame(rows, schema), 2, Signature(2, 12), scan
    )
    assert sorted(pairs.collect()) == [
        pytest.approx((1, 2, 0.64)),
        pytest.approx((2, 1, 0.64)),
    ]
