"""Tests for the shuffle volume and memory usage of searches, using synthetic vectors."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import entries, count_shuffled_rows
from versekin.kernels.arrays import SparseRows, to_list_array
from versekin.kernels.pairs import Pairs
from versekin.kernels.sparse_pairs import find_pairs_by_upper_bound, close_pairs
from versekin.operators import passes
from versekin.operators.dense_scan import DenseScan
from versekin.operators.signatures import Signature, signature_join
from versekin.operators.sparse_scan import SparseScan
from versekin.operators.sparse_search import SparseSearch
from versekin.operators.vector_index import VectorIndex
from versekin.sources.workspace import checkpoint


def make_sparse_table(matrix: np.ndarray) -> pa.Table:
    ids = np.arange(len(matrix))
    indices = np.indices(matrix.shape, dtype=np.int32)[1]
    vectors = {
        "slots": to_list_array(indices, matrix != 0),
        "weights": to_list_array(matrix, matrix != 0),
    }
    return pa.table({"id": ids, "tag": ids, **vectors})


def measure_shuffle_bytes(df) -> tuple[list, int]:
    """Return a query's collected rows and the total data size of its exchanges in bytes."""

    def sum_exchange_bytes(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(plan.plan())
        size_metric = plan.metrics().get("dataSize")
        children = plan.children()
        node_bytes = size_metric.get().value() if size_metric.isDefined() else 0
        return node_bytes + sum(
            sum_exchange_bytes(children.apply(i)) for i in range(children.size())
        )

    return df.collect(), sum_exchange_bytes(
        df._jdf.queryExecution().executedPlan().executedPlan()
    )


def test_signature_join_does_not_shuffle_vectors_per_pair(spark):
    matrix = np.random.default_rng(0).random((150, 200))
    matrix[:, :12] += 2
    matrix = brute_force.l2_normalize(matrix)
    vectors = checkpoint(spark.createDataFrame(make_sparse_table(matrix)))
    pairs = signature_join(
        vectors, 150, Signature(2, 12), SparseScan(0.395, 2e9, None, 100)
    )
    pairs, shuffle_bytes = measure_shuffle_bytes(pairs)
    cosines = {
        pair: c for pair, c in np.ndenumerate(matrix @ matrix.T) if pair[0] != pair[1]
    }
    assert len(pairs) == len(cosines)
    assert {row[:2]: row.cosine for row in pairs} == pytest.approx(cosines)
    assert shuffle_bytes < 200 * len(pairs)


def test_self_join_compares_each_block_pair_once(spark, monkeypatch):
    comparison_counts = []
    run_passes = passes.run_passes

    def spy_run_passes(query_passes, candidates, *args):
        comparison_counts.extend(
            p.queries.count() * candidates.where(p.meets).count() for p in query_passes
        )
        return run_passes(query_passes, candidates, *args)

    monkeypatch.setattr(passes, "run_passes", spy_run_passes)
    matrix = brute_force.l2_normalize(np.random.default_rng(0).random((120, 20)) ** 6)
    search = SparseSearch(0.395, block_rows=40)
    neighbours = search.neighbours(spark.createDataFrame(make_sparse_table(matrix)))
    cosines = matrix @ matrix.T
    allowed = (cosines > 0.395) & ~np.eye(120, dtype=bool)
    assert entries(neighbours) == brute_force.get_top_k_matches(cosines, allowed, 10)
    assert sum(comparison_counts) < 0.7 * 120**2


def test_small_candidate_set_is_broadcast_in_one_pass(spark, monkeypatch):
    broadcast_counts = []
    run_passes = passes.run_passes

    def spy_run_passes(query_passes, *args):
        broadcast_counts.extend(p.queries.count() for p in query_passes)
        return run_passes(query_passes, *args)

    monkeypatch.setattr(passes, "run_passes", spy_run_passes)
    matrix = brute_force.l2_normalize(
        np.random.default_rng(0).random((60, 20)) ** 6
    ).repeat(2, axis=0)
    vectors = checkpoint(spark.createDataFrame(make_sparse_table(matrix)))
    neighbours = SparseSearch(0.395, block_rows=40).matches(
        vectors, vectors.where("id < 30"), 3
    )
    cosines = matrix @ matrix[:30].T
    allowed = (cosines > 0.395) & ~np.eye(120, 30, dtype=bool)
    assert entries(neighbours) == brute_force.get_top_k_matches(cosines, allowed, 3)
    assert broadcast_counts == [30]


def test_upper_bound_prunes_candidates_when_texts_share_many_common_terms():
    rng = np.random.default_rng(0)
    matrix = brute_force.l2_normalize(
        rng.random((400, 300)) * (rng.random((400, 300)) < 0.4)
    )
    table = make_sparse_table(matrix)
    cosines = matrix @ matrix.T
    block = SparseRows.from_arrow(table["slots"], table["weights"])
    thresholds = np.full(400, 0.395)
    result = Pairs.joined(close_pairs(block, block, thresholds))
    np.testing.assert_array_equal(result[:2], (cosines > 0.395).nonzero())
    np.testing.assert_allclose(result.cosines, cosines[cosines > 0.395], atol=1e-14)
    assert len(
        Pairs.joined(find_pairs_by_upper_bound(block, block, 300, thresholds)).rows
    ) < 2 * len(result.rows)


def make_dense_table(points: np.ndarray) -> pa.Table:
    ids = np.arange(len(points))
    return pa.table(
        {"id": ids, "tag": ids, "vector": to_list_array(points.astype(np.float32))}
    )


@pytest.mark.parametrize("probes", [12, 20], ids=["without floors", "with floors"])
def test_large_index_search_does_not_replicate_queries_per_probe(
    spark, monkeypatch, probes
):
    monkeypatch.setattr(DenseScan, "completed", lambda self, neighbours, *_: neighbours)
    points = brute_force.l2_normalize(np.random.default_rng(0).normal(size=(600, 400)))
    vectors = checkpoint(spark.createDataFrame(make_dense_table(points)))
    index = replace(
        VectorIndex.build(vectors, 600, cell_rows=15, passes=0), probes=probes
    )
    neighbours, shuffle_bytes = measure_shuffle_bytes(
        index.approximate(vectors, DenseScan(3, block_rows=199))
    )

    points = points.astype(np.float32).astype(float)
    cells = index.members.toArrow().sort_by("id")["cell"].to_numpy()
    is_probed = (-points @ index.centres.T).argsort().argsort() < probes
    expected = brute_force.get_top_k_matches(
        points @ points.T, is_probed[:, cells] > np.eye(600), 3
    )
    assert sorted((row.id, row.similar_id, row.rank) for row in neighbours) == sorted(
        expected
    )
    assert shuffle_bytes < 2 * 4 * points.size


def measure_peak_memory(batches) -> tuple[pa.Table, int]:
    """Consume a generator of tables and return their concatenation and the peak bytes allocated."""
    tracemalloc.start()
    try:
        return pa.concat_tables(list(batches)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_dense_search_does_not_copy_block_to_float64():
    points = brute_force.l2_normalize(
        np.random.default_rng(0).normal(size=(32768, 100))
    )
    block = make_dense_table(points)
    points = points.astype(np.float32).astype(float)
    no_exclusions = SparseRows(np.zeros(300), np.zeros(0), np.zeros(0))
    batches = DenseScan()._search_block(
        block[:300], no_exclusions, block, np.full(300, -np.inf)
    )
    result, peak_bytes = measure_peak_memory(batches)
    expected = np.argsort(-points[:300] @ points.T)[:, :10]
    np.testing.assert_array_equal(
        result["similar_id"].to_numpy().reshape(300, 10), expected
    )
    assert peak_bytes < 4 * block.nbytes


def test_scan_of_many_partitions_shuffles_at_most_two_top_k_lists_per_query_and_core(
    spark,
):
    points = brute_force.l2_normalize(np.random.default_rng(0).normal(size=(2000, 8)))
    vectors = checkpoint(
        spark.createDataFrame(make_dense_table(points)).repartition(32)
    )
    neighbours = DenseScan(50).everywhere(vectors.where("id < 20"), vectors, 20, 2000)
    assert (
        count_shuffled_rows(neighbours)
        <= 20 * 50 * 2 * spark.sparkContext.defaultParallelism
    )
    points = points.astype(np.float32).astype(float)
    allowed = ~np.eye(20, 2000, dtype=bool)
    assert entries(neighbours) == brute_force.get_top_k_matches(
        points[:20] @ points.T, allowed, 50
    )


def test_long_candidate_vectors_are_indexed_in_small_batches(spark, monkeypatch):
    tasks, batch_sizes = [], []

    def spy_close_pairs(left, right, *args):
        batch_sizes.append(len(right.slots))
        return close_pairs(left, right, *args)

    monkeypatch.setattr(passes, "run_passes", lambda *args: tasks.append(args[3]))
    monkeypatch.setattr("versekin.operators.sparse_scan.close_pairs", spy_close_pairs)
    matrix = brute_force.l2_normalize(np.random.default_rng(0).random((100, 2000)))
    table = make_sparse_table(matrix).drop_columns("tag")
    vectors = spark.createDataFrame(table)
    SparseScan(0, 1e9, 1, 100).run(vectors, vectors, 100)
    result = pa.concat_tables(tasks[0](table[40:43], iter([table]))).to_pandas()
    assert result.loc[result.groupby("id").cosine.idxmax()].similar_id.tolist() == [
        40,
        41,
        42,
    ]
    assert sum(batch_sizes) == matrix.size and max(batch_sizes) <= 10000
