"""What dense searches of several passes keep, on vectors that are made up for these tests."""

import numpy as np
import pyarrow.dataset as ds

from tests import brute_force
from tests.comparing import entries, get_shuffle_file_sizes
from tests.test_search_volume import make_dense_table
from versekin.operators import passes
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import exact_neighbours
from versekin.sources.workspace import checkpoint


def test_pass_writes_top_k_per_query_regardless_of_task_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(passes, "scratch_folder", lambda *_: str(tmp_path))
    vectors = brute_force.l2_normalize(np.random.default_rng(0).normal(size=(400, 8)))
    df = checkpoint(spark.createDataFrame(make_dense_table(vectors)).repartition(8))
    neighbours_df = DenseScan(5, block_rows=20).everywhere(
        df.where("id < 60"), df, 60, 400
    )
    vectors = vectors.astype(np.float32).astype(float)
    allowed = ~np.eye(60, 400, dtype=bool)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors[:60] @ vectors.T, allowed, 5
    )
    assert set(ds.dataset(tmp_path).to_table().to_pandas().id.value_counts()) == {5}


def test_multi_pass_search_cleans_up_vector_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(passes, "_MIN_PAIRS_PER_TASK", 1)
    vectors = brute_force.l2_normalize(
        np.random.default_rng(0).normal(size=(200, 1000))
    )
    table = make_dense_table(vectors)
    df = checkpoint(spark.createDataFrame(table))
    files_before = get_shuffle_file_sizes(spark)
    neighbours_df = exact_neighbours(
        df.repartition(2), df, DenseScan(1, block_rows=100)
    )
    vectors = vectors.astype(np.float32).astype(float)
    allowed = ~np.eye(200, dtype=bool)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors @ vectors.T, allowed, 1
    )
    remaining_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in files_before
    )
    assert remaining_bytes < table.nbytes / 4
