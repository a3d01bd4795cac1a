import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.comparing import entries, run_sql, count_shuffled_rows
from versekin.kernels.arrays import to_list_array
from versekin.operators import dense_scan
from versekin.operators.copies import prune_duplicate_candidates
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import build_index, load_index, exact_neighbours
from versekin.operators.layered_index import LayeredIndex
from versekin.operators.vector_index import VectorIndex
from versekin.plans import browsing, discovery, indexing, serving_sql
from versekin.plans.shared_sql import REQUESTED, live_lists
from versekin.sources.workspace import checkpoint


def make_clustered_vectors(count: int, n_clusters: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, 12))[np.arange(count) % n_clusters]
    return brute_force.l2_normalize(
        centroids + spread * rng.normal(size=centroids.shape)
    )


def make_vectors_df(spark, vectors: np.ndarray, tags: np.ndarray):
    columns = {
        "id": np.arange(len(vectors)),
        "tag": tags,
        "vector": to_list_array(vectors),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("block_rows", [40, 12], ids=["one pass", "several passes"])
def test_every_plan_is_exact_with_duplicates_zero_vectors_and_exclusions(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(dense_scan, "_BARS_PER_ROW", 3)
    vectors = make_clustered_vectors(270, 9, 0.2)
    tags = np.maximum(0, np.arange(270) // 2 - 45)
    vectors[::3], vectors[[4, 100]] = vectors[0], 0
    allowed = tags[:20, None] != tags
    allowed[1, tags < 87] = False
    exclusions_df = spark.range(87).selectExpr("1L AS id", "id AS tag")
    df = make_vectors_df(spark, vectors, tags)
    neighbours_df = exact_neighbours(
        df.where("id < 20"), df, DenseScan(block_rows=block_rows), exclusions_df
    )
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors[:20] @ vectors.T, allowed, 10
    )


def test_empty_queries_skip_candidate_scan(spark):
    unreadable_df = spark.range(400).where(
        "raise_error('a candidate was read') IS NULL"
    )
    df = unreadable_df.selectExpr("id", "id AS tag", "array(1F) AS vector")
    assert exact_neighbours(df.limit(0), df, DenseScan(block_rows=30)).collect() == []


def test_small_query_set_avoids_shuffling_candidates(spark, capsys):
    vectors = make_clustered_vectors(400, 9, 0.2).astype(np.float32)
    tags = np.arange(400) // 2
    df = checkpoint(make_vectors_df(spark, vectors, tags).repartition(8))
    queries_df = df.withColumn("vector", df.vector.cast("array<double>"))
    neighbours_df = exact_neighbours(
        queries_df.where("id < 12"), df, DenseScan(block_rows=30)
    )
    neighbours_df.explain()
    assert "Exchange" not in capsys.readouterr().out.split("MapInArrow")[1]
    cosines = vectors[:12] @ vectors.T.astype(float)
    allowed = tags[:12, None] != tags
    assert entries(neighbours_df) == brute_force.get_top_k_matches(cosines, allowed, 10)


def test_shuffled_row_count_does_not_grow_with_catalog_size(spark):
    def measure_shuffle(n_queries, n_candidates):
        df = make_vectors_df(
            spark, make_clustered_vectors(n_candidates, 9, 1), np.arange(n_candidates)
        )
        df = checkpoint(df.repartition(8))
        queries_df = df.where(df.id < n_queries)
        return count_shuffled_rows(
            exact_neighbours(queries_df, df, DenseScan(block_rows=200))
        )

    assert measure_shuffle(60, 600) == measure_shuffle(60, 6000) == 60 * 10 * 8
    assert measure_shuffle(600, 6000) <= 600 * 10 * 8


@pytest.mark.parametrize("n_bars, n_left", [(0, 170), (200, 280)])
def test_pruning_duplicate_candidates_preserves_results(spark, n_bars, n_left):
    vectors = make_clustered_vectors(300, 5, 0.2)
    tags = np.maximum(0, np.arange(300) - 59)
    vectors[::2] = vectors[0]
    df = make_vectors_df(spark, vectors, tags)
    allowed = tags[:, None] != tags
    allowed[0, tags < n_bars] = False
    exclusions_df = (
        spark.range(n_bars).selectExpr("0L AS id", "id AS tag") if n_bars else None
    )
    assert (
        prune_duplicate_candidates(df, 300, None if n_bars else 10, per_tag=10)[1]
        == n_left
    )
    neighbours_df = exact_neighbours(df, df, barred=exclusions_df)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors @ vectors.T, allowed, 10
    )


def test_one_match_per_tag_is_enforced_across_blocks(spark):
    vectors = make_clustered_vectors(120, 4, 0.5)
    tags = np.arange(120) % 15
    cosines = vectors @ vectors.T
    is_best_in_tag = cosines == np.tile(cosines.reshape(120, 8, 15).max(axis=1), 8)
    df = make_vectors_df(spark, vectors, tags)
    neighbours_df = exact_neighbours(
        df, df.coalesce(1), DenseScan(one_per_tag=True, block_rows=40)
    )
    allowed = is_best_in_tag & (tags[:, None] != tags)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(cosines, allowed, 10)


@pytest.mark.parametrize("spread", [0.2, 5], ids=["few probes", "many probes"])
def test_calibration_reaches_target_recall_on_tight_and_overlapping_clusters(
    spark, spread
):
    vectors = make_clustered_vectors(1500, 30, spread)
    df = make_vectors_df(spark, vectors, np.arange(1500))
    scan = DenseScan()
    index = VectorIndex.build(df, 1500, cell_rows=20).calibrated(scan, 0.96)
    actual = entries(index.approximate(df, scan))
    expected = brute_force.get_top_k_matches(
        vectors @ vectors.T, ~np.eye(1500, dtype=bool), 10
    )
    assert index.probes <= (4 if spread < 1 else 30)
    assert len(actual) == len(expected)
    assert brute_force.recall(actual, expected) >= 0.95


def test_reloaded_layered_index_reaches_target_recall(spark, tmp_path):
    vectors = make_clustered_vectors(3000, 100, 0.3)
    vectors[:400] = vectors[0]
    df = make_vectors_df(spark, vectors, np.arange(3000))
    scan = DenseScan(block_rows=300)
    LayeredIndex.build(df, 3000, leaf_rows=32).calibrated(scan, 0.96).save(
        str(tmp_path)
    )
    index = load_index(spark, str(tmp_path))
    actual = entries(index.approximate(df, scan))
    expected = brute_force.get_top_k_matches(
        vectors @ vectors.T, ~np.eye(3000, dtype=bool), 10
    )
    assert index.probes < index.directory.count / 4
    assert len(actual) == len(expected)
    assert brute_force.recall(actual, expected) >= 0.95


@pytest.mark.parametrize("kind", [VectorIndex, LayeredIndex])
def test_returns_full_top_k_when_probed_cells_have_too_few_candidates(spark, kind):
    vectors = make_clustered_vectors(60, 20, 0.01)
    df = make_vectors_df(spark, vectors, np.arange(60))
    neighbours_df = kind.build(df, 60, 3).approximate(df, DenseScan())
    allowed = ~np.eye(60, dtype=bool)
    assert entries(neighbours_df) == brute_force.get_top_k_matches(
        vectors @ vectors.T, allowed, 10
    )


def test_build_index_returns_requested_index_type(spark):
    df = make_vectors_df(spark, make_clustered_vectors(60, 3, 0.2), np.arange(60))
    assert isinstance(build_index(df, kind="layered"), LayeredIndex)


def test_quantised_search_reranks_candidates_with_full_vectors(spark, sample_dir):
    exact_by_name = (
        run_sql(serving_sql.LIVE_RECOMMEND, sample_dir)
        .to_pandas()
        .groupby("display_name")
    )
    actual = (
        indexing.quantised_recommend(spark, sample_dir).toPandas().sort_values("rank")
    )
    actual_by_name = actual.groupby("display_name")
    assert (
        actual_by_name.similar_id.nunique().to_dict() == exact_by_name.size().to_dict()
    )
    assert (
        actual.cosine
        >= 1 - actual.display_name.map(exact_by_name.distance.max()) - 2e-6
    ).mean() >= 0.97
    assert actual_by_name.cosine.is_monotonic_decreasing.all()
    assert 0.001 < (actual.cosine - actual.code_cosine).abs().mean() <= 0.2


def test_index_prunes_duplicates_that_cannot_rank_in_top_k(spark):
    vectors = np.repeat(make_clustered_vectors(1, 1, 0), 200, axis=0)
    index = build_index(make_vectors_df(spark, vectors, np.arange(200) // 100))
    assert sorted(row.id for row in index.members.collect()) == [
        *range(10),
        *range(100, 110),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_neighbours_have_high_recall_across_catalog(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = brute_force.load_dense_vectors(data_dir).loc[
        lambda table: table.any(axis=1)
    ]
    cosines = vectors.to_numpy() @ vectors.to_numpy().T - 9 * np.eye(len(vectors))
    actual = browsing.approx_vector_neighbours(spark, data_dir).toPandas()
    rows, columns = (
        vectors.index.get_indexer(actual[id_col])
        for id_col in ("song_id", "similar_id")
    )
    assert len(set(zip(rows, columns))) == len(actual) == 10 * len(vectors)
    np.testing.assert_allclose(actual.cosine, cosines[rows, columns], atol=1e-6)
    assert (actual.cosine >= np.sort(cosines)[rows, -10] - 1e-6).mean() >= 0.93


@pytest.mark.parametrize("pool_size", [50, 4])
def test_diversified_recommendations_follow_maximal_marginal_relevance(
    spark, awkward_dir, pool_size
):
    live_cte = live_lists("requested", pool_size)
    sql = f"WITH {REQUESTED}, {live_cte} FROM requested JOIN live USING (song_id)"
    pools = (
        run_sql(sql, awkward_dir)
        .select(["display_name", "similar_id", "cosine"])
        .to_pandas()
    )
    vectors = brute_force.load_dense_vectors(awkward_dir)
    cosines = (vectors @ vectors.T).to_dict()
    expected = []
    for name, pool in pools.groupby("display_name"):
        remaining, selected = dict(sorted(zip(pool.similar_id, pool.cosine))), []
        while remaining and len(selected) < 10:
            mmr_scores = {
                song: (
                    0.7 * relevance - 0.3 * max(cosines[song][s] for s in selected)
                    if selected
                    else relevance
                )
                for song, relevance in remaining.items()
            }
            selected.append(
                max(mmr_scores, key=lambda song: round(mmr_scores[song], 9))
            )
            expected.append(
                (
                    name,
                    len(selected),
                    selected[-1],
                    round(remaining.pop(selected[-1]), 6),
                )
            )
    actual_df = discovery.diversified_recommend(spark, awkward_dir, pool_size=pool_size)
    assert sorted(actual_df.collect()) == expected
