"""Check approximations and trained models against error bounds and held-out accuracy."""

import logging
import os
import random
import shutil

import numpy as np
import pandas as pd
import pytest

from tests import brute_force, made_up_tables
from tests.comparing import assert_same_rows, run_sql
from versekin.operators.codebooks import fit_kmeans
from versekin.operators.ranker import NextPickRanker
from versekin.plans import artists, audits, browsing, evaluation, training
from versekin.plans.shared_sql import MOVES, ROUTED, live_lists
from versekin.sources.tables import read_vectors, vector_to_columns, write_table


def collect_by_song_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("song_id").sort_index()


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_converge_and_explain_part_of_the_variance(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    vectors = brute_force.load_dense_vectors(data_dir).loc[lambda df: df.any(axis=1)]
    result = collect_by_song_id(
        browsing.song_clusters(spark, data_dir, output_dir=str(tmp_path))
    )
    assert result.index.tolist() == vectors.index.tolist()
    centroids = vectors.groupby(result.cluster_id.to_numpy()).mean()
    distances = pairwise_squared_distances(vectors.to_numpy(), centroids.to_numpy())
    labels = centroids.index.get_indexer(result.cluster_id)

    assert centroids.index.tolist() == sorted(
        result.drop_duplicates("cluster_id").index
    )
    assert len(centroids) <= 50
    np.testing.assert_allclose(
        result.squared_distance, distances[np.arange(len(labels)), labels], atol=1e-6
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert result.squared_distance.mean() <= 0.85 * vectors.var(ddof=0).sum()
    saved = brute_force.read(str(tmp_path), "cluster_means").sort_values("cluster_id")
    np.testing.assert_allclose(np.stack(saved["mean"]), centroids, atol=1e-9)


def test_kmeans_raises_if_not_converged(spark, sample_dir):
    points = read_vectors(spark, sample_dir).withColumnRenamed("song_id", "id")
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        fit_kmeans(points, points.count(), 5, tolerance=-1, max_passes=1)


def test_clusters_are_independent_of_input_partitioning(spark, sample_dir, tmp_path):
    vectors = spark.read.parquet(f"{sample_dir}/song_vectors.parquet")
    vectors.repartition(7).write.parquet(f"{tmp_path}/song_vectors.parquet")
    repartitioned_result = browsing.song_clusters(spark, str(tmp_path))
    assert_same_rows(repartitioned_result, browsing.song_clusters(spark, sample_dir))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_saved_codes_and_codebooks_reconstruct_vectors(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    result = collect_by_song_id(
        browsing.quantised_vectors(spark, data_dir, output_dir=str(tmp_path))
    )
    codebooks = (
        brute_force.read(tmp_path, "codebooks")
        .set_index(["block", "code"])
        .centre.to_dict()
    )
    codes = brute_force.read(str(tmp_path), "song_codes").sort_values("song_id").code
    decoded = np.array(
        [
            np.hstack([codebooks[key] for key in enumerate(bytes.fromhex(c))])
            for c in codes
        ]
    )
    errors = ((brute_force.load_dense_vectors(data_dir) - decoded) ** 2).sum(axis=1)
    assert codes.str.fullmatch("[0-9a-f]{40}").all()
    np.testing.assert_allclose(np.stack(result.decoded), decoded, atol=1e-7)
    np.testing.assert_allclose(result.squared_error, errors, atol=1e-6)
    assert errors.mean() <= 0.18


def test_catalog_map_preserves_neighbours_better_than_linear_projection(
    spark, sample_dir
):
    vectors = brute_force.load_dense_vectors(sample_dir).to_numpy()
    coordinates = collect_by_song_id(browsing.catalog_map(spark, sample_dir))[
        ["x", "y"]
    ].to_numpy()
    assert len(coordinates) == len(vectors) and np.abs(coordinates).max() <= 1

    def find_neighbours(points):
        return pairwise_squared_distances(points, points).argsort()[:, 1:11]

    def compute_recall(points):
        return (
            (find_neighbours(points)[:, :, None] == find_neighbours(vectors)[:, None])
            .any(axis=2)
            .mean()
        )

    linear_projection = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    ).U[:, :2]
    assert compute_recall(coordinates) >= max(
        0.35, 2 * compute_recall(linear_projection)
    )


def test_artist_attribution_is_at_least_as_accurate_as_nearest_centroid(
    spark, sample_dir, caplog
):
    songs = brute_force.read(sample_dir, "songs").dropna(subset="text")
    songs = songs.set_index("song_id").sort_index()
    texts = songs.text.str.strip().str[:2000]
    is_train = songs.artist.notna() & (songs.index % 5 != 0)
    matrix = brute_force.build_tfidf_matrix(sample_dir, texts, texts[is_train])
    centroids = matrix[is_train].groupby(songs.artist).sum()
    cosines = (
        matrix[~is_train].to_numpy() @ brute_force.l2_normalize(centroids.to_numpy()).T
    )
    baseline_predictions = centroids.index[cosines.argmax(axis=1)]
    labels = songs.artist[~is_train]

    with caplog.at_level(logging.INFO, "versekin"):
        result = collect_by_song_id(artists.artist_attribution(spark, sample_dir))
    roles = labels.isna().map({True: "uncredited", False: "held_out"})
    assert result.role.to_dict() == roles.to_dict()
    assert (
        (labels == result.predicted_artist.to_numpy()).sum()
        >= (labels == baseline_predictions).sum()
        > 0
    )
    assert f"Accuracy on {labels.count()} held-out songs" in caplog.text


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_vocabulary_estimates_are_within_tolerance_and_totals_are_exact(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    songs = brute_force.corpus(data_dir)
    songs["terms"] = brute_force.terms(data_dir, songs.text)
    terms_by_artist = {None: songs.terms, **dict(list(songs.groupby("artist").terms))}
    result = artists.approx_artist_vocabulary(spark, data_dir).collect()
    assert len(result) == len(terms_by_artist)
    for artist, n_songs, n_occurrences, n_distinct in result:
        counts = terms_by_artist[artist]
        assert (n_songs, n_occurrences) == (
            len(counts),
            sum(count.total() for count in counts),
        )
        assert n_distinct == pytest.approx(len(set().union(*counts)), rel=0.05)


def test_distance_quantiles_are_within_one_percentile(spark, sample_dir):
    by_rank = dict(
        list(brute_force.read(sample_dir, "song_neighbours").groupby("rank").distance)
    )
    result = audits.approx_distance_quantiles(spark, sample_dir).collect()
    assert len(result) == 5 * len(by_rank)
    for rank, percentile, n_pairs, distance in result:
        assert n_pairs == len(by_rank[rank]) and (by_rank[rank] == distance).any()
        assert 100 * (by_rank[rank] <= distance).mean() >= percentile - 1
        assert 100 * (by_rank[rank] < distance).mean() <= percentile + 1


def test_ranker_learns_rank_preference_without_test_period_leakage(spark, tmp_path):
    # Synthetic visitors pick a song's fourth neighbour in training and its second in testing.
    rng, basis_vectors = random.Random(2), np.eye(100)
    neighbours = {
        song: rng.sample([s for s in range(40) if s != song], 5) for song in range(40)
    }
    requests = []
    for visitor in range(900):
        song, minute = visitor % 40, 0 if visitor < 300 else 20_000
        for step, selected_song in enumerate(
            [song, neighbours[song][1 if minute else 3]]
        ):
            timestamp = made_up_tables.make_timestamp(minute + step)
            requests.append(
                (len(requests), visitor, f"A - {selected_song}", timestamp, timestamp)
            )
    tables = {
        "song_vectors": [
            (song, "A", str(song), *basis_vectors[song]) for song in neighbours
        ],
        "song_neighbours": [
            (song, neighbour, str(song), "A", str(neighbour), "A", rank / 10, rank)
            for song in neighbours
            for rank, neighbour in enumerate(neighbours[song], 1)
        ],
        "song_requests": requests,
    }
    data_dir = made_up_tables.write(tmp_path, tables)
    result = evaluation.next_pick_ranker(
        spark, data_dir, output_dir=data_dir
    ).toPandas()
    assert (
        result.sort_values(["song_id", "new_rank"]).new_rank == [1, 2, 3, 4, 5] * 40
    ).all()
    assert (result.query("rank == 4").new_rank == 1).all()
    assert any(NextPickRanker.load(spark, data_dir).weights)


def test_ranker_improves_mrr_by_ten_percent_on_held_out_transitions(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    for name in ("song_requests", "song_vectors", "song_neighbours"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    evaluation.next_pick_ranker(spark, data_dir, output_dir=str(tmp_path))
    mrr_ratio_sql = f"""
        WITH {ROUTED}, later AS (
            SELECT song_id, lead(song_id) OVER visits AS similar_id FROM routed
            WHERE song_id IS NOT NULL AND visitor_id IS NOT NULL AND requested_at IS NOT NULL
            WINDOW visits AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)
            QUALIFY epoch_us(requested_at) >= max(epoch_us(requested_at)) OVER () - 96 * 3600000000)
        SELECT count(*) AS n_moves, avg(1 / new_rank) / avg(1 / rank) AS ratio
        FROM later JOIN reordered_lists USING (song_id, similar_id)"""
    (result,) = run_sql(mrr_ratio_sql, str(tmp_path)).to_pylist()
    assert result["n_moves"] >= 100 and result["ratio"] >= 1.1


def test_model_selection_metrics_match_model_trained_with_same_settings(
    spark, awkward_dir, tmp_path
):
    param_grid = {
        "vocabulary_sizes": [30],
        "dimensions": [4, 8],
        "thresholds": [0.7, 1.1],
    }
    result = (
        evaluation.model_selection(spark, awkward_dir, **param_grid)
        .toPandas()
        .sort_values("rank")
    )
    assert result.chosen.tolist() == [True, False, False, False]
    assert result.mean_reciprocal_rank.is_monotonic_decreasing

    model_dir = str(tmp_path)
    shutil.copy(f"{awkward_dir}/song_requests.parquet", model_dir)
    settings = training.TrainingSettings(
        None, vocabulary_size=30, dimensions=4, max_distance=0.7
    )
    training.build_neighbour_table(
        spark, awkward_dir, settings=settings, output_dir=model_dir
    )
    vectors = training.build_lsa_vectors(spark, awkward_dir, settings=settings)
    write_table(vector_to_columns(vectors), model_dir, "song_vectors")
    metrics_sql = f"""
        WITH {MOVES}, {live_lists("moves ANTI JOIN song_neighbours USING (song_id)")},
        served AS (FROM song_neighbours UNION ALL BY NAME FROM live)
        SELECT count(*) AS n_moves, count(rank) / count(*) AS hit_rate,
            sum(1 / rank) / count(*) AS mean_reciprocal_rank
        FROM moves LEFT JOIN served USING (song_id, similar_id)"""
    (expected,) = run_sql(metrics_sql, model_dir).to_pylist()
    metrics = result.query("dimensions == 4 and threshold == 0.7").iloc[0]
    assert metrics[list(expected)].to_dict() == pytest.approx(expected)
