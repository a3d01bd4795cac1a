import hashlib
import inspect

import numpy as np
import pytest

from tests import brute_force, made_up_tables
from tests.comparing import assert_same_rows, run_sql
from versekin.cli import find_jobs
from versekin.operators.tfidf import HashedModel, Vocabulary
from versekin.plans import (
    steps,
    training,
    training_sql,
)
from versekin.sources.tables import read_table

LYRICS_ROWS = [(0, "rain rain sky"), (1, "rain river"), (2, "rain sky thunder the")]


def test_hashed_model_gives_zero_weight_to_terms_in_every_document(spark):
    corpus = spark.createDataFrame(LYRICS_ROWS, "id int, text string")
    vectors = sorted(HashedModel.fit_transform(corpus, ["the"])[1].collect())
    rain, sky, river, thunder = 2478, 3291, 1715, 2546
    assert [dict(zip(row.slots, np.round(row.weights, 6))) for row in vectors] == [
        {rain: 0, sky: 1},
        {rain: 0, river: 1},
        {rain: 0, sky: 0.383333, thunder: 0.923610},
    ]


def test_vocabulary_model_uses_sublinear_term_frequency(spark):
    corpus = spark.createDataFrame(LYRICS_ROWS, "id int, text string")
    vocabulary = Vocabulary.fit(corpus, ["the"], size=3)
    assert vocabulary.entries["term"].to_pylist() == ["rain", "river", "sky"]
    weights = [row.weights for row in sorted(vocabulary.transform(corpus).collect())]
    expected = [[0.795961, 0.605349], [0.508542, 0.861037], [0.613356, 0.789807]]
    np.testing.assert_allclose(weights, expected, atol=1e-6)


def test_full_rank_lsa_preserves_cosine_similarity(spark, awkward_dir, tmp_path):
    matrix = brute_force.build_tfidf_matrix(
        awkward_dir, brute_force.corpus(awkward_dir).text
    ).to_numpy()
    rows = sorted(
        training.build_lsa_vectors(
            spark, awkward_dir, output_dir=str(tmp_path)
        ).collect()
    )
    vectors = np.array([row.vector for row in rows])
    assert vectors.shape == (len(matrix), np.linalg.matrix_rank(matrix))
    np.testing.assert_allclose(vectors @ vectors.T, matrix @ matrix.T, atol=1e-6)
    np.testing.assert_allclose(
        [row.kept_energy for row in rows], matrix.any(axis=1), atol=1e-9
    )
    assert len(np.unique(vectors, axis=0)) == len(np.unique(matrix, axis=0))
    padded = np.pad(vectors, [(0, 0), (0, 100 - vectors.shape[1])])
    np.testing.assert_array_equal(brute_force.load_dense_vectors(str(tmp_path)), padded)


def test_unnormalized_lsa_projections_use_untruncated_text(spark, awkward_dir):
    songs = brute_force.read(awkward_dir, "songs").dropna(
        subset=["artist", "song", "text"]
    )
    matrix = brute_force.build_tfidf_matrix(
        awkward_dir, songs.sort_values("song_id").text
    ).to_numpy()
    rows = sorted(steps.compute_lsa_projections(spark, awkward_dir).collect())
    projections = np.array([row.coordinates for row in rows])
    np.testing.assert_allclose(
        projections @ projections.T, matrix @ matrix.T, atol=1e-9
    )


def test_sampled_build_matches_full_build_on_same_sample(spark, awkward_dir, tmp_path):
    tables = made_up_tables.awkward()
    valid_songs = [
        song for song in tables["songs"] if None not in (song[1], song[2], song[4])
    ]
    valid_songs.sort(key=lambda song: hashlib.md5(f"5:{song[0]}".encode()).digest())
    sample_dir = made_up_tables.write(
        tmp_path / "sampled", tables | {"songs": valid_songs[:60]}
    )
    neighbours_df = training.build_sampled_neighbour_table(
        spark, awkward_dir, size=60, seed=5, output_dir=str(tmp_path)
    )
    assert_same_rows(
        neighbours_df, run_sql(training_sql.EXACT_NEIGHBOUR_TABLE, sample_dir)
    )
    items = read_table(spark, str(tmp_path), "song_items").collect()
    assert sorted(items) == sorted(song[:3] for song in valid_songs[:60])


def test_jobs_do_not_hardcode_text_truncation():
    for name, job in find_jobs().items():
        assert "MAX_CHARS" not in inspect.getsource(job).partition('"""')[2], name


def test_loaded_models_apply_max_chars_from_training(spark, tmp_path):
    corpus = spark.createDataFrame(LYRICS_ROWS, "id int, text string")
    model_dir = str(tmp_path)
    HashedModel.fit_transform(corpus, [], max_chars=10)[0].save(spark, model_dir)
    Vocabulary.fit(corpus, [], max_chars=10).save(spark, model_dir)
    inference_df = spark.createDataFrame(
        [("rain river",), ("rain river sky",)], "text string"
    )
    for model_cls in (HashedModel, Vocabulary):
        assert (
            model_cls.load(spark, model_dir).transform(inference_df).distinct().count()
            == 1
        )
