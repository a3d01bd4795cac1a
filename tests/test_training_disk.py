"""Tests for executor disk usage and cleanup during training, using synthetic lyrics."""

import threading
from pathlib import Path

import numpy as np
import pytest

from tests.comparing import get_shuffle_file_sizes
from versekin.operators.corpus import prepare_corpus
from versekin.operators.totals import sum_over_rows
from versekin.plans import training
from versekin.sources.tables import write_table
from versekin.sources.workspace import scratch_scope, materialise, get_shared_folder

TEXT_BYTES = 200 * 1000 * 6


@pytest.fixture
def songs(spark):
    words = np.random.default_rng(0).choice(
        [f"word{i}" for i in range(10)], (200, 1000)
    )
    rows = [(i, "Artist", f"Song {i}", " ".join(text)) for i, text in enumerate(words)]
    return spark.createDataFrame(
        rows, "song_id bigint, artist string, song string, text string"
    )


def measure_leftover_shuffle_bytes(spark, job) -> int:
    existing = get_shuffle_file_sizes(spark)
    job()
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing
    )


def test_lyrics_shuffle_files_are_removed_before_building_models(
    spark, songs, monkeypatch
):
    for name in ("write_neighbours", "write_vectors"):
        monkeypatch.setattr(training, name, lambda corpus, *_: corpus)
    settings = training.TrainingSettings(max_chars=None)
    leftover_bytes = measure_leftover_shuffle_bytes(
        spark, lambda: training.write_models(songs, [], "unused", settings)
    )
    assert leftover_bytes < TEXT_BYTES / 20


def list_staged_tables(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("aside-*"))


def test_large_sum_uses_one_buffer_per_core_and_removes_shuffle_files(spark):
    size, totals = 2**21 + 1, []

    def fill_buffer(_, acc):
        acc[:] = np.random.default_rng(0).random(size)
        acc[0] = 1

    df = spark.range(64, numPartitions=16)
    assert (
        measure_leftover_shuffle_bytes(
            spark, lambda: totals.append(sum_over_rows(df, fill_buffer, size))
        )
        < size
    )
    assert totals[0][0] == spark.sparkContext.defaultParallelism


def test_corpus_with_one_file_per_core_is_not_shuffled(spark, songs, tmp_path):
    songs = songs.repartition(spark.sparkContext.defaultParallelism)
    stored_df = write_table(songs, str(tmp_path), "songs")
    assert measure_leftover_shuffle_bytes(spark, prepare_corpus(stored_df).collect) == 0


def test_scratch_scope_removes_only_its_own_tables_even_on_error(spark):
    with scratch_scope():
        outer_df = materialise(spark.range(5))
        with pytest.raises(KeyError), scratch_scope():
            materialise(spark.range(3))
            assert len(list_staged_tables(spark)) == 2
            raise KeyError
        assert len(list_staged_tables(spark)) == 1
        assert sorted(row.id for row in outer_df.collect()) == list(range(5))
    assert not list_staged_tables(spark)


def test_large_models_are_built_and_cleaned_up_sequentially(
    spark, songs, monkeypatch, tmp_path
):
    songs = songs.repartition(spark.sparkContext.defaultParallelism)
    songs = write_table(songs, str(tmp_path), "songs")
    calls = []

    def fake_build(corpus, *_):
        materialise(corpus)
        calls.append((threading.get_ident(), len(list_staged_tables(spark))))
        return corpus

    monkeypatch.setattr(training, "SIDE_BY_SIDE_SONGS", 100)
    for name in ("write_neighbours", "write_vectors"):
        monkeypatch.setattr(training, name, fake_build)
    training.write_models(songs, [], "unused", training.TrainingSettings())
    assert calls == [(calls[0][0], 2)] * 2
    assert not list_staged_tables(spark)


def test_write_neighbours_leaves_no_vectors_in_shared_folder(spark, tmp_path):
    words = (
        np.random.default_rng(0)
        .integers(10**6, size=(50, 500))
        .astype(str)
        .repeat(2, axis=0)
    )
    rows = [(i, "Artist", f"Song {i}", " ".join(text)) for i, text in enumerate(words)]
    corpus = spark.createDataFrame(
        rows, "song_id bigint, artist string, song string, text string"
    )
    shared_dir = Path(get_shared_folder(spark))
    existing = set(shared_dir.rglob("*part-*"))
    neighbours_df = training.write_neighbours(
        corpus, [], str(tmp_path), training.TrainingSettings()
    )
    leftover_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("*part-*")) - existing
    )
    assert leftover_bytes < words.size
    assert sorted(row[:2] for row in neighbours_df.collect()) == [
        (i, i ^ 1) for i in range(100)
    ]
