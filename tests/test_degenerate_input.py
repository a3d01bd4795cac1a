"""Tests for empty tables and corpora with no usable training data. All lyrics are synthetic."""

import pytest

from tests import made_up_tables
from versekin.plans import (
    artists,
    corpus,
    training,
)
from versekin.streaming import requests


def test_empty_vocabulary_produces_zero_vectors(spark, tmp_path):
    songs_df = spark.createDataFrame(
        [(1, "Ann", "Hum", "the"), (2, "Bob", "Rest", " ")],
        "song_id bigint, artist string, song string, text string",
    )
    training.train(songs_df, ["the"], str(tmp_path))
    summary = sorted(training.summarise_release(spark, str(tmp_path)).collect())
    assert summary == [
        (1, "Ann", "Hum", 0, None, None, 0),
        (2, "Bob", "Rest", 0, None, None, 0),
    ]


@pytest.mark.parametrize(
    "credited, guesses",
    [
        ([], [None, None]),
        ([(1, "Ann", "rain"), (2, "Bob", "sun"), (3, "Bob", "")], ["Ann", "Bob"]),
    ],
)
def test_out_of_vocabulary_text_falls_back_to_most_frequent_artist(
    spark, tmp_path, credited, guesses
):
    rows = [*credited, (5, "Cy", "rain rain"), (6, None, "unheard"), (7, None, None)]
    songs = [(song_id, artist, None, None, text) for song_id, artist, text in rows]
    data_dir = made_up_tables.write(tmp_path, {"songs": songs, "stop_words": []})
    actual = sorted(artists.artist_attribution(spark, data_dir).collect())
    assert actual == list(zip([5, 6], ["held_out", "uncredited"], guesses))
