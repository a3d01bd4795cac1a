"""Prepare the training corpus from a table of songs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from versekin.functions.text import clean_text
from versekin.operators.shuffles import get_parallelism, partitions, spread

REQUIRED_COLUMNS = ("artist", "song", "text")


def is_complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all ``columns`` are non-null. Blank values count as present."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def drop_incomplete(
    songs: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Duplicates are preserved."""
    return songs.filter(is_complete(columns))


def clean_songs(songs: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Drop incomplete songs and clean the ``text`` column."""
    return drop_incomplete(songs).withColumn("text", clean_text("text", max_chars))


def prepare_corpus(songs: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Clean a stored table of songs, repartitioning it for downstream text processing.

    The shuffle is skipped if the input already has at least one file and one partition per core.
    """
    songs = songs.select("song_id", *REQUIRED_COLUMNS)
    if min(len(songs.inputFiles()), partitions(songs)) < get_parallelism(songs):
        songs = spread(songs, "song_id")
    return clean_songs(songs, max_chars)


def item_list(songs: DataFrame) -> DataFrame:
    """Return (song_id, artist, song) for every song, including duplicate names."""
    return songs.select("song_id", "artist", "song")
