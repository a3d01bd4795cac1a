"""Catalog lookups that resolve display names to songs and song ids to names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, length, min_by, substr

from versekin.functions.names import NAME_SEPARATOR, display_name
from versekin.operators.corpus import item_list
from versekin.operators.shuffles import skew_join


def build_name_catalog(songs: DataFrame) -> DataFrame:
    """Return one row per display name, with its lowest ``song_id`` and row count (``n_rows``).

    Artist and song are recovered by splitting the display name at that row's artist length. This
    keeps the aggregates numeric, so Spark uses hash aggregation instead of sort aggregation.
    """
    deduplicated = songs.groupBy(display_name().alias("display_name")).agg(
        F.min("song_id").alias("song_id"),
        min_by(length("artist"), "song_id").alias("cut"),
        count("*").alias("n_rows"),
    )
    return deduplicated.select(
        "display_name",
        "song_id",
        left("display_name", "cut").alias("artist"),
        substr("display_name", col("cut") + len(NAME_SEPARATOR) + 1).alias("song"),
        "n_rows",
    )


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``request_id`` with ``columns``, assuming retries are exact duplicates."""
    return requests.select("request_id", *columns).distinct()


def resolve_display_names(
    df: DataFrame, songs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add song_id, artist and song by joining to the catalog on ``display_name``."""
    return skew_join(
        df, build_name_catalog(songs).drop("n_rows"), ["display_name"], how
    )


def requested_songs(requests: DataFrame, songs: DataFrame) -> DataFrame:
    """Return one (display_name, song_id, artist, song) row per requested name in the catalog."""
    names = requests.select("display_name").distinct()
    return build_name_catalog(songs).drop("n_rows").join(names, "display_name")


def label_similar(neighbours: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``similar_artist`` and ``similar_song`` for each ``similar_id``."""
    names = item_list(songs).toDF("similar_id", "similar_artist", "similar_song")
    return skew_join(neighbours, names, ["similar_id"])


def label_pairs(neighbours: DataFrame, songs: DataFrame) -> DataFrame:
    """Add names to (song_id, similar_id, distance, rank) rows to build the neighbour table."""
    labelled = label_similar(neighbours.join(item_list(songs), "song_id"), songs)
    name_cols = ["song", "artist", "similar_song", "similar_artist"]
    return labelled.select("song_id", "similar_id", *name_cols, "distance", "rank")
