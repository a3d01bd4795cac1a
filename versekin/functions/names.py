"""Column expressions for song display names and name hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, xxhash64

NAME_COLUMNS = ["artist", "song"]
NAME_SEPARATOR = " - "


def display_name(
    artist: Column | str = "artist", song: Column | str = "song"
) -> Column:
    """Build the user-facing name. Not reversible, as either part may contain the separator."""
    return concat(artist, lit(NAME_SEPARATOR), song)


def hash_song_name() -> Column:
    """Hash (artist, song) to a 64-bit key, so searches do not need the string columns."""
    return xxhash64(*NAME_COLUMNS)
