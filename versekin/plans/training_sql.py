"""DuckDB SQL reference queries for the exact training results."""

from versekin.plans.shared_sql import (
    HASHED_WEIGHTS,
    DISTANCE_RANK,
    VECTORS,
    close_pairs,
)

EXACT_NEIGHBOUR_TABLE = f"""
WITH {HASHED_WEIGHTS}, {close_pairs("corpus", "corpus")}
SELECT a.song_id, similar_id, a.song, a.artist, b.song AS similar_song, b.artist AS similar_artist,
    distance, {DISTANCE_RANK} AS rank
FROM close JOIN corpus a ON a.id = close.id JOIN corpus b ON b.id = similar_id
WHERE close.id <> similar_id QUALIFY rank <= 10
"""

VECTORS_FROM_WIDE = f"""
WITH {VECTORS}
SELECT song_id, (generate_subscripts(v, 1) - 1)::INT AS dim, unnest(v)::FLOAT AS value FROM vectors
"""
