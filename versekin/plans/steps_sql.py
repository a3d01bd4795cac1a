"""DuckDB SQL reference queries for the individual training and serving steps."""

from versekin.plans.shared_sql import (
    COMPLETE,
    DISTANCE_RANK,
    REQUESTED,
    ROUTED,
    SPLIT_TOKENS,
    STRIPPED,
    VECTORS,
    WORDS,
    close_pairs,
    hashed_tfidf_ctes,
    row_number_sql,
    score,
    hashed_tf_ctes,
)

_FULL_TEXT_CORPUS = (
    f"corpus AS (SELECT song_id AS id, {STRIPPED} AS text FROM songs WHERE {COMPLETE})"
)

_SCORED_PAIRS = f"""{VECTORS}, pairs AS (
    SELECT n.*, list_dot_product(a.v, b.v) AS cosine
    FROM song_neighbours n LEFT JOIN vectors a ON a.song_id = n.song_id
    LEFT JOIN vectors b ON b.song_id = similar_id)"""

COMPLETE_SONGS = f"SELECT song_id, artist, song, text FROM songs WHERE {COMPLETE}"

CORPUS_ITEMS = f"SELECT song_id, artist, song FROM songs WHERE {COMPLETE}"

NUMBERED_SONGS = (
    f"SELECT *, row_number() OVER (ORDER BY song_id) AS item_id FROM ({CORPUS_ITEMS})"
)

SAMPLED_SONGS = f"{COMPLETE_SONGS} ORDER BY md5('42:' || song_id), song_id LIMIT 10000"

STRIPPED_TEXTS = f"WITH {_FULL_TEXT_CORPUS} SELECT id AS song_id, text FROM corpus"

ALL_TOKENS = f"""
WITH {_FULL_TEXT_CORPUS}
SELECT id AS song_id, (generate_subscripts(parts, 1) - 1)::INT AS "offset", unnest(parts) AS token
FROM (SELECT id, {SPLIT_TOKENS} AS parts FROM corpus)
"""

ALL_WORDS = f"""
WITH {_FULL_TEXT_CORPUS}
SELECT id AS song_id, (generate_subscripts(parts, 1) - 1)::INT AS "offset", unnest(parts) AS term
FROM (SELECT id, {WORDS} AS parts FROM corpus)
"""

CONTENT_WORDS = f"""
SELECT song_id, coalesce(string_agg(term, ' ' ORDER BY "offset"), '') AS words
FROM ({CORPUS_ITEMS}) LEFT JOIN (FROM ({ALL_WORDS}) WHERE term NOT IN (FROM stop_words))
    USING (song_id)
GROUP BY song_id
"""

HASHED_TF = f"""
WITH {_FULL_TEXT_CORPUS}, {hashed_tf_ctes("corpus")} SELECT id AS song_id, slot, tf FROM corpus_slots
"""

NORMALISED_HASHED_TF = f"""
SELECT *, tf / sqrt(sum(tf ** 2) OVER (PARTITION BY song_id)) AS weight FROM ({HASHED_TF})
"""

UNNORMALISED_TFIDF = f"""
SELECT *, tf * ln(
    ((SELECT count(*) FROM ({CORPUS_ITEMS})) + 1) / (count(*) OVER (PARTITION BY slot) + 1)
) AS weight
FROM ({HASHED_TF})
"""

NEIGHBOURS_EXCLUDING_SELF = f"""
WITH {_FULL_TEXT_CORPUS}, {hashed_tfidf_ctes("corpus")}, {close_pairs("corpus", "corpus")}
SELECT id AS song_id, similar_id, {DISTANCE_RANK} AS rank, distance
FROM close WHERE id <> similar_id QUALIFY rank <= 10
"""

NEIGHBOURS_SORTED_BY_NAME = (
    "SELECT * FROM song_neighbours ORDER BY artist, song, song_id, rank"
)

PUBLISHED_SONGS = """
SELECT song_id, v.artist, v.song, count(similar_id) AS n_neighbours
FROM song_vectors v LEFT JOIN song_neighbours USING (song_id) GROUP BY ALL
"""

DISPLAY_NAMES = (
    "SELECT song_id, artist || ' - ' || song AS display_name FROM song_vectors"
)

DISTINCT_DISPLAY_NAMES = (
    f"SELECT DISTINCT display_name FROM ({DISPLAY_NAMES}) ORDER BY display_name"
)

REQUESTED_SONGS = f"WITH {REQUESTED} SELECT * FROM requested"

REQUESTED_NEIGHBOURS = f"""
WITH {REQUESTED} SELECT * FROM song_neighbours SEMI JOIN requested USING (artist, song)
"""

SORTED_REQUESTED_NEIGHBOURS = (
    f"{REQUESTED_NEIGHBOURS} ORDER BY artist, song, rank, song_id"
)

RERANKED_NEIGHBOURS = f"""
SELECT song_id, similar_id, distance, {row_number_sql("song_id", "distance, similar_id")} AS rank
FROM song_neighbours
"""

TOP_REVERSE_NEIGHBOURS = f"""
SELECT similar_id, song_id, distance, {row_number_sql("similar_id", "distance, song_id")} AS rank
FROM (SELECT * EXCLUDE (rank) FROM song_neighbours) QUALIFY rank <= 10
"""

REFRESHED_NEIGHBOUR_NAMES = f"""
WITH items AS ({CORPUS_ITEMS})
SELECT n.song_id, similar_id, a.song, a.artist, b.song AS similar_song, b.artist AS similar_artist,
    distance, rank
FROM song_neighbours n JOIN items a ON a.song_id = n.song_id JOIN items b ON b.song_id = similar_id
"""

NEIGHBOURS_EXCLUDING_SAME_NAME = """
SELECT * FROM song_neighbours WHERE (artist, song) <> (similar_artist, similar_song)
"""

STORED_COSINES = """
SELECT song_id, similar_id, distance, 1 - distance ** 2 / 2 AS cosine FROM song_neighbours
"""

LIVE_DISTANCES = f"""
WITH {_SCORED_PAIRS} SELECT song_id, similar_id, round(1 - cosine, 6) AS distance FROM pairs
"""

MATCH_SCORES = f"""
WITH {_SCORED_PAIRS}
SELECT song_id, similar_id, {score("1 - distance * distance / 2")} AS stored_score,
    CASE WHEN cosine IS NOT NULL THEN {score("cosine")} END AS live_score
FROM pairs
"""

TOP_SONG_COSINES = f"""
WITH {ROUTED}, {VECTORS}, top AS (
    SELECT song_id FROM routed WHERE song_id IS NOT NULL
    GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 1)
SELECT c.song_id AS similar_id, list_dot_product(q.v, c.v) AS cosine
FROM top JOIN vectors q USING (song_id), vectors c
"""

TOP_SONG_MATCHES = f"""
SELECT *, row_number() OVER (ORDER BY round(cosine, 9) DESC, similar_id) AS rank
FROM ({TOP_SONG_COSINES}) QUALIFY rank <= 10
"""
