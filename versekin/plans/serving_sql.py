"""DuckDB reference queries for the serving jobs."""

from versekin.plans.shared_sql import (
    NAMES,
    REQUESTED,
    ROUTED,
    live_lists,
    row_number_sql,
    score,
)

_STORED_COSINE = "1 - distance * distance / 2"

RECOMMEND = f"""
WITH {ROUTED}, {live_lists("routed WHERE served_by = 'live'")}
SELECT request_id, s.song_id, artist, song, similar_id, similar_artist, similar_song,
    round(distance, 6) AS distance, rank, {score(_STORED_COSINE)} AS score, served_by
FROM routed JOIN song_neighbours s USING (artist, song)
UNION ALL
SELECT request_id, song_id, live.artist, live.song, similar_id, similar_artist, similar_song,
    round(1 - cosine, 6), rank, {score("cosine")}, served_by
FROM routed JOIN live USING (song_id)
"""

LIVE_RECOMMEND = f"""
WITH {REQUESTED}, {live_lists("requested")}
SELECT display_name, live.artist, live.song, similar_id, similar_artist, similar_song,
    round(1 - cosine, 6) AS distance, rank
FROM requested JOIN live USING (song_id)
"""

SONG_CATALOG = """
SELECT display_name, row_number() OVER (ORDER BY display_name) AS position, min(song_id) AS song_id,
    arg_min(artist, song_id) AS artist, arg_min(song, song_id) AS song, count(*) AS n_rows
FROM (SELECT *, artist || ' - ' || song AS display_name FROM song_vectors) GROUP BY display_name
"""

RESOLVE_REQUESTS = (
    f"WITH {ROUTED} SELECT request_id, song_id, artist, song, served_by FROM routed"
)

STORED_LISTS = f"""
SELECT artist, song, {row_number_sql("artist, song", "rank, song_id, similar_id")} AS position, song_id,
    similar_id, similar_artist, similar_song, rank, {_STORED_COSINE} AS cosine,
    {score(_STORED_COSINE)} AS score
FROM song_neighbours
"""

FALLBACK_BACKFILL = f"""
WITH unlisted AS (
    SELECT min(song_id) AS song_id FROM song_vectors ANTI JOIN song_neighbours USING (artist, song)
    GROUP BY artist, song),
{live_lists("unlisted")}
SELECT song_id, artist, song, similar_id, round(1 - cosine, 6) AS distance, rank,
    {score("cosine")} AS score
FROM live
"""

RECOMMEND_TOPPED_UP = f"""
WITH {live_lists("song_neighbours", k=20)}, entries AS (
    SELECT song_id, rank, similar_id, {_STORED_COSINE} AS cosine, 'precomputed' AS served_by
    FROM song_neighbours
    UNION ALL
    SELECT song_id, rank, similar_id, cosine, 'live'
    FROM live ANTI JOIN song_neighbours USING (song_id, similar_id)),
placed AS (SELECT *, {row_number_sql("song_id", "served_by = 'live', rank")} AS place FROM entries)
SELECT song_id, place AS rank, similar_id, {score("cosine")} AS score, served_by
FROM placed WHERE place <= 10
"""

# DuckDB's levenshtein counts bytes, so each pair is first re-encoded with one byte per code point.
SUGGEST_NAMES = f"""
WITH {NAMES}, unknown AS (
    SELECT display_name, count(DISTINCT request_id) AS n_requests
    FROM song_requests ANTI JOIN names USING (display_name)
    WHERE display_name IS NOT NULL GROUP BY ALL),
spelled AS (
    SELECT u.display_name, n.display_name AS suggestion,
        regexp_extract_all(lower(u.display_name), '(?s).') AS a,
        regexp_extract_all(lower(n.display_name), '(?s).') AS b, list_distinct(a || b) AS letters
    FROM unknown u JOIN names n ON abs(length(u.display_name) - length(n.display_name)) <= 2),
measured AS (
    SELECT display_name, suggestion, levenshtein(
        concat(array_to_string([chr(list_position(letters, x)) FOR x IN a], '')),
        concat(array_to_string([chr(list_position(letters, x)) FOR x IN b], '')))::INT AS edits
    FROM spelled),
best AS (
    FROM measured WHERE edits <= 2 QUALIFY {row_number_sql("display_name", "edits, suggestion")} = 1)
SELECT display_name, n_requests, suggestion, edits FROM unknown LEFT JOIN best USING (display_name)
"""
