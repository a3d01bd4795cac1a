"""DuckDB reference queries for the corpus jobs."""

from versekin.plans.shared_sql import CLEANED, COMPLETE, CORPUS, STRIPPED

CLEAN_CORPUS = f"""
SELECT song_id, artist, song, {CLEANED} AS text, length({STRIPPED}) > 2000 AS truncated
FROM songs WHERE {COMPLETE}
"""

CORPUS_COUNTS = f"""
SELECT count(*) AS n_rows,
    count(*) - count(artist) AS n_null_artist,
    count(*) - count(song) AS n_null_song,
    count(*) - count(text) AS n_null_text,
    count(*) FILTER (complete) AS n_complete,
    count(*) FILTER (complete AND size = 0) AS n_blank,
    count(*) FILTER (complete AND size > 2000) AS n_truncated,
    count(DISTINCT artist) FILTER (complete) AS n_artists,
    count(DISTINCT (artist, song)) FILTER (complete) AS n_keys
FROM (SELECT *, {COMPLETE} AS complete, length({STRIPPED}) AS size FROM songs)
"""

SAMPLE_ITEM_LIST = f"""
SELECT song_id, artist, song FROM songs WHERE {COMPLETE}
ORDER BY md5('42:' || song_id), song_id LIMIT 10000
"""

NAME_CONFLICTS = f"""
WITH {CORPUS}, named AS (
    SELECT *, artist || ' - ' || song AS display_name,
        min(song_id) OVER (PARTITION BY artist || ' - ' || song) AS winner_id
    FROM corpus)
SELECT s.song_id, s.display_name, s.winner_id,
    CASE WHEN s.artist <> w.artist OR s.song <> w.song THEN 'different_key'
         WHEN s.text = w.text THEN 'same_text' ELSE 'different_text' END AS kind
FROM named s JOIN corpus w ON w.song_id = s.winner_id WHERE s.song_id <> s.winner_id
"""
