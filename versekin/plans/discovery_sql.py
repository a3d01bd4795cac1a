"""DuckDB reference queries for the discovery jobs."""

from versekin.plans.shared_sql import (
    NAMES,
    REQUESTED,
    VECTORS,
    profile_vectors_ctes,
    row_number_sql,
)

RECOMMEND_OTHER_ARTISTS = f"""
WITH {REQUESTED}, {VECTORS}, best_of_artist AS (
    SELECT display_name, c.song_id AS similar_id, c.artist AS similar_artist,
        list_dot_product(q.v, c.v) AS product
    FROM requested JOIN vectors q USING (song_id) JOIN vectors c ON c.artist <> q.artist
    QUALIFY {row_number_sql("display_name, c.artist", "round(product, 9) DESC, c.song_id")} = 1)
SELECT display_name, {row_number_sql("display_name", "round(product, 9) DESC, similar_id")} AS rank,
    similar_id, similar_artist, round(product, 6) AS cosine
FROM best_of_artist QUALIFY rank <= 10
"""

VISITOR_RECOMMEND = f"""
WITH {NAMES}, {VECTORS}, picks AS (
    SELECT id, vectors.* FROM vectors JOIN (
        SELECT DISTINCT visitor_id AS id, song_id FROM song_requests JOIN names USING (display_name)
        WHERE visitor_id IS NOT NULL) USING (song_id)),
{profile_vectors_ctes("picks")}, scored AS (
    SELECT p.id AS visitor_id, c.song_id AS similar_id, list_dot_product(p.v, c.v) AS product
    FROM profiles p, vectors c
    WHERE NOT EXISTS (FROM picks k WHERE k.id = p.id AND k.artist = c.artist AND k.song = c.song))
SELECT visitor_id, {row_number_sql("visitor_id", "round(product, 9) DESC, similar_id")} AS rank, similar_id,
    round(product, 6) AS cosine
FROM scored QUALIFY rank <= 10
"""
