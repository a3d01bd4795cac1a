"""DuckDB reference SQL for the exact artist queries."""

from versekin.plans.shared_sql import (
    CORPUS,
    TERM_WEIGHTS,
    VECTORS,
    profile_vectors_ctes,
    row_number_sql,
)

ARTIST_PROFILES = f"""
WITH {VECTORS}, usable AS (SELECT * FROM vectors WHERE list_dot_product(v, v) > 0), means AS (
    SELECT artist, list(x ORDER BY dim) AS mean
    FROM (SELECT artist, dim, avg(x) AS x
          FROM (SELECT artist, unnest(v) AS x, generate_subscripts(v, 1) AS dim FROM usable)
          GROUP BY artist, dim)
    GROUP BY artist)
SELECT artist, count(*) AS n_songs, round(sqrt(max(list_dot_product(mean, mean))), 6) AS cohesion,
    first(song_id ORDER BY round(list_dot_product(v, mean), 9) DESC, song_id) AS typical_id,
    first(song_id ORDER BY round(list_dot_product(v, mean), 9), song_id) AS unusual_id
FROM usable JOIN means USING (artist) GROUP BY artist
"""

SIMILAR_ARTISTS = f"""
WITH {VECTORS}, {profile_vectors_ctes("(SELECT artist AS id, v FROM vectors)")}
SELECT a.id AS artist, {row_number_sql("a.id", "round(list_dot_product(a.v, b.v), 9) DESC, b.id")} AS rank,
    b.id AS similar_artist, round(list_dot_product(a.v, b.v), 6) AS cosine
FROM profiles a JOIN profiles b ON a.id <> b.id QUALIFY rank <= 10
"""

ARTIST_KEYWORDS = f"""
WITH {CORPUS}, {TERM_WEIGHTS}, means AS (
    SELECT artist, term, sum(weight) / max(n_songs) AS mean_weight
    FROM weights
    JOIN (SELECT *, count(*) OVER (PARTITION BY artist) AS n_songs FROM corpus) USING (id)
    GROUP BY artist, term)
SELECT artist, {row_number_sql("artist", "round(mean_weight, 9) DESC, term")} AS rank, term, mean_weight
FROM means QUALIFY rank <= 10
"""
