"""DuckDB reference SQL for the exact audit queries."""

from versekin.plans.shared_sql import (
    COMPLETE,
    ROUTED,
    VECTORS,
    live_lists,
    row_number_sql,
)

ARTIFACT_AUDIT = f"""
WITH {VECTORS}, complete AS (SELECT * FROM songs WHERE {COMPLETE}),
linked AS (SELECT song_id FROM song_neighbours UNION SELECT similar_id FROM song_neighbours)
SELECT song_id, 'no_vector' AS problem FROM complete ANTI JOIN vectors USING (song_id)
UNION ALL SELECT song_id, 'orphan_vector' FROM vectors ANTI JOIN complete USING (song_id)
UNION ALL SELECT song_id, 'renamed' FROM complete c JOIN vectors v USING (song_id)
    WHERE c.artist <> v.artist OR c.song <> v.song
UNION ALL SELECT song_id, 'zero_vector' FROM vectors WHERE list_dot_product(v, v) = 0
UNION ALL SELECT song_id, 'dangling_neighbour' FROM linked ANTI JOIN vectors USING (song_id)
"""

RESCORE_NEIGHBOURS = f"""
WITH {VECTORS}, scored AS (
    SELECT n.song_id, similar_id, rank, list_dot_product(a.v, b.v) AS product
    FROM song_neighbours n LEFT JOIN vectors a ON a.song_id = n.song_id
    LEFT JOIN vectors b ON b.song_id = similar_id)
SELECT song_id, similar_id, rank, round(product, 6) AS cosine,
    {row_number_sql("song_id", "round(product, 9) DESC NULLS LAST, similar_id")} AS new_rank
FROM scored
"""

PATH_AGREEMENT = f"""
WITH {live_lists("song_neighbours")}
SELECT song_id, count(*)::INT AS n_stored, count(live.rank)::INT AS n_shared,
    count(*) FILTER (stored.rank = 1 AND live.rank = 1) > 0 AS same_first
FROM song_neighbours stored LEFT JOIN live USING (song_id, similar_id)
WHERE song_id IN (SELECT song_id FROM song_vectors) GROUP BY song_id
"""

THRESHOLD_SWEEP = """
WITH thresholds AS (SELECT range::INT AS tenths FROM range(1, 12)), lists AS (
    SELECT tenths, count(*) FILTER (distance < tenths / 10) AS kept,
        count(*) FILTER (distance < tenths / 10 AND artist = similar_artist) AS own
    FROM thresholds, song_neighbours GROUP BY tenths, song_id)
SELECT tenths, coalesce(sum(kept), 0)::BIGINT AS n_pairs, count(*) FILTER (kept > 0) AS n_served,
    count(*) FILTER (kept = 10) AS n_full, count(*) FILTER (kept = 0) AS n_fallback,
    coalesce(sum(own), 0)::BIGINT AS n_same_artist
FROM thresholds LEFT JOIN lists USING (tenths) GROUP BY tenths
"""

NEIGHBOUR_HUBS = """
SELECT id AS song_id,
    (SELECT count(*) FROM song_neighbours WHERE song_id = id) AS out_degree,
    (SELECT count(*) FROM song_neighbours WHERE similar_id = id) AS in_degree,
    (SELECT count(*) FROM song_neighbours a JOIN song_neighbours b
        ON a.similar_id = b.song_id AND a.song_id = b.similar_id WHERE a.song_id = id) AS n_mutual,
    (SELECT count(DISTINCT artist) FROM song_neighbours WHERE similar_id = id) AS n_artists
FROM (SELECT song_id AS id FROM song_vectors UNION SELECT song_id FROM song_neighbours
      UNION SELECT similar_id FROM song_neighbours)
"""

ARTIST_EXPOSURE = f"""
WITH {ROUTED},
shown AS (SELECT artist, similar_artist FROM routed JOIN song_neighbours USING (artist, song)),
events AS (
    SELECT artist, 'request' AS kind FROM routed WHERE song_id IS NOT NULL
    UNION ALL SELECT similar_artist, if(artist = similar_artist, 'self', 'other') FROM shown)
SELECT artist, count(*) FILTER (kind = 'request') AS n_requests,
    count(*) FILTER (kind <> 'request') AS n_shown, count(*) FILTER (kind = 'self') AS n_self,
    count(*) FILTER (kind <> 'request') / nullif((SELECT count(*) FROM shown), 0) AS shown_share
FROM events GROUP BY artist
"""
