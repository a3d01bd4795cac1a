"""DuckDB reference queries for the graph jobs with exact results."""

from versekin.plans.shared_sql import ROUTED

NEIGHBOUR_COMPONENTS = """
WITH RECURSIVE edges AS (
    SELECT song_id AS a, similar_id AS b FROM song_neighbours
    UNION SELECT similar_id, song_id FROM song_neighbours),
reach(song_id, origin) AS (
    SELECT a, a FROM edges GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reach JOIN edges ON a = song_id)
SELECT song_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY song_id
"""

HOPS_TO_TOP_SONG = f"""
WITH RECURSIVE {ROUTED},
nodes AS (SELECT song_id FROM song_neighbours UNION SELECT similar_id FROM song_neighbours),
target AS (
    SELECT song_id FROM nodes LEFT JOIN routed USING (song_id)
    GROUP BY song_id ORDER BY count(request_id) DESC, song_id LIMIT 1),
levels(hops, members, seen) AS (
    SELECT 0, [song_id], [song_id] FROM target
    UNION ALL
    SELECT hops + 1, list(DISTINCT song_id), seen || list(DISTINCT song_id)
    FROM levels JOIN song_neighbours
        ON list_contains(members, similar_id) AND NOT list_contains(seen, song_id)
    GROUP BY hops, seen),
reached AS (SELECT unnest(members) AS song_id, hops FROM levels)
SELECT song_id, r.hops, (
    SELECT min(similar_id) FROM song_neighbours n JOIN reached nearer ON nearer.song_id = similar_id
    WHERE n.song_id = nodes.song_id AND nearer.hops = r.hops - 1) AS next_id
FROM nodes LEFT JOIN reached r USING (song_id)
"""

RADIO_PLAYLISTS = """
WITH RECURSIVE walks(start_id, played) AS (
    SELECT DISTINCT song_id, [song_id] FROM song_neighbours
    UNION ALL
    SELECT start_id, list_append(played, arg_min(similar_id, rank))
    FROM walks JOIN song_neighbours ON song_id = played[-1]
    WHERE len(played) < 20 AND NOT list_contains(played, similar_id) GROUP BY start_id, played)
SELECT start_id, len(played)::INT AS position, played[-1] AS song_id FROM walks
"""
