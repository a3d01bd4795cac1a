"""DuckDB reference query for the offline evaluation."""

from versekin.plans.shared_sql import MOVES, live_lists

NEXT_PICK_HIT_RATE = f"""
WITH {MOVES}, listed AS (FROM moves SEMI JOIN song_neighbours USING (song_id)),
{live_lists("listed")}, hits AS (
    SELECT 'precomputed' AS path, rank FROM listed JOIN song_neighbours USING (song_id, similar_id)
    UNION ALL SELECT 'live', rank FROM listed JOIN live USING (song_id, similar_id)),
counts AS (
    SELECT served_by, k::INT AS k, (SELECT count(*) FROM listed) AS n_moves,
        (SELECT count(*) FROM hits WHERE path = served_by AND rank <= k) AS n_hits
    FROM (VALUES ('precomputed'), ('live')) paths(served_by), range(1, 11) cuts(k))
SELECT *, n_hits / nullif(n_moves, 0) AS hit_rate FROM counts
"""
