"""DuckDB reference SQL comparing exact neighbour lists from truncated and full lyrics."""

from versekin.plans.shared_sql import CLEANED, COMPLETE, STRIPPED
from versekin.plans.training_sql import EXACT_NEIGHBOUR_TABLE

_LISTS = (
    "SELECT song_id, list(similar_id ORDER BY rank) AS ids FROM {} GROUP BY song_id"
)

WHOLE_TEXT_NEIGHBOUR_TABLE = f"""
WITH cut AS ({EXACT_NEIGHBOUR_TABLE}), whole AS ({EXACT_NEIGHBOUR_TABLE.replace(CLEANED, STRIPPED)})
SELECT song_id, similar_id, s.song, s.artist, similar_song, similar_artist, distance,
    coalesce(rank, 0) AS rank, a.ids IS DISTINCT FROM b.ids AS list_differs
FROM (FROM songs WHERE {COMPLETE}) s LEFT JOIN whole USING (song_id)
LEFT JOIN ({_LISTS.format("cut")}) a USING (song_id)
LEFT JOIN ({_LISTS.format("whole")}) b USING (song_id)
"""
