"""DuckDB SQL for the expected output of the corpus streams after all input is processed."""

from versekin.plans.shared_sql import (
    CLEANED,
    HASHED_WEIGHTS,
    MERGED,
    DISTANCE_RANK,
    close_pairs,
    hashed_tfidf_ctes,
    term_counts_ctes,
)

CURRENT_CORPUS = f"""
WITH {MERGED}
SELECT song_id, artist, song, text, false AS deleted, change_id FROM merged
UNION ALL
SELECT song_id, NULL, NULL, NULL, true, change_id FROM winners WHERE change_type = 'delete'
"""

CURRENT_TERM_COUNTS = f"""
WITH {MERGED}, {term_counts_ctes("new_corpus")} SELECT term, total, df FROM new_corpus_counts
"""

ARRIVAL_MATCHES = f"""
WITH {HASHED_WEIGHTS}, arrivals AS (
    SELECT DISTINCT change_id AS id, song_id, {CLEANED} AS text FROM song_changes
    WHERE change_type = 'upsert' AND song_id IS NOT NULL AND text IS NOT NULL),
{hashed_tfidf_ctes("arrivals")}, {close_pairs("arrivals", "corpus")}
SELECT close.id AS change_id, {DISTANCE_RANK} AS rank, similar_id, distance
FROM close JOIN arrivals ON arrivals.id = close.id WHERE song_id <> similar_id QUALIFY rank <= 10
"""
