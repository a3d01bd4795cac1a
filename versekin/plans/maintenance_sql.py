"""DuckDB reference queries that recompute the exact maintenance results from the updated corpus."""

from versekin.plans import serving_sql
from versekin.plans.shared_sql import (
    CORPUS,
    HASHED_WEIGHTS,
    MERGED,
    DISTANCE_RANK,
    LATEST_CHANGES,
    close_pairs,
    hashed_tfidf_ctes,
    row_number_sql,
    term_counts_ctes,
)

CORPUS_MERGE = f"WITH {MERGED} SELECT * FROM merged"

SONG_TAKEDOWN = f"""
WITH {LATEST_CHANGES}, removed AS (SELECT song_id FROM winners WHERE change_type = 'delete')
SELECT * REPLACE ({row_number_sql("song_id", "rank")} AS rank) FROM song_neighbours
WHERE song_id NOT IN (FROM removed) AND similar_id NOT IN (FROM removed)
"""

REFRESH_THEN_SERVE = f"""
WITH {LATEST_CHANGES}, refreshed_lists AS MATERIALIZED (
    SELECT * REPLACE ({row_number_sql("song_id", "rank")} AS rank) FROM song_neighbours
    WHERE song_id NOT IN (SELECT song_id FROM winners)
        AND similar_id NOT IN (SELECT song_id FROM winners)),
refreshed_vectors AS MATERIALIZED (
    FROM song_vectors ANTI JOIN winners USING (song_id)
    UNION ALL
    SELECT song_id, artist, song, {", ".join(f"vector[{i + 1}]" for i in range(100))}
    FROM winners JOIN change_vectors USING (change_id)
    WHERE change_type = 'upsert' AND artist IS NOT NULL AND song IS NOT NULL AND len(vector) = 100
        AND len([x FOR x IN vector IF isfinite(x)]) = 100),
asked AS MATERIALIZED (
    SELECT min(request_id) AS request_id, display_name FROM song_requests GROUP BY display_name)
SELECT display_name, answers.* EXCLUDE (request_id, artist, song)
FROM asked JOIN (
    WITH song_neighbours AS (FROM refreshed_lists), song_vectors AS (FROM refreshed_vectors),
        song_requests AS (FROM asked)
    FROM ({serving_sql.RECOMMEND})) answers USING (request_id)
"""

NEIGHBOUR_UPSERT = f"""
WITH {HASHED_WEIGHTS}, {MERGED}, {hashed_tfidf_ctes("new_corpus")},
{close_pairs("new_corpus", "new_corpus")}
SELECT id AS song_id, similar_id, distance, {DISTANCE_RANK} AS rank
FROM close WHERE id <> similar_id QUALIFY rank <= 10
"""

VOCABULARY_DRIFT = f"""
WITH {CORPUS}, {term_counts_ctes("corpus")}, {MERGED}, {term_counts_ctes("new_corpus")}
SELECT term,
    CASE WHEN a.place <= 5000 AND b.place <= 5000 THEN 'kept'
         WHEN b.place <= 5000 THEN 'entered' ELSE 'left' END AS status,
    coalesce(a.df, 0) AS old_df, coalesce(b.df, 0) AS new_df,
    1 + ln(((SELECT count(*) FROM corpus) + 1) / (old_df + 1)) AS old_idf,
    1 + ln(((SELECT count(*) FROM new_corpus) + 1) / (new_df + 1)) AS new_idf
FROM corpus_counts a FULL JOIN new_corpus_counts b USING (term)
WHERE a.place <= 5000 OR b.place <= 5000
"""
