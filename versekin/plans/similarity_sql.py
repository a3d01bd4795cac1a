"""DuckDB SQL reference queries for the exact similarity results."""

from versekin.plans.shared_sql import (
    CLEANED,
    CORPUS,
    STRIPPED,
    TERM_WEIGHTS,
    row_number_sql,
    term_counts_ctes,
)

DOCUMENT_NEIGHBOURS = f"""
WITH corpus AS (SELECT doc_id AS id, {CLEANED} AS text FROM documents WHERE text IS NOT NULL),
{TERM_WEIGHTS}, products AS (
    SELECT a.id AS doc_id, b.id AS similar_id, sum(a.weight * b.weight) AS product
    FROM weights a JOIN weights b USING (term) WHERE a.id <> b.id GROUP BY ALL)
SELECT doc_id, similar_id, round(product, 6) AS cosine,
    {row_number_sql("doc_id", "round(product, 9) DESC, similar_id")} AS rank
FROM products WHERE product > 0.395 QUALIFY rank <= 10
"""

EXPLAIN_NEIGHBOURS = f"""
WITH {CORPUS}, {TERM_WEIGHTS}, own AS MATERIALIZED (
    SELECT song_id, similar_id, term, weight FROM song_neighbours JOIN weights ON id = song_id)
SELECT song_id, similar_id,
    {row_number_sql("song_id, similar_id", "round(a.weight * b.weight, 9) DESC, a.term")} AS position,
    a.term, a.weight * b.weight AS contribution
FROM own a JOIN weights b ON b.id = similar_id AND b.term = a.term QUALIFY position <= 3
"""

LYRICS_SEARCH = f"""
WITH {CORPUS.replace(CLEANED, STRIPPED)}, {TERM_WEIGHTS}, searches AS (
    SELECT DISTINCT display_name AS id, display_name AS text FROM song_requests
    WHERE display_name NOT IN (SELECT artist || ' - ' || song FROM corpus)),
{term_counts_ctes("searches")}, asked AS (
    SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, (1 + ln(tf)) * idf AS raw
          FROM searches_terms JOIN corpus_counts USING (term) WHERE place <= 5000)),
products AS (
    SELECT a.id AS display_name, b.id AS song_id, sum(a.weight * b.weight) AS product
    FROM asked a JOIN weights b USING (term) GROUP BY ALL)
SELECT display_name, {row_number_sql("display_name", "round(product, 9) DESC, song_id")} AS rank, song_id,
    artist, song, round(product, 6) AS cosine
FROM products JOIN corpus USING (song_id) QUALIFY rank <= 10
"""
