"""DuckDB reference queries for the feature extraction stages of both text models."""

from versekin.plans.shared_sql import (
    CORPUS,
    HASHED_WEIGHTS,
    SPLIT_TOKENS,
    TERM_WEIGHTS,
    WORDS,
    row_number_sql,
    hashed_tf_ctes,
    term_counts_ctes,
)

WHITESPACE_TOKENS = f"""
WITH {CORPUS}, split AS (SELECT song_id, {SPLIT_TOKENS} AS tokens FROM corpus)
SELECT song_id, {row_number_sql("song_id", "place")} AS position, token
FROM (SELECT song_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split)
WHERE token NOT IN (FROM stop_words)
"""

WORD_TOKENS = f"""
WITH {CORPUS}, split AS (SELECT song_id, {WORDS} AS terms FROM corpus)
SELECT song_id, {row_number_sql("song_id", "place")} AS position, term
FROM (SELECT song_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM split)
WHERE term NOT IN (FROM stop_words)
"""

HASHED_IDF = f"""
WITH {CORPUS}, {hashed_tf_ctes("corpus")}
SELECT slot, count(DISTINCT token) AS n_tokens, count(token) AS total, count(DISTINCT id) AS df,
    ln(((SELECT count(*) FROM corpus) + 1) / (count(DISTINCT id) + 1)) AS idf
FROM (SELECT range::INT AS slot FROM range(5000)) LEFT JOIN corpus_tokens USING (slot) GROUP BY slot
"""

HASHED_TFIDF = (
    f"WITH {HASHED_WEIGHTS} SELECT id AS song_id, slot, tf, weight FROM corpus_weights"
)

TOP_VOCABULARY = f"""
WITH {CORPUS}, {term_counts_ctes("corpus")}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS slot, total, df, idf
FROM corpus_counts WHERE place <= 5000
"""

VOCAB_TFIDF = (
    f"WITH {CORPUS}, {TERM_WEIGHTS} SELECT id AS song_id, term, tf, weight FROM weights"
)

VOCABULARY_COVERAGE = f"""
WITH {CORPUS}, {term_counts_ctes("corpus")}
SELECT size AS vocabulary_size,
    (SELECT count(*) FROM corpus_counts WHERE place <= size)::INT AS n_terms,
    (SELECT sum(total) FROM corpus_counts WHERE place <= size)
        / (SELECT sum(total) FROM corpus_counts) AS coverage,
    (SELECT count(*) FROM corpus) - (
        SELECT count(DISTINCT id) FROM corpus_terms JOIN corpus_counts USING (term)
        WHERE place <= size) AS n_empty_songs
FROM (VALUES (1000), (2000), (5000), (10000), (20000)) sizes(size)
"""
