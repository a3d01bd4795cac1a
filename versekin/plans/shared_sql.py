"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries.

They implement the definitions directly with brute-force, all-pairs comparisons, so they are only
suitable for small tables.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]"
STRIPPED = (
    f"regexp_replace(text, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
CLEANED = f"substring({STRIPPED}, 1, 2000)"
COMPLETE = "artist IS NOT NULL AND song IS NOT NULL AND text IS NOT NULL"

SPLIT_TOKENS = (
    r"string_split_regex(regexp_replace(lower(text), '[\s\x0b]+$', ''), '[\s\x0b]')"
)
WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"

CORPUS = f"""corpus AS (
    SELECT song_id, song_id AS id, artist, song, {CLEANED} AS text FROM songs WHERE {COMPLETE})"""

VECTORS = f"""vectors AS (
    SELECT song_id, artist, song, [{", ".join(f"f{i}" for i in range(100))}]::DOUBLE[] AS v
    FROM song_vectors)"""

NAMES = """names AS (
    SELECT artist || ' - ' || song AS display_name, song_id, artist, song FROM song_vectors
    QUALIFY row_number() OVER (PARTITION BY artist || ' - ' || song ORDER BY song_id) = 1)"""

REQUESTED = f"""{NAMES}, requested AS (
    SELECT * FROM names WHERE display_name IN (SELECT display_name FROM song_requests))"""

ROUTED = f"""{NAMES}, routed AS (
    SELECT r.*, n.song_id, n.artist, n.song,
        CASE WHEN n.song_id IS NULL THEN 'unknown'
             WHEN EXISTS (FROM song_neighbours s WHERE s.artist = n.artist AND s.song = n.song)
             THEN 'precomputed' ELSE 'live' END AS served_by
    FROM (SELECT DISTINCT * FROM song_requests) r LEFT JOIN names n USING (display_name))"""

MOVES = f"""{ROUTED}, moves AS (
    SELECT song_id,
        lead(song_id) OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS similar_id
    FROM routed WHERE song_id IS NOT NULL AND visitor_id IS NOT NULL AND requested_at IS NOT NULL
    QUALIFY song_id <> similar_id)"""

LATEST_CHANGES = """winners AS (
    SELECT * FROM song_changes
    WHERE song_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGED = f"""{LATEST_CHANGES}, merged AS (
    SELECT song_id, artist, song, link, text, NULL::BIGINT AS change_id
    FROM songs ANTI JOIN winners USING (song_id)
    UNION ALL
    SELECT song_id, artist, song, link, text, change_id FROM winners WHERE change_type = 'upsert'),
new_corpus AS (SELECT song_id AS id, {CLEANED} AS text FROM merged WHERE {COMPLETE})"""


def score(cosine: str) -> str:
    """Return SQL that converts a cosine similarity to a match score from 0 to 100."""
    return f"least(100, greatest(0, trunc(round(100 * ({cosine}), 3))))::INT"


def row_number_sql(partition_by: str, order_by: str) -> str:
    """Return SQL for the 1-based row number within a window partition."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def term_counts_ctes(table: str) -> str:
    """Build ``<table>_terms`` (id, term, tf) and ``<table>_counts`` (term, total, df, idf, place)."""
    return f"""{table}_terms AS (
    SELECT id, term, count(*)::INT AS tf FROM (SELECT id, unnest({WORDS}) AS term FROM {table})
    WHERE term NOT IN (FROM stop_words) GROUP BY ALL),
{table}_counts AS (
    SELECT term, sum(tf)::BIGINT AS total, count(*) AS df,
        1 + ln(((SELECT count(*) FROM {table}) + 1) / (count(*) + 1)) AS idf,
        row_number() OVER (ORDER BY sum(tf) DESC, term) AS place
    FROM {table}_terms GROUP BY term)"""


def hashed_tf_ctes(table: str) -> str:
    """Build ``<table>_tokens`` (id, token, slot) and ``<table>_slots`` (id, slot, tf) with MurmurHash3."""

    def mul32(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT % 4294967296)::UBIGINT"

    def rotl32(value: str, bits: int) -> str:
        return f"(({value} << {bits}) % 4294967296 + ({value} >> {32 - bits}))::UBIGINT"

    def mix_block(block: str) -> str:
        return mul32(rotl32(mul32(block, 0xCC9E2D51), 15), 0x1B873593)

    block_hex = " || ".join(
        f"substring(digits, 8 * i + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    hash_update = (
        f"(({mul32(rotl32('xor(h, k)', 13), 5)} + {0xE6546B64}) % 4294967296)::UBIGINT"
    )
    return f"""{table}_split AS (
    SELECT * FROM (SELECT id, unnest({SPLIT_TOKENS}) AS token FROM {table})
    WHERE token NOT IN (FROM stop_words)),
{table}_mixed AS (
    SELECT token, size, list_transform(
        list_transform(range(size // 4 + 1), lambda i: ('0x' || {block_hex})::UBIGINT),
        lambda w: {mix_block("w")}) AS words
    FROM (SELECT DISTINCT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits
          FROM {table}_split)),
{table}_folded AS (
    SELECT token, xor(xor(list_reduce([42::UBIGINT] || words[1:size // 4], lambda h, k: {hash_update}),
        words[-1]), size::UBIGINT) AS h0
    FROM {table}_mixed),
{table}_hashes AS (
    SELECT token, {mul32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1,
        {mul32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2, xor(h2, h2 >> 16)::BIGINT AS h3,
        (((h3 - (h3 >> 31) * 4294967296) % 5000 + 5000) % 5000)::INT AS slot
    FROM {table}_folded),
{table}_tokens AS (SELECT id, token, slot FROM {table}_split JOIN {table}_hashes USING (token)),
{table}_slots AS (SELECT id, slot, count(*)::INT AS tf FROM {table}_tokens GROUP BY ALL)"""


def hashed_tfidf_ctes(table: str) -> str:
    """Build ``<table>_weights`` (id, slot, tf, weight), using document frequencies from ``corpus``."""
    return f"""{hashed_tf_ctes(table)}, {table}_weights AS (
    SELECT id, slot, tf,
        coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY id)), 0), 0) AS weight
    FROM (SELECT *, tf * ln(((SELECT count(*) FROM corpus) + 1) / (coalesce(df, 0) + 1)) AS raw
          FROM {table}_slots
          LEFT JOIN (SELECT slot, count(*) AS df FROM corpus_slots GROUP BY slot) USING (slot)))"""


def close_pairs(left: str, right: str) -> str:
    """Build ``close`` (id, similar_id, cosine, squared, distance): hashed pairs with distance < 1.1."""
    return f"""close AS (
    SELECT a.id, b.id AS similar_id, sum(a.weight * b.weight) AS cosine,
        greatest(0, 2 - 2 * cosine) AS squared, round(sqrt(squared), 6) AS distance
    FROM {left}_weights a JOIN {right}_weights b USING (slot)
    GROUP BY a.id, b.id HAVING sqrt(squared) < 1.1)"""


def live_lists(table: str, k: int = 10) -> str:
    """Build ``live``: the ``k`` nearest songs with a different name for each song_id in ``table``."""
    return f"""{VECTORS}, live AS (
    SELECT q.song_id, q.artist, q.song, c.song_id AS similar_id, c.artist AS similar_artist,
        c.song AS similar_song, list_dot_product(q.v, c.v) AS cosine,
        {row_number_sql("q.song_id", "round(cosine, 9) DESC, c.song_id")} AS rank
    FROM vectors q JOIN vectors c ON q.artist <> c.artist OR q.song <> c.song
    WHERE q.song_id IN (SELECT song_id FROM {table}) QUALIFY rank <= {k})"""


def profile_vectors_ctes(table: str) -> str:
    """Build ``profiles`` (id, v): the L2-normalised sum of the vectors ``v`` per id in ``table``."""
    return f"""profiles AS (
    SELECT id, list(total / norm ORDER BY dim) AS v
    FROM (SELECT id, dim, sum(x) AS total, sqrt(sum(sum(x) ** 2) OVER (PARTITION BY id)) AS norm
          FROM (SELECT id, unnest(v) AS x, generate_subscripts(v, 1) AS dim FROM {table})
          GROUP BY id, dim)
    WHERE norm >= 1e-12 GROUP BY id)"""


HASHED_WEIGHTS = f"{CORPUS}, {hashed_tfidf_ctes('corpus')}"

TERM_WEIGHTS = f"""{term_counts_ctes("corpus")}, weights AS (
    SELECT id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT id, term, tf, (1 + ln(tf)) * idf AS raw
          FROM corpus_terms JOIN corpus_counts USING (term) WHERE place <= 5000))"""

DISTANCE_RANK = row_number_sql("close.id", "round(squared, 9), similar_id")
