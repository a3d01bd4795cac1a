"""DuckDB SQL for the expected output of the request streams after all input is processed."""

from versekin.plans.serving_sql import RECOMMEND
from versekin.plans.shared_sql import ROUTED, row_number_sql

_UTC_TIME = "make_timestamp(epoch_us(requested_at))"

ANSWERS = (
    f"SELECT request_id, song_id, rank, similar_id, score, served_by FROM ({RECOMMEND})"
)

HOURLY_SERVING_MIX = f"""
WITH {ROUTED}
SELECT date_trunc('hour', {_UTC_TIME}) AS hour_start,
    count(*) FILTER (served_by = 'precomputed') AS n_precomputed,
    count(*) FILTER (served_by = 'live') AS n_live,
    count(*) FILTER (served_by = 'unknown') AS n_unknown,
    n_live / nullif(n_live + n_precomputed, 0) AS live_share
FROM routed WHERE requested_at IS NOT NULL GROUP BY hour_start
"""

DAILY_CHART = f"""
WITH {ROUTED}, demand AS (
    SELECT {_UTC_TIME}::DATE AS day, song_id, count(*) AS n_requests,
        count(DISTINCT visitor_id) AS n_visitors
    FROM routed WHERE song_id IS NOT NULL AND requested_at IS NOT NULL GROUP BY ALL)
SELECT day, {row_number_sql("day", "n_requests DESC, song_id")} AS rank, song_id, n_requests, n_visitors
FROM demand QUALIFY rank <= 10
"""

VISITOR_SESSIONS = f"""
WITH visits AS (
    SELECT DISTINCT request_id, visitor_id, display_name, {_UTC_TIME} AS moment FROM song_requests
    WHERE visitor_id IS NOT NULL AND requested_at IS NOT NULL),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY visitor_id ORDER BY moment) AS gap
    FROM visits),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY visitor_id ORDER BY moment) AS session
    FROM gaps)
SELECT visitor_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_requests,
    count(DISTINCT display_name) AS n_names
FROM numbered GROUP BY visitor_id, session
"""
