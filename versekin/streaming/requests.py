"""Streaming jobs that serve and monitor requests, deduplicated by ``request_id``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    sequence,
    transform,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from versekin.defaults import NUM_NEIGHBOURS
from versekin.functions.times import period_start, shift_timestamp, utc_date
from versekin.operators.catalog import build_name_catalog
from versekin.operators.ordering import top_k
from versekin.operators.recommender import (
    LIVE,
    PRECOMPUTED,
    UNKNOWN,
    Recommender,
    route,
)
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.operators.totals import sum_by_key
from versekin.operators.visits import SESSION_GAP, sessionise
from versekin.sources.tables import REQUESTS, read_vectors
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
)
from versekin.streaming.runner import read_stream, start
from versekin.streaming.sink import (
    SinkTable,
    collect_epoch_days,
    make_upsert_table,
    with_batch_id,
    make_counter_table,
)

ANSWERS = SinkTable(
    "answers",
    "request_id bigint, song_id bigint, rank int, similar_id bigint, score int, served_by string",
)
UNANSWERED = SinkTable("unanswered", "request_id bigint, display_name string")
HOURLY_COUNTS = make_counter_table(
    "hours", {"hour_start": "timestamp"}, "n_precomputed", "n_live", "n_unknown"
)
LISTENERS = SinkTable("listeners", "day date, song_id bigint, visitor_id bigint")
DAILY_DEMAND = make_counter_table(
    "demand", {"day": "date", "song_id": "bigint"}, "n_requests", "n_visitors"
)
CHART = make_upsert_table(
    "chart",
    {"day": "date", "rank": "int"},
    "song_id bigint, n_requests bigint, n_visitors bigint",
)
VISITS = SinkTable(
    "visits", "day date, visitor_id bigint, requested_at timestamp, display_name string"
)
# Store one row per day a session spans, so it can be found from any of those day partitions.
SESSIONS = make_upsert_table(
    "sessions",
    {"day": "date", "visitor_id": "bigint", "started_at": "timestamp"},
    "ended_at timestamp, n_requests bigint, n_names bigint, absorbed boolean",
)


def start_serving(
    requests: DataFrame,
    recommender: Recommender,
    sink_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append recommendations to ``ANSWERS`` and unmatched requests to ``UNANSWERED``."""
    routes = checkpoint(recommender.routes())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        recommendations, unmatched = recommender.answer(batch_df, routes)
        ANSWERS.merge(recommendations, sink_dir, batch_id)
        UNANSWERED.merge(unmatched, sink_dir, batch_id)

    return start(
        _deduplicate_requests(requests.select("request_id", "display_name")),
        process_batch,
        sink_dir,
        interval,
    )


def start_serving_mix(
    requests: DataFrame,
    recommender: Recommender,
    sink_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count requests by hour and serving path in ``HOURLY_COUNTS``."""
    routes = checkpoint(recommender.routes().select("display_name", "served_by"))
    hour = period_start("requested_at", timedelta(hours=1)).alias("hour_start")
    serving_paths = (PRECOMPUTED, LIVE, UNKNOWN)
    counts = [
        count_if(col("served_by") == path).alias(f"n_{path}") for path in serving_paths
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        HOURLY_COUNTS.merge(
            route(batch_df, routes).groupBy(hour).agg(*counts), sink_dir, batch_id
        )

    return start(
        _deduplicate_requests(requests.dropna(subset=["requested_at"])),
        process_batch,
        sink_dir,
        interval,
    )


def start_trending(
    requests: DataFrame, songs: DataFrame, sink_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each day's most requested songs in ``CHART``.

    Counts never decrease, so only songs in the previous chart or the current batch need ranking.
    Each batch reads only the day partitions that its requests belong to.
    """
    catalog = checkpoint(build_name_catalog(songs).select("display_name", "song_id"))
    key_cols = ["day", "song_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        song_requests = skew_join(batch_df, catalog, ["display_name"]).withColumn(
            "day", utc_date("requested_at")
        )
        song_requests = checkpoint(
            song_requests.groupBy(*key_cols, "visitor_id").count()
        )
        days = collect_epoch_days(song_requests)

        seen_visitors = LISTENERS.read(spark, sink_dir, batch_id, days)
        new_visitors = song_requests.dropna().join(
            seen_visitors, [*key_cols, "visitor_id"], "left_anti"
        )
        LISTENERS.merge(new_visitors, sink_dir, batch_id)
        request_deltas = song_requests.selectExpr(*key_cols, "count AS n_requests")
        visitor_deltas = new_visitors.selectExpr(*key_cols, "1 AS n_visitors")
        DAILY_DEMAND.merge(
            sum_by_key([request_deltas, visitor_deltas], *key_cols), sink_dir, batch_id
        )

        updated_totals = DAILY_DEMAND.read(spark, sink_dir, days=days).join(
            song_requests.select(key_cols).distinct(), key_cols
        )
        previous_chart = CHART.read(spark, sink_dir, batch_id, days).select(
            updated_totals.columns
        )
        candidates = top_k(
            updated_totals.union(previous_chart), key_cols, [desc("n_requests")], 1
        )
        chart = top_k(
            candidates, ["day"], [desc("n_requests"), "song_id"], NUM_NEIGHBOURS
        )
        CHART.merge(with_batch_id(chart, batch_id), sink_dir, batch_id)

    return start(
        _deduplicate_requests(requests.dropna(subset=["requested_at"])),
        process_batch,
        sink_dir,
        interval,
    )


def start_sessions(
    requests: DataFrame, sink_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each visitor's browsing sessions in ``SESSIONS``.

    Each batch recomputes only the sessions it could affect and reads only their day partitions.
    If a late request moves a session's start earlier or merges it into a previous session, the
    old rows are marked ``absorbed`` as tombstones.
    """
    visitor_day_key = ["visitor_id", "day"]
    session_key = ["visitor_id", "day", "started_at"]

    def get_time_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bounds = F.min(start_col).alias("since"), F.max(end_col).alias("until")
        return df.groupBy(visitor_day_key).agg(*bounds)

    def explode_days(
        df: DataFrame, start_col: Column | str, end_col: Column | str
    ) -> DataFrame:
        epoch_days = sequence(
            unix_date(utc_date(start_col)), unix_date(utc_date(end_col))
        )
        return df.withColumn("day", explode(transform(epoch_days, date_from_unix_date)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        event_time = col("requested_at")
        batch_df = batch_df.withColumn("day", utc_date(event_time))
        VISITS.merge(batch_df, sink_dir, batch_id)
        batch_ranges, range_count = checkpoint_and_count(
            get_time_ranges(batch_df, "requested_at", "requested_at")
        )
        earliest = shift_timestamp("since", -SESSION_GAP)
        latest = shift_timestamp("until", SESSION_GAP)
        lookup_ranges = explode_days(batch_ranges, earliest, latest)
        existing = SESSIONS.read(
            spark, sink_dir, batch_id, collect_epoch_days(lookup_ranges)
        ).filter("NOT absorbed")
        affected = existing.join(
            broadcast_if_small(lookup_ranges, 3 * range_count), visitor_day_key
        )
        affected = affected.filter(
            (col("ended_at") >= earliest) & (col("started_at") <= latest)
        )
        affected = affected.select("visitor_id", "started_at", "ended_at").distinct()
        affected = explode_days(affected, "started_at", "ended_at")
        affected = checkpoint(affected.select(*session_key, "ended_at"))

        recompute_ranges, range_count = checkpoint_and_count(
            get_time_ranges(batch_ranges.union(affected), "since", "until")
        )
        visits = VISITS.read(spark, sink_dir, days=collect_epoch_days(recompute_ranges))
        visits = skew_join(
            visits, broadcast_if_small(recompute_ranges, range_count), visitor_day_key
        )
        recomputed = sessionise(
            visits.filter(event_time.between(col("since"), col("until")))
        )
        recomputed = explode_days(recomputed, "started_at", "ended_at")
        changes = recomputed.join(affected.select(session_key), session_key, "full")
        changes = changes.withColumn("absorbed", col("ended_at").isNull())
        SESSIONS.merge(with_batch_id(changes, batch_id), sink_dir, batch_id)

    valid_requests = requests.dropna(subset=["visitor_id", "requested_at"])
    return start(
        _deduplicate_requests(valid_requests), process_batch, sink_dir, interval
    )


def stream_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve incoming requests from precomputed recommendations, falling back to live search."""
    sink_dir = output_dir or new_scratch_path(spark, "serving")
    requests = read_stream(spark, data_dir, REQUESTS)
    recommender = Recommender.load(spark, model_dir or data_dir)
    start_serving(requests, recommender, sink_dir).awaitTermination()
    return ANSWERS.read(spark, sink_dir)


def stream_serving_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track hourly request counts by serving path: precomputed, live search or unknown song."""
    sink_dir = output_dir or new_scratch_path(spark, "mix")
    requests = read_stream(spark, data_dir, REQUESTS)
    recommender = Recommender.load(spark, model_dir or data_dir)
    start_serving_mix(requests, recommender, sink_dir).awaitTermination()
    resolved_count = col("n_live") + col("n_precomputed")
    return HOURLY_COUNTS.read(spark, sink_dir).withColumn(
        "live_share", try_divide("n_live", resolved_count)
    )


def stream_trending_songs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each day's ten most requested songs from the request stream."""
    sink_dir = output_dir or new_scratch_path(spark, "trending")
    requests = read_stream(spark, data_dir, REQUESTS)
    start_trending(
        requests, read_vectors(spark, model_dir or data_dir), sink_dir
    ).awaitTermination()
    return CHART.read(spark, sink_dir).drop("batch_id")


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each visitor's requests into sessions to measure browsing duration."""
    sink_dir = output_dir or new_scratch_path(spark, "sessions")
    start_sessions(read_stream(spark, data_dir, REQUESTS), sink_dir).awaitTermination()
    sessions = SESSIONS.read(spark, sink_dir).filter(
        col("day") == utc_date("started_at")
    )
    return sessions.filter("NOT absorbed").drop("day", "absorbed", "batch_id")


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.drop("received_at").dropDuplicates(["request_id"])
