"""Visitor sessions and song-to-song transitions derived from the request log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag

from versekin.functions.times import period_start, shift_timestamp
from versekin.operators.catalog import deduplicate_requests, resolve_display_names
from versekin.operators.ordering import number_rows
from versekin.operators.shuffles import skew_join

SESSION_GAP = timedelta(minutes=30)


def ordered_picks(requests: DataFrame, songs: DataFrame) -> DataFrame:
    """Resolve and deduplicate known visitors' requests, adding ``step`` in visitor and time order.

    Uses a global sort instead of a window because a crawler can heavily skew the log by visitor.
    """
    valid_requests = requests.dropna(subset=["visitor_id", "requested_at"])
    events = deduplicate_requests(
        resolve_display_names(valid_requests, songs),
        "visitor_id",
        "requested_at",
        "song_id",
    )
    return number_rows(events, ["visitor_id", "requested_at", "request_id"], "step")


def extract_moves(events: DataFrame) -> DataFrame:
    """Return visitor transitions between different songs: (song_id, next_id, left_at, arrived_at)."""
    sources = events.selectExpr(
        "step", "visitor_id", "song_id", "requested_at AS left_at"
    )
    targets = events.selectExpr(
        "step - 1 AS step",
        "visitor_id",
        "song_id AS next_id",
        "requested_at AS arrived_at",
    )
    transitions = sources.join(targets, ["step", "visitor_id"]).filter(
        "song_id != next_id"
    )
    return transitions.select("song_id", "next_id", "left_at", "arrived_at")


def count_moves(transitions: DataFrame, *group_cols: Column) -> DataFrame:
    """Count transitions per song pair, keyed like recommendations: (song_id, similar_id, n_moves)."""
    pairs = transitions.groupBy(
        "song_id", col("next_id").alias("similar_id"), *group_cols
    )
    return pairs.agg(count("*").alias("n_moves"))


def sessionise(requests: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each visitor's requests into sessions separated by more than ``gap`` of inactivity.

    Requests within one period of length ``gap`` always share a session. Pre-aggregating them limits
    the window input to one row per visitor and period, even for high-volume visitors.
    """
    requests = requests.withColumn("period", period_start("requested_at", gap))
    periods = requests.groupBy("visitor_id", "period").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    window = Window.partitionBy("visitor_id").orderBy("period")
    is_new_session = col("first_at") > shift_timestamp(lag("last_at").over(window), gap)
    session_ids = periods.withColumn("opens", is_new_session).select(
        "visitor_id", "period", count_if("opens").over(window).alias("session")
    )
    return (
        skew_join(requests, session_ids, ["visitor_id", "period"])
        .groupBy("visitor_id", "session")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            count("*").alias("n_requests"),
            count_distinct("display_name").alias("n_names"),
        )
        .drop("session")
    )
