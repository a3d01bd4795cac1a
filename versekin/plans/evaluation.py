"""Offline evaluation, reranking and model selection based on visitors' next picks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from versekin.defaults import NUM_NEIGHBOURS, TARGET_RECALL
from versekin.functions.scores import euclidean_to_cosine
from versekin.functions.times import to_microseconds
from versekin.functions.vectors import unit
from versekin.operators.lsa import LsaModel
from versekin.operators.ordering import number_rows
from versekin.operators.ranker import NextPickRanker, get_entries_with_pick_counts
from versekin.operators.recommender import LIVE, PRECOMPUTED, Recommender, live_lists
from versekin.operators.shuffles import skew_join
from versekin.operators.sparse_search import SparseSearch
from versekin.operators.tfidf import HashedModel, Vocabulary
from versekin.operators.totals import summary_rows
from versekin.operators.visits import count_moves, extract_moves, ordered_picks
from versekin.plans.corpus import read_corpus
from versekin.sources.tables import REQUESTS, read_stop_words, read_table, write_table
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_release_shuffle,
    new_scratch_path,
)

log = logging.getLogger(__name__)

PAIR_COLUMNS = ["song_id", "similar_id"]
TEST_PERIOD = timedelta(hours=96)


def next_pick_hit_rate(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the hit rate at k on visitors' next picks for the precomputed and live serving paths.

    Both use the same moves (song-to-song transitions): those whose source song has a stored list.
    """
    recommender = Recommender.load(spark, model_dir or data_dir)
    picks = ordered_picks(read_table(spark, data_dir, REQUESTS), recommender.vectors)
    precomputed_ids = recommender.neighbours.filter("rank = 1").select("song_id")
    moves = checkpoint(
        skew_join(
            count_moves(extract_moves(picks)), precomputed_ids, ["song_id"], "left_semi"
        )
    )
    source_ids = moves.select("song_id").distinct()
    neighbours_by_path = {
        PRECOMPUTED: recommender.neighbours,
        LIVE: live_lists(source_ids, recommender.vectors),
    }
    for path, neighbours in neighbours_by_path.items():
        moves = moves.join(
            neighbours.select(*PAIR_COLUMNS, col("rank").alias(path)),
            PAIR_COLUMNS,
            "left",
        )
    metric_exprs = (
        {
            "served_by": lit(path),
            "k": lit(k),
            "n_moves": F.sum("n_moves"),
            "n_hits": F.sum(when(col(path) <= k, col("n_moves"))),
        }
        for path, k in product(neighbours_by_path, range(1, NUM_NEIGHBOURS + 1))
    )
    counts = summary_rows(moves, metric_exprs).fillna(0)
    return counts.withColumn("hit_rate", try_divide("n_hits", "n_moves"))


def next_pick_ranker(
    spark: SparkSession,
    data_dir: str,
    *,
    test_period: timedelta = TEST_PERIOD,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a ranker on visitors' next picks and use it to rerank each stored neighbour list.

    The last ``test_period`` of the request log is held out from training and used to report the
    mean reciprocal rank of the picked entries before and after reranking.
    """
    ranker_dir = output_dir or new_scratch_path(spark, "ranker")
    recommender = Recommender.load(spark, model_dir or data_dir)
    picks = ordered_picks(read_table(spark, data_dir, REQUESTS), recommender.vectors)
    requested_at = col("requested_at")
    test_start = _last_period_start(picks, test_period)

    entries = checkpoint(
        get_entries_with_pick_counts(
            recommender, picks.filter(requested_at < test_start)
        )
    )
    ranker = NextPickRanker.fit(entries)
    ranker.save(spark, ranker_dir)
    reranked = write_table(ranker.reorder(entries), ranker_dir, "reordered_lists")

    test_moves = count_moves(
        extract_moves(picks.filter(requested_at >= test_start))
    ).join(reranked, PAIR_COLUMNS)
    mrr_exprs = (
        expr(f"sum(n_moves / {rank_col}) / sum(n_moves)")
        for rank_col in ("rank", "new_rank")
    )
    log.info(
        "Mean reciprocal rank over %s test moves: %s as stored, %s reordered",
        *test_moves.agg(F.sum("n_moves"), *mrr_exprs).first(),
    )
    return reranked


def model_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_sizes: Sequence[int] = (2000, 5000),
    dimensions: Sequence[int] = (50, 100),
    thresholds: Sequence[float] = (1.0, 1.1, 1.2),
    test_period: timedelta = TEST_PERIOD,
    max_chars: int | None = None,
) -> DataFrame:
    """Grid search vocabulary size, dimensions and distance threshold against visitors' next picks.

    Scoring mirrors serving: a song's stored list is used if any neighbour is within the threshold,
    and live search otherwise. The ``chosen`` configuration (``rank`` 1) has the best mean reciprocal
    rank; ties go to the cheaper model. ``recent_hit_rate`` covers only the last ``test_period``, to
    show whether the choice still holds for recent traffic.

    Configurations share computation: a stricter threshold keeps a prefix of the loosest threshold's
    lists, and smaller models use the leading terms or dimensions of the largest fit.
    """
    corpus = read_corpus(spark, data_dir, max_chars)
    stop_words = read_stop_words(spark, data_dir)
    _, hashed_vectors = HashedModel.fit_transform(corpus, stop_words)
    picks = ordered_picks(read_table(spark, data_dir, REQUESTS), hashed_vectors)
    is_recent = col("left_at") >= _last_period_start(picks, test_period)
    moves = count_moves(extract_moves(picks), is_recent.alias("recent"))
    moves = checkpoint_and_release_shuffle(
        _with_stored_ranks(moves, hashed_vectors, max(thresholds))
    )
    fallback_ids = (
        moves.filter(~_has_stored_list(min(thresholds))).select("song_id").distinct()
    )

    vocabulary = Vocabulary.fit(corpus, stop_words, max(vocabulary_sizes))
    results = []
    for vocabulary_size in vocabulary_sizes:
        _, vectors = LsaModel.fit_transform(
            corpus, vocabulary.cut_to(vocabulary_size), max(dimensions)
        )
        for n_dims in dimensions:
            truncated_vector = unit(F.slice("vector", 1, n_dims)).cast("array<float>")
            live_neighbours = live_lists(
                fallback_ids, checkpoint(vectors.withColumn("vector", truncated_vector))
            )
            ranked = moves.join(
                live_neighbours.selectExpr(*PAIR_COLUMNS, "rank AS live_rank"),
                PAIR_COLUMNS,
                "left",
            )
            param_cols = [
                lit(vocabulary_size).alias("vocabulary_size"),
                lit(n_dims).alias("dimensions"),
            ]
            metrics = summary_rows(ranked, map(_serving_metrics, thresholds))
            results.append(
                checkpoint_and_release_shuffle(metrics.select(*param_cols, "*"))
            )
    order_by = [
        desc("mean_reciprocal_rank"),
        "vocabulary_size",
        "dimensions",
        desc("threshold"),
    ]
    ranking = number_rows(reduce(DataFrame.unionByName, results), order_by, "rank")
    return ranking.withColumns(
        {"rank": col("rank").cast("int"), "chosen": col("rank") == 1}
    )


def _last_period_start(picks: DataFrame, period: timedelta) -> Column:
    latest_micros = picks.agg(F.max(unix_micros("requested_at"))).first()[0] or 0
    return timestamp_micros(lit(latest_micros - to_microseconds(period)))


def _with_stored_ranks(
    moves: DataFrame, hashed_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Build neighbour lists and add each move's ``rank``, ``cosine`` and its list's ``best_cosine``."""
    search = SparseSearch.within_distance(threshold, recall=TARGET_RECALL)
    neighbours = search.neighbours(hashed_vectors.withColumnRenamed("song_id", "id"))
    neighbours = checkpoint(neighbours.withColumnRenamed("id", "song_id"))
    best_cosines = neighbours.filter("rank = 1").selectExpr(
        "song_id", "cosine AS best_cosine"
    )
    return skew_join(
        moves.join(neighbours, PAIR_COLUMNS, "left"), best_cosines, ["song_id"], "left"
    )


def _has_stored_list(threshold: float) -> Column:
    return coalesce(col("best_cosine") > euclidean_to_cosine(threshold), lit(False))


def _serving_metrics(threshold: float) -> dict[str, Column]:
    stored_rank = when(col("cosine") > euclidean_to_cosine(threshold), col("rank"))
    rank = when(_has_stored_list(threshold), stored_rank).otherwise(col("live_rank"))
    n_moves = col("n_moves")

    def weighted_mean(value: Column, weight: Column = n_moves) -> Column:
        return F.round(
            F.sum(zeroifnull(value.cast("double")) * weight) / F.sum(weight), 9
        )

    return {
        "threshold": lit(float(threshold)),
        "n_moves": zeroifnull(F.sum(n_moves)),
        "stored_share": weighted_mean(_has_stored_list(threshold)),
        "hit_rate": weighted_mean(rank.isNotNull()),
        "recent_hit_rate": weighted_mean(
            rank.isNotNull(), when(col("recent"), n_moves)
        ),
        "mean_reciprocal_rank": weighted_mean(1 / rank),
    }
