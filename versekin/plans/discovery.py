"""Discovery jobs: cross-artist, diversified and personalised recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versekin.defaults import NUM_NEIGHBOURS
from versekin.functions.names import display_name
from versekin.functions.scores import round_score
from versekin.operators.catalog import (
    label_similar,
    requested_songs,
    resolve_display_names,
)
from versekin.operators.dense_scan import DenseScan, without_tag_exclusion
from versekin.operators.dense_search import exact_neighbours
from versekin.operators.diversity import diversify
from versekin.operators.profiles import get_dimensions, unit_profiles
from versekin.operators.recommender import live_lists, get_search_rows, tag_by_name
from versekin.operators.shuffles import skew_join
from versekin.sources.tables import REQUESTS, read_table, read_vectors
from versekin.sources.workspace import checkpoint

POOL_SIZE = 50
RELEVANCE_WEIGHT = 0.7


def recommend_other_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    model_dir: str | None = None,
) -> DataFrame:
    """For each requested song, recommend the ``k`` nearest songs by other artists, one per artist."""
    vectors = read_vectors(spark, model_dir or data_dir)
    songs = requested_songs(read_table(spark, data_dir, REQUESTS), vectors)
    catalog = vectors.selectExpr("song_id AS id", "xxhash64(artist) AS tag", "vector")
    neighbours = exact_neighbours(
        get_search_rows(songs, catalog), catalog, DenseScan(k, one_per_tag=True)
    )
    neighbours = _with_song_names(
        label_similar(neighbours.withColumnRenamed("id", "song_id"), vectors), vectors
    )
    return neighbours.select(
        "display_name", "rank", "similar_id", "similar_artist", "cosine"
    )


def diversified_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    pool_size: int = POOL_SIZE,
    relevance: float = RELEVANCE_WEIGHT,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend similar songs, reranked for diversity so that covers don't dominate the results."""
    vectors = read_vectors(spark, model_dir or data_dir)
    songs = requested_songs(read_table(spark, data_dir, REQUESTS), vectors)
    candidate_vectors = vectors.select(col("song_id").alias("similar_id"), "vector")
    candidates = skew_join(
        live_lists(songs, vectors, pool_size), candidate_vectors, ["similar_id"]
    )
    recommendations = _with_song_names(diversify(candidates, k, relevance), vectors)
    return recommendations.select("display_name", "rank", "similar_id", "cosine")


def visitor_recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend the ``k`` songs nearest to each visitor's profile vector, excluding past picks."""
    vectors = read_vectors(spark, model_dir or data_dir)
    catalog = tag_by_name(vectors)
    requests = (
        read_table(spark, data_dir, REQUESTS)
        .select("visitor_id", "display_name")
        .dropna()
    )
    picks = (
        resolve_display_names(requests, vectors)
        .select("visitor_id", col("song_id").alias("id"))
        .distinct()
    )
    picks = skew_join(checkpoint(picks), catalog, ["id"])
    profiles = unit_profiles(picks, "visitor_id", get_dimensions(vectors))
    excluded_tags = picks.select(col("visitor_id").alias("id"), "tag")
    return exact_neighbours(
        without_tag_exclusion(profiles), catalog, DenseScan(k), barred=excluded_tags
    ).select(
        col("id").alias("visitor_id"),
        "rank",
        "similar_id",
        round_score("cosine").alias("cosine"),
    )


def _with_song_names(recommendations: DataFrame, vectors: DataFrame) -> DataFrame:
    names = vectors.select("song_id", display_name().alias("display_name"))
    return recommendations.join(names, "song_id").withColumn(
        "cosine", round_score("cosine")
    )
