"""Graph jobs over the stored neighbour lists, with songs as nodes and recommendations as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, posexplode

from versekin.operators import graph
from versekin.operators.catalog import deduplicate_requests, resolve_display_names
from versekin.operators.pagerank import pagerank
from versekin.sources.tables import NEIGHBOURS, REQUESTS, read_table, read_vectors

PLAYLIST_LENGTH = 20


def neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the neighbour graph."""
    edges = read_table(spark, data_dir, NEIGHBOURS)
    return graph.assign_group_ids(graph.connected_components(edges), "component")


def neighbour_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities by label propagation, as candidates for themed collections."""
    edges = read_table(spark, data_dir, NEIGHBOURS)
    return graph.assign_group_ids(graph.propagate_labels(edges), "community")


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each song in the neighbour graph."""
    return pagerank(read_table(spark, data_dir, NEIGHBOURS))


def hops_to_top_song(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the shortest path length from each song to the most requested song in the graph."""
    edges = read_table(spark, model_dir or data_dir, NEIGHBOURS)
    requests = deduplicate_requests(
        read_table(spark, data_dir, REQUESTS), "display_name"
    )
    vectors = read_vectors(spark, model_dir or data_dir)
    request_counts = resolve_display_names(
        requests.groupBy("display_name").count(), vectors
    )
    songs = graph.get_nodes(edges)
    top_song = (
        songs.join(request_counts, "song_id", "left")
        .orderBy(desc("count"), "song_id")
        .limit(1)
    )
    return songs.join(graph.find_shortest_paths(edges, top_song), "song_id", "left")


def radio_playlists(
    spark: SparkSession, data_dir: str, *, length: int = PLAYLIST_LENGTH
) -> DataFrame:
    """Build a playlist from every song by following the best recommendation not yet played."""
    walks = graph.greedy_walks(read_table(spark, data_dir, NEIGHBOURS), length)
    playlist_entries = walks.select(
        "start_id", posexplode("path").alias("position", "song_id")
    )
    return playlist_entries.withColumn("position", col("position") + 1)
