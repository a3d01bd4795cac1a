"""Data quality checks and summary metrics for the published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from versekin.defaults import NUM_NEIGHBOURS
from versekin.functions.names import NAME_COLUMNS
from versekin.functions.scores import round_score
from versekin.functions.vectors import constant_array, is_nonzero
from versekin.operators.catalog import deduplicate_requests, resolve_display_names
from versekin.operators.corpus import drop_incomplete
from versekin.operators.graph import get_nodes
from versekin.operators.ordering import closest_first, rank_within
from versekin.operators.recommender import Recommender, live_lists, with_cosines
from versekin.operators.shuffles import skew_join
from versekin.operators.totals import sum_by_key, summary_rows
from versekin.sources.releases import PublishedTables
from versekin.sources.tables import (
    NEIGHBOURS,
    REQUESTS,
    SONGS,
    VECTORS,
    validate_schema,
    columns_to_vector,
    read_table,
)
from versekin.sources.workspace import checkpoint

SWEEP_THRESHOLD_TENTHS = range(1, 12)
PERCENTILES = (5, 25, 50, 75, 95)


def artifact_audit(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report missing, orphaned or zero vectors, stale names and dangling neighbours before serving."""
    tables = PublishedTables(spark, model_dir or data_dir)
    wide_vectors, edges = (
        validate_schema(tables.read(name), name) for name in (VECTORS, NEIGHBOURS)
    )
    names = struct(*NAME_COLUMNS)
    songs = drop_incomplete(read_table(spark, data_dir, SONGS))
    songs = songs.select("song_id", names.alias("now"))
    vectors = columns_to_vector(wide_vectors).select(
        "song_id", names.alias("then"), is_nonzero("vector").alias("usable")
    )
    nodes = get_nodes(edges).withColumn("linked", lit(True))
    current_name = col("now")
    published_name = col("then")
    checks = {
        "no_vector": current_name.isNotNull() & published_name.isNull(),
        "orphan_vector": current_name.isNull() & published_name.isNotNull(),
        "renamed": current_name != published_name,
        "zero_vector": ~col("usable"),
        "dangling_neighbour": col("linked") & published_name.isNull(),
    }
    violations = array_compact(
        array(*(when(cond, name) for name, cond in checks.items()))
    )
    joined = songs.join(vectors, "song_id", "full").join(nodes, "song_id", "full")
    return joined.select("song_id", explode(violations).alias("problem"))


def rescore_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore and rerank each song's stored neighbours by dense-vector cosine similarity."""
    tables = Recommender.load(spark, data_dir)
    return with_cosines(tables.neighbours, tables.vectors).select(
        "song_id",
        "similar_id",
        "rank",
        round_score("cosine").alias("cosine"),
        rank_within(["song_id"], closest_first()).alias("new_rank"),
    )


def path_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each song's stored neighbours and its live search results."""
    tables = Recommender.load(spark, data_dir)
    stored = tables.neighbours.join(tables.vectors, "song_id", "left_semi")
    live = live_lists(tables.neighbours.filter("rank = 1"), tables.vectors)
    live = live.withColumnRenamed("rank", "live_rank")
    joined = stored.join(live, ["song_id", "similar_id"], "left")
    return joined.groupBy("song_id").agg(
        count("*").cast("int").alias("n_stored"),
        count("live_rank").cast("int").alias("n_shared"),
        (count_if((col("rank") == 1) & (col("live_rank") == 1)) > 0).alias(
            "same_first"
        ),
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    tenths: Sequence[int] = SWEEP_THRESHOLD_TENTHS,
) -> DataFrame:
    """Count the recommendations and neighbour lists retained at each tighter distance threshold."""
    same_artist = col("artist") == col("similar_artist")
    below_threshold = {t: col("distance") < t / 10 for t in tenths}
    counts_by_song = (
        read_table(spark, data_dir, NEIGHBOURS)
        .groupBy("song_id")
        .agg(
            *(count_if(below_threshold[t]).alias(f"kept_{t}") for t in tenths),
            *(
                count_if(below_threshold[t] & same_artist).alias(f"own_{t}")
                for t in tenths
            ),
        )
    )
    metrics = (
        {
            "tenths": lit(t),
            "n_pairs": F.sum(f"kept_{t}"),
            "n_served": count_if(col(f"kept_{t}") > 0),
            "n_full": count_if(col(f"kept_{t}") == NUM_NEIGHBOURS),
            "n_fallback": count_if(col(f"kept_{t}") == 0),
            "n_same_artist": F.sum(f"own_{t}"),
        }
        for t in tenths
    )
    return summary_rows(counts_by_song, metrics).fillna(0)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate neighbour distance percentiles at each rank, accurate to within 0.1 percentile."""
    rank_stats = (
        read_table(spark, data_dir, NEIGHBOURS)
        .groupBy("rank")
        .agg(
            count("*").alias("n_pairs"),
            percentile_approx("distance", [p / 100 for p in percents], 1000).alias(
                "distance"
            ),
            constant_array(percents, "int").alias("percent"),
        )
    )
    quantiles = rank_stats.select(
        "rank", "n_pairs", inline(arrays_zip("percent", "distance"))
    )
    return quantiles.select("rank", "percent", "n_pairs", "distance")


def neighbour_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node degrees in the neighbour graph to find hubs and never-recommended songs."""
    tables = Recommender.load(spark, data_dir)
    edges = tables.neighbours
    reverse_edges = edges.selectExpr(
        "similar_id AS song_id", "song_id AS similar_id", "1 AS n_mutual"
    )
    outgoing = edges.join(reverse_edges, ["song_id", "similar_id"], "left")
    outgoing = outgoing.selectExpr("song_id", "1 AS out_degree", "n_mutual")
    incoming = edges.groupBy(col("similar_id").alias("song_id")).agg(
        count("*").alias("in_degree"), count_distinct("artist").alias("n_artists")
    )
    degrees = sum_by_key(
        [tables.vectors.select("song_id"), outgoing, incoming], "song_id"
    )
    return degrees.select("song_id", "out_degree", "in_degree", "n_mutual", "n_artists")


def artist_exposure(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare each artist's request count with their impressions in the stored recommendations.

    Requests are pre-aggregated by name and used as weights to avoid a per-request join fan-out.
    """
    tables = Recommender.load(spark, model_dir or data_dir)
    requests = deduplicate_requests(
        read_table(spark, data_dir, REQUESTS), "display_name"
    )
    request_counts = resolve_display_names(
        requests.groupBy("display_name").count(), tables.vectors
    )
    artist_requests = request_counts.selectExpr("artist", "count AS n_requests")
    impressions = skew_join(tables.neighbours, request_counts, NAME_COLUMNS).selectExpr(
        "similar_artist AS artist",
        "count AS n_shown",
        "if(artist = similar_artist, count, 0) AS n_self",
    )
    artists = checkpoint(sum_by_key([artist_requests, impressions], "artist"))
    total_impressions = artists.agg(F.sum("n_shown")).first()[0] or 0
    return artists.withColumn(
        "shown_share", try_divide("n_shown", lit(total_impressions))
    )
