"""Individual training and serving steps, runnable in isolation to inspect their output.

The tokenisation steps here read the full lyrics, so they also show what truncation would drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    desc,
    lit,
    posexplode,
)

from versekin.defaults import NUM_NEIGHBOURS, SAMPLE_SIZE, SEED
from versekin.functions.names import NAME_COLUMNS, display_name
from versekin.functions.scores import cosine_distance, match_score, round_score
from versekin.functions.text import (
    extract_words,
    split_at_whitespace,
    without_stop_words,
)
from versekin.functions.vectors import constant_array, dot, unit
from versekin.operators.catalog import (
    deduplicate_requests,
    label_pairs,
    requested_songs,
    resolve_display_names,
)
from versekin.operators.corpus import REQUIRED_COLUMNS, drop_incomplete, item_list
from versekin.operators.lsa import project, truncated_svd
from versekin.operators.ordering import closest_first, number_rows, rank_within, top_k
from versekin.operators.recommender import Recommender, with_cosines, with_stored_scores
from versekin.operators.sampling import draw_sample
from versekin.operators.shuffles import skew_join
from versekin.operators.sparse_search import SparseSearch
from versekin.operators.tfidf import (
    HashedModel,
    Vocabulary,
    count_hashed,
    hashed_tokens,
    vector_entries,
)
from versekin.plans.corpus import read_corpus
from versekin.plans.training import with_distance
from versekin.sources.tables import (
    NEIGHBOURS,
    REQUESTS,
    SONGS,
    publish_table,
    read_stop_words,
    read_table,
    read_vectors,
    vector_to_columns,
)
from versekin.sources.workspace import checkpoint, new_scratch_path


def get_complete_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that have an artist, a title and lyrics."""
    return drop_incomplete(read_table(spark, data_dir, SONGS)).select(
        "song_id", *REQUIRED_COLUMNS
    )


def assign_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive 1-based item IDs to the complete songs, in source order."""
    return number_rows(get_corpus_items(spark, data_dir), ["song_id"], "item_id")


def sample_songs(
    spark: SparkSession, data_dir: str, *, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return the deterministic training sample used by the sampled build, including lyrics."""
    return draw_sample(get_complete_songs(spark, data_dir), "song_id", size, seed)


def get_corpus_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, artist and title of every complete song."""
    return item_list(get_complete_songs(spark, data_dir))


def strip_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the lyrics of complete songs."""
    return read_corpus(spark, data_dir, max_chars=None).select("song_id", "text")


def tokenize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise lyrics on whitespace, keeping stop words."""
    tokens = posexplode(split_at_whitespace("text")).alias("offset", "token")
    return strip_lyrics(spark, data_dir).select("song_id", tokens)


def extract_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract words from the lyrics, keeping stop words."""
    words = posexplode(extract_words("text")).alias("offset", "term")
    return strip_lyrics(spark, data_dir).select("song_id", words)


def extract_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's words with stop words removed."""
    content_words = without_stop_words(
        extract_words("text"), read_stop_words(spark, data_dir)
    )
    return strip_lyrics(spark, data_dir).select(
        "song_id", array_join(content_words, " ").alias("words")
    )


def compute_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's term frequency per hash slot."""
    return compute_normalised_hashed_tf(spark, data_dir).drop("weight")


def compute_normalised_hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's L2-normalised hashed term frequencies, without IDF weighting."""
    tokens = hashed_tokens(read_stop_words(spark, data_dir))
    counts = count_hashed(strip_lyrics(spark, data_dir), tokens)
    return vector_entries(counts.withColumn("weights", unit("counts")), "song_id")


def compute_unnormalised_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's hashed TF-IDF weights, without normalisation."""
    texts = strip_lyrics(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    model, vectors = HashedModel.fit_transform(texts, stop_words)
    idf = constant_array(model.idf, "double")[col("slot")]
    return vector_entries(vectors, "song_id").withColumn("weight", col("tf") * idf)


def compute_lsa_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project songs onto the top singular vectors of the TF-IDF matrix, without normalisation."""
    texts = strip_lyrics(spark, data_dir)
    vocabulary = Vocabulary.fit(texts, read_stop_words(spark, data_dir))
    tfidf = checkpoint(vocabulary.transform(texts))
    components, _ = truncated_svd(tfidf, len(vocabulary))
    return tfidf.select("song_id", project(components).alias("coordinates"))


def convert_embeddings_to_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "embeddings",
    column: str = "embedding",
) -> DataFrame:
    """Convert external array embeddings to the wide format (f0, f1, ...) used for serving."""
    vectors = read_table(spark, data_dir, table).withColumnRenamed(column, "vector")
    max_dimensions = vectors.agg(F.max(array_size("vector"))).first()[0]
    return vector_to_columns(vectors.dropna(subset=["vector"]), max_dimensions or 0)


def assemble_array_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the vector table's feature columns into one array per song."""
    return read_vectors(spark, data_dir)


def write_neighbours_sorted_by_name(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the neighbour table sorted by name, so single-song lookups can skip most files."""
    sorted_neighbours = read_table(spark, data_dir, NEIGHBOURS).orderBy(
        *NAME_COLUMNS, "song_id", "rank"
    )
    return publish_table(
        sorted_neighbours, output_dir or new_scratch_path(spark, "sorted"), NEIGHBOURS
    )


def load_published_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song in the published vector table with its precomputed neighbour count."""
    recommender = Recommender.load(spark, data_dir)
    neighbour_counts = recommender.neighbours.groupBy("song_id").agg(
        count("*").alias("n_neighbours")
    )
    return (
        item_list(recommender.vectors)
        .join(neighbour_counts, "song_id", "left")
        .fillna(0)
    )


def get_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of each song in the vector table."""
    return read_vectors(spark, data_dir).select(
        "song_id", display_name().alias("display_name")
    )


def get_distinct_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct display names in code-point order."""
    return (
        get_display_names(spark, data_dir)
        .select("display_name")
        .distinct()
        .orderBy("display_name")
    )


def resolve_requested_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested display name to the first matching song."""
    return requested_songs(
        read_table(spark, data_dir, REQUESTS), read_vectors(spark, data_dir)
    )


def get_requested_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the precomputed neighbours of every requested artist and title."""
    neighbours = read_table(spark, data_dir, NEIGHBOURS)
    matched = skew_join(
        neighbours, resolve_requested_songs(spark, data_dir), NAME_COLUMNS, "left_semi"
    )
    return matched.select(neighbours.columns)


def get_sorted_requested_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested songs' precomputed neighbours in display order."""
    return get_requested_neighbours(spark, data_dir).orderBy(
        *NAME_COLUMNS, "rank", "song_id"
    )


def rerank_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each song's precomputed neighbours by distance, breaking ties by ID."""
    rank = rank_within(["song_id"], ["distance", "similar_id"]).alias("rank")
    return read_table(spark, data_dir, NEIGHBOURS).select(
        "song_id", "similar_id", "distance", rank
    )


def get_top_reverse_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """For each recommended song, return the ``k`` nearest songs that list it as a neighbour."""
    pairs = read_table(spark, data_dir, NEIGHBOURS).select(
        "similar_id", "song_id", "distance"
    )
    return top_k(pairs, ["similar_id"], ["distance", "song_id"], k)


def refresh_neighbour_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the artist and title of both songs in each neighbour pair from the current corpus."""
    neighbours = read_table(spark, data_dir, NEIGHBOURS)
    pairs = neighbours.select("song_id", "similar_id", "distance", "rank")
    return label_pairs(pairs, get_corpus_items(spark, data_dir))


def exclude_same_name_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out precomputed neighbours with the same artist and title, as live search does."""
    neighbours = read_table(spark, data_dir, NEIGHBOURS)
    return neighbours.filter("artist != similar_artist OR song != similar_song")


def find_neighbours_excluding_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours by full lyrics, excluding self-matches but allowing duplicates."""
    texts = strip_lyrics(spark, data_dir).withColumnRenamed("song_id", "id")
    _, vectors = HashedModel.fit_transform(texts, read_stop_words(spark, data_dir))
    return with_distance(SparseSearch.within_distance().neighbours(vectors)).drop(
        "cosine"
    )


def convert_distances_to_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each precomputed Euclidean distance to the equivalent cosine similarity."""
    scored = with_stored_scores(read_table(spark, data_dir, NEIGHBOURS))
    return scored.select("song_id", "similar_id", "distance", "cosine")


def compute_live_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine distance that live search would report for each precomputed pair."""
    recommender = Recommender.load(spark, data_dir)
    distance = round_score(cosine_distance(col("cosine"))).alias("distance")
    return with_cosines(recommender.neighbours, recommender.vectors).select(
        "song_id", "similar_id", distance
    )


def compute_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored and live match scores (0 to 100) for each precomputed pair."""
    recommender = Recommender.load(spark, data_dir)
    stored_scores = with_stored_scores(recommender.neighbours)
    stored_scores = stored_scores.select(
        "song_id", "similar_id", col("score").alias("stored_score")
    )
    scored = with_cosines(stored_scores, recommender.vectors)
    return scored.withColumn("live_score", match_score(col("cosine"))).drop("cosine")


def compute_top_song_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole catalog against the most requested song, in one pass without a shuffle."""
    vectors = read_vectors(spark, data_dir)
    requests = deduplicate_requests(
        read_table(spark, data_dir, REQUESTS), "display_name"
    )
    request_counts = resolve_display_names(
        requests.groupBy("display_name").count(), vectors
    )
    top_song = (
        request_counts.orderBy(desc("count"), "song_id")
        .limit(1)
        .join(vectors, "song_id")
        .first()
    )
    cosine = dot(
        "vector", constant_array(top_song.vector if top_song else [], "double")
    ).alias("cosine")
    scored = vectors.select(col("song_id").alias("similar_id"), cosine)
    return scored.filter(lit(top_song is not None))


def rank_top_song_matches(
    spark: SparkSession, data_dir: str, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Rank the top ``k`` matches for the most requested song, including the song itself."""
    top_matches = (
        compute_top_song_cosines(spark, data_dir).orderBy(*closest_first()).limit(k)
    )
    return number_rows(top_matches, closest_first(), "rank")
