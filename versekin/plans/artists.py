"""Artist-level analytics derived from lyrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from versekin.defaults import NUM_NEIGHBOURS, MAX_CHARS
from versekin.functions.scores import quantize, round_score
from versekin.functions.text import clean_text, extract_words, without_stop_words
from versekin.functions.vectors import dot, is_nonzero, length
from versekin.operators.attribution import ArtistClassifier
from versekin.operators.corpus import drop_incomplete
from versekin.operators.dense_scan import DenseScan
from versekin.operators.dense_search import exact_neighbours
from versekin.operators.ordering import top_k
from versekin.operators.profiles import get_dimensions, sum_vectors, unit_profiles
from versekin.operators.shuffles import skew_join, spread
from versekin.operators.tfidf import vector_entries
from versekin.plans.corpus import read_corpus
from versekin.plans.features import vocabulary_vectors
from versekin.sources.tables import (
    SONGS,
    read_stop_words,
    read_table,
    read_vectors,
    write_table,
)
from versekin.sources.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

# Hold out one in every N labelled songs, selected by id, to evaluate the classifier.
HOLD_OUT_EVERY = 5

# 2**13 registers: a standard error of about 1.1% in at most 8 KB per artist.
SKETCH_BITS = 13


def artist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohesion of each artist's songs and find their most and least typical song."""
    vectors = read_vectors(spark, data_dir)
    songs = vectors.filter(is_nonzero("vector"))
    means = sum_vectors(songs, "artist", get_dimensions(vectors)).select(
        "artist",
        transform("total", lambda x: x / col("n_songs")).alias("mean"),
        round_score(length("total") / col("n_songs")).alias("cohesion"),
    )
    scored = skew_join(songs, means, ["artist"]).withColumn(
        "fit", quantize(dot("vector", "mean"))
    )
    return scored.groupBy("artist").agg(
        count("*").alias("n_songs"),
        F.max("cohesion").alias("cohesion"),
        min_by("song_id", struct(-col("fit"), "song_id")).alias("typical_id"),
        min_by("song_id", struct("fit", "song_id")).alias("unusual_id"),
    )


def similar_artists(
    spark: SparkSession, data_dir: str, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each artist's ``k`` most similar artists based on the lyrics of all their songs."""
    vectors = read_vectors(spark, data_dir)
    profiles = unit_profiles(vectors, "artist", get_dimensions(vectors))
    profiles = checkpoint(profiles.withColumn("tag", xxhash64("id")))
    return exact_neighbours(profiles, profiles, DenseScan(k)).select(
        col("id").alias("artist"),
        "rank",
        col("similar_id").alias("similar_artist"),
        round_score("cosine").alias("cosine"),
    )


def artist_keywords(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    max_chars: int | None = MAX_CHARS,
) -> DataFrame:
    """Return each artist's top ``k`` terms by mean TF-IDF weight."""
    vocabulary, vectors = vocabulary_vectors(spark, data_dir, max_chars)
    song_counts = (
        drop_incomplete(read_table(spark, data_dir, SONGS)).groupBy("artist").count()
    )
    entries = vector_entries(vectors, "artist")
    totals = entries.groupBy("artist", "slot").agg(F.sum("weight").alias("total"))
    means = totals.join(song_counts, "artist").withColumn(
        "mean_weight", col("total") / col("count")
    )
    top_terms = top_k(
        means, ["artist"], [quantize(col("mean_weight")).desc(), "slot"], k
    )
    return vocabulary.name_slots(top_terms).select(
        "artist", "rank", "term", "mean_weight"
    )


def approx_artist_vocabulary(
    spark: SparkSession, data_dir: str, *, max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """Estimate the distinct term count per artist; the null-artist row holds the corpus total.

    Only HyperLogLog sketches are shuffled. The corpus estimate merges the per-artist sketches.
    """
    terms = without_stop_words(extract_words("text"), read_stop_words(spark, data_dir))
    song_terms = read_corpus(spark, data_dir, max_chars).select(
        "artist", terms.alias("terms")
    )
    song_terms = song_terms.withColumn("n_terms", size("terms")).select(
        "artist",
        "n_terms",
        posexplode_outer(array_distinct("terms")).alias("place", "term"),
    )
    is_first_term = coalesce("place", lit(0)) == 0
    artists = song_terms.groupBy("artist").agg(
        count_if(is_first_term).alias("n_songs"),
        F.sum(when(is_first_term, col("n_terms"))).alias("n_occurrences"),
        hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
    )
    artists = checkpoint(artists)
    corpus = artists.agg(
        lit(None),
        F.sum("n_songs"),
        F.sum("n_occurrences"),
        hll_union_agg("sketch", True),
    )
    estimated = artists.union(corpus).withColumn(
        "n_distinct", hll_sketch_estimate("sketch")
    )
    return estimated.drop("sketch").fillna(0)


def artist_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    max_chars: int | None = MAX_CHARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on lyrics and predict the artist of each uncredited or held-out song."""
    path = output_dir or new_scratch_path(spark, "attribution")
    songs = spread(
        read_table(spark, data_dir, SONGS).dropna(subset=["text"]), "song_id"
    )
    songs = songs.select(
        "song_id", _assign_split(), "artist", clean_text("text").alias("text")
    )
    training = songs.filter("role = 'training'")
    unseen = songs.filter("role != 'training'")
    ArtistClassifier.fit(training, read_stop_words(spark, data_dir), max_chars).save(
        spark, path
    )

    predictions = ArtistClassifier.load(spark, path).predict(unseen)
    predictions = write_table(predictions, path, "attributions")
    is_correct = (col("artist") == col("predicted_artist")).cast("double")
    n_held_out, accuracy = predictions.agg(count("artist"), avg(is_correct)).first()
    log.info("Accuracy on %d held-out songs: %s", n_held_out, accuracy)
    return predictions.select("song_id", "role", "predicted_artist")


def _assign_split() -> Column:
    return (
        when(col("artist").isNull(), "uncredited")
        .when(col("song_id") % HOLD_OUT_EVERY == 0, "held_out")
        .otherwise("training")
        .alias("role")
    )
