"""Train the hashed TF-IDF and LSA models and publish the serving tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, posexplode

from versekin import defaults
from versekin.functions.scores import cosine_to_euclidean, round_score
from versekin.functions.vectors import length
from versekin.operators.catalog import label_pairs
from versekin.operators.corpus import item_list, prepare_corpus
from versekin.operators.lsa import LsaModel
from versekin.operators.sampling import draw_sample
from versekin.operators.sparse_search import ARITY, SparseSearch
from versekin.operators.tfidf import HashedModel, Vocabulary
from versekin.plans.corpus import REJECTED_RECORDS, read_corpus
from versekin.sources.csv_files import OK, read_csv_records
from versekin.sources.releases import PublishedTables, new_release
from versekin.sources.tables import (
    ITEMS,
    NEIGHBOURS,
    VECTORS,
    columns_to_vector,
    read_stop_words,
    read_vectors,
    vector_to_columns,
    write_table,
)
from versekin.sources.workspace import (
    checkpoint_and_release_shuffle,
    new_scratch_path,
    scratch_scope,
    materialise,
)

log = logging.getLogger(__name__)

ORIGINS = "song_origins"

# Above this song count, one model saturates the cluster and concurrent builds only use more disk.
SIDE_BY_SIDE_SONGS = 2**16


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    ``sample_size`` limits precomputed neighbours to a sample; other songs fall back to live search.
    ``recall`` is the target recall of the neighbour lists; ``None`` requests an exact search.
    ``arity`` is the number of high-weight hash slots two songs must share to be a candidate pair.
    """

    max_chars: int | None = defaults.MAX_CHARS
    sample_size: int | None = None
    hash_slots: int = defaults.NUM_HASH_FEATURES
    max_distance: float = defaults.MAX_DISTANCE
    list_length: int = defaults.NUM_NEIGHBOURS
    recall: float | None = defaults.TARGET_RECALL
    vocabulary_size: int = defaults.VOCABULARY_SIZE
    dimensions: int = defaults.DIMENSIONS
    seed: int = defaults.SEED
    arity: int = ARITY


@dataclass(frozen=True)
class TrainingReport:
    """A training run's release path and its cleaned song, neighbour and vector row counts."""

    release: str
    n_cleaned: int
    n_neighbours: int
    n_vectorised: int


def with_distance(matches: DataFrame) -> DataFrame:
    """Rename ``id`` to ``song_id`` in search results and add the Euclidean ``distance``."""
    distance = round_score(cosine_to_euclidean(col("cosine")))
    return matches.withColumnRenamed("id", "song_id").withColumn("distance", distance)


@scratch_scope()
def write_neighbours(
    corpus: DataFrame,
    stop_words: Sequence[str],
    folder: str,
    settings: TrainingSettings,
) -> DataFrame:
    """Write the item and neighbour tables for a cleaned corpus, and return the neighbours."""
    if settings.sample_size is not None:
        corpus = draw_sample(corpus, "song_id", settings.sample_size, settings.seed)
    _, vectors = HashedModel.fit_transform(corpus, stop_words, settings.hash_slots)
    items = write_table(item_list(vectors).hint("rebalance"), folder, ITEMS)
    search = SparseSearch.within_distance(
        settings.max_distance, recall=settings.recall, arity=settings.arity
    )
    neighbours = search.neighbours(
        vectors.withColumnRenamed("song_id", "id"), settings.list_length
    )
    return write_table(
        label_pairs(with_distance(neighbours), items), folder, NEIGHBOURS
    )


def write_vectors(
    corpus: DataFrame,
    stop_words: Sequence[str],
    folder: str,
    settings: TrainingSettings,
) -> DataFrame:
    """Write the LSA model and vector table for a cleaned corpus, and return the vectors."""
    vocabulary = Vocabulary.fit(
        corpus, stop_words, settings.vocabulary_size, settings.max_chars
    )
    model, vectors = LsaModel.fit_transform(
        corpus, vocabulary, settings.dimensions, settings.seed
    )
    vectors = materialise(vectors)
    model.save(corpus.sparkSession, folder)
    wide_df = vector_to_columns(vectors.drop("kept_energy"), settings.dimensions)
    write_table(wide_df, folder, VECTORS)
    log.info(
        "Vectorised %d songs in %d dimensions",
        vectors.count(),
        len(model.singular_values),
    )
    return vectors


def train(
    songs: DataFrame,
    stop_words: Sequence[str],
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingReport:
    """Train both models on (song_id, artist, song, text) and publish their tables as one release.

    The new tables replace the old ones together, and only once all of them are complete.
    """
    with new_release(songs.sparkSession, model_dir) as release:
        return write_models(songs, stop_words, release, settings)


@scratch_scope()
def write_models(
    songs: DataFrame, stop_words: Sequence[str], folder: str, settings: TrainingSettings
) -> TrainingReport:
    """Build both models, deleting each model's intermediate tables as soon as it is written.

    For small corpora the builds run concurrently, so each uses the cluster while the other is
    between jobs.
    """
    corpus = materialise(prepare_corpus(songs, settings.max_chars))
    n_cleaned = corpus.count()

    @scratch_scope()
    def write_and_count(write_fn: Callable[..., DataFrame]) -> int:
        return write_fn(corpus, stop_words, folder, settings).count()

    with ThreadPoolExecutor(2 if n_cleaned <= SIDE_BY_SIDE_SONGS else 1) as pool:
        wrap_thread_target = inheritable_thread_target(songs.sparkSession)
        futures = [
            pool.submit(wrap_thread_target(write_and_count), write_fn)
            for write_fn in (write_neighbours, write_vectors)
        ]
        report = TrainingReport(
            folder, n_cleaned, *(future.result() for future in futures)
        )
    log.info("Trained %s", report)
    return report


def train_from_csv(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    stop_words: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingReport:
    """Train on a CSV file or folder, and publish the neighbour, item and vector tables.

    The release also includes each song's source file and record number, and the rejected records.
    """
    records = checkpoint_and_release_shuffle(read_csv_records(spark, csv_path))
    songs, rejected = (
        records.filter((col("status") == OK) == is_valid) for is_valid in (True, False)
    )
    origins = songs.select(
        "song_id", "file", "record_no", F.length("text").alias("text_length")
    )
    with new_release(spark, model_dir) as release:
        write_table(origins, release, ORIGINS)
        write_table(rejected.drop("song_id"), release, REJECTED_RECORDS)
        return write_models(songs, stop_words, release, settings)


def summarise_release(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return each published item with its neighbour count, nearest neighbour and vector norm."""
    tables = PublishedTables(spark, model_dir)
    neighbour_stats = (
        tables.read(NEIGHBOURS)
        .groupBy("song_id")
        .agg(
            count("*").cast("int").alias("n_neighbours"),
            min_by("similar_id", "rank").alias("nearest_id"),
            min_by("distance", "rank").alias("nearest_distance"),
        )
    )
    norms = columns_to_vector(tables.read(VECTORS)).select(
        "song_id", F.round(length("vector")).cast("int").alias("vector_length")
    )
    items = tables.read(ITEMS)
    summary = items.join(neighbour_stats, "song_id", "left").join(
        norms, "song_id", "left"
    )
    return summary.fillna({"n_neighbours": 0})


def build_neighbour_table(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = TrainingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute every song's approximate nearest neighbours using hashed TF-IDF."""
    corpus = read_corpus(spark, data_dir, settings.max_chars)
    stop_words = read_stop_words(spark, data_dir)
    with new_release(spark, output_dir or new_scratch_path(spark, "lists")) as release:
        return write_neighbours(corpus, stop_words, release, settings)


def build_exact_neighbour_table(
    spark: SparkSession,
    data_dir: str,
    *,
    max_chars: int | None = defaults.MAX_CHARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute every song's exact nearest neighbours, for use cases that need full recall."""
    settings = TrainingSettings(max_chars, recall=None)
    return build_neighbour_table(
        spark, data_dir, settings=settings, output_dir=output_dir
    )


def build_sampled_neighbour_table(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = defaults.SAMPLE_SIZE,
    seed: int = defaults.SEED,
    max_chars: int | None = defaults.MAX_CHARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute neighbours within a sample for a faster build; other songs use live search."""
    settings = TrainingSettings(max_chars, sample_size=size, seed=seed)
    return build_neighbour_table(
        spark, data_dir, settings=settings, output_dir=output_dir
    )


def build_lsa_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = TrainingSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Build an L2-normalised LSA vector for every song, for use in live search."""
    corpus = read_corpus(spark, data_dir, settings.max_chars)
    stop_words = read_stop_words(spark, data_dir)
    with new_release(
        spark, output_dir or new_scratch_path(spark, "vectors")
    ) as release:
        return write_vectors(corpus, stop_words, release, settings)


def import_wide_vectors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the wide vector table as one array per song, and return the exploded elements."""
    folder = output_dir or new_scratch_path(spark, "arrays")
    arrays = write_table(read_vectors(spark, data_dir), folder, "song_arrays")
    return arrays.select("song_id", posexplode("vector").alias("dim", "value"))
