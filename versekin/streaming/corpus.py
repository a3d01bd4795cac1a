"""Streaming jobs that process lyrics deliveries, updates and deletes for the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from versekin.defaults import MAX_CHARS
from versekin.functions.names import NAME_COLUMNS
from versekin.functions.scores import cosine_to_euclidean, round_score
from versekin.functions.text import clean_text
from versekin.operators.changes import (
    VERSION_SCHEMA,
    changed_versions,
    faulty_changes,
    newest,
    original_versions,
    superseding,
)
from versekin.operators.corpus import clean_songs, prepare_corpus
from versekin.operators.shuffles import spread, filter_by_ids
from versekin.operators.sparse_search import SparseSearch
from versekin.operators.tfidf import ALL_DOCUMENTS_TERM, HashedModel, count_terms
from versekin.operators.totals import sum_by_key
from versekin.sources.csv_files import OK, split_records
from versekin.sources.releases import PublishedTables, new_release
from versekin.sources.tables import (
    CHANGES,
    DELIVERIES,
    FEATURES,
    SCHEMAS,
    SONGS,
    read_stop_words,
    read_table,
    write_table,
)
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
)
from versekin.streaming.runner import read_stream, start
from versekin.streaming.sink import SEED_BATCH, SinkTable


def _get_latest_lyrics(records: DataFrame) -> DataFrame:
    latest = F.max(struct("received_at", "file_id", "record_no", "text")).alias(
        "latest"
    )
    merged = records.groupBy(NAME_COLUMNS).agg(
        latest, F.sum("n_records").alias("n_records")
    )
    return merged.select(*NAME_COLUMNS, "latest.*", "n_records")


def _merge_term_counts(counts: DataFrame) -> DataFrame:
    return sum_by_key([counts], "term").filter("total != 0 OR df != 0")


CORPUS = SinkTable("corpus", VERSION_SCHEMA, ("song_id",), newest)
REJECTED_CHANGES = SinkTable(
    "rejected_changes",
    f"{SCHEMAS[CHANGES]}, fault string",
    ("change_id",),
    DataFrame.distinct,
)
TERM_COUNTS = SinkTable(
    "terms", "term string, total bigint, df bigint", ("term",), _merge_term_counts
)
MATCHES = SinkTable(
    "matches", "change_id bigint, rank int, similar_id bigint, distance double"
)
LYRICS = SinkTable(
    "lyrics",
    "artist string, song string, text string, file_id bigint, record_no int, n_records bigint, "
    "received_at timestamp",
    ("artist", "song"),
    _get_latest_lyrics,
)
REJECTED_RECORDS = SinkTable(
    "rejected_records",
    "file_id bigint, record_no int, artist string, song string, text string, status string",
)


def start_lyrics_ingest(
    deliveries: DataFrame, sink_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert records from incoming CSV files into ``LYRICS`` and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = checkpoint(split_records(spread(batch_df, "file_id")))
        valid_records = records.filter(col("status") == OK).withColumn(
            "n_records", lit(1)
        )
        LYRICS.merge(_get_latest_lyrics(valid_records), sink_dir, batch_id)
        REJECTED_RECORDS.merge(records.filter(col("status") != OK), sink_dir, batch_id)

    return start(deliveries, process_batch, sink_dir, interval)


def start_corpus_upsert(
    songs: DataFrame, changes: DataFrame, sink_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Seed ``CORPUS`` with the songs, merge incoming changes and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        CORPUS.merge(changed_versions(batch_df), sink_dir, batch_id)
        REJECTED_CHANGES.merge(faulty_changes(batch_df), sink_dir, batch_id)

    CORPUS.merge(original_versions(songs), sink_dir, SEED_BATCH)
    return start(changes, process_batch, sink_dir, interval)


def start_term_counts(
    songs: DataFrame,
    changes: DataFrame,
    stop_words: Sequence[str],
    sink_dir: str,
    interval: str | None = None,
    max_chars: int | None = None,
) -> StreamingQuery:
    """Update ``TERM_COUNTS`` by adding each changed song's new counts and subtracting its old ones.

    The ``ALL_DOCUMENTS_TERM`` row holds the song count, so TF-IDF weights can be recomputed from
    this table alone.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates, update_count = checkpoint_and_count(changed_versions(batch_df))
        existing = CORPUS.read(batch_df.sparkSession, sink_dir, before=batch_id)
        existing = checkpoint(
            filter_by_ids(existing, updates.select("song_id"), update_count)
        )
        added = superseding(updates, existing)
        removed = existing.join(added, "song_id", "left_semi")
        signed = added.selectExpr("*", "1 AS sign").union(removed.selectExpr("*", "-1"))
        counts = count_terms(clean_songs(signed, max_chars), stop_words, by=["sign"])
        deltas = counts.selectExpr("term", "sign * total AS total", "sign * df AS df")
        TERM_COUNTS.merge(_merge_term_counts(deltas), sink_dir, batch_id)
        CORPUS.merge(updates, sink_dir, batch_id)

    CORPUS.merge(original_versions(songs), sink_dir, SEED_BATCH)
    TERM_COUNTS.merge(
        count_terms(prepare_corpus(songs, max_chars), stop_words), sink_dir, SEED_BATCH
    )
    return start(changes, process_batch, sink_dir, interval)


def start_song_matches(
    songs: DataFrame,
    changes: DataFrame,
    stop_words: Sequence[str],
    sink_dir: str,
    interval: str | None = None,
    max_chars: int | None = None,
) -> StreamingQuery:
    """Append each upserted song's nearest neighbours in the corpus to ``MATCHES``.

    Weights and corpus vectors are fitted on the first run and reloaded on restart.
    """
    spark = songs.sparkSession
    if not PublishedTables(spark, sink_dir).has(FEATURES):
        corpus = prepare_corpus(songs).selectExpr(
            "song_id AS id", "song_id AS tag", "text"
        )
        model, vectors = HashedModel.fit_transform(
            corpus, stop_words, max_chars=max_chars
        )
        with new_release(spark, sink_dir) as release:
            model.save(spark, release)
            write_table(vectors.drop("counts"), release, FEATURES)
    model_tables = PublishedTables(spark, sink_dir)
    model = HashedModel.load(spark, model_tables.home_of(HashedModel.TABLE))
    features = model_tables.read(FEATURES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = SparseSearch.within_distance().matches(
            model.transform(batch_df), features
        )
        distance = round_score(cosine_to_euclidean(col("cosine")))
        matches = matches.withColumns({"change_id": col("id"), "distance": distance})
        MATCHES.merge(matches, sink_dir, batch_id)

    upserts = changes.filter("change_type = 'upsert'").dropna(
        subset=["song_id", "text"]
    )
    documents = upserts.select("change_id", "song_id", clean_text("text")).toDF(
        "id", "tag", "text"
    )
    return start(documents.dropDuplicates(["id"]), process_batch, sink_dir, interval)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming lyrics CSV files and keep the latest lyrics per artist and title."""
    sink_dir = output_dir or new_scratch_path(spark, "intake")
    start_lyrics_ingest(
        read_stream(spark, data_dir, DELIVERIES), sink_dir
    ).awaitTermination()
    return LYRICS.read(spark, sink_dir).drop("received_at")


def stream_corpus_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the change stream to the corpus, handling late, duplicate and out-of-order events."""
    sink_dir = output_dir or new_scratch_path(spark, "corpus")
    songs = read_table(spark, data_dir, SONGS)
    changes = read_stream(spark, data_dir, CHANGES)
    start_corpus_upsert(songs, changes, sink_dir).awaitTermination()
    return CORPUS.read(spark, sink_dir).drop("link", "changed_at")


def stream_term_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    max_chars: int | None = MAX_CHARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain term and document frequencies so weights can be refreshed without a full scan."""
    sink_dir = output_dir or new_scratch_path(spark, "terms")
    songs = read_table(spark, data_dir, SONGS)
    changes = read_stream(spark, data_dir, CHANGES)
    stop_words = read_stop_words(spark, data_dir)
    start_term_counts(
        songs, changes, stop_words, sink_dir, max_chars=max_chars
    ).awaitTermination()
    return TERM_COUNTS.read(spark, sink_dir).filter(col("term") != ALL_DOCUMENTS_TERM)


def stream_song_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    max_chars: int | None = MAX_CHARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Match incoming songs against the corpus so they have recommendations before retraining."""
    sink_dir = output_dir or new_scratch_path(spark, "arrivals")
    songs = read_table(spark, data_dir, SONGS)
    changes = read_stream(spark, data_dir, CHANGES)
    stop_words = read_stop_words(spark, data_dir)
    start_song_matches(
        songs, changes, stop_words, sink_dir, max_chars=max_chars
    ).awaitTermination()
    return MATCHES.read(spark, sink_dir)
