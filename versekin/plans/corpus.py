"""Jobs that ingest, clean and profile the lyrics corpus before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha2, shiftleft, unhex, when

from versekin.defaults import MAX_CHARS, SAMPLE_SIZE, SEED
from versekin.functions.names import display_name
from versekin.functions.text import strip
from versekin.operators.corpus import (
    REQUIRED_COLUMNS,
    clean_songs,
    drop_incomplete,
    is_complete,
    item_list,
    prepare_corpus,
)
from versekin.operators.ordering import number_rows, top_k
from versekin.operators.sampling import draw_sample
from versekin.operators.shuffles import skew_join
from versekin.sources.csv_files import OK, read_deliveries, split_records
from versekin.sources.releases import PublishedTables, new_release
from versekin.sources.tables import ITEMS, SONGS, publish_table, read_table, write_table
from versekin.sources.workspace import checkpoint, new_scratch_path

REJECTED_RECORDS = "rejected_records"
FILE_NUMBERS = "file_numbers"


def read_corpus(
    spark: SparkSession, data_dir: str, max_chars: int | None = None
) -> DataFrame:
    """A data folder's complete songs with cleaned text: (song_id, artist, song, text)."""
    return prepare_corpus(read_table(spark, data_dir, SONGS), max_chars)


def ingest_deliveries(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Ingest the CSV files in ``landing_dir`` into a corpus table and a rejected records table.

    Returns every record with its status. A valid record's id combines its file number and its
    position in the file. File numbers are published with the tables and new files are numbered
    after existing ones, so ids in ``output_dir`` are stable across reruns and late-arriving files.
    """
    records = checkpoint(split_records(read_deliveries(spark, landing_dir)))
    tables = PublishedTables(spark, output_dir)
    known_files = spark.range(0).selectExpr("id AS file_id", "id AS file_no").limit(0)
    known_files = tables.read(FILE_NUMBERS) if tables.has(FILE_NUMBERS) else known_files
    new_files = (
        records.select("file_id").distinct().join(known_files, "file_id", "left_anti")
    )
    new_files = number_rows(new_files, ["file_id"], "file_no")
    file_numbers = known_files.union(
        new_files.withColumn("file_no", col("file_no") + known_files.count())
    )
    is_valid = col("status") == OK
    song_id = when(is_valid, shiftleft("file_no", 31) + col("record_no")).alias(
        "song_id"
    )
    with new_release(spark, output_dir) as release:
        records = skew_join(
            records, write_table(file_numbers, release, FILE_NUMBERS), ["file_id"]
        )
        records = records.select(
            "file_id", "record_no", song_id, *REQUIRED_COLUMNS, "status"
        )
        corpus = write_table(records.filter(is_valid).drop("status"), release, SONGS)
        rejected = write_table(
            records.filter(~is_valid).drop("song_id"), release, REJECTED_RECORDS
        )
    return corpus.withColumn("status", lit(OK)).unionByName(
        rejected, allowMissingColumns=True
    )


def clean_corpus(
    spark: SparkSession, data_dir: str, *, max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """Return the complete songs with their lyrics trimmed and truncated, as both models expect."""
    songs = read_table(spark, data_dir, SONGS).select("song_id", *REQUIRED_COLUMNS)
    flagged = songs.withColumn(
        "truncated", _exceeds_max_chars(F.length(strip("text")), max_chars)
    )
    return clean_songs(flagged, max_chars)


def corpus_counts(
    spark: SparkSession, data_dir: str, *, max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """Profile a corpus before training by counting rows that cleaning drops, empties or truncates."""
    length = when(is_complete(), F.length(strip("text")))
    conditions = {
        "n_rows": lit(True),
        **{f"n_null_{name}": col(name).isNull() for name in REQUIRED_COLUMNS},
        "n_complete": is_complete(),
        "n_blank": col("length") == 0,
        "n_truncated": _exceeds_max_chars(col("length"), max_chars),
    }
    songs = read_table(spark, data_dir, SONGS).withColumn("length", length)
    # Aggregating by song, then by artist, then globally also yields both distinct counts.
    sum_exprs = [F.sum(name).alias(name) for name in conditions]
    complete_group_count = count_if(col("n_complete") > 0)
    return (
        songs.groupBy("artist", "song")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy("artist")
        .agg(*sum_exprs, complete_group_count.alias("n_keys"))
        .agg(
            *sum_exprs,
            complete_group_count.alias("n_artists"),
            F.sum("n_keys").alias("n_keys"),
        )
        .fillna(0)
    )


def sample_item_list(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Draw a deterministic sample of complete songs and publish it as the item list."""
    items = item_list(drop_incomplete(read_table(spark, data_dir, SONGS)))
    sample = draw_sample(items, "song_id", size, seed)
    return publish_table(sample, output_dir or new_scratch_path(spark, "sample"), ITEMS)


def name_conflicts(
    spark: SparkSession, data_dir: str, *, max_chars: int | None = MAX_CHARS
) -> DataFrame:
    """List songs that cannot be requested because their display name resolves to a lower song_id."""
    songs = clean_songs(read_table(spark, data_dir, SONGS), max_chars).select(
        "song_id",
        display_name().alias("display_name"),
        F.length("artist").alias("cut"),
        unhex(sha2("text", 256)).alias("digest"),
    )
    songs = checkpoint(songs)
    canonical_songs = top_k(songs, ["display_name"], ["song_id"], 1).drop("rank")
    canonical_songs = canonical_songs.toDF(
        "winner_id", "display_name", "winner_cut", "winner_digest"
    )
    conflict_kind = (
        when(col("cut") != col("winner_cut"), "different_key")
        .when(col("digest") == col("winner_digest"), "same_text")
        .otherwise("different_text")
    )
    conflicts = skew_join(songs, canonical_songs, ["display_name"]).filter(
        "song_id != winner_id"
    )
    return conflicts.select(
        "song_id", "display_name", "winner_id", conflict_kind.alias("kind")
    )


def _exceeds_max_chars(length: Column, max_chars: int | None) -> Column:
    return lit(False) if max_chars is None else length > max_chars
