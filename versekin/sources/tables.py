"""Names, schemas, readers and writers for the Parquet tables in a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, format_string, raise_error, when
from pyspark.sql.types import StructType

from versekin.defaults import DIMENSIONS
from versekin.sources import files
from versekin.sources.releases import PublishedTables, new_release, table_path

SONGS = "songs"
DELIVERIES = "song_files"
CHANGES = "song_changes"
CHANGE_VECTORS = "change_vectors"
REQUESTS = "song_requests"
STOP_WORDS = "stop_words"
NEIGHBOURS = "song_neighbours"
ITEMS = "song_items"
VECTORS = "song_vectors"
FEATURES = "song_features"
LIVE_LISTS = "live_lists"

SCHEMAS = {
    DELIVERIES: "file_id bigint, file_name string, received_at timestamp, body string",
    CHANGES: (
        "change_id bigint, song_id bigint, change_type string, artist string, song string, "
        "link string, text string, changed_at timestamp, received_at timestamp"
    ),
    REQUESTS: (
        "request_id bigint, visitor_id bigint, display_name string, requested_at timestamp, "
        "received_at timestamp"
    ),
    NEIGHBOURS: (
        "song_id bigint, similar_id bigint, song string, artist string, similar_song string, "
        "similar_artist string, distance double, rank int"
    ),
    VECTORS: "song_id bigint, artist string, song string, "
    + ", ".join(f"f{i} float" for i in range(DIMENSIONS)),
}

# Stop words are embedded in the query plan, so the list must stay small.
MAX_STOP_WORDS = 50_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's latest published version, or raise ``FileNotFoundError`` if there is none."""
    return PublishedTables(spark, folder).read(name)


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish a table for downstream jobs as its own release, and return the written table."""
    with new_release(df.sparkSession, folder) as release:
        return write_table(df, release, name)


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table in a release, or overwrite a job's own output, and return the written table."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_schema(table: DataFrame, name: str) -> DataFrame:
    """Return the table, or raise ``ValueError`` on a missing column or type mismatch."""
    actual_types = dict(table.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"Table {name} is unusable: {'; '.join(errors)}")
    return table


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Read the stop words used by both text models as a sorted list."""
    path = files.require_path(spark, PublishedTables(spark, folder).path_of(STOP_WORDS))
    words = spark.read.schema("word string").parquet(path).take(MAX_STOP_WORDS + 1)
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"{path} has over {MAX_STOP_WORDS} words")
    return sorted(row.word for row in words)


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dense vector table as (song_id, artist, song, vector)."""
    return columns_to_vector(read_table(spark, folder, VECTORS))


def feature_columns(wide_df: DataFrame) -> list[str]:
    """Return the feature column names (f0, f1, ...) in numeric order."""
    feature_cols = [name for name in wide_df.columns if re.fullmatch("f[0-9]+", name)]
    if not feature_cols:
        raise ValueError(f"No columns f0, f1, ... among {wide_df.columns}")
    return sorted(feature_cols, key=lambda name: int(name[1:]))


def columns_to_vector(wide_df: DataFrame) -> DataFrame:
    """Assemble the feature columns into a float array column named ``vector``."""
    feature_cols = feature_columns(wide_df)
    other_cols = [f"`{name}`" for name in wide_df.columns if name not in feature_cols]
    return wide_df.selectExpr(
        *other_cols, f"CAST(array({', '.join(feature_cols)}) AS array<float>) AS vector"
    )


def vector_to_columns(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Expand ``vector`` into float columns f0, f1, ..., zero-padding short vectors.

    Nulls are preserved. A vector with more than ``dimensions`` elements fails the job.
    """
    other_cols = [f"`{name}`" for name in vectors.columns if name != "vector"]
    feature_exprs = [
        f"CAST(if(array_size(vector) <= {i}, 0, get(vector, {i})) AS float) AS f{i}"
        for i in range(dimensions)
    ]
    vector_size = array_size("vector")
    error_message = format_string(
        f"A vector of %d numbers does not fit {dimensions} columns", vector_size
    )
    validated = vectors.filter(
        when(vector_size > dimensions, raise_error(error_message)).otherwise(True)
    )
    return validated.selectExpr(*other_cols, *feature_exprs)
