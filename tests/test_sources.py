"""Tests for ingestion and table I/O. All CSV data, including malformed input, is synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from tests.comparing import assert_same_rows
from versekin.plans import steps
from versekin.plans.corpus import ingest_deliveries
from versekin.sources import tables
from versekin.sources.releases import PublishedTables, new_release
from versekin.sources.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint_and_count,
    new_scratch_path,
)


@pytest.mark.parametrize(
    "load",
    [
        tables.read_vectors,
        lambda spark, path: ingest_deliveries(spark, path, f"{path}-out"),
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, load):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/absent"):
        load(spark, f"{tmp_path}/absent")


def test_late_arriving_file_preserves_existing_song_ids(spark, tmp_path):
    ids_by_run = []
    for file_id in (5, 2):
        (tmp_path / f"landing/file_id={file_id}").mkdir(parents=True)
        (tmp_path / f"landing/file_id={file_id}/a.csv").write_text(
            "artist,song,text\nAnn,One,rain"
        )
        records = ingest_deliveries(spark, f"{tmp_path}/landing", str(tmp_path))
        ids_by_run.append(dict(records.select("file_id", "song_id").collect()))
    assert ids_by_run[0][5] == ids_by_run[1][5] != ids_by_run[1][2]


def test_vector_to_columns_rejects_oversized_vectors_and_preserves_nulls(spark):
    vectors = spark.sql("SELECT array(1F, NULL, 3F) AS vector")
    assert tables.vector_to_columns(vectors, 4).first() == (1, None, 3, 0)
    with pytest.raises(SparkRuntimeException, match="3 numbers does not fit 2 columns"):
        tables.vector_to_columns(vectors, 2).select("f0").collect()


def test_feature_columns_round_trip_in_numeric_order(spark):
    wide_df = spark.sql("SELECT 3F AS f10, 'x' AS file, 2F AS f2, 'y' AS f1x, 1F AS f0")
    vectors = tables.columns_to_vector(wide_df)
    assert vectors.first() == ("x", "y", [1, 2, 3])
    assert tables.vector_to_columns(vectors, 4).first() == ("x", "y", 1, 2, 3, 0)


def test_stored_vectors_round_trip_through_arrays(spark, awkward_dir):
    wide_df = tables.vector_to_columns(steps.assemble_array_vectors(spark, awkward_dir))
    assert_same_rows(wide_df, tables.read_table(spark, awkward_dir, tables.VECTORS))


def test_ragged_embeddings_are_padded_and_missing_embeddings_dropped(
    spark, awkward_dir
):
    wide_rows = sorted(steps.convert_embeddings_to_wide(spark, awkward_dir).collect())
    assert wide_rows == [pytest.approx((1, 0.6, 0.8)), (3, 1, 0), (4, 0, 0)]


def test_validate_schema_rejects_wrong_types_and_missing_columns(spark, awkward_dir):
    valid_df = tables.read_table(spark, awkward_dir, tables.NEIGHBOURS)
    invalid_df = valid_df.drop("song").withColumn(
        "rank", valid_df["rank"].cast("string")
    )
    expected_error = "song should be string but is missing; rank should be int"
    with pytest.raises(ValueError, match=expected_error):
        tables.validate_schema(invalid_df, tables.NEIGHBOURS)


def test_release_publishes_tables_atomically(spark, tmp_path):
    output_dir = str(tmp_path)

    def get_row_counts():
        return [PublishedTables(spark, output_dir).read(name).count() for name in "abc"]

    for name in "abc":
        tables.write_table(spark.range(1), output_dir, name)
    with pytest.raises(KeyboardInterrupt), new_release(
        spark, output_dir
    ) as release_dir:
        tables.write_table(spark.range(2), release_dir, "c")
        raise KeyboardInterrupt
    assert get_row_counts() == [1, 1, 1]

    with new_release(spark, output_dir) as release_dir:
        tables.write_table(spark.range(3), release_dir, "a")
        assert get_row_counts() == [1, 1, 1]
        tables.write_table(spark.range(3), release_dir, "b")
    assert get_row_counts() == [3, 3, 1]


def test_checkpoints_and_scratch_paths_use_shared_directory(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    checkpointed_df, count = checkpoint_and_count(spark.range(5))
    assert (count, checkpointed_df.count()) == (5, 5)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "work").startswith(shared_dir)
