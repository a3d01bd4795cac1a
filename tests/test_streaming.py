"""Streaming tests: input arrives out of order in several files, and each job fails and restarts."""

import os
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up_tables
from tests.comparing import assert_same_rows, run_sql
from versekin.sources.tables import read_table
from versekin.streaming import corpus, corpus_sql, requests, requests_sql
from versekin.streaming.runner import read_stream, start
from versekin.streaming.sink import SEED_BATCH, SinkTable, make_counter_table


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three files, failing the second micro-batch right after its first write."""
    original_merge = SinkTable.merge

    def merge_then_fail(table, df, folder, batch_id):
        original_merge(table, df, folder, batch_id)
        if batch_id == 1:
            raise OSError("made-up failure")

    def run(job, name):
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "output")
        shutil.copytree(
            awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        (data_dir / f"{name}.parquet").mkdir()
        source_table = pq.read_table(f"{awkward_dir}/{name}.parquet")

        def write_input_file(part):
            path = data_dir / f"{name}.parquet/{part}.parquet"
            pq.write_table(source_table[part::3], path)
            return path

        write_input_file(0)
        job(spark, str(data_dir), output_dir=output_dir)
        write_input_file(1)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(SinkTable, "merge", merge_then_fail)
            job(spark, str(data_dir), output_dir=output_dir)
        os.utime(write_input_file(2), (10**9, 10**9))
        return job(spark, str(data_dir), output_dir=output_dir)

    return run


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (corpus.stream_term_counts, "song_changes", corpus_sql.CURRENT_TERM_COUNTS),
        (corpus.stream_song_matches, "song_changes", corpus_sql.ARRIVAL_MATCHES),
        (requests.stream_recommend, "song_requests", requests_sql.ANSWERS),
        (requests.stream_serving_mix, "song_requests", requests_sql.HOURLY_SERVING_MIX),
        (requests.stream_trending_songs, "song_requests", requests_sql.DAILY_CHART),
        (
            requests.stream_visitor_sessions,
            "song_requests",
            requests_sql.VISITOR_SESSIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_matches_batch_result(
    run_with_stops, awkward_dir, job, table, sql
):
    assert_same_rows(run_with_stops(job, table), run_sql(sql, awkward_dir))


def test_micro_batches_use_aqe_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    aqe_settings = []

    def process_batch(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    stream_df = read_stream(spark, awkward_dir, "song_requests").dropDuplicates(
        ["request_id"]
    )
    query = start(stream_df, process_batch, str(tmp_path), interval="1 second")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert (aqe_settings, spark.conf.getAll) == (["true"], original_conf)


@pytest.mark.parametrize("n_seeded, folded", [(4, "snapshot"), (50_000, "rollup")])
def test_sink_compacts_and_ignores_replays_and_partial_writes(
    spark, tmp_path, n_seeded, folded
):
    folder = str(tmp_path)
    table = replace(make_counter_table("tally", {"id": "bigint"}, "n"), max_parts=1)

    def merge_batch(batch_id, n_keys):
        table.merge(spark.range(n_keys).selectExpr("id", "1L AS n"), folder, batch_id)

    def read_counts(**options):
        return [
            row.n for row in table.read(spark, folder, **options).orderBy("id").take(4)
        ]

    for batch in [(SEED_BATCH, n_seeded), (0, 1), (0, 1), (1, 2), (1, 2)]:
        merge_batch(*batch)
    assert (tmp_path / f"tally/000000000002-{folded}").exists()
    (tmp_path / "tally/000000000003-part").mkdir()
    (tmp_path / "tally/000000000003-part/0.parquet").write_text(
        "made-up remains of a failed write"
    )
    assert read_counts() == [3, 2, 1, 1]
    merge_batch(2, 3)
    assert read_counts() == [4, 3, 2, 1]
    assert read_counts(before=1) == [2, 1, 1, 1]
    assert table.read(spark, folder).count() == n_seeded


def test_append_only_table_is_compacted(spark, tmp_path):
    folder = str(tmp_path)
    table = SinkTable("log", "id bigint", max_parts=2)
    for batch_id in range(7):
        table.merge(
            spark.range(batch_id, batch_id + 2, numPartitions=1), folder, batch_id
        )
    result_df = table.read(spark, folder)
    assert sorted(row.id for row in result_df.collect()) == sorted(
        [*range(7), *range(1, 8)]
    )
    assert len(result_df.inputFiles()) <= 3


@pytest.mark.parametrize(
    "job, sql",
    [
        (requests.stream_trending_songs, requests_sql.DAILY_CHART),
        (requests.stream_visitor_sessions, requests_sql.VISITOR_SESSIONS),
    ],
    ids=["chart", "sessions"],
)
def test_late_request_reads_only_affected_day_partitions(
    spark, awkward_dir, tmp_path, job, sql
):
    for name in ("song_vectors.parquet", "song_neighbours.parquet"):
        (tmp_path / name).symlink_to(f"{awkward_dir}/{name}")
    (tmp_path / "song_requests.parquet").mkdir()

    def run_batch(part, minutes):
        rows = [
            (m, 1, "The Band - Hit", *[made_up_tables.make_timestamp(m)] * 2)
            for m in minutes
        ]
        table = made_up_tables.make_table("song_requests", rows)
        pq.write_table(table, tmp_path / f"song_requests.parquet/{part}.parquet")
        return job(spark, str(tmp_path), output_dir=f"{tmp_path}/output")

    # Midnight is at minute 120, and the late request merges the sessions on either side of it.
    run_batch(0, [100, 150, *range(2000, 9000, 1440)])
    days = sorted({path.name for path in tmp_path.glob("output/*/*/epoch_day=*")})
    pruned_files = [
        p for day in days[2:-1] for p in tmp_path.glob(f"output/*/*/{day}/*.parquet")
    ]
    original_contents = {path: path.read_bytes() for path in pruned_files}
    for path in pruned_files:
        path.write_text("made-up damage, which would stop any job that reads this file")
    run_batch(1, [125, 7770])
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert pruned_files
    assert_same_rows(run_batch(2, []), run_sql(sql, str(tmp_path)))
