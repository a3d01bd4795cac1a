"""Helpers for reading tables as streams and running micro-batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from versekin.operators.shuffles import get_parallelism
from versekin.sources import files
from versekin.sources.releases import table_path
from versekin.sources.tables import SCHEMAS

FILES_PER_BATCH = 1000

# Spark disables AQE for stateful streams, but batch handlers need it to split skewed partitions.
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Deduplication state never expires, so store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and new files as a stream, using its declared schema."""
    path = files.require_path(spark, table_path(data_dir, name))
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, the source skips files more than a week older than the latest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    sink_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, batch_id)`` on each non-empty micro-batch.

    With an ``interval`` such as "1 minute" the query keeps running; otherwise it stops after
    processing the available data. The checkpoint is stored under ``sink_dir``. The last batch may
    be replayed on restart, so ``process_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    batch_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # count() evaluates every partition, which stateful operators need in order to commit.
            if batch_df.persist().count():
                with _override_conf(batch_df.sparkSession, batch_conf):
                    process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_parallelism(stream)),
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with _override_conf(spark, missing_conf):
        return writer.option("checkpointLocation", f"{sink_dir}/progress").start()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
