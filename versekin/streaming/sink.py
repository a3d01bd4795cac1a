"""A Parquet sink with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, unix_date
from pyspark.sql.types import StructType

from versekin.operators.ordering import top_k
from versekin.operators.totals import sum_by_key
from versekin.sources import files

SEED_BATCH = -1

_DAY_PARTITION_COLUMN = "epoch_day"


@dataclass(frozen=True)
class SinkTable:
    """A merge-on-read table stored in segments: a snapshot plus one part per subsequent batch.

    Each batch writes only its own rows under its batch ID, so replays are idempotent. Rows with the
    same ``key`` are reduced by ``combine`` on read. When there are more than ``max_parts`` parts,
    they are compacted into one rollup, or into a new snapshot if they total at least a quarter of
    the current snapshot's size. Tables with a ``day`` column are partitioned by day to allow
    partition pruning.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    max_parts: int = 32

    def merge(self, df: DataFrame, sink_dir: str, batch_id: int) -> None:
        """Write a batch and compact if needed. ``df`` must have at most one row per key."""
        spark = df.sparkSession
        is_first_batch = not self._pieces(spark, sink_dir, before=batch_id)
        self._write(df, sink_dir, batch_id, "snapshot" if is_first_batch else "part")
        snapshot, *parts = self._pieces(spark, sink_dir)
        if len(parts) <= self.max_parts:
            return
        if 4 * sum(files.size(spark, part) for part in parts) >= files.size(
            spark, snapshot
        ):
            df = self.read(spark, sink_dir)
            segment_type = "snapshot"
        else:
            df = self.combine(self._load(spark, parts))
            segment_type = "rollup"
        self._write(
            df if self._by_day else df.hint("rebalance"),
            sink_dir,
            batch_id,
            segment_type,
        )

    def read(
        self,
        spark: SparkSession,
        sink_dir: str,
        before: int | None = None,
        days: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to given ``days``.

        ``days`` are epoch days, as returned by ``collect_epoch_days``. Snapshot rows are shuffled
        only if they have newer versions.
        """
        segments = self._pieces(spark, sink_dir, before)
        if not self.key or len(segments) <= 1:
            return self._load(spark, segments, days)
        snapshot = self._load(spark, segments[:1], days)
        updates = self._load(spark, segments[1:], days)
        key_cols = list(self.key)
        unchanged, changed = (
            snapshot.join(updates.select(key_cols), key_cols, how)
            for how in ("anti", "semi")
        )
        return unchanged.unionByName(self.combine(changed.unionByName(updates))).select(
            snapshot.columns
        )

    @property
    def _by_day(self) -> bool:
        return "day date" in self.schema.split(", ")

    def _load(
        self, spark: SparkSession, paths: list[str], days: Collection[int] | None = None
    ) -> DataFrame:
        if days is not None:
            partition_names = {f"{_DAY_PARTITION_COLUMN}={day}" for day in days}
            entries = (
                (path, name) for path in paths for name in files.children(spark, path)
            )
            paths = [
                f"{path}/{name}" for path, name in entries if name in partition_names
            ]
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _pieces(
        self, spark: SparkSession, sink_dir: str, before: int | None = None
    ) -> list[str]:
        """Return the paths of the latest snapshot, its latest rollup and any later parts, in order.

        Segments are written sequentially, so an interruption can leave only the last incomplete.
        """
        table_dir = f"{sink_dir}/{self.name}"
        names = [
            n
            for n in files.children(spark, table_dir)
            if before is None or n < _format_batch_id(before)
        ]
        if names and not files.is_complete(spark, f"{table_dir}/{names[-1]}"):
            names.pop()
        segments = []
        for name in names:
            num_retained = {"snapshot": 0, "rollup": 1, "part": len(segments)}[
                name.partition("-")[2]
            ]
            segments[num_retained:] = [f"{table_dir}/{name}"]
        return segments

    def _write(
        self, df: DataFrame, sink_dir: str, batch_id: int, segment_type: str
    ) -> None:
        """Write a segment unless it is already complete, sorting by key to enable data skipping."""
        path = f"{sink_dir}/{self.name}/{_format_batch_id(batch_id)}-{segment_type}"
        if files.is_complete(df.sparkSession, path):
            return
        df = df.select(StructType.fromDDL(self.schema).names)
        partition_cols = []
        if self._by_day:
            partition_cols = [_DAY_PARTITION_COLUMN]
            df = df.withColumn(_DAY_PARTITION_COLUMN, unix_date("day")).hint(
                "rebalance", *partition_cols
            )
        df = df.sortWithinPartitions(*partition_cols, *self.key) if self.key else df
        df.write.mode("overwrite").partitionBy(partition_cols).parquet(path)


def collect_epoch_days(df: DataFrame) -> list[int]:
    """Collect the distinct ``day`` values as days since the Unix epoch."""
    return [day for (day,) in df.select(unix_date("day")).distinct().collect()]


def make_counter_table(
    name: str, key_types: Mapping[str, str], *count_cols: str
) -> SinkTable:
    """Create a table that sums ``count_cols`` by key, given the key column names and types."""
    schema = _build_schema_ddl({**key_types, **dict.fromkeys(count_cols, "bigint")})
    return SinkTable(
        name, schema, tuple(key_types), lambda df: sum_by_key([df], *key_types)
    )


def make_upsert_table(
    name: str, key_types: Mapping[str, str], value_schema: str
) -> SinkTable:
    """Create a table that keeps the row with the highest ``batch_id`` for each key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return top_k(df, list(key_types), [desc("batch_id")], 1, "_age").drop("_age")

    return SinkTable(
        name,
        f"{_build_schema_ddl(key_types)}, {value_schema}, batch_id bigint",
        tuple(key_types),
        get_latest_records,
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``batch_id`` column required by upsert tables."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _build_schema_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def _format_batch_id(batch_id: int) -> str:
    return f"{batch_id - SEED_BATCH:012d}"
