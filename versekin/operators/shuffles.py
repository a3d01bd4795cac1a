"""Helpers for balancing partitions and handling skewed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# About 32 MB for the tables considered for broadcast, which have two or three numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
MAX_LISTED_IDS = 1000

OUTPUT_ROWS_PER_TASK = 2**22
MAX_TASKS = 2**18


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def partitions(scan: DataFrame) -> int:
    """Return the number of partitions in a scan of a stored or checkpointed table."""
    return scan.rdd.getNumPartitions()


def spread(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has too few splits to use the whole cluster.

    One split per core is not enough, since a split in which no row group starts is empty. Large
    inputs have many more splits and are returned without a shuffle.
    """
    return (
        scan
        if partitions(scan) >= 2 * get_parallelism(scan)
        else scan.repartition(get_parallelism(scan), key)
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a small, narrow table. Larger tables are left to a shuffle join."""
    return broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def filter_by_ids(table: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Filter a stored table to the ``n_ids`` integer ids in ``ids``.

    A short list is pushed down as an IN predicate, so the scan can skip pages with no matching id.
    """
    if n_ids > MAX_LISTED_IDS:
        return table.join(broadcast_if_small(ids, n_ids), ids.columns, "left_semi")
    id_literals = ", ".join(f"{row[0]:d}L" for row in ids.collect()) or "NULL"
    return table.filter(f"{ids.columns[0]} IN ({id_literals})")


def skew_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables where ``df`` may be heavily skewed on the join key.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both inputs come
    directly from a shuffle and no downstream step relies on the join's partitioning. That rules
    out the most common case, a table just grouped by the same key. Adding a hash of the key to the
    join keys gives the join its own partitioning, so skew handling always applies. Spark can still
    broadcast a small table automatically.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), ["_route", *on], how
    )
    return joined.drop("_route")


def fan_out_join(
    df: DataFrame,
    entries: DataFrame,
    key: str,
    output_sizes: DataFrame,
    rows_per_task: int = OUTPUT_ROWS_PER_TASK,
) -> DataFrame:
    """Join each row to all entries with the same key, salting keys with a large fan-out.

    AQE splits a join by input size, so it misses keys that are only moderately frequent on both
    sides. These are salted in proportion to their output row count, which ``output_sizes``
    provides as ``n_rows``.
    """
    salt_counts = output_sizes.select(
        key, ceil(col("n_rows") / rows_per_task).alias("_salts")
    )
    extra_tasks = salt_counts.selectExpr("sum(_salts - 1)").first()[0]
    if not extra_tasks:
        return skew_join(df, entries, [key])
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_salt = pmod(xxhash64(*df.columns), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    left, right = (
        skew_join(side, salt_counts, [key])
        .withColumn("_salt", salt)
        .drop("_salts")
        .repartition(min(shuffle_partitions + extra_tasks, MAX_TASKS), key, "_salt")
        for side, salt in ((df, row_salt), (entries, all_salts))
    )
    return left.join(right, [key, "_salt"]).drop("_salt")
