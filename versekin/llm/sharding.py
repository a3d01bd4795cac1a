"""Balanced, consistent sharding with a Maglev hashing lookup table (Eisenbud et al. 2016).

Each shard name is hashed to a preference order over the slots of a prime-sized table. Shards take
their next preferred free slot in round-robin order, so slot counts differ by at most one, and
adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

TABLE_SIZE = 65_537

# Capped because the table is broadcast. Large enough to balance 10,000 shards to within 1%.
MAX_TABLE_SIZE = 2**20


def make_shard_names(count: int) -> list[str]:
    """Return shard names that remain stable when the shard count changes."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, ignoring input order and duplicate names."""
    names = sorted(set(shards))
    divisors = range(2, math.isqrt(min(size, MAX_TABLE_SIZE)) + 1)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in divisors
    ):
        raise ValueError(
            f"The table's size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(names) <= size:
        raise ValueError(f"A table of {size} slots cannot serve {len(names)} shards")
    shard_by_slot: list[str | None] = [None] * size
    round_robin = cycle([(name, _iter_slot_preferences(name, size)) for name in names])
    for name, preferences in islice(round_robin, size):
        shard_by_slot[
            next(slot for slot in preferences if shard_by_slot[slot] is None)
        ] = name
    return shard_by_slot


def assign_shards(
    docs: DataFrame,
    shards: Iterable[str],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    No shuffle is required. Assignment depends only on the key: rows with equal keys go to the same
    shard, as do all rows with a null key. A unique key therefore distributes large sources and
    duplicate groups evenly. Empty input produces an empty DataFrame.
    """
    shard_by_slot = build_lookup_table(shards, table_size)
    lookup = pa.table(
        {"slot": pa.array(range(table_size), pa.int32()), "shard": shard_by_slot}
    )
    lookup = broadcast(docs.sparkSession.createDataFrame(lookup))
    slot = pmod(xxhash64(col(key_col).cast("string")), lit(table_size)).cast("int")
    slotted_df = docs.withColumn("slot", slot).drop("shard")
    return slotted_df.join(lookup, slotted_df["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write Parquet partitioned by shard to a new path. Large shards are split across tasks."""
    writer = sharded_df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _iter_slot_preferences(name: str, size: int) -> Iterator[int]:
    """Iterate over slots in preference order. The size is prime, so any stride visits each once."""
    name_hash = int.from_bytes(hashlib.sha256(name.encode()).digest())
    offset = name_hash % size
    stride = name_hash // size % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))
