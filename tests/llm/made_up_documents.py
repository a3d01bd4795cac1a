"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count label key kept keep_id row id doc found score shard slot length piece offset features "
    "listed digest _route"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "42 + 7 = 49",
    "İstanbul \U0001f3b5 雨の歌\xa0été",
    "a\x00b",
]


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def documents(spark: SparkSession, rows: list[tuple], *extra_cols: str) -> DataFrame:
    """Create a multi-partition DataFrame with doc_id, text and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_cols], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, using its name as the value."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
