"""Table-wide aggregations with map-side partial aggregation before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, zeroifnull

from versekin.kernels.arrays import chunks
from versekin.operators.shuffles import get_parallelism, partitions

_PARTITIONS_PER_TOTAL = 32
_MIN_STRIP, _MAX_STRIP = 2**9, 2**16
_SCHEMA = "strip int, places binary, amounts binary"

# Each task shuffles its entire accumulator, so use one task per core above this array size.
_LARGE_TOTAL_THRESHOLD = 2**21


def sum_by_key(dfs: Iterable[DataFrame], *key_cols: str) -> DataFrame:
    """Union the DataFrames and sum non-key columns by key in one shuffle, treating nulls as 0."""
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sum_cols = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in sum_cols)
    )


def summary_rows(df: DataFrame, summaries: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute one row per {column name: aggregate} mapping in one pass, even for empty input."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in summaries
    )
    return df.agg(array(*structs).alias("summaries")).select(inline("summaries"))


def aggregate_by_index(
    df: DataFrame, index_col: Column | str, size: int, *aggregates: Column
) -> np.ndarray:
    """Collect each aggregate into a ``size``-element array by ``index_col``, filling gaps with 0."""
    aggregated = df.groupBy(index_col).agg(*aggregates).toArrow()
    values = np.zeros((len(aggregates), size))
    values[:, aggregated[0].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return values


def sum_over_rows(
    df: DataFrame, accumulate: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum all batches into an array of length ``size`` using ``accumulate(batch, total)``.

    Each task keeps one accumulator. The accumulators are split into chunks and merged in a
    shuffle, so the driver collects a single array regardless of the number of rows and tasks.
    """
    chunk_size = min(_MAX_STRIP, max(_MIN_STRIP, math.ceil(size / get_parallelism(df))))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            accumulate(batch, total)
        for chunk_id, chunk in enumerate(chunks(size, chunk_size)):
            yield _pack(chunk_id, total[chunk])

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chunk_size)
        for chunk_id, indices, values in _unpack(batches):
            np.add.at(total, indices, values)
        yield _pack(chunk_id, total)

    is_large = size > _LARGE_TOTAL_THRESHOLD
    n_tasks = max(
        (1 if is_large else 4) * get_parallelism(df),
        partitions(df) // _PARTITIONS_PER_TOTAL,
    )
    partial_sums = df.coalesce(n_tasks).mapInArrow(sum_partition, _SCHEMA)
    shuffled = partial_sums.repartitionById(
        min(get_parallelism(df), size // chunk_size + 1), "strip"
    )
    merged = shuffled.groupBy("strip").applyInArrow(merge_partial_sums, _SCHEMA)
    result = np.zeros(size)
    for chunk_id, indices, values in _unpack(merged.toArrow().to_batches()):
        result[chunk_id * chunk_size :][indices] = values
    if is_large:
        merged.rdd.cleanShuffleDependencies(blocking=True)
    return result


def _pack(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(values != 0)
    return pa.record_batch(
        {
            "strip": pa.array([chunk_id], pa.int32()),
            "places": [indices.astype(np.uint16).tobytes()],
            "amounts": [values[indices].tobytes()],
        }
    )


def _unpack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            indices = np.frombuffer(row["places"], np.uint16)
            yield row["strip"], indices, np.frombuffer(row["amounts"])
