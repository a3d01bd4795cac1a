"""Helpers for running NumPy kernels over a text column in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from versekin.kernels.arrays import slice_by_size

SLICE_BYTES = 2**17

# Per-row memory overhead in a kernel, even for empty text.
_BYTES_PER_ROW = 32

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    With Spark's 64 MB default, every running task holds several off-heap copies of that size.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS, since workers are reused across stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return slice_by_size(sizes + _BYTES_PER_ROW, max_bytes)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` in batches as an Arrow UDF. It must return one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = [
            kernel(texts[batch]).cast(return_type)
            for batch in slice_by_bytes(texts, max_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return arrow_udf(apply_kernel, from_arrow_type(return_type))(text)


def share[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size, together with its code.

    Return a getter to call inside tasks. Each worker deserializes the model once and caches it.
    """
    model_broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> T:
        cache = model_broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache.pop("packed"))
        return cache["model"]

    return get_model


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the raw bytes of each text without decoding."""
    return texts.cast(pa.large_binary()).to_pylist()


def group_values_by_row(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_ids`` must be sorted in ascending order."""
    offsets = row_ids.searchsorted(np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
