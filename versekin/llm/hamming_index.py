"""Multi-index hashing of signatures (Norouzi, Punjani and Fleet 2012).

A signature is a string of one-byte symbols, split into chunks of eight. The Hamming distance
between two signatures is the number of symbols that differ. If it is below chunks * (errors + 1),
then by the pigeonhole principle some chunk differs in at most ``errors`` symbols. Keys are built by
masking every combination of error positions, so such a pair always shares a key.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from versekin.kernels.arrays import rebatch
from versekin.kernels.pairs import label_connected_components
from versekin.operators.shuffles import MAX_TASKS

SYMBOLS_PER_CHUNK = 8

_KEYS_PER_BATCH = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_BATCH_SCHEMA = (
    "part int, keys array<bigint>, doc_ids array<bigint>, shared array<boolean>"
)


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index defined by its chunks per signature and allowed mismatches per chunk."""

    chunks: int = 16
    errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.errors < SYMBOLS_PER_CHUNK:
            raise ValueError(
                f"{self} needs a chunk, and fewer errors than a chunk has symbols"
            )

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * SYMBOLS_PER_CHUNK

    @property
    def radius(self) -> int:
        """The largest distance that guarantees a shared key. Most pairs just beyond share one."""
        return self.chunks * (self.errors + 1) - 1

    def plausible_distance(self, similarity: float, max_miss_rate: float) -> int:
        """Return the Hamming distance cutoff for sets with the given similarity.

        The cutoff is exceeded with probability at most ``max_miss_rate`` and is never below the
        radius.
        """
        tail_prob = 0.0
        for distance in range(self.symbols, self.radius, -1):
            n_combinations = math.comb(self.symbols, distance)
            tail_prob += (
                n_combinations
                * (1 - similarity) ** distance
                * similarity ** (self.symbols - distance)
            )
            if tail_prob > max_miss_rate:
                return distance
        return self.radius

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature into one key per chunk and combination of error positions."""
        error_positions = itertools.combinations(range(SYMBOLS_PER_CHUNK), self.errors)
        masks = ~np.array(
            [sum(255 << 8 * pos for pos in positions) for positions in error_positions],
            np.uint64,
        )
        keys = (signatures.view("<u8")[:, :, None] & masks).reshape(
            len(signatures), -1
        ) * _HASH_MULTIPLIER
        keys = (keys ^ keys >> 32) + np.arange(keys.shape[1], dtype=np.uint64)
        return (keys * _HASH_MULTIPLIER).view(np.int64)

    def buckets(self, signatures_df: DataFrame, n_docs: int) -> DataFrame:
        """Return (key, doc_id) for keys shared among the ``n_docs`` (doc_id, signature) rows.

        Keys are shuffled as arrays, one per key range. To avoid skew, a key that repeats within a
        batch is sent to its range only once, and its other rows are spread across partitions.
        """
        keys_per_signature = self.chunks * math.comb(SYMBOLS_PER_CHUNK, self.errors)
        n_partitions = max(1, math.ceil(n_docs * keys_per_signature / _KEYS_PER_BATCH))

        def emit_key_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(
                batches, max(1, _KEYS_PER_BATCH // keys_per_signature)
            ):
                keys = self.keys(to_symbol_matrix(batch["signature"])).ravel()
                yield _partition_keys(
                    keys,
                    batch["doc_id"].to_numpy().repeat(keys_per_signature),
                    n_partitions,
                )

        key_batches = signatures_df.select("doc_id", "signature").mapInArrow(
            emit_key_batches, _KEY_BATCH_SCHEMA
        )
        key_ranges = key_batches.repartitionById(
            min(n_partitions, MAX_TASKS), "part"
        ).groupBy("part")
        return key_ranges.applyInArrow(_find_shared_keys, "key bigint, doc_id bigint")


def to_symbol_matrix(signatures: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty signature column to a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def group_by_hamming_distance(
    members: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group (key, doc_id, label, signature) rows into connected components of matching pairs.

    A pair matches if it shares a key, has different labels and is at most ``max_distance`` apart.
    Returns the sorted ids and, for each, the index of the first id in its component. Rows with the
    same key are compared at increasing offsets, skipping pairs already in the same component.
    """
    members = members.sort_by("key")
    keys = members["key"].to_numpy()
    labels = members["label"].to_numpy()
    signatures = to_symbol_matrix(members["signature"])
    doc_ids, doc_indices = np.unique(members["doc_id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(doc_ids))
    rows = np.arange(len(keys))
    bucket_ends = keys.searchsorted(keys, "right")
    for offset in itertools.count(1):
        rows = rows[rows + offset < bucket_ends[rows]]
        if not len(rows):
            return doc_ids, roots
        pairs = np.array([rows, rows + offset])
        pairs = pairs[
            :, np.not_equal(*roots[doc_indices[pairs]]) & np.not_equal(*labels[pairs])
        ]
        distances = np.bitwise_count(
            np.not_equal(*signatures[pairs]).view(np.uint64)
        ).sum(axis=1)
        if (matches := pairs[:, distances <= max_distance]).size:
            roots = label_connected_components(
                roots[doc_indices[matches]], len(doc_ids)
            )[roots]


def _partition_keys(
    keys: np.ndarray, doc_ids: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    order = keys.argsort()
    keys, doc_ids = keys[order], doc_ids[order]
    is_duplicate = np.append(False, keys[1:] == keys[:-1])
    salted_keys = np.where(
        is_duplicate,
        (keys ^ doc_ids).view(np.uint64) * _HASH_MULTIPLIER,
        keys.view(np.uint64),
    )
    partition_ids = ((salted_keys >> 32) * n_partitions >> 32).astype(np.int32)
    order = partition_ids.argsort(kind="stable")
    partition_ids, starts = np.unique(partition_ids[order], return_index=True)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    columns = keys, doc_ids, is_duplicate | np.roll(is_duplicate, -1)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in columns
    ]
    return pa.record_batch(
        [partition_ids, *list_arrays], ["part", "keys", "doc_ids", "shared"]
    )


def _find_shared_keys(parcels: pa.Table) -> pa.Table:
    keys, doc_ids, is_shared = (
        pc.list_flatten(column).to_numpy() for column in parcels.columns[1:]
    )
    order = keys.argsort()
    is_duplicate = np.append(False, np.diff(keys[order]) == 0)
    shared_indices = order[is_shared[order] | is_duplicate | np.roll(is_duplicate, -1)]
    return pa.table({"key": keys[shared_indices], "doc_id": doc_ids[shared_indices]})
