"""An exact, high-threshold similarity join of sparse unit vectors using prefix filtering.

Vectors are compared only if they share a join key of two rare slots, as all similar pairs must.
Compact sketches are shuffled instead of the vectors and used to prune false positives. The
remaining candidates are verified against the full vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from versekin.defaults import SEED
from versekin.kernels.arrays import SparseRows, slice_by_size
from versekin.kernels.pairs import rebatch_pairs
from versekin.kernels.prefixes import (
    SKETCH_BINS,
    Prefixes,
    build_quantized_sketches,
    group_rows_by_shared_key,
    find_candidate_pairs,
)
from versekin.kernels.sparse_pairs import PAIRS_PER_BATCH
from versekin.operators import tiles
from versekin.operators.buckets import (
    verify_candidate_pairs,
    symmetrise_pairs,
    generate_candidate_pairs,
)
from versekin.operators.sparse_scan import SparseScan

# A scan is cheaper when there are few blocks, the threshold is low, texts are long enough to have
# many keys, or texts are so similar that the average pair shares more than _MAX_KEYS_SHARED keys.
_PREFIX_JOIN_BLOCK_THRESHOLD = 8
_MIN_COSINE = 0.7
_MAX_KEYS_PER_ROW = 1024
_MAX_KEYS_SHARED = 0.2

_SAMPLE_ROWS = 4096
_KEYS_PER_BATCH = 2**19

# A bucketed row is this many times smaller than a vector, so more of them fit in a block.
_ROWS_PER_VECTOR = 3


@dataclass(frozen=True)
class PrefixJoin:
    """A prefix-filtered equivalent of ``scan.within``.

    ``holders`` is each slot's document frequency in a sample. ``copies`` is the estimated number
    of rows across all buckets.
    """

    scan: SparseScan
    holders: np.ndarray
    copies: int

    @classmethod
    def if_cheaper(
        cls, scan: SparseScan, vectors: DataFrame, n_rows: int
    ) -> PrefixJoin | None:
        """Plan the join for a materialized table, or return None if a scan is estimated cheaper.

        A sample sets the cost estimate and the slot order. It does not affect which pairs are found.
        """
        if (
            scan.min_cosine < _MIN_COSINE
            or n_rows <= _PREFIX_JOIN_BLOCK_THRESHOLD * scan.block_rows
        ):
            return None
        sampled_rows = vectors.filter(
            pmod(xxhash64(lit(SEED), "id"), lit(n_rows)) < _SAMPLE_ROWS
        )
        sampled_rows = (
            sampled_rows.select("slots", "weights").limit(2 * _SAMPLE_ROWS).toArrow()
        )
        if not len(sampled_rows):
            return None
        sample = SparseRows.from_arrow(*sampled_rows.columns)
        doc_freqs = np.append(np.bincount(sample.slots), 0)
        keys = Prefixes.of(sample, doc_freqs, scan.min_cosine)
        if keys.n_keys.sum() > _MAX_KEYS_PER_ROW * len(sample):
            return None
        group_sizes = group_rows_by_shared_key(keys.firsts, keys.seconds()).lengths
        if group_sizes @ (group_sizes - 1) > _MAX_KEYS_SHARED * len(sample) ** 2:
            return None
        return cls(scan, doc_freqs, n_rows * len(keys.rows) // len(sample))

    def within(self, vectors: DataFrame) -> DataFrame:
        """Return the similar pairs in a materialized table of tagged vectors.

        Pairs appear in both directions if ``scan.k`` is set, otherwise once with the lower id first.
        """
        scan = self.scan
        block_rows = _ROWS_PER_VECTOR * self.scan.block_rows
        pairs = generate_candidate_pairs(
            vectors, self._file, self._search, self.copies, block_rows
        )
        pairs = verify_candidate_pairs(
            pairs, vectors, scan.min_cosine, self.copies, scan.block_rows
        )
        return symmetrise_pairs(pairs) if scan.k else pairs

    def _file(self, vectors: DataFrame, wave: int, n_waves: int) -> DataFrame:
        """Emit a bucketed row with the vector's sketch for each leading key slot in this wave."""
        n_buckets = max(1, math.ceil(self.copies / self.scan.block_rows))

        def assign_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sparse_rows = SparseRows.from_arrow(batch["slots"], batch["weights"])
                sketches = pa.array(
                    map(bytes, build_quantized_sketches(sparse_rows)), pa.binary()
                )
                keys = Prefixes.of(sparse_rows, self.holders, self.scan.min_cosine)
                keys = keys.select(keys.firsts % n_buckets % n_waves == wave)
                for chunk in map(
                    keys.select, slice_by_size(keys.n_keys, _KEYS_PER_BATCH)
                ):
                    second_slots = chunk.seconds()
                    columns = {
                        **{
                            name: batch[name].take(chunk.rows) for name in ("id", "tag")
                        },
                        "bucket": chunk.firsts % n_buckets,
                        "first": chunk.firsts,
                        "seconds": second_slots.lists(
                            second_slots.slots.astype(np.int32)
                        ),
                        "sketch": sketches.take(chunk.rows),
                    }
                    yield pa.record_batch(columns)

        bucket_ddl = "bucket bigint, first bigint, seconds array<int>, sketch binary"
        passthrough_ddl = vectors.select("id", "tag").schema.toDDL()
        return vectors.mapInArrow(assign_buckets, f"{passthrough_ddl}, {bucket_ddl}")

    def _search(self, tile: pa.Table) -> Iterator[pa.Table]:
        groups = group_rows_by_shared_key(
            tile["first"].to_numpy(), SparseRows.from_arrow(tile["seconds"])
        )
        sketches = np.frombuffer(b"".join(tile["sketch"].to_numpy()), np.uint8)
        sides = tile["side"].to_numpy()
        tags = tile["tag"].to_numpy()
        candidates = find_candidate_pairs(
            groups, sketches.reshape(-1, SKETCH_BINS), self.scan.min_cosine
        )
        for pairs in rebatch_pairs(candidates, PAIRS_PER_BATCH):
            pairs = pairs.select(
                np.unique(pairs.rows << 32 | pairs.columns, return_index=True)[1]
            )
            is_eligible = (sides[pairs.rows] != sides[pairs.columns]) | (
                sides[pairs.rows] == tiles.BOTH
            )
            pairs = pairs.select(
                is_eligible & (tags[pairs.rows] != tags[pairs.columns])
            )
            yield tiles.matches(pairs, tile["id"], tile["id"])
