"""Signature-based candidate generation for sparse vector similarity joins.

Two TF-IDF vectors are similar mostly because they share some of their highest-weighted slots. A
signature gives a vector one blocking key for each combination of ``arity`` slots among its top
``width``, and only vectors that share a key are compared. Random projections do not work at a low
threshold: settings that reach 90% recall also keep most unrelated pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from versekin.kernels.arrays import SparseRows, chunks
from versekin.kernels.pairs import Pairs, rebatch_pairs
from versekin.kernels.postings import Postings
from versekin.kernels.sparse_pairs import (
    PAIRS_PER_BATCH,
    project_to_shared_slots,
    compute_pair_products,
)
from versekin.operators import tiles
from versekin.operators.buckets import (
    PAIR_ID_COLUMNS,
    verify_candidate_pairs,
    symmetrise_pairs,
    generate_candidate_pairs,
)
from versekin.operators.ordering import closest_first, top_k
from versekin.operators.shuffles import skew_join
from versekin.operators.sparse_scan import SparseScan
from versekin.operators.totals import summary_rows
from versekin.sources.workspace import checkpoint

# Signature widths to try in order, by arity. Each extra slot in a key makes random collisions about
# 1,000 times rarer, at the cost of more keys. An arity of 3 suits 100 million songs.
JOIN_WIDTHS = {1: (6, 12, 24), 2: (12, 16, 24), 3: (16, 20, 24)}

# A vector's *head* is this many of its highest-weighted slots, normalised to unit length.
HEAD_SLOTS = 32

# Head similarity must exceed this fraction of the threshold. Top-k searches shortlist this
# multiple of k candidates.
_HEAD_SHARE = 0.75
_SHORTLIST_FACTOR = 3

_FIRST_SLOTS = 1024
_KEY_BASE = 1_000_003
_KEYS_PER_BATCH = 2**19

# Sentinel for missing slots, so that even the shortest vectors get a key.
_PADDING_SLOT = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Signature:
    """Blocking scheme that pairs vectors sharing ``arity`` of their top ``width`` slots."""

    arity: int
    width: int

    @property
    def copies(self) -> int:
        """The number of blocking keys per vector."""
        return math.comb(self.width, self.arity)

    def file(
        self, vectors: DataFrame, n_buckets: int, min_cosine: float = 1
    ) -> DataFrame:
        """Return (id, tag, bucket, keys) and the head for each bucket a vector's keys map to.

        Keys with the same first slot share a bucket, so a head is replicated at most ``width``
        times. Those keys are split further only if there are more buckets than this could fill.

        A slot whose weight exceeds ``min_cosine`` can produce a match alone, so it gets its own key.
        """

        def assign_buckets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in chunks(len(batch), max(1, _KEYS_PER_BATCH // self.copies)):
                    yield self._filed(batch[chunk], n_buckets, min_cosine)

        added_ddl = (
            "bucket bigint, keys array<bigint>, slots array<int>, weights array<float>"
        )
        passthrough_ddl = vectors.select("id", "tag").schema.toDDL()
        return vectors.mapInArrow(assign_buckets, f"{passthrough_ddl}, {added_ddl}")

    def key_slots(self, heads: SparseRows) -> np.ndarray:
        """Return the ``width`` highest-weighted slots of each head, in ascending slot order."""
        top = heads.only(heads.places() < self.width)
        slots = np.full((len(heads), self.width), _PADDING_SLOT)
        slots[top.owners(), top.places()] = top.slots
        return np.sort(slots)

    def _filed(
        self, vectors: pa.RecordBatch, n_buckets: int, min_cosine: float
    ) -> pa.RecordBatch:
        heads = _build_head_vectors(
            vectors["slots"], vectors["weights"], max(HEAD_SLOTS, self.width)
        )
        slot_combos = self.key_slots(heads)[
            :, list(combinations(range(self.width), self.arity))
        ]
        rows, _ = valid_indices = np.nonzero(slot_combos[:, :, 0] != _PADDING_SLOT)
        full_vectors = SparseRows.from_arrow(vectors["slots"], vectors["weights"])
        dominant = full_vectors.only(full_vectors.weights > min_cosine)
        singletons = np.full((len(dominant.slots), self.arity), _PADDING_SLOT)
        singletons[:, 0] = dominant.slots
        rows, slot_combos = np.append(rows, dominant.owners()), np.vstack(
            [slot_combos[valid_indices], singletons]
        )
        keys, buckets = _keys_and_buckets(slot_combos, n_buckets)

        row_bucket_ids = rows * n_buckets + buckets
        keys = keys[row_bucket_ids.argsort(kind="stable")]
        row_bucket_ids, n_keys = np.unique(row_bucket_ids, return_counts=True)
        rows, buckets = np.divmod(row_bucket_ids, n_buckets)
        heads = heads.take(rows)
        columns = {
            **{name: vectors[name].take(rows) for name in ("id", "tag")},
            "bucket": buckets,
            "keys": SparseRows(n_keys, keys, keys).lists(keys),
            "slots": heads.lists(heads.slots.astype(np.int32)),
            "weights": heads.lists(heads.weights.astype(np.float32)),
        }
        return pa.record_batch(columns)


# The signatures evaluated by ``measure_recall``.
SIGNATURES = (
    *(Signature(1, width) for width in (4, 5, 6, 8, 12, 16, 24)),
    *(Signature(2, width) for width in (8, 9, 10, 12, 16, 24)),
    *(Signature(3, width) for width in (12, 14, 16)),
)


def signature_join(
    vectors: DataFrame, n_vectors: int, signature: Signature, scan: SparseScan
) -> DataFrame:
    """Approximate the scan's matches among stored, tagged vectors, returning both directions.

    Only heads are shuffled to the buckets. Pairs with similar heads are deduplicated before the
    full vectors are fetched for the exact cosine, once per tile rather than once per pair.
    """
    n_replicas = n_vectors * signature.width
    n_buckets = math.ceil(2 * n_replicas / scan.block_rows)

    def assign_buckets(df: DataFrame, wave: int, n_waves: int) -> DataFrame:
        bucketed = signature.file(df, n_buckets, scan.min_cosine)
        return bucketed.filter(col("bucket") % n_waves == wave)

    search = partial(
        _find_similar_head_pairs, signature=signature, scan=scan, n_buckets=n_buckets
    )
    pairs = generate_candidate_pairs(
        vectors, assign_buckets, search, n_replicas, scan.block_rows
    )
    if scan.k:
        aggregations = F.max("cosine").alias("cosine"), F.min("home").alias("home")
        pairs = pairs.repartition("id").groupBy(PAIR_ID_COLUMNS).agg(*aggregations)
        pairs = top_k(
            pairs, ["id"], closest_first(scan.steps), _SHORTLIST_FACTOR * scan.k
        )
    pairs = verify_candidate_pairs(
        pairs, vectors, scan.min_cosine, n_replicas, scan.block_rows
    )
    return symmetrise_pairs(pairs)


def heaviest_slots(width: int) -> Column:
    """Return a vector's top ``width`` slots in descending order of weight."""

    @arrow_udf("array<int>")
    def heaviest(slots: pa.Array, weights: pa.Array) -> pa.Array:
        heads = _build_head_vectors(slots, weights, width)
        return heads.lists(heads.slots.astype(np.int32))

    return heaviest("slots", "weights")


def measure_recall(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return (arity, width, copies, recall) per signature for the given (id, similar_id) pairs."""
    max_width = max(signature.width for signature in SIGNATURES)
    top_slots = checkpoint(vectors.select("id", heaviest_slots(max_width).alias("own")))
    pair_slots = skew_join(pairs, top_slots, ["id"])
    pair_slots = skew_join(
        pair_slots, top_slots.toDF("similar_id", "other"), ["similar_id"]
    )

    def build_metrics(signature: Signature) -> dict[str, Column]:
        left, right = (
            f"slice({side}, 1, {signature.width})" for side in ("own", "other")
        )
        shares_key = f"size(array_intersect({left}, {right})) >= {signature.arity}"
        return {
            "arity": lit(signature.arity),
            "width": lit(signature.width),
            "copies": lit(signature.copies),
            "recall": expr(f"avg(double({shares_key}))"),
        }

    return summary_rows(pair_slots, map(build_metrics, SIGNATURES))


def _build_head_vectors(slots: pa.Array, weights: pa.Array, size: int) -> SparseRows:
    vectors = SparseRows.from_arrow(slots, weights)
    heads = vectors.sorted_by(-vectors.weights).only(vectors.places() < size)
    norms = np.maximum(heads.norms(), np.finfo(float).tiny).repeat(heads.lengths)
    return SparseRows(heads.lengths, heads.slots, heads.weights / norms)


def _find_similar_head_pairs(
    tile: pa.Table, signature: Signature, scan: SparseScan, n_buckets: int
) -> Iterator[pa.Table]:
    """Yield a tile's pairs that share a key and have similar heads.

    If ``scan.k`` is set, only each row's shortlist is kept. Each pair is compared once, and a pair
    that shares several keys is assigned to the first of them.
    """
    sides = tiles.BOTH, tiles.LEFT, tiles.RIGHT
    both, left, right = (tiles.get_tile_side(tile, side, "id") for side in sides)
    for queries, candidates in filter(all, [(both, both), (left, right)]):
        heads = [
            SparseRows.from_arrow(s["slots"], s["weights"])
            for s in (queries, candidates)
        ]
        query_heads, candidate_heads, width = project_to_shared_slots(*heads)
        query_slots, candidate_slots = map(signature.key_slots, heads)
        query_tags = queries["tag"].to_numpy()
        candidate_tags = candidates["tag"].to_numpy()
        reverse_pairs = []
        for pairs in rebatch_pairs(
            _find_pairs_sharing_key(queries, candidates), PAIRS_PER_BATCH
        ):
            if queries is candidates:
                pairs = pairs.select(pairs.rows < pairs.columns)
            pairs = pairs.select(
                query_tags[pairs.rows] != candidate_tags[pairs.columns]
            )
            pairs = pairs._replace(
                cosines=compute_pair_products(
                    query_heads, candidate_heads, width, *pairs[:2]
                )
            )
            pairs = pairs.select(pairs.cosines > _HEAD_SHARE * scan.min_cosine)
            first_key_slots = _lowest_shared_slots(
                query_slots, candidate_slots, pairs, signature.arity
            )
            in_bucket = (
                _keys_and_buckets(first_key_slots, n_buckets)[1]
                == tile["bucket"][0].as_py()
            )
            pairs = pairs.select(in_bucket | (first_key_slots[:, -1] == _PADDING_SLOT))
            if scan.k:
                shortlist_args = _SHORTLIST_FACTOR * scan.k, scan.steps
                swapped = Pairs(pairs.columns, pairs.rows, pairs.cosines)
                reverse_pairs = [
                    Pairs.joined([*reverse_pairs, swapped]).best(*shortlist_args)
                ]
                pairs = pairs.best(*shortlist_args)
            yield tiles.matches(pairs, queries["id"], candidates["id"])
        yield from (
            tiles.matches(pairs, candidates["id"], queries["id"])
            for pairs in reverse_pairs
        )


def _lowest_shared_slots(
    left: np.ndarray, right: np.ndarray, pairs: Pairs, n_slots: int
) -> np.ndarray:
    """Return the ``n_slots`` lowest key slots shared by each pair, padded if there are fewer."""
    lowest = np.empty((len(pairs.rows), n_slots), np.int64)
    for chunk in chunks(len(lowest), 2**12):
        slots = np.sort(
            np.hstack([left[pairs.rows[chunk]], right[pairs.columns[chunk]]])
        )
        shared = np.where(slots[:, 1:] == slots[:, :-1], slots[:, 1:], _PADDING_SLOT)
        lowest[chunk] = np.sort(shared)[:, :n_slots]
    return lowest


def _keys_and_buckets(
    slot_combos: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking key and bucket for each row of ascending slots."""
    keys = slot_combos @ _KEY_BASE ** np.arange(slot_combos.shape[1])[::-1]
    buckets_per_slot = math.ceil(n_buckets / _FIRST_SLOTS)
    return (
        keys,
        (slot_combos[:, 0] * buckets_per_slot + keys % buckets_per_slot) % n_buckets,
    )


def _find_pairs_sharing_key(queries: pa.Table, candidates: pa.Table) -> Iterator[Pairs]:
    sides = [SparseRows.from_arrow(side["keys"]) for side in (queries, candidates)]
    keys, key_indices = np.unique(
        np.concatenate([side.slots for side in sides]), return_inverse=True
    )
    query_keys, candidate_keys = (
        SparseRows(side.lengths, indices, side.weights)
        for side, indices in zip(sides, np.split(key_indices, [len(sides[0].slots)]))
    )
    return Postings(candidate_keys, len(keys)).products(
        query_keys, np.zeros(len(query_keys))
    )
