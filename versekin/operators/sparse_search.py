"""Similarity joins and nearest neighbours over sparse unit vectors: (id, slots, weights)."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from versekin.defaults import NUM_NEIGHBOURS, MAX_DISTANCE, SEED
from versekin.functions.scores import (
    COSINE_SCALE,
    SQUARED_DISTANCE_SCALE,
    euclidean_to_cosine,
)
from versekin.functions.vectors import is_nonzero
from versekin.operators.copies import (
    count_pairs_with_dedup,
    search_top_k_with_dedup,
    search_pairs_with_dedup,
    prune_duplicate_candidates,
)
from versekin.operators.ordering import closest_first, top_k
from versekin.operators.prefix_join import PrefixJoin
from versekin.operators.sampling import CALIBRATION_ROWS, RecallEstimate
from versekin.operators.signatures import JOIN_WIDTHS, Signature, signature_join
from versekin.operators.sparse_scan import SparseScan
from versekin.sources.workspace import checkpoint_and_release_shuffle, materialise

log = logging.getLogger(__name__)

BLOCK_ROWS = 32768
ARITY = 2

_CALIBRATION_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SparseSearch:
    """Searches for vectors with cosine similarity above ``min_cosine``, ignoring zero vectors.

    Reported cosines are exact, and large groups of duplicates are searched once. Whether matches
    can be missed depends only on ``recall``, regardless of input size. If it is unset, the search
    is exact and uses an inverted index or, at high thresholds, a prefix join on rare slots. If it
    is set, vectors are joined on ``arity`` of their highest-weighted slots. That result is accepted
    only if an exact search of a sample shows with 99% confidence that it meets the target recall.
    Otherwise it falls back to exact search.

    If the rows have a ``tag`` column, those with equal tags never match.
    """

    min_cosine: float
    steps: float = COSINE_SCALE
    recall: float | None = None
    arity: int = ARITY
    block_rows: int = BLOCK_ROWS

    @classmethod
    def within_distance(
        cls, max_distance: float = MAX_DISTANCE, **options
    ) -> SparseSearch:
        """Create a search for Euclidean distances below ``max_distance``, ranked by distance."""
        return cls(euclidean_to_cosine(max_distance), SQUARED_DISTANCE_SCALE, **options)

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return all similar pairs of different rows as (id, similar_id, cosine), lower id first."""
        return search_pairs_with_dedup(
            *_materialise_nonzero_vectors(vectors), self._self_join, self._spared_copies
        )

    def pair_counts(self, vectors: DataFrame) -> DataFrame:
        """Count similar pairs as (id, similar_id, n_pairs), with one id per duplicate group."""
        return count_pairs_with_dedup(
            *_materialise_nonzero_vectors(vectors), self._self_join
        )

    def neighbours(self, vectors: DataFrame, k: int = NUM_NEIGHBOURS) -> DataFrame:
        """Return each row's ``k`` nearest other rows as (id, similar_id, cosine, rank)."""
        search = partial(self._self_join, k=k)
        return search_top_k_with_dedup(
            *_materialise_nonzero_vectors(vectors), k, search, self._spared_copies
        )

    def matches(
        self, queries: DataFrame, candidates: DataFrame, k: int = NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return each query's exact ``k`` nearest candidates as (id, similar_id, cosine, rank).

        The candidates are read more than once, so they should be stored or checkpointed.
        """
        queries, n_queries = _materialise_nonzero_vectors(queries)
        candidate_vectors = _search_columns(
            candidates if n_queries else candidates.limit(0)
        )
        candidate_vectors, n_candidates = prune_duplicate_candidates(
            candidate_vectors, n_queries, k, per_tag=k
        )
        return self.rank(self._scan(k).run(queries, candidate_vectors, n_candidates), k)

    def neighbours_of(
        self, subset: DataFrame, vectors: DataFrame, k: int = NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return the exact nearest neighbours for a subset of a stored table's rows."""

        def search(queries: DataFrame, _: int) -> DataFrame:
            return self.matches(
                _with_default_tag(queries), _with_default_tag(vectors), k
            )

        return search_top_k_with_dedup(
            *_materialise_nonzero_vectors(subset), k, search, self._spared_copies
        )

    def rank(self, matches: DataFrame, k: int) -> DataFrame:
        """Rank the matches for each id and keep the top ``k``."""
        return top_k(matches, ["id"], closest_first(self.steps), k)

    @property
    def _spared_copies(self) -> int:
        return self.block_rows // 64

    def _scan(self, k: int | None) -> SparseScan:
        return SparseScan(self.min_cosine, self.steps, k, self.block_rows)

    def _self_join(
        self, vectors: DataFrame, n_vectors: int, k: int | None = None
    ) -> DataFrame:
        """Return each row's top ``k`` matches or, without ``k``, all pairs with the lower id first."""
        if self.recall is not None and (
            matches := self._approximate(vectors, n_vectors, k)
        ):
            return matches
        scan = self._scan(k)
        matches = (PrefixJoin.if_cheaper(scan, vectors, n_vectors) or scan).within(
            _with_default_tag(vectors)
        )
        return self.rank(matches, k) if k else matches

    def _approximate(
        self, vectors: DataFrame, n_vectors: int, k: int | None
    ) -> DataFrame | None:
        """Join on the narrowest signature shown to meet the target recall, or return None."""
        sample_size = CALIBRATION_ROWS
        for width in (
            JOIN_WIDTHS[self.arity]
            if RecallEstimate(1, n_vectors).could_assure(self.recall)
            else ()
        ):
            signature = Signature(self.arity, width)
            matches = signature_join(
                _with_default_tag(vectors), n_vectors, signature, self._scan(k)
            )
            matches = checkpoint_and_release_shuffle(
                self.rank(matches, k) if k else matches
            )
            estimate = RecallEstimate.of(
                self._true_matches(vectors, n_vectors, k, sample_size), matches
            )
            while (
                not estimate.could_assure(self.recall)
                and (sample_size := sample_size * _CALIBRATION_GROWTH_FACTOR)
                < n_vectors
            ):
                estimate = RecallEstimate.of(
                    self._true_matches(vectors, n_vectors, k, sample_size), matches
                )
            log.info(
                "%s finds at least %.3f of the true matches",
                signature,
                estimate.assured,
            )
            if estimate.assured >= self.recall:
                return matches if k else matches.filter("id < similar_id")
            if not estimate.could_assure(self.recall):
                break
        log.info(
            "No signature is shown to have a recall of %s; searching exactly",
            self.recall,
        )
        return None

    def _true_matches(
        self, vectors: DataFrame, n_vectors: int, k: int | None, sample_size: int
    ) -> DataFrame:
        """Return the exact matches for a random sample of about ``sample_size`` rows.

        Identical vectors are excluded, since they are always found and would inflate recall.
        """
        sample = vectors.filter(
            pmod(xxhash64(lit(SEED), "id"), lit(n_vectors)) < sample_size
        )
        matches = self._scan(k).run(
            _with_default_tag(sample), _with_default_tag(vectors), n_vectors
        )
        return (self.rank(matches, k) if k else matches).filter(
            col("cosine") < 1 - 1 / self.steps
        )


def _with_default_tag(vectors: DataFrame) -> DataFrame:
    """Default a missing ``tag`` column to the id, to prevent self-matches."""
    return vectors if "tag" in vectors.columns else vectors.withColumn("tag", col("id"))


def _search_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        [c for c in ("id", "tag", "slots", "weights") if c in vectors.columns]
    )


def _materialise_nonzero_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the vectors and return the non-zero ones with a tight upper bound on their count.

    The filter is applied after materialising, or Spark would push it down and vectorise twice.
    """
    materialised = materialise(_search_columns(vectors))
    return materialised.filter(is_nonzero("weights")), materialised.count()
