"""Exact search over sparse unit vectors, (id, slots, weights), using an inverted index.

As in a search engine, the index is partitioned by row: each task indexes its own rows by slot and
receives the queries. No vector is shuffled, and a common slot cannot become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, size

from versekin.kernels.arrays import SparseRows, slice_by_size
from versekin.kernels.pairs import Pairs
from versekin.kernels.sparse_pairs import IndexedBlock, close_pairs
from versekin.operators import passes, tiles
from versekin.operators.shuffles import get_parallelism

# Blocks hold fewer rows when the average number of slots per row exceeds this.
_SLOTS_PER_ROW = 80

# Each candidate block sent to the queries yields a partial result per query, so limit their number.
_BLOCKS_PER_CORE_THRESHOLD = 4


@dataclass(frozen=True)
class SparseScan:
    """Finds (id, similar_id, cosine) matches above ``min_cosine``.

    Returns all matches, or roughly the top ``k`` per query if ``k`` is set. Rows with no slot in
    common or with the same ``tag`` are never paired.
    """

    min_cosine: float
    steps: float
    k: int | None
    block_rows: int

    def run(
        self, queries: DataFrame, candidates: DataFrame, n_candidates: int
    ) -> DataFrame:
        """Match stored queries against stored candidates.

        Queries are sent to the candidate partitions, or vice versa if candidates are far fewer.
        """
        n_queries, n_query_blocks = self._measure(queries)
        if n_query_blocks > 1 and n_candidates < n_queries:
            _, n_candidate_blocks = self._measure(candidates)
            if n_candidate_blocks <= min(
                n_query_blocks / 2,
                _BLOCKS_PER_CORE_THRESHOLD * get_parallelism(queries),
            ):
                return self._offer(
                    queries, candidates, n_candidate_blocks, n_queries * n_candidates
                )

        def search_partition(
            query_block: pa.Table, blocks: Iterator[pa.Table]
        ) -> Iterable[pa.Table]:
            def search(
                candidate_block: pa.Table, thresholds: np.ndarray
            ) -> Iterator[pa.Table]:
                for pairs in self._search_block(
                    query_block, candidate_block, thresholds
                ):
                    yield tiles.matches(
                        self._best(pairs), query_block["id"], candidate_block["id"]
                    )

            blocks = self._bounded(blocks)
            if self.k is not None:
                return passes.accumulate_top_matches(
                    query_block["id"], blocks, search, self.k, self.steps
                )
            return (
                matches
                for block in blocks
                for matches in search(block, np.zeros(len(query_block)))
            )

        return passes.run_passes(
            passes.plan_query_passes(queries, n_query_blocks),
            candidates,
            n_queries * n_candidates,
            search_partition,
            tiles.match_schema(queries, candidates),
            self.block_rows,
        )

    def within(self, vectors: DataFrame) -> DataFrame:
        """Self-join a stored table, comparing each pair of rows once.

        Without ``k``, pairs have the lower id first. With it, a pair is considered for the top
        ``k`` of both rows.
        """
        n_vectors, n_blocks = self._measure(vectors)

        # Index the incoming block, since a task searches fewer of its own rows with each pass.
        def search_partition(
            candidate_block: pa.Table, blocks: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            index = IndexedBlock(
                _to_sparse_rows(candidate_block), max(self.min_cosine, 0)
            )
            for query_block in self._bounded(blocks):
                reverse_pairs = []
                for pairs in index.close_pairs(
                    _to_sparse_rows(query_block),
                    _make_pair_filter(query_block, candidate_block, once=True),
                ):
                    yield tiles.matches(
                        self._best(pairs), query_block["id"], candidate_block["id"]
                    )
                    if self.k is not None:
                        swapped = Pairs(pairs.columns, pairs.rows, pairs.cosines)
                        reverse_pairs = [
                            self._best(Pairs.joined([*reverse_pairs, swapped]))
                        ]
                yield from (
                    tiles.matches(pairs, candidate_block["id"], query_block["id"])
                    for pairs in reverse_pairs
                )

        schema = tiles.match_schema(vectors, vectors)
        blocks = passes.plan_self_join_passes(vectors, n_blocks)
        matches = passes.run_passes(
            blocks, vectors, n_vectors**2, search_partition, schema, self.block_rows
        )
        if self.k is not None:
            return matches
        id_columns = "id", "similar_id"
        return matches.withColumns(
            {"id": least(*id_columns), "similar_id": greatest(*id_columns)}
        )

    def _offer(
        self, queries: DataFrame, candidates: DataFrame, n_blocks: int, n_pairs: int
    ) -> DataFrame:
        """Search by sending candidate blocks to the query partitions, leaving queries in place."""

        def search_partition(
            candidate_block: pa.Table, blocks: Iterator[pa.Table]
        ) -> Iterator[pa.Table]:
            index = IndexedBlock(
                _to_sparse_rows(candidate_block), max(self.min_cosine, 0)
            )
            for query_block in self._bounded(blocks):
                for pairs in index.close_pairs(
                    _to_sparse_rows(query_block),
                    _make_pair_filter(query_block, candidate_block),
                ):
                    yield tiles.matches(
                        self._best(pairs), query_block["id"], candidate_block["id"]
                    )

        schema = tiles.match_schema(queries, candidates)
        blocks = passes.plan_query_passes(candidates, n_blocks)
        return passes.run_passes(
            blocks, queries, n_pairs, search_partition, schema, self.block_rows
        )

    def _measure(self, queries: DataFrame) -> tuple[int, int]:
        """Return the number of queries and the number of blocks needed to hold them."""
        n_rows, n_slots = queries.agg(count("*"), F.sum(size("slots"))).first()
        return n_rows, math.ceil(
            max(n_rows, (n_slots or 0) / _SLOTS_PER_ROW) / self.block_rows
        )

    def _bounded(self, blocks: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Split blocks with long rows further, since index size grows with the number of slots."""
        for block in blocks:
            sizes = pc.list_value_length(block["slots"]).to_numpy()
            yield from (
                block[chunk]
                for chunk in slice_by_size(sizes, _SLOTS_PER_ROW * self.block_rows)
            )

    def _best(self, pairs: Pairs) -> Pairs:
        return pairs if self.k is None else pairs.best(self.k, self.steps)

    def _search_block(
        self, queries: pa.Table, candidates: pa.Table, thresholds: np.ndarray
    ) -> Iterator[Pairs]:
        # A match that ties with a query's threshold can still win the tie-break on id.
        thresholds = np.maximum(thresholds - 2 / self.steps, max(self.min_cosine, 0))
        return close_pairs(
            _to_sparse_rows(queries),
            _to_sparse_rows(candidates),
            thresholds,
            _make_pair_filter(queries, candidates),
        )


def _to_sparse_rows(block: pa.Table) -> SparseRows:
    return SparseRows.from_arrow(block["slots"], block["weights"])


def _make_pair_filter(
    queries: pa.Table, candidates: pa.Table, once: bool = False
) -> Callable[[Pairs], Pairs]:
    """Build a filter that drops pairs with equal tags.

    With ``once``, a pair whose rows are both in ``candidates`` is kept only with the lower id first.
    """
    sides = queries, candidates
    tags = [side["tag"].to_numpy() for side in sides if "tag" in queries.column_names]
    query_ids, candidate_ids = (side["id"].to_numpy() for side in sides)
    is_query_only = (
        ~pc.is_in(queries["id"], candidates["id"]).to_numpy() if once else None
    )

    def filter_pairs(pairs: Pairs) -> Pairs:
        if tags:
            pairs = pairs.select(tags[0][pairs.rows] != tags[1][pairs.columns])
        if once:
            lower_id_first = query_ids[pairs.rows] < candidate_ids[pairs.columns]
            pairs = pairs.select(lower_id_first | is_query_only[pairs.rows])
        return pairs

    return filter_pairs
