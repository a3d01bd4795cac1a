"""Exact comparison of dense queries with dense candidates, one pair of blocks at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from versekin.defaults import NUM_NEIGHBOURS
from versekin.functions.scores import COSINE_SCALE
from versekin.kernels.arrays import (
    SparseRows,
    to_native_dtype_matrix,
    chunks,
    group_indices_by_value,
    normalize_rows,
)
from versekin.kernels.dense_best import (
    find_top_k_candidates,
    find_prefiltered_candidates,
    should_prefilter,
)
from versekin.kernels.dense_screen import can_prefilter
from versekin.kernels.pairs import Pairs
from versekin.operators import passes, tiles
from versekin.operators.ordering import closest_first, top_k
from versekin.operators.shuffles import get_parallelism
from versekin.sources.workspace import checkpoint, checkpoint_and_count

BLOCK_ROWS = 32768
NO_FLOOR = -math.inf

# Approximate limit on tag exclusions per pass, as a multiple of the query block size.
_BARS_PER_ROW = 32

# Compare a query block with this many candidates at a time to keep temporary arrays small.
_CANDIDATES_PER_BATCH = 4096

# The same dot product can round differently when computed as part of a different matrix.
_REACH_TOLERANCE = 1e-12

# Row indices into a query block, and into the candidate block they are compared with.
ComparisonBatch = tuple[np.ndarray, np.ndarray]


def without_tag_exclusion(queries: DataFrame) -> DataFrame:
    """Set ``tag`` to null so that queries do not exclude candidates with their own tag."""
    return queries.withColumn("tag", lit(None).cast("bigint"))


@dataclass(frozen=True)
class DenseScan:
    """Top-k search over (id, tag, vector) rows. Vectors must be unit-length or zero.

    Each query gets its top ``k`` candidates, excluding those with its own tag. ``one_per_tag``
    keeps only the best candidate for each tag.
    """

    k: int = NUM_NEIGHBOURS
    one_per_tag: bool = False
    block_rows: int = BLOCK_ROWS

    def everywhere(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        n_queries: int,
        n_candidates: int,
        barred: DataFrame | None = None,
    ) -> DataFrame:
        """Rank neighbours for stored queries by fully scanning a stored table without shuffling it.

        ``barred`` lists additional (id, tag) exclusions. Queries may include a ``floor`` column,
        a known lower bound on the cosine of their k-th neighbour.
        """
        queries = _with_default_floor(queries).select("id", "tag", "vector", "floor")
        candidates = candidates.select("id", "tag", "vector")
        blocks = passes.plan_query_passes(
            queries, math.ceil(n_queries / self.block_rows)
        )

        def search_partition(
            rows: pa.Table, candidate_blocks: Iterator[pa.Table]
        ) -> list[pa.Table]:
            query_block = rows.filter(rows["vector"].is_valid())
            search = partial(
                self._search_block, query_block, _get_excluded_tags(query_block, rows)
            )
            rank_args = (self.k, COSINE_SCALE, self.one_per_tag)
            floors = query_block["floor"].to_numpy()
            return passes.accumulate_top_matches(
                query_block["id"], candidate_blocks, search, *rank_args, floors
            )

        matches = passes.run_passes(
            blocks if barred is None or not blocks else self._with_bars(blocks, barred),
            candidates,
            n_queries * n_candidates,
            search_partition,
            _match_schema(queries, candidates),
            self.block_rows,
            self.rank,
        )
        return self.rank(matches)

    def within_reach(
        self,
        queries: DataFrame,
        members: DataFrame,
        n_queries: int,
        centres: np.ndarray,
    ) -> DataFrame:
        """Rank neighbours for stored queries by probing cells of a table stored in cell order.

        A query probes cells whose centroid similarity is at least its ``reach`` and ignores matches
        below its ``floor``. Each query is broadcast once, regardless of how many cells it probes.
        """

        def search_partition(
            query_block: pa.Table, candidate_blocks: Iterator[pa.Table]
        ) -> list[pa.Table]:
            plan_batches = partial(_batch_comparisons_by_reach, centres=centres)
            excluded_tags = _get_excluded_tags(query_block, query_block)
            floors = query_block["floor"].to_numpy()
            search = partial(
                self._search_block, query_block, excluded_tags, meetings=plan_batches
            )
            rank_args = self.k, COSINE_SCALE, self.one_per_tag
            return passes.accumulate_top_matches(
                query_block["id"], candidate_blocks, search, *rank_args, floors
            )

        blocks = passes.plan_query_passes(
            queries, math.ceil(n_queries / self.block_rows)
        )
        n_pairs = n_queries * len(centres)
        schema = _match_schema(queries, members)
        return self.rank(
            passes.run_passes(
                blocks, members, n_pairs, search_partition, schema, self.block_rows
            )
        )

    def completed(
        self,
        neighbours: DataFrame,
        queries: DataFrame,
        candidates: DataFrame,
        n_candidates: int,
    ) -> DataFrame:
        """Fall back to a full scan for queries that have fewer than ``k`` neighbours."""
        neighbours = checkpoint(neighbours)
        complete_ids = neighbours.filter(col("rank") == self.k).select("id")
        incomplete, n_incomplete = checkpoint_and_count(
            queries.join(complete_ids, "id", "left_anti")
        )
        if not n_incomplete:
            return neighbours
        recomputed = self.everywhere(incomplete, candidates, n_incomplete, n_candidates)
        return neighbours.join(complete_ids, "id", "left_semi").unionByName(recomputed)

    def run(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        query_counts: Sequence[int],
        candidate_counts: Sequence[int],
    ) -> DataFrame:
        """Compare queries and candidates in the same ``bucket``, given their counts per bucket."""
        grid = tiles.Grid.sized(
            query_counts, candidate_counts, self.block_rows, get_parallelism(queries)
        )
        return self.run_on(grid, queries, candidates)

    def run_on(
        self, grid: tiles.Grid, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return up to ``k`` (id, similar_id, cosine, tag) rows per query and grid tile.

        Queries may include ``floor``, a lower bound on the cosine of their k-th neighbour, and
        ``cells``, which restricts the search to candidates whose ``cell`` is listed.
        """
        queries = _with_default_floor(queries)

        def search_tile(tile: pa.Table) -> Iterator[pa.Table]:
            query_block = tiles.get_tile_side(tile, tiles.LEFT, "id")
            candidate_block = tiles.get_tile_side(
                tile, tiles.RIGHT, "similar_id"
            ).drop_columns("id")
            candidate_block = candidate_block.rename_columns({"similar_id": "id"})
            excluded_tags = _get_excluded_tags(query_block, query_block)
            floors = query_block["floor"].to_numpy().copy()
            return self._search_block(
                query_block, excluded_tags, candidate_block, floors
            )

        rows = grid.tiles(queries, candidates.withColumnRenamed("id", "similar_id"))
        return tiles.search_tiles(
            rows, search_tile, _match_schema(queries, candidates), grid.rows
        )

    def rank(self, matches: DataFrame) -> DataFrame:
        """Merge per-task matches into each query's top k: (id, similar_id, cosine, tag, rank)."""
        if self.one_per_tag:
            matches = top_k(matches, ["id", "tag"], closest_first(), 1)
        return top_k(matches, ["id"], closest_first(), self.k)

    def _with_bars(
        self, blocks: list[passes.Pass], barred: DataFrame
    ) -> list[passes.Pass]:
        """Append each query block's tag exclusions to it as rows with a null vector.

        A block with too many exclusions is sharded by tag into several passes, so even a single
        query's exclusions never have to fit in memory at once.
        """
        block_col = tiles.assign_block("id", lit(len(blocks)))
        barred = checkpoint(barred.select("id", "tag"))
        counts = dict(barred.groupBy(block_col).count().collect())
        query_passes = []
        for block_index, (queries, _) in enumerate(blocks):
            n_shards = 1 + counts.get(block_index, 0) // (
                _BARS_PER_ROW * self.block_rows
            )
            for shard in range(n_shards):
                in_shard = tiles.assign_block("tag", lit(n_shards)) == shard
                exclusions = barred.filter((block_col == block_index) & in_shard)
                query_passes.append(
                    passes.Pass(queries.unionByName(exclusions, True), in_shard)
                )
        return query_passes

    def _search_block(
        self,
        queries: pa.Table,
        barred: SparseRows,
        candidates: pa.Table,
        floors: np.ndarray,
        meetings: (
            Callable[[pa.Table, pa.Table], Iterable[ComparisonBatch]] | None
        ) = None,
    ) -> Iterator[pa.Table]:
        if not len(queries) or not len(candidates):
            return
        query_matrix = to_native_dtype_matrix(queries["vector"])
        candidate_matrix = to_native_dtype_matrix(candidates["vector"])
        tags = candidates["tag"].to_numpy()
        groups = np.unique(tags, return_inverse=True)[1] if self.one_per_tag else None

        def search_batch(rows: np.ndarray, columns: np.ndarray) -> Iterator[Pairs]:
            query_args = (
                _select_rows(query_matrix, rows),
                floors[rows],
                barred.take(rows),
            )
            for pairs in find_top_k_candidates(
                *query_args,
                _select_rows(candidate_matrix, columns),
                tags[columns],
                self.k,
            ):
                top_pairs = pairs.renumbered(rows, columns).best(
                    self.k, COSINE_SCALE, groups
                )
                top_pairs.raise_floors(floors, self.k)
                yield top_pairs

        def search_all() -> Iterator[Pairs]:
            use_prefilter = should_prefilter(query_matrix, floors, candidate_matrix)
            prefilterable = can_prefilter(candidate_matrix)
            if use_prefilter.any():
                rows = np.flatnonzero(use_prefilter)
                columns = np.flatnonzero(prefilterable)
                query_args = query_matrix, rows, floors, barred
                for pairs in find_prefiltered_candidates(
                    *query_args, _select_rows(candidate_matrix, columns), tags[columns]
                ):
                    pairs = pairs._replace(columns=columns[pairs.columns])
                    yield pairs.best(self.k, COSINE_SCALE, groups)
            for batch in _batch_comparisons(
                use_prefilter, ~prefilterable
            ) + _batch_comparisons(~use_prefilter, np.ones_like(prefilterable)):
                yield Pairs.joined(search_batch(*batch))

        def merge_results(results: list[Pairs]) -> Pairs:
            combined = Pairs.joined(results)
            return (
                combined.best(self.k, COSINE_SCALE, groups)
                if len(results) > 1
                else combined
            )

        if meetings or "cells" in queries.column_names:
            batches = (meetings or _batch_comparisons_by_cell)(queries, candidates)
            batch_results = (Pairs.joined(search_batch(*batch)) for batch in batches)
        else:
            batch_results = search_all()
        results = []
        for batch_result in batch_results:
            results.append(batch_result)
            if sum(len(pairs.rows) for pairs in results) > 1.5 * self.k * len(queries):
                results = [merge_results(results)]
                results[0].raise_floors(floors, self.k)
        if results:
            top_pairs = merge_results(results)
            matches = tiles.matches(top_pairs, queries["id"], candidates["id"])
            yield matches.append_column("tag", [tags[top_pairs.columns]])


def _with_default_floor(queries: DataFrame) -> DataFrame:
    return (
        queries
        if "floor" in queries.columns
        else queries.withColumn("floor", lit(NO_FLOOR))
    )


def _match_schema(queries: DataFrame, candidates: DataFrame) -> str:
    return f"{tiles.match_schema(queries, candidates)}, tag bigint"


def _select_rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Select rows by ascending indices, avoiding a copy when all rows are selected."""
    return matrix if len(rows) == len(matrix) else matrix[rows]


def _get_excluded_tags(queries: pa.Table, exclusions: pa.Table) -> SparseRows:
    """Return the tags listed in ``exclusions`` for each query id."""
    exclusions = pa.table(
        {"row": pc.index_in(exclusions["id"], queries["id"]), "tag": exclusions["tag"]}
    )
    rows, tags = (
        column.to_numpy() for column in exclusions.drop_null().sort_by("row").columns
    )
    return SparseRows(
        np.bincount(rows, minlength=len(queries)), tags, np.ones(len(tags))
    )


def _batch_comparisons(
    query_mask: np.ndarray, candidate_mask: np.ndarray
) -> list[ComparisonBatch]:
    """Pair all selected queries with each batch of selected candidates."""
    rows = np.flatnonzero(query_mask)
    columns = np.flatnonzero(candidate_mask & query_mask.any())
    return [
        (rows, columns[chunk]) for chunk in chunks(len(columns), _CANDIDATES_PER_BATCH)
    ]


def _batch_comparisons_by_cell(
    queries: pa.Table, candidates: pa.Table
) -> list[ComparisonBatch]:
    """Pair each cell's candidates with the queries that list it in ``cells``."""
    probes = SparseRows.from_arrow(queries["cells"])
    query_rows = probes.owners()
    members = group_indices_by_value(candidates["cell"].to_numpy())
    return [
        (query_rows[entries], members[cell])
        for cell, entries in group_indices_by_value(probes.slots).items()
        if cell in members
    ]


def _batch_comparisons_by_reach(
    queries: pa.Table, candidates: pa.Table, centres: np.ndarray
) -> Iterator[ComparisonBatch]:
    """Pair each cell's candidates with queries whose centroid similarity is at least ``reach``."""
    vectors = to_native_dtype_matrix(queries["vector"])
    thresholds = queries["reach"].to_numpy() - _REACH_TOLERANCE
    cells, members = zip(*group_indices_by_value(candidates["cell"].to_numpy()).items())
    for cell_chunk in chunks(len(cells), 256):
        chunk_centroids = centres[list(cells[cell_chunk])]
        probe_mask = np.empty((len(chunk_centroids), len(vectors)), dtype=bool)
        for query_chunk in chunks(len(vectors), 512):
            probe_mask[:, query_chunk] = (
                chunk_centroids
                @ normalize_rows(vectors[query_chunk].astype(np.float64)).T
                >= thresholds[query_chunk]
            )
        for query_mask, columns in zip(probe_mask, members[cell_chunk]):
            if query_mask.any():
                yield np.flatnonzero(query_mask), columns
