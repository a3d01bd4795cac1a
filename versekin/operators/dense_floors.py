"""Compute per-query cosine lower bounds (floors) that let an exact search prune candidates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from versekin.defaults import SEED
from versekin.kernels.arrays import to_matrix, normalize_rows
from versekin.kernels.kmeans import init_centroids
from versekin.operators.dense_scan import NO_FLOOR, DenseScan
from versekin.operators.totals import aggregate_by_index
from versekin.operators.vector_index import assign_cells
from versekin.sources.workspace import checkpoint_and_release_shuffle

# Computing floors shuffles the candidates once, which only pays off with many blocks to compare.
_FLOOR_BLOCK_THRESHOLD = 6

# Cells are fitted on a sample of bounded size. Cells too large for one task are tiled.
_CELLS_PER_BLOCK = 4
_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 64
_IS_FINITE_SQL = "greatest(array_max(vector), -array_min(vector)) < double('inf')"


def should_compute_floors(scan: DenseScan, n_queries: int, n_candidates: int) -> bool:
    """Return whether the search is large enough to justify computing floors."""
    return (
        n_queries > scan.block_rows
        and n_candidates > _FLOOR_BLOCK_THRESHOLD * scan.block_rows
    )


def with_floors(
    queries: DataFrame,
    candidates: DataFrame,
    n_candidates: int,
    scan: DenseScan,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Add a ``floor`` to each stored query: the k-th highest cosine within its own cell.

    The floor is a lower bound on the global k-th cosine, so poor clustering costs time but not
    recall. With (id, tag) ``exclusions``, extra matches are fetched and only eligible ones count.
    """
    n_cells = min(1 + _CELLS_PER_BLOCK * n_candidates // scan.block_rows, _MAX_CELLS)
    sample_key = pmod(xxhash64(lit(SEED), "id"), lit(n_candidates))
    sample_df = candidates.filter(sample_key < _SAMPLE_PER_CELL * n_cells).filter(
        _IS_FINITE_SQL
    )
    if not len(sample := sample_df.select("id", "vector").toArrow().sort_by("id")):
        return queries
    centroids = normalize_rows(
        init_centroids(normalize_rows(to_matrix(sample["vector"])), n_cells, SEED)
    )
    sides = [assign_cells(side, centroids) for side in (queries, candidates)]
    sides = [side.withColumnRenamed("cell", "bucket") for side in sides]
    counts = [
        aggregate_by_index(side, "bucket", len(centroids), count("*"))[0]
        for side in sides
    ]
    cell_scan = scan if exclusions is None else replace(scan, k=2 * scan.k)
    matches = cell_scan.run(*sides, *counts)
    if exclusions is not None:
        matches = matches.join(exclusions, ["id", "tag"], "left_anti")
    floors = (
        scan.rank(matches)
        .filter(col("rank") == scan.k)
        .selectExpr("id", "cosine AS floor")
    )
    return checkpoint_and_release_shuffle(
        queries.join(floors, "id", "left").fillna({"floor": NO_FLOOR})
    )
