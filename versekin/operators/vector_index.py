"""Inverted file (IVF) index that partitions dense vectors into k-means cells to prune searches."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    posexplode,
)

from versekin.defaults import SEED
from versekin.functions.vectors import constant_array
from versekin.kernels.arrays import chunks, to_list_array, to_matrix, normalize_rows
from versekin.kernels.kmeans import nearest_centre, init_centroids
from versekin.operators.codebooks import Codebooks
from versekin.operators.dense_scan import NO_FLOOR, DenseScan
from versekin.operators.sampling import CALIBRATION_ROWS, sample_calibration_queries
from versekin.operators.shuffles import broadcast_if_small, get_parallelism
from versekin.operators.totals import aggregate_by_index
from versekin.sources.releases import PublishedTables
from versekin.sources.tables import write_table
from versekin.sources.workspace import checkpoint, checkpoint_and_count

log = logging.getLogger(__name__)

# Centroids are sent to every task: 13 MB at 100 dimensions. Cells too large for a task are tiled.
MAX_CELLS = 16384
CELL_ROWS = 100
KMEANS_PASSES = 2

# Above this many probes, it is cheaper to search the nearest cell first to get a pruning bound.
_PROBE_THRESHOLD = 16

# A query is shuffled once per bucket it probes, or nearly once per probe if the table exceeds a few
# blocks. Skip that shuffle when the replicated queries would far outnumber the indexed vectors.
_BLOCK_THRESHOLD = 3
_COPY_THRESHOLD = 4

# Bounds the query-centroid similarity matrix: more centroids means fewer queries per batch.
_SIMILARITIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class VectorIndex:
    """IVF index over ``members`` (id, tag, vector, cell). Similar cells have nearby cell ids.

    Each cell has a unit-length centroid and a size. A search scans the ``probes`` cells whose
    centroids are nearest to the query.
    """

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    probes: int = 1

    MEMBERS_TABLE = "index_members"
    CELLS_TABLE = "index_cells"

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_rows: int,
        cell_rows: int = CELL_ROWS,
        passes: int = KMEANS_PASSES,
    ) -> VectorIndex:
        """Build an index with about ``cell_rows`` rows per cell; large tables get larger cells."""
        n_cells = max(1, min(n_rows // cell_rows, 4 * math.isqrt(n_rows), MAX_CELLS))
        codebooks = Codebooks.start(vectors, n_cells)
        for _ in range(passes):
            codebooks, _ = codebooks.improve(vectors)
        centres = normalize_rows(codebooks.centres[0])
        coarse_labels = nearest_centre(
            centres, init_centroids(centres, math.isqrt(n_cells), SEED)
        )
        centres = centres[np.argsort(coarse_labels, kind="stable")]
        return cls.of_members(checkpoint(assign_cells(vectors, centres)), centres)

    @classmethod
    def of_members(
        cls, members: DataFrame, centres: np.ndarray, probes: int = 1
    ) -> VectorIndex:
        """Create an index from materialized rows that already have a ``cell`` assignment."""
        (sizes,) = aggregate_by_index(members, "cell", len(centres), F.count("*"))
        return cls(members, centres, sizes.astype(np.int64), probes)

    def updated(
        self, deletes: DataFrame, n_deletes: int, inserts: DataFrame
    ) -> VectorIndex:
        """Return an index without the ids in ``deletes``, adding ``inserts`` to existing cells."""
        retained = self.members.join(
            broadcast_if_small(deletes, n_deletes), "id", "left_anti"
        )
        members = checkpoint(retained.unionByName(assign_cells(inserts, self.centres)))
        return self.of_members(members, self.centres, self.probes)

    @property
    def count(self) -> int:
        """The number of indexed vectors."""
        return int(self.sizes.sum())

    def calibrated(self, scan: DenseScan, recall: float) -> VectorIndex:
        """Tune ``probes`` to the minimum that achieves ``recall`` on a sample of indexed vectors."""
        return self.reaching(
            *sample_ground_truth(self.members, self.count, scan), recall
        )

    def reaching(
        self, sample: DataFrame, ground_truth: DataFrame, recall: float
    ) -> VectorIndex:
        """Use the fewest probes that achieve ``recall`` against ``ground_truth`` (id, similar_id)."""
        assignments = self.members.selectExpr("id AS similar_id", "cell")
        matches = assignments.join(
            broadcast(ground_truth.select("id", "similar_id")), "similar_id"
        )
        matches = matches.join(broadcast(sample.select("id", "vector")), "id").toArrow()
        if not len(matches):
            return self
        queries = to_matrix(matches["vector"])
        cells = matches["cell"].to_numpy()
        cell_ranks = []
        for chunk in chunks(len(queries), 256):
            scores = queries[chunk] @ self.centres.T
            cell_ranks.extend(
                (scores >= np.take_along_axis(scores, cells[chunk, None], 1)).sum(1)
            )
        probes = int(np.quantile(cell_ranks, recall, method="higher"))
        log.info(
            "Probing %d of %d cells gives recall %.2f",
            probes,
            len(self.centres),
            recall,
        )
        return replace(self, probes=probes)

    def approximate(self, queries: DataFrame, scan: DenseScan) -> DataFrame:
        """Find each query's top k in its nearest cells, using exact search if fewer are found."""
        is_large = self.count > _BLOCK_THRESHOLD * scan.block_rows
        in_place = (
            is_large and queries.count() * self.probes > _COPY_THRESHOLD * self.count
        )
        if self.probes > _PROBE_THRESHOLD:
            queries = self._with_floors(queries, scan)
        if in_place:
            queries, neighbours = self._search_in_place(queries, scan)
        else:
            queries, neighbours = self._search(queries, self.probes, scan)
        return scan.completed(neighbours, queries, self.members, self.count)

    def save(self, path: str) -> None:
        """Write the cell and member tables, sorting members by cell to enable data skipping."""
        cells = {
            "cell": np.arange(len(self.sizes), dtype=np.int32),
            "centre": to_list_array(self.centres),
            "size": self.sizes,
            "probes": np.full(len(self.sizes), self.probes),
        }
        spark = self.members.sparkSession
        write_table(
            spark.createDataFrame(pa.table(cells)).coalesce(1), path, self.CELLS_TABLE
        )
        write_table(self.members.orderBy("cell", "id"), path, self.MEMBERS_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Read a saved index."""
        tables = PublishedTables(spark, path)
        cells = tables.read(cls.CELLS_TABLE).toArrow().sort_by("cell")
        return cls(
            tables.read(cls.MEMBERS_TABLE),
            to_matrix(cells["centre"]),
            cells["size"].to_numpy(),
            cells["probes"][0].as_py(),
        )

    def _with_floors(self, queries: DataFrame, scan: DenseScan) -> DataFrame:
        """Add ``floor``, the k-th best cosine in the nearest cell, as a lower bound for pruning."""
        queries, neighbours = self._search(queries, 1, scan)
        lower_bounds = neighbours.filter(col("rank") == scan.k).selectExpr(
            "id", "cosine AS floor"
        )
        return queries.join(lower_bounds, "id", "left").fillna({"floor": NO_FLOOR})

    def _search_in_place(
        self, queries: DataFrame, scan: DenseScan
    ) -> tuple[DataFrame, DataFrame]:
        """Like ``_search``, but scan the member partitions without shuffling the queries."""
        if "floor" not in queries.columns:
            queries = queries.withColumn("floor", lit(NO_FLOOR))
        cutoff = _probe_similarity_cutoff(self.centres, self.probes)
        queries, n_queries = checkpoint_and_count(queries.withColumn("reach", cutoff))
        n_tasks = 2 * get_parallelism(queries)
        cell_to_task = constant_array(
            (self.sizes.cumsum() - self.sizes) * n_tasks // self.count, "int"
        )
        members = self.members.repartitionById(n_tasks, cell_to_task[col("cell")])
        members = checkpoint(members.sortWithinPartitions("cell"))
        neighbours = scan.within_reach(queries, members, n_queries, self.centres)
        return queries.select("id", "tag", "vector"), neighbours

    def _search(
        self, queries: DataFrame, probes: int, scan: DenseScan
    ) -> tuple[DataFrame, DataFrame]:
        """Return the checkpointed queries and their neighbours in the ``probes`` nearest cells.

        Adjacent cells share a bucket, so a query is shuffled once per bucket instead of per cell.
        """
        bucket_rows = min(
            scan.block_rows // 2, self.count // get_parallelism(queries) + 1
        )
        offsets = self.sizes.cumsum() - self.sizes
        _, cell_to_bucket = np.unique(offsets // bucket_rows, return_inverse=True)
        routed = checkpoint(
            queries.withColumn("route", _route(self.centres, cell_to_bucket, probes))
        )

        buckets = constant_array(cell_to_bucket, "int")
        bucket_queries = routed.withColumn("cells", explode("route")).drop("route")
        bucket_queries = bucket_queries.withColumn("bucket", buckets[col("cells")[0]])
        cell_probes = bucket_queries.select(posexplode("cells").alias("place", "cell"))
        is_probed, n_first = aggregate_by_index(
            cell_probes,
            "cell",
            len(cell_to_bucket),
            F.max(lit(1)),
            count_if(col("place") == 0),
        )
        cell_ids_sql = ", ".join(map(str, np.flatnonzero(is_probed))) or "NULL"
        members = self.members.filter(f"cell IN ({cell_ids_sql})")
        members = members.withColumn("bucket", buckets[col("cell")])
        counts = (
            np.bincount(cell_to_bucket, n_rows)
            for n_rows in (n_first, self.sizes * is_probed)
        )
        return routed.select("id", "tag", "vector"), scan.rank(
            scan.run(bucket_queries, members, *counts)
        )


def sample_ground_truth(
    members: DataFrame, n_rows: int, scan: DenseScan
) -> tuple[DataFrame, DataFrame]:
    """Return a fixed-size query sample and its exact neighbours, excluding zero-vector matches."""
    sample = sample_calibration_queries(members.select("id", "tag", "vector"))
    neighbours = scan.everywhere(sample, members, CALIBRATION_ROWS, n_rows)
    return sample, checkpoint(neighbours.filter("cosine != 0"))


def assign_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Assign each (id, tag, vector) row to the ``cell`` with the nearest centroid."""

    @arrow_udf("int")
    def find_nearest_cell(vector: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centre(normalize_rows(to_matrix(vector)), centres).astype(np.int32)
        )

    return vectors.select(
        "id", "tag", "vector", find_nearest_cell("vector").alias("cell")
    )


def _select_nearest(k: int, scores: np.ndarray) -> np.ndarray:
    k = min(k, scores.shape[1])
    mask = np.zeros(scores.shape, dtype=bool)
    np.put_along_axis(mask, np.argpartition(-scores, k - 1)[:, :k], True, axis=1)
    return mask


def _probe_similarity_cutoff(centres: np.ndarray, probes: int) -> Column:
    """Return the lowest similarity between each ``vector`` and its ``probes`` nearest centroids."""
    kth = -min(probes, len(centres))

    @arrow_udf("double")
    def compute_cutoff(vector: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(vector))
        cutoffs = np.empty(len(vector))
        for chunk in chunks(len(points), _SIMILARITIES_PER_BATCH // len(centres) + 1):
            cutoffs[chunk] = np.partition(points[chunk] @ centres.T, kth)[:, kth]
        return pa.array(cutoffs)

    return compute_cutoff("vector")


def _route(centres: np.ndarray, cell_to_bucket: np.ndarray, probes: int) -> Column:
    """Return the cells nearest to each ``vector``, grouped into one array per probed bucket."""

    @arrow_udf("array<array<int>>")
    def route_to_buckets(vector: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(vector))
        routes = []
        for chunk in chunks(len(points), _SIMILARITIES_PER_BATCH // len(centres) + 1):
            rows, cells = _select_nearest(probes, points[chunk] @ centres.T).nonzero()
            offsets = np.flatnonzero(
                np.diff(rows * len(centres) + cell_to_bucket[cells], prepend=-1)
            )
            cell_groups = pa.ListArray.from_arrays(
                np.append(offsets, len(cells)), cells.astype(np.int32)
            )
            row_offsets = np.searchsorted(
                rows[offsets], np.arange(len(points[chunk]) + 1)
            )
            routes.append(pa.ListArray.from_arrays(row_offsets, cell_groups))
        return pa.concat_arrays(routes)

    return route_to_buckets("vector")
