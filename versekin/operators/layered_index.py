"""A two-level vector index for tables with too many centroids to broadcast.

Each coarse cell is split into *leaves* of roughly fixed size. The leaf centroids stay in a
distributed table, and a query finds its leaves by searching that table through the coarse cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from versekin.defaults import SEED
from versekin.functions.vectors import constant_array
from versekin.kernels import kmeans
from versekin.kernels.arrays import to_list_array, to_matrix, normalize_rows
from versekin.operators.dense_scan import DenseScan, without_tag_exclusion
from versekin.operators.sampling import CALIBRATION_ROWS
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.operators.tiles import Grid, assign_block
from versekin.operators.totals import aggregate_by_index
from versekin.operators.vector_index import VectorIndex, sample_ground_truth
from versekin.sources.tables import read_table, write_table
from versekin.sources.workspace import checkpoint, checkpoint_and_count

LEAF_ROWS = 1024

_SAMPLE_PER_LEAF = 16
_MAX_LEAVES_PER_TASK = 4096
_CALIBRATION_LEAVES_RANKED = 1000


@dataclass(frozen=True)
class LayeredIndex:
    """A two-level index for approximate nearest-neighbour search.

    ``members`` holds (id, tag, vector) and the leaf id as ``bucket``. ``directory`` indexes the
    leaf centroids.
    """

    members: DataFrame
    directory: VectorIndex
    count: int
    probes: int = 1

    MEMBERS_TABLE = "leaf_members"
    SETTINGS_TABLE = "leaf_settings"

    @classmethod
    def build(
        cls, vectors: DataFrame, n_rows: int, leaf_rows: int = LEAF_ROWS
    ) -> LayeredIndex:
        """Cluster ``n_rows`` vectors into cells and assign each to the nearest leaf in its cell."""
        cells = VectorIndex.build(
            vectors, n_rows, cell_rows=math.isqrt(n_rows * leaf_rows)
        )
        leaves = checkpoint(_fit_leaves(cells, leaf_rows))
        (n_leaves,) = aggregate_by_index(
            leaves, "cell", len(cells.centres), F.count("*")
        ).astype(np.int64)
        sides = (
            df.withColumnRenamed("cell", "bucket")
            for df in (without_tag_exclusion(cells.members), leaves)
        )
        scan = DenseScan(k=1)
        assignments = scan.rank(scan.run(*sides, cells.sizes, n_leaves))
        members = checkpoint(
            vectors.join(assignments.selectExpr("id", "similar_id AS bucket"), "id")
        )
        directory = VectorIndex(leaves, cells.centres, n_leaves)
        return cls(members, directory, n_rows)

    def calibrated(self, scan: DenseScan, target_recall: float) -> LayeredIndex:
        """Return a copy that probes the fewest leaves and cells to reach the recall on a sample."""
        queries, ground_truth = sample_ground_truth(self.members, self.count, scan)
        assignments = self.members.selectExpr("id AS similar_id", "bucket AS leaf")
        true_leaves = assignments.join(
            broadcast(ground_truth), "similar_id"
        ).selectExpr("id", "leaf AS similar_id")
        ranked_leaves = DenseScan(_CALIBRATION_LEAVES_RANKED).everywhere(
            without_tag_exclusion(queries),
            self.directory.members,
            CALIBRATION_ROWS,
            self.directory.count,
        )
        true_leaves = true_leaves.join(ranked_leaves, ["id", "similar_id"], "left")
        true_leaves = checkpoint(true_leaves.fillna(self.directory.count, "rank"))
        recall_per_level = (1 + target_recall) / 2
        probes = (
            true_leaves.agg(percentile_approx("rank", recall_per_level)).first()[0] or 1
        )
        directory = self.directory.reaching(queries, true_leaves, recall_per_level)
        return replace(self, directory=directory, probes=probes)

    def approximate(self, queries: DataFrame, scan: DenseScan) -> DataFrame:
        """Search each query's nearest leaves, falling back to exact search if too few rows match."""
        queries = checkpoint(queries.select("id", "tag", "vector"))
        leaves = self.directory.approximate(
            without_tag_exclusion(queries), DenseScan(self.probes)
        )
        leaf_probes, n_leaf_probes = checkpoint_and_count(
            leaves.selectExpr("id", "similar_id AS bucket")
        )
        neighbours = scan.rank(self._visit(queries, leaf_probes, n_leaf_probes, scan))
        return scan.completed(neighbours, queries, self.members, self.count)

    def save(self, folder: str) -> None:
        """Write the directory index, the members sorted by leaf, and the settings."""
        self.directory.save(folder)
        write_table(self.members.orderBy("bucket", "id"), folder, self.MEMBERS_TABLE)
        spark = self.members.sparkSession
        settings = spark.createDataFrame(
            pa.table({"count": [self.count], "probes": [self.probes]})
        )
        write_table(settings, folder, self.SETTINGS_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LayeredIndex:
        """Read a saved index."""
        members = read_table(spark, folder, cls.MEMBERS_TABLE)
        n_rows, probes = read_table(spark, folder, cls.SETTINGS_TABLE).first()
        return cls(members, VectorIndex.load(spark, folder), n_rows, probes)

    def _visit(
        self,
        queries: DataFrame,
        leaf_probes: DataFrame,
        n_leaf_probes: int,
        scan: DenseScan,
    ) -> DataFrame:
        """Compare queries with the members of their probed leaves. Only hot leaves need tiling."""
        candidates = skew_join(
            self.members, leaf_probes.select("bucket").distinct(), ["bucket"]
        )
        sides = leaf_probes.selectExpr("bucket", "true AS asks")
        sides = sides.union(candidates.selectExpr("bucket", "false"))
        block_counts = sides.groupBy("bucket").agg(
            ceil(count_if("asks") / scan.block_rows).alias("left_blocks"),
            ceil(count_if(~col("asks")) / scan.block_rows).alias("right_blocks"),
        )
        hot_leaves = block_counts.filter("left_blocks * right_blocks > 1")
        hot_leaves = broadcast_if_small(*checkpoint_and_count(hot_leaves))
        left, right = (
            skew_join(side, hot_leaves, ["bucket"], "left").fillna(
                1, ["left_blocks", "right_blocks"]
            )
            for side in (queries.join(leaf_probes, "id"), candidates)
        )
        n_rows = n_leaf_probes + min(self.count, n_leaf_probes * LEAF_ROWS)
        return scan.run_on(
            Grid(col("left_blocks"), col("right_blocks"), n_rows), left, right
        )


def _fit_leaves(cells: VectorIndex, leaf_rows: int) -> DataFrame:
    """Return leaf centroids as (cell, id, vector, tag), by k-means on a small sample of each cell.

    A cell that needs more leaves than one task can fit is sharded across several tasks.
    """
    downsample_factor = max(1, leaf_rows // _SAMPLE_PER_LEAF)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample, n_leaves = sample.sort_by("id"), math.ceil(
            len(sample) * downsample_factor / leaf_rows
        )
        centroids = kmeans.init_centroids(to_matrix(sample["vector"]), n_leaves, SEED)
        # Reuse member ids as leaf ids so that they are unique across tasks.
        leaf_ids = sample.select(["cell", "id"])[: len(centroids)]
        return leaf_ids.append_column(
            "vector", to_list_array(normalize_rows(centroids).astype(np.float32))
        )

    # Always sample each cell's lowest id, so that every cell gets at least one leaf.
    first_ids = cells.members.groupBy("cell").agg(F.min("id").alias("first_id"))
    hash_bucket = pmod(xxhash64(lit(SEED), "id"), lit(downsample_factor))
    shard_counts = constant_array(
        cells.sizes // (leaf_rows * _MAX_LEAVES_PER_TASK) + 1, "bigint"
    )
    leaves = (
        cells.members.join(broadcast(first_ids), "cell")
        .filter((hash_bucket == 0) | (col("id") == col("first_id")))
        .withColumn("share", assign_block("id", shard_counts[col("cell")]))
        .groupBy("cell", "share")
        .applyInArrow(fit_centroids, "cell int, id bigint, vector array<float>")
    )
    return leaves.withColumn("tag", col("id"))
