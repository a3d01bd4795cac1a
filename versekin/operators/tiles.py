"""Partitioning a pairwise search into tiles of bounded size.

Rows can match only within a ``bucket``. A bucket that is too large for one task is hash-partitioned
by id into blocks, and each pair of blocks is a tile. Regardless of bucket size, a task holds two
blocks at a time and emits only the matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from versekin.functions.vectors import constant_array
from versekin.kernels.pairs import Pairs
from versekin.operators.shuffles import MAX_TASKS, get_parallelism

# The join side of a row within its tile. BOTH marks a block that is compared with itself.
LEFT, RIGHT, BOTH = range(3)

# Takes the rows of one tile and yields its matches.
Search = Callable[[pa.Table], Iterator[pa.Table]]

_MIN_BLOCK_ROWS = 32
_ROWS_PER_TASK = 2**14


def assign_block(key: str, n_blocks: Column) -> Column:
    """Assign a row to one of ``n_blocks`` blocks by hashing ``key``."""
    return pmod(xxhash64(key), n_blocks)


def replicate_for_self_join(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate rows across tiles so that each pair in a bucket is compared exactly once."""
    row_block = assign_block("id", n_blocks)
    other_block = col("_other")
    low = least(row_block, other_block)
    high = greatest(row_block, other_block)
    side = (
        when(row_block == other_block, BOTH)
        .when(row_block < other_block, LEFT)
        .otherwise(RIGHT)
    )
    return _copy_to_tiles(rows, n_blocks, shiftright(high * (high + 1), 1) + low, side)


@dataclass(frozen=True)
class Grid:
    """Tile layout: left and right block counts per bucket, and the total rows across all tiles."""

    left_blocks: Column
    right_blocks: Column
    rows: int

    @classmethod
    def sized(
        cls,
        left_counts: Sequence[int],
        right_counts: Sequence[int],
        block_rows: int,
        wanted: int,
    ) -> Grid:
        """Build a grid of about ``wanted`` tiles or more from row counts indexed by bucket."""
        sizes = np.column_stack([left_counts, right_counts]).astype(np.int64)
        tiles_per_bucket = math.ceil(wanted / len(sizes))
        shapes = np.array(
            [_grid_shape(*size, block_rows, tiles_per_bucket) for size in sizes]
        )
        left, right = (
            constant_array(side, "bigint")[col("bucket")] for side in shapes.T
        )
        return cls(left, right, int((sizes * shapes[:, ::-1]).sum()))

    def tiles(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Replicate rows across tiles to pair each ``id`` with each ``similar_id`` in its bucket."""
        other_block = col("_other")
        left_tiles = _copy_to_tiles(
            left, self.right_blocks, self.tile_for(other_block), lit(LEFT)
        )
        tile = other_block * self.right_blocks + self.right_block()
        right_tiles = _copy_to_tiles(right, self.left_blocks, tile, lit(RIGHT))
        return left_tiles.unionByName(right_tiles, allowMissingColumns=True)

    def right_block(self) -> Column:
        """Return the index of the block containing ``similar_id``."""
        return assign_block("similar_id", self.right_blocks)

    def tile_for(self, right_block: Column) -> Column:
        """Return the index of the tile that compares ``id`` with ``right_block``."""
        return assign_block("id", self.left_blocks) * self.right_blocks + right_block


def search_tiles(tiles: DataFrame, search: Search, schema: str, rows: int) -> DataFrame:
    """Run ``search`` on every tile. ``rows`` is the approximate row count across all tiles.

    A bucket's tiles are assigned to tasks round-robin. They are compute-bound, so adaptive query
    execution, which sizes partitions by bytes, would coalesce too many into one task.
    """

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_matches in search(pa.Table.from_batches(batches)):
            yield from tile_matches.to_batches()

    n_tasks = get_task_count(tiles, rows)
    task_id = pmod(F.hash("bucket") + col("tile"), lit(n_tasks)).cast("int")
    partitioned = tiles.withColumn("task", task_id).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "bucket", "tile").applyInArrow(
        search_tile, schema
    )


def get_task_count(table: DataFrame, rows: int) -> int:
    """Return the task count for ``rows`` tile rows, preferring a multiple of the parallelism."""
    n_waves = math.ceil(rows / _ROWS_PER_TASK / get_parallelism(table))
    return max(
        1, min(n_waves * get_parallelism(table), rows // _MIN_BLOCK_ROWS, MAX_TASKS)
    )


def get_tile_side(tile: pa.Table, side: int, sort_column: str) -> pa.Table:
    """Return the rows on one side of a tile, sorted by ``sort_column``."""
    return tile.filter(pc.equal(tile["side"], side)).sort_by(sort_column)


def matches(
    pairs: Pairs, ids: pa.ChunkedArray, similar_ids: pa.ChunkedArray
) -> pa.Table:
    """Convert a tile's row index pairs to an (id, similar_id, cosine) table."""
    columns = [ids.take(pairs.rows), similar_ids.take(pairs.columns), pairs.cosines]
    return pa.table(columns, names=["id", "similar_id", "cosine"])


def match_schema(queries: DataFrame, candidates: DataFrame) -> str:
    """Return the DDL schema for matches between two tables with ids of any sortable type."""
    query_type, candidate_type = (
        dict(side.dtypes)["id"] for side in (queries, candidates)
    )
    return f"id {query_type}, similar_id {candidate_type}, cosine double"


def _grid_shape(
    left_rows: int, right_rows: int, block_rows: int, wanted: int
) -> tuple[int, int]:
    """Halve the larger blocks until there are enough tiles; square tiles minimise replication."""
    left, right = (
        max(1, math.ceil(rows / block_rows)) for rows in (left_rows, right_rows)
    )
    while (
        left * right < wanted
        and max(left_rows / left, right_rows / right) > 2 * _MIN_BLOCK_ROWS
    ):
        if left_rows / left > right_rows / right:
            left *= 2
        else:
            right *= 2
    return left, right


def _copy_to_tiles(
    rows: DataFrame, n_other_blocks: Column, tile: Column, side: Column
) -> DataFrame:
    other_block = explode(sequence(lit(0), n_other_blocks.cast("bigint") - 1))
    replicated = rows.withColumn("_other", other_block).withColumns(
        {"tile": tile, "side": side}
    )
    return replicated.drop("_other")
