"""The two steps of a bucketed similarity join: candidate pair generation and verification.

Both steps replicate vectors, in whole or in part. Large tables are processed in *waves*, each
covering a subset of the buckets. A wave's shuffle files are released before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
)

from versekin.kernels.arrays import (
    SparseRows,
    rebatch,
    group_indices_by_value,
    slice_by_size,
)
from versekin.kernels.sparse_pairs import PAIRS_PER_BATCH, rowwise_dot_products
from versekin.operators import tiles
from versekin.operators.shuffles import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
)
from versekin.sources.workspace import (
    checkpoint_and_count,
    checkpoint_and_release_shuffle,
)

PAIR_ID_COLUMNS = ["id", "similar_id"]

# Takes (vectors, wave index, wave count) and assigns the vectors to that wave's buckets.
BucketAssigner = Callable[[DataFrame, int, int], DataFrame]

# Every wave rescans the vectors, so cap the wave count and let each wave grow instead.
_MAX_WAVES = 4
_BLOCKS_PER_WAVE = 64

# For large tables, bucket sizes are estimated from a 1-in-N sample of the vectors.
_SAMPLE_STEP = 16

_SLOTS_PER_BATCH = 2**15


def generate_candidate_pairs(
    vectors: DataFrame,
    file: BucketAssigner,
    search: tiles.Search,
    copies: int,
    block_rows: int,
) -> DataFrame:
    """Assign vectors to buckets with ``file`` and return the matches ``search`` finds in each.

    ``copies`` is the approximate row count across all buckets. The ``home`` column identifies the
    tile that produced each match. Oversized buckets are tiled, never truncated.
    """
    n_waves, n_blocks = _count_waves(copies, block_rows), lit(1)
    sample_step = _SAMPLE_STEP if n_waves > 1 else 1
    bucket_sizes = file(
        vectors.filter(pmod(F.hash("id"), lit(sample_step)) == 0), 0, 1
    ).groupBy("bucket")
    bucket_sizes = bucket_sizes.agg(
        ceil(sample_step * count("*") / block_rows).alias("blocks")
    )
    oversized = bucket_sizes.filter("blocks > 1")
    if extra_blocks := oversized.selectExpr("sum(blocks * blocks)").first()[0]:
        oversized = broadcast_if_small(*checkpoint_and_count(oversized))
        n_blocks, copies = (
            coalesce("blocks", n_blocks),
            copies + extra_blocks * block_rows,
        )

    def search_tile(tile: pa.Table) -> Iterator[pa.Table]:
        tile_key = tile["tile"][0].as_py() << 32 | tile["bucket"][0].as_py()
        return (
            matches.append_column("home", [np.full(len(matches), tile_key)])
            for matches in search(tile)
        )

    def run_wave(wave_index: int) -> DataFrame:
        bucketed = file(vectors, wave_index, n_waves)
        bucketed = (
            skew_join(bucketed, oversized, ["bucket"], "left")
            if extra_blocks
            else bucketed
        )
        schema = f"{tiles.match_schema(vectors, vectors)}, home bigint"
        n_rows = copies // n_waves
        return tiles.search_tiles(
            tiles.replicate_for_self_join(bucketed, n_blocks),
            search_tile,
            schema,
            n_rows,
        )

    return _run_in_waves(run_wave, n_waves)


def verify_candidate_pairs(
    pairs: DataFrame,
    vectors: DataFrame,
    min_cosine: float,
    copies: int,
    block_rows: int,
) -> DataFrame:
    """Return the distinct pairs whose exact cosine exceeds ``min_cosine``, lower id first.

    Pairs with the same ``home`` come from one tile, so they need at most two blocks of vectors.
    Each task loads those vectors first and can then stream any number of pairs against them.
    """
    pairs = pairs.groupBy(least(*PAIR_ID_COLUMNS), greatest(*PAIR_ID_COLUMNS)).agg(
        F.min("home")
    )
    pairs = checkpoint_and_release_shuffle(pairs.toDF(*PAIR_ID_COLUMNS, "home"))
    copies = min(copies, 2 * pairs.count())
    n_waves = _count_waves(copies, block_rows)

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sort_key, group in groupby(
            _split_batches_by_turn(batches), lambda batch: batch["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                tile_vectors = pa.Table.from_batches(group)
            else:
                yield from _with_exact_cosines(group, tile_vectors, min_cosine)

    def run_wave(wave_index: int) -> DataFrame:
        wave_pairs = pairs.filter(
            tiles.assign_block("home", lit(n_waves)) == wave_index
        )
        wave_vectors = _replicate_to_home_tiles(
            vectors.select("id", "slots", "weights"), wave_pairs
        )
        # Use empty arrays: long runs of null arrays are much slower to convert to Arrow.
        empty_vector = dict.fromkeys(["slots", "weights"], array())
        rows = wave_vectors.withColumn("turn", 2 * col("home")).unionByName(
            wave_pairs.withColumns({"turn": 2 * col("home") + 1, **empty_vector}),
            allowMissingColumns=True,
        )
        rows = rows.repartition(
            tiles.get_task_count(vectors, copies // n_waves), "home"
        )
        sorted_rows = rows.sortWithinPartitions("turn").drop("home")
        return sorted_rows.mapInArrow(
            verify_partition, tiles.match_schema(vectors, vectors)
        )

    return _run_in_waves(run_wave, n_waves)


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each (id, similar_id, cosine) pair in both directions."""
    stack_expr = "stack(2, id, similar_id, similar_id, id) AS (id, similar_id)"
    return pairs.selectExpr(stack_expr, "cosine")


def _replicate_to_home_tiles(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each vector to its pairs' ``home`` tiles, broadcasting the mapping if it is small."""
    tiles_by_id = pairs.select(
        explode(array(*PAIR_ID_COLUMNS)).alias("id"), "home"
    ).groupBy("id")
    tiles_by_id = checkpoint_and_release_shuffle(
        tiles_by_id.agg(collect_set("home").alias("home"))
    )
    n_vectors, n_replicas = tiles_by_id.agg(count("*"), F.sum(size("home"))).first()
    # Spark estimates each array as one element, so it could auto-broadcast an oversized table.
    is_small = max(n_vectors, (n_replicas or 0) / 2) <= MAX_BROADCAST_ROWS
    joined = vectors.join(tiles_by_id.hint("broadcast" if is_small else "merge"), "id")
    return joined.withColumn("home", explode("home"))


def _count_waves(copies: int, block_rows: int) -> int:
    return max(1, min(math.ceil(copies / block_rows / _BLOCKS_PER_WAVE), _MAX_WAVES))


def _run_in_waves(run_wave: Callable[[int], DataFrame], n_waves: int) -> DataFrame:
    if n_waves == 1:
        return run_wave(0)
    return reduce(
        DataFrame.union,
        (checkpoint_and_release_shuffle(run_wave(i)) for i in range(n_waves)),
    )


def _split_batches_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices in group_indices_by_value(batch["turn"].to_numpy()).values():
            yield batch.slice(indices[0], len(indices))


def _with_exact_cosines(
    batches: Iterable[pa.RecordBatch], vectors: pa.Table, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    matrix = SparseRows.from_arrow(vectors["slots"], vectors["weights"])
    for pairs in rebatch(
        (batch.select(PAIR_ID_COLUMNS) for batch in batches), PAIRS_PER_BATCH
    ):
        for id_col in PAIR_ID_COLUMNS:
            row_lookup = pa.table(
                {id_col: vectors["id"], f"{id_col}_row": np.arange(len(vectors))}
            )
            pairs = pairs.join(row_lookup, id_col, join_type="inner", use_threads=False)
        left_rows, right_rows = (
            pairs[f"{id_col}_row"].to_numpy() for id_col in PAIR_ID_COLUMNS
        )
        cosines = np.empty(len(pairs))
        for chunk in slice_by_size(
            matrix.lengths[left_rows] + matrix.lengths[right_rows], _SLOTS_PER_BATCH
        ):
            cosines[chunk] = rowwise_dot_products(
                matrix.take(left_rows[chunk]), matrix.take(right_rows[chunk])
            )
        scored = pairs.select(PAIR_ID_COLUMNS).append_column("cosine", [cosines])
        yield from scored.filter(cosines > min_cosine).to_batches()
