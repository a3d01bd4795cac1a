"""Search a table in place by broadcasting blocks of queries to it.

Each pass broadcasts one block of bounded size. A task scans its partition block by block and keeps
only each query's top matches, so the table is never replicated, and shuffle size grows only with
the number of queries.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from versekin.kernels.arrays import rebatch
from versekin.kernels.pairs import Pairs
from versekin.operators.shuffles import get_parallelism, partitions
from versekin.operators.tiles import assign_block
from versekin.sources.workspace import checkpoint_and_release_shuffle, scratch_folder

# Takes a query block and one partition's candidate blocks, and yields that partition's results.
Task = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.Table]]

# Every task emits its own top matches per query, so use only enough tasks to balance the load.
_TASKS_PER_CORE = 2
_MIN_PAIRS_PER_TASK = 2**23
_BLOCK_BYTES = 2**25

# Concurrent passes keep the cluster busy while one collects its block or waits for a straggler.
_MAX_CONCURRENT_PASSES = 3


class Pass(NamedTuple):
    """A block of queries and the predicate that selects the candidates to compare it with."""

    queries: DataFrame
    meets: Column | str = "true"


def plan_query_passes(queries: DataFrame, n_blocks: int) -> list[Pass]:
    """Partition the queries into ``n_blocks`` passes by their unique ``id``."""
    block = assign_block("id", lit(n_blocks))
    return [Pass(queries.filter(block == index)) for index in range(n_blocks)]


def plan_self_join_passes(rows: DataFrame, n_blocks: int) -> list[Pass]:
    """Plan self-join passes that compare each block only with itself and later blocks."""
    block = assign_block("id", lit(n_blocks))
    return [
        Pass(rows.filter(block == index), block >= index) for index in range(n_blocks)
    ]


def run_passes(
    passes: Sequence[Pass],
    candidates: DataFrame,
    n_pairs: int,
    task: Task,
    schema: str,
    block_rows: int,
    trim: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``task`` for every pass over a materialized table and union the results.

    ``n_pairs`` is the total number of pairs compared. A few passes run concurrently, and each is
    saved before another block is collected. The task count is sized to the cluster, and the table
    is shuffled (once) only if it has too few partitions for that.

    ``trim`` merges the tasks' partial results before a pass is saved, so that only running passes
    keep partial results on disk. The last pass is neither trimmed nor saved.
    """
    if partitions(candidates) >= 2 * get_parallelism(candidates):
        candidates = candidates.coalesce(_TASKS_PER_CORE * get_parallelism(candidates))
    elif (
        n_tasks := min(
            get_parallelism(candidates), math.ceil(n_pairs / _MIN_PAIRS_PER_TASK)
        )
    ) > 1:
        candidates = candidates.repartition(n_tasks, "id")
        candidates = (
            checkpoint_and_release_shuffle(candidates)
            if len(passes) > 1
            else candidates
        )
    spark = candidates.sparkSession

    def start_pass(query_pass: Pass) -> tuple[Broadcast, DataFrame]:
        query_block = spark.sparkContext.broadcast(
            query_pass.queries.toArrow().sort_by("id")
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                rows.sort_by("id")
                for rows in rebatch(batches, block_rows, _BLOCK_BYTES)
            )
            for results in (
                task(query_block.value, blocks) if len(query_block.value) else ()
            ):
                yield from results.to_batches()

        return query_block, candidates.filter(query_pass.meets).mapInArrow(
            search_partition, schema
        )

    if not passes:
        return spark.createDataFrame([], schema).limit(0)
    *earlier_passes, last_pass = passes
    if not earlier_passes:
        return start_pass(last_pass)[1]
    folder = scratch_folder(spark, "passes")

    def save_pass(index: int, query_pass: Pass) -> None:
        query_block, results = start_pass(query_pass)
        if trim:
            results = checkpoint_and_release_shuffle(
                trim(results).select(results.columns)
            )
        results.write.parquet(f"{folder}/{index}")
        query_block.destroy()

    with ThreadPoolExecutor(_MAX_CONCURRENT_PASSES) as pool:
        # Each pass needs its own copy of the caller's job group and other local properties.
        thread_targets = [
            inheritable_thread_target(spark)(save_pass) for _ in earlier_passes
        ]
        list(
            pool.map(
                operator.call,
                thread_targets,
                range(len(earlier_passes)),
                earlier_passes,
            )
        )
    saved_results = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    return saved_results.union(start_pass(last_pass)[1])


def accumulate_top_matches(
    ids: pa.ChunkedArray,
    blocks: Iterable[pa.Table],
    search: Callable[[pa.Table, np.ndarray], Iterable[pa.Table]],
    k: int,
    scale: float,
    one_per_tag: bool = False,
    thresholds: np.ndarray | float = -np.inf,
) -> list[pa.Table]:
    """Return at most ``2 * k`` matches per query, including its top ``k`` across all blocks.

    ``search(block, thresholds)`` yields each query's top ``k`` (id, similar_id, cosine) in a block.
    It may prune matches below the query's threshold, the score at which it already has ``k``.
    """
    thresholds = np.full(len(ids), thresholds)
    matches = []
    for block in blocks:
        if matches:
            matches = [
                _merge_top_matches(
                    pa.concat_tables(matches), ids, k, scale, one_per_tag, thresholds
                )
            ]
        matches += search(block, thresholds)
    return matches


def _merge_top_matches(
    matches: pa.Table,
    ids: pa.ChunkedArray,
    k: int,
    scale: float,
    per_tag: bool,
    thresholds: np.ndarray,
) -> pa.Table:
    """Return each query's top ``k`` matches and raise ``thresholds`` in place.

    Candidate ids are deduplicated before they are sorted.
    """
    rows = pc.index_in(matches["id"], ids).to_numpy()
    cosines = matches["cosine"].to_numpy()
    id_ranks = pc.index_in(
        matches["similar_id"], pc.unique(matches["similar_id"]).sort()
    ).to_numpy()
    order = id_ranks.argsort()
    groups = (
        np.unique(matches["tag"].to_numpy()[order], return_inverse=True)[1]
        if per_tag
        else None
    )
    top_pairs = Pairs(rows[order], np.arange(len(matches)), cosines[order]).best(
        k, scale, groups
    )
    top_pairs.raise_floors(thresholds, k)
    return matches.take(order[top_pairs.columns])
