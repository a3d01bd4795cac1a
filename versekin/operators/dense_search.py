"""Cosine nearest-neighbour search over dense unit-length or zero vectors: (id, tag, vector)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from versekin.defaults import NUM_NEIGHBOURS, TARGET_RECALL
from versekin.operators.copies import (
    search_top_k_with_dedup,
    prune_duplicate_candidates,
)
from versekin.operators.dense_floors import with_floors, should_compute_floors
from versekin.operators.dense_scan import DenseScan
from versekin.operators.layered_index import LayeredIndex
from versekin.operators.vector_index import VectorIndex
from versekin.sources.releases import PublishedTables
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_and_release_shuffle,
)

Index = VectorIndex | LayeredIndex

# A single-level index scales to about 30 million rows. Beyond that, cell size grows with the table.
INDEX_KINDS = {"cells": VectorIndex, "layered": LayeredIndex}


def exact_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    scan: DenseScan = DenseScan(),
    barred: DataFrame | None = None,
) -> DataFrame:
    """Return each query's exact nearest neighbours as (id, similar_id, cosine, rank).

    Candidates are scanned for each query block, so they should be stored or checkpointed.
    ``barred`` lists (id, tag) exclusions that apply in addition to each query's own tag.
    """
    queries = checkpoint_and_release_shuffle(queries.select("id", "tag", "vector"))
    n_queries = queries.count()
    candidates, n_candidates = prune_duplicate_candidates(
        candidates if n_queries else candidates.limit(0),
        n_queries,
        k=scan.k if barred is None else None,
        per_tag=1 if scan.one_per_tag else scan.k,
    )
    if should_compute_floors(scan, n_queries, n_candidates):
        barred = barred and checkpoint_and_release_shuffle(barred.select("id", "tag"))
        queries = with_floors(queries, candidates, n_candidates, scan, barred)
    return scan.everywhere(queries, candidates, n_queries, n_candidates, barred).drop(
        "tag"
    )


def approximate_neighbours(
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    kind: str = "cells",
) -> DataFrame:
    """Return ``k`` neighbours per (id, vector) row at roughly ``recall``, excluding self-matches."""
    scan = DenseScan(k)

    def search(df: DataFrame, n_rows: int) -> DataFrame:
        tagged = df.withColumn("tag", col("id"))
        index = INDEX_KINDS[kind].build(tagged, n_rows).calibrated(scan, recall)
        return index.approximate(tagged, scan).drop("tag")

    return search_top_k_with_dedup(
        *checkpoint_and_count(vectors.select("id", "vector")), k, search
    )


def build_index(
    vectors: DataFrame,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    kind: str = "cells",
) -> Index:
    """Build an index for top-``k`` queries that each exclude one tag, calibrated to ``recall``.

    Duplicates that no such query can return are pruned to avoid skewing cell sizes.
    """
    members, n_members = prune_duplicate_candidates(
        checkpoint(vectors), n_queries=math.inf, k=k, per_tag=k
    )
    return INDEX_KINDS[kind].build(members, n_members).calibrated(DenseScan(k), recall)


def load_index(spark: SparkSession, path: str) -> Index:
    """Load the index stored at ``path``, detecting its type."""
    is_layered = PublishedTables(spark, path).has(LayeredIndex.MEMBERS_TABLE)
    return (LayeredIndex if is_layered else VectorIndex).load(spark, path)
