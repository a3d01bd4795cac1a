"""Prune large groups of duplicate rows before a search without changing its results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, xxhash64

from versekin.operators.ordering import top_k
from versekin.operators.shuffles import (
    MAX_LISTED_IDS,
    broadcast_if_small,
    fan_out_join,
    skew_join,
)
from versekin.sources.workspace import checkpoint, checkpoint_and_count

# Takes a DataFrame and its row count, and returns (id, similar_id, ...).
Search = Callable[[DataFrame, int], DataFrame]

_FINGERPRINT_COLUMNS = ["mark_high", "mark_low"]

# Detecting duplicates costs about as much as comparing every row with this many queries.
_DEDUP_QUERY_THRESHOLD = 256
# Prune only if the largest duplicate group exceeds this multiple of the per-tag limit.
_DUPLICATE_THRESHOLD = 4


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as two 64-bit halves named ``_FINGERPRINT_COLUMNS``."""
    return [xxhash64(lit(name), *columns).alias(name) for name in _FINGERPRINT_COLUMNS]


class DuplicateSplit:
    """Split rows that differ only in ``id`` into the ``keep`` lowest ids and the surplus.

    ``surplus`` holds (id, stand_in), where ``stand_in`` is the highest id retained in the group.
    Groups of up to ``spared`` duplicates are cheaper to search than to split, so they stay intact.
    """

    def __init__(self, rows: DataFrame, count: int, keep: int, spared: int = 0):
        hashed = rows.select(
            "id", *fingerprint([name for name in rows.columns if name != "id"])
        )
        large_groups = (
            hashed.groupBy(_FINGERPRINT_COLUMNS)
            .count()
            .filter(col("count") > max(keep, spared))
        )
        self.surplus = rows.selectExpr("id", "id AS stand_in").limit(0)
        self.n_surplus = 0
        if not large_groups.isEmpty():
            hashed = checkpoint(
                skew_join(hashed, large_groups, _FINGERPRINT_COLUMNS, "left_semi")
            )
            representatives = top_k(hashed, _FINGERPRINT_COLUMNS, ["id"], keep).filter(
                col("rank") == keep
            )
            hashed = skew_join(
                hashed,
                representatives.selectExpr(*_FINGERPRINT_COLUMNS, "id AS stand_in"),
                _FINGERPRINT_COLUMNS,
            )
            surplus = hashed.filter("id > stand_in").select("id", "stand_in")
            self.surplus, self.n_surplus = checkpoint_and_count(surplus)
        self.kept = _exclude_ids(rows, self.surplus, self.n_surplus)
        self.n_kept = count - self.n_surplus


def prune_duplicate_candidates(
    candidates: DataFrame, n_queries: float, k: int | None, per_tag: int
) -> tuple[DataFrame, int]:
    """Drop duplicates that cannot appear in a top-``k`` result; return the rest and their count.

    Each duplicate group needs only its first ``per_tag`` rows per tag. If queries exclude a single
    tag, ``k + per_tag`` of those suffice; with ``k=None``, they may exclude any number of tags.
    Pruning is skipped when there are few queries, since searching the duplicates is cheaper.
    """
    if n_queries <= _DEDUP_QUERY_THRESHOLD:
        return candidates, candidates.count()
    hash_cols = fingerprint(
        [name for name in candidates.columns if name not in ("id", "tag")]
    )
    group_sizes = candidates.groupBy(hash_cols).count()
    count, max_group_size = group_sizes.selectExpr("sum(count)", "max(count)").first()
    if not count or max_group_size <= _DUPLICATE_THRESHOLD * per_tag:
        return candidates, count or 0
    tag_col = "tag" if "tag" in candidates.columns else "id"
    hashed = candidates.select("id", col(tag_col).alias("tag"), *hash_cols)
    duplicates = checkpoint(
        skew_join(
            hashed, group_sizes.filter(col("count") > per_tag), _FINGERPRINT_COLUMNS
        )
    )
    retained = top_k(duplicates, [*_FINGERPRINT_COLUMNS, "tag"], ["id"], per_tag)
    retained = (
        top_k(retained, _FINGERPRINT_COLUMNS, ["id"], k + per_tag) if k else retained
    )
    surplus, n_surplus = checkpoint_and_count(
        duplicates.select("id").join(retained, "id", "left_anti")
    )
    return _exclude_ids(candidates, surplus, n_surplus), count - n_surplus


def search_top_k_with_dedup(
    rows: DataFrame, count: int, k: int, search: Search, spared: int = 0
) -> DataFrame:
    """Return every row's top ``k`` neighbours, searching only ``k + 1`` rows per duplicate group.

    Ties go to the lower id, so later duplicates never appear as neighbours, and each can reuse the
    results of duplicate number ``k + 1``.
    """
    split = DuplicateSplit(rows, count, k + 1, spared)
    if not split.n_surplus:
        return search(rows, count)
    neighbours = checkpoint(search(split.kept, split.n_kept))
    replicated = skew_join(
        split.surplus, neighbours.withColumnRenamed("id", "stand_in"), ["stand_in"]
    )
    return neighbours.unionByName(replicated.drop("stand_in"))


def search_pairs_with_dedup(
    rows: DataFrame, count: int, search: Search, spared: int = 0
) -> DataFrame:
    """Search one row per duplicate group and expand its pairs to the whole group, lower id first.

    Duplicates are also paired with each other at cosine 1, unless the rows have a ``tag`` column.
    """
    split = DuplicateSplit(rows, count, 1, spared)
    pairs = search(split.kept, split.n_kept)
    if not split.n_surplus:
        return pairs
    surplus = split.surplus.toDF("copy", "stand_in")
    duplicate_counts = surplus.groupBy("stand_in").count()
    pairs = pairs.withColumn("within", lit(False))
    if "tag" not in rows.columns:
        pairs = pairs.union(
            duplicate_counts.selectExpr("stand_in", "stand_in", "1D", "true")
        )
    id_cols = ["id", "similar_id"]
    for id_col in id_cols:
        pairs = checkpoint(pairs)
        keyed_pairs = pairs.withColumnRenamed(id_col, "stand_in")
        grouped = skew_join(keyed_pairs, duplicate_counts, ["stand_in"]).groupBy(
            "stand_in"
        )
        replicated = fan_out_join(
            surplus,
            keyed_pairs,
            "stand_in",
            grouped.agg(F.sum("count").alias("n_rows")),
        )
        pairs = pairs.unionByName(
            replicated.withColumnRenamed("copy", id_col).drop("stand_in")
        )
    pairs = pairs.filter("NOT within OR id < similar_id").drop("within")
    return pairs.withColumns({"id": least(*id_cols), "similar_id": greatest(*id_cols)})


def count_pairs_with_dedup(rows: DataFrame, count: int, search: Search) -> DataFrame:
    """Return pair counts as (id, similar_id, n_pairs) without expanding duplicates.

    Each duplicate group is represented by its lowest id. A self-pair counts the pairs within it.
    """
    split = DuplicateSplit(rows, count, keep=1)
    group_sizes = split.surplus.groupBy(col("stand_in").alias("id")).agg(
        expr("count(*) + 1 AS n")
    )
    pairs = skew_join(search(split.kept, split.n_kept), group_sizes, ["id"], "left")
    pairs = skew_join(
        pairs, group_sizes.toDF("similar_id", "m"), ["similar_id"], "left"
    ).fillna(1)
    within_group_counts = group_sizes.selectExpr("id", "id", "n * (n - 1) div 2")
    return pairs.selectExpr("id", "similar_id", "n * m AS n_pairs").union(
        within_group_counts
    )


def _exclude_ids(rows: DataFrame, excluded_ids: DataFrame, count: int) -> DataFrame:
    """Remove the ``count`` ids in ``excluded_ids`` from a stored table, keeping rescans cheap."""
    if count > MAX_LISTED_IDS:
        return checkpoint(
            rows.join(broadcast_if_small(excluded_ids, count), "id", "left_anti")
        )
    return (
        rows.filter(~col("id").isin([row.id for row in excluded_ids.collect()]))
        if count
        else rows
    )
