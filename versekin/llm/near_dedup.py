"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Deduplicate identical shingle sets so that each is indexed once.
2. Compare the signatures within each index bucket to build candidate groups.
3. Compare the full shingle sets within each group to produce the similarity graph's edges.

Both comparisons run in tiles of bounded size, and each tile emits connected components instead of
all matching pairs. A single bucket may hold a third of the corpus, so skewed buckets are pruned
first, in linear time and without losing connectivity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    when,
    xxhash64,
)

from versekin.defaults import SEED
from versekin.kernels.pairs import label_connected_components
from versekin.llm.hamming_index import MultiIndex, group_by_hamming_distance
from versekin.llm.rows import (
    filter_by_ids,
    select_id_and_text,
    deduplicate_by_id,
    stage_and_count,
    without,
)
from versekin.llm.shingles import compute_intersection_sizes, shingles, sketch
from versekin.operators.graph import connected_components
from versekin.operators.ordering import top_k
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.operators.tiles import assign_block, search_tiles
from versekin.sources.workspace import stage

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
BLOCK_ROWS = 1024

_CENTRES_PER_ROUND = 2
_PREFILTER_MISS_PROBABILITY = 1e-6
_SMALL_BUCKET_BLOCKS = 64

# A set with more shingles than this counts as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 512


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    index: MultiIndex = MultiIndex(),
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. Each component is identified by its smallest id, and that document is kept.
    Every match is verified on the full sets. The default index misses about one in 70,000 pairs at
    exactly 80%, and fewer than one in ten million at 85%; lower thresholds need more ``errors``.

    A text shorter than ``width`` words is a single shingle. Null texts, texts without words and
    rows with a null id never match. Rows are deduplicated by id, keeping the longest text. Empty
    input returns an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(f"Cannot link {width}-word shingles at {percent}%")
    docs = deduplicate_by_id(select_id_and_text(docs, id_col, text_col))
    sketches = docs.select(
        "doc_id", sketch(col("text"), width, index.symbols, seed).alias("set")
    )
    sketches = stage(sketches.select("doc_id", "set.*"))
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sets = sketches.filter(is_eligible).groupBy(
        "set_digest", "n_shingles", "signature"
    )
    unique_sets, n_sets = stage_and_count(
        unique_sets.agg(F.min("doc_id").alias("doc_id"))
    )
    max_distance = index.plausible_distance(percent / 100, _PREFILTER_MISS_PROBABILITY)
    linker = _DuplicateLinker(
        docs, unique_sets.drop("set_digest"), width, percent, max_distance, block_rows
    )
    labels = linker.components(index.buckets(unique_sets, n_sets))

    set_components = unique_sets.join(labels, "doc_id", "left").selectExpr(
        "set_digest", "coalesce(label, doc_id) AS component_id"
    )
    clustered = skew_join(sketches.filter(is_eligible), set_components, ["set_digest"])
    singletons = sketches.filter(~is_eligible).withColumn("component_id", col("doc_id"))
    return clustered.unionByName(singletons).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the (doc_id, text) rows that ``find_near_duplicates`` keeps, with all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return without(docs, *stage_and_count(duplicate_ids))


@dataclass(frozen=True)
class _DuplicateLinker:
    """Finds connected components of near duplicates among documents that share a bucket.

    A ``members`` DataFrame has columns (key, doc_id, label): the bucket or candidate group, the
    document, and its current component label.
    """

    docs: DataFrame
    sketches: DataFrame
    width: int
    percent: int
    max_distance: int
    block_rows: int

    def components(self, buckets: DataFrame) -> DataFrame:
        """Return (doc_id, label) for documents with at least one match."""
        members, n_members = stage_and_count(buckets)
        labels = members.select("doc_id", col("doc_id").alias("label")).limit(0)
        if not n_members:
            return labels
        skewed_keys = (
            members.groupBy("key").count().filter(col("count") > 2 * self.block_rows)
        )
        skewed_keys, n_skewed = stage_and_count(skewed_keys.select("key"))
        if n_skewed:
            skewed_keys = broadcast_if_small(skewed_keys, n_skewed)
            labels, unresolved = self._thinned(
                members.join(skewed_keys, "key", "left_semi"), labels
            )
            members = members.join(skewed_keys, "key", "left_anti").union(
                unresolved.select(members.columns)
            )
        groups = self._close_groups(_add_component_labels(members, labels), n_members)
        return _merge_components(
            labels, self._links_within(_add_component_labels(groups, labels))
        )

    def _close_groups(self, members: DataFrame, n_members: int) -> DataFrame:
        """Return (key, doc_id) candidate groups covering every pair within ``max_distance``.

        Small buckets are combined into shared tiles.
        """
        max_distance = self.max_distance

        def find_candidates(tile: pa.Table) -> Iterator[pa.Table]:
            ids, roots = group_by_hamming_distance(tile, max_distance)
            groups = pa.table({"key": ids[roots], "doc_id": ids})
            yield groups.filter(np.bincount(roots)[roots] > 1)

        tiled, n_replicas = _assign_tiles(members, lit(1), self.block_rows)
        n_shared_tiles = math.ceil(n_members / (_SMALL_BUCKET_BLOCKS * self.block_rows))
        bucket = when(col("split"), col("key")).otherwise(
            assign_block("key", lit(n_shared_tiles))
        )
        tiled = tiled.withColumn("bucket", bucket)
        tiled = tiled.join(self.sketches.drop("n_shingles"), "doc_id")
        groups = search_tiles(
            tiled, find_candidates, "key bigint, doc_id bigint", n_members + n_replicas
        )
        return stage(groups.distinct())

    def _links_within(self, groups: DataFrame) -> DataFrame:
        """Return (doc_id, label) edges connecting group members by exact Jaccard similarity."""
        percent = self.percent

        def verify_candidates(tile: pa.Table) -> Iterator[pa.Table]:
            ids = tile["doc_id"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            intersection_sizes = compute_intersection_sizes(tile["shingles"])
            is_similar = _meets_jaccard_threshold(
                percent, intersection_sizes, sizes[:, None] + sizes
            )
            roots = label_connected_components(
                np.array(np.triu(is_similar).nonzero()), len(ids)
            )
            yield pa.table({"doc_id": ids, "label": ids[roots]}).filter(
                ids != ids[roots]
            )

        row_weight = ceil(col("n_shingles") / _SHINGLES_PER_ROW)
        groups, n_members = stage_and_count(
            groups.join(self.sketches.drop("signature"), "doc_id")
        )
        tiled, n_replicas = _assign_tiles(groups, row_weight, self.block_rows)
        tiled = self._sets_of(groups, n_members).join(
            broadcast_if_small(tiled, n_members + n_replicas), "doc_id"
        )
        tiled = tiled.withColumnRenamed("key", "bucket")
        # Materialise the edges so a task does not need a second Python worker for the next step.
        return stage(
            search_tiles(
                tiled,
                verify_candidates,
                "doc_id bigint, label bigint",
                n_members + n_replicas,
            )
        )

    def _sets_of(self, members: DataFrame, n_members: int) -> DataFrame:
        member_docs = filter_by_ids(self.docs, members, n_members)
        return member_docs.select(
            "doc_id", shingles(col("text"), self.width).alias("shingles")
        )

    def _thinned(
        self, members: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Prune skewed buckets and return the updated labels and the unresolved members.

        Comparing members with bucket centres merges large clusters of near duplicates. This repeats
        with new centres as long as each round halves the comparisons left for the tiles.
        """
        shingle_sets = stage(
            self._sets_of(*stage_and_count(members.select("doc_id").distinct()))
        )
        members = stage(
            _add_component_labels(
                members.join(self.sketches.drop("signature"), "doc_id"), labels
            )
        )
        previous_pairs = math.inf
        for iteration in itertools.count():
            labels = _merge_components(
                labels, self._links_to_centres(members, shingle_sets, iteration)
            )
            members, n_members = stage_and_count(
                self._in_question(_add_component_labels(members, labels), shingle_sets)
            )
            pair_count = expr("sum(double(outside) * (outside + inside))")
            remaining_pairs = (
                _compute_group_sizes(members, lit(1)).agg(pair_count).first()[0] or 0
            )
            if (
                remaining_pairs <= n_members * self.block_rows
                or remaining_pairs > previous_pairs / 2
            ):
                return labels, members
            previous_pairs = remaining_pairs

    def _links_to_centres(
        self, members: DataFrame, shingle_sets: DataFrame, iteration: int
    ) -> DataFrame:
        """Return (doc_id, centre) edges for documents that match a centre in another component.

        Each document is compared with the centres it shares the most buckets with. The first round
        uses the smallest sets as centres, as they have the fewest shingles their bucket lacks.
        """
        id_hash = xxhash64("doc_id", lit(iteration))
        sort_key = (
            id_hash
            if iteration
            else shiftleft("n_shingles", 31) + pmod(id_hash, lit(2**31))
        )
        centres = members.groupBy("key").agg(
            min_by("doc_id", sort_key).alias("centre"),
            min_by("label", sort_key).alias("centre_label"),
        )
        pairs = skew_join(members, centres, ["key"]).filter("label != centre_label")
        pairs = pairs.groupBy("doc_id", "centre").count()
        pairs = top_k(pairs, ["doc_id"], [desc("count"), "centre"], _CENTRES_PER_ROUND)
        pairs = skew_join(
            skew_join(pairs, shingle_sets, ["doc_id"]),
            shingle_sets.toDF("centre", "others"),
            ["centre"],
        )
        intersection_size = size(array_intersect("shingles", "others")).cast("bigint")
        is_similar = _meets_jaccard_threshold(
            self.percent, intersection_size, size("shingles") + size("others")
        )
        return pairs.filter(is_similar).select("doc_id", "centre")

    def _in_question(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the members that could still match another component in their bucket.

        The number of a document's shingles that occur in other components is an upper bound on its
        intersection with any of their sets. This prunes buckets that are filled by boilerplate.
        """
        spans_components = (F.min("label") != F.max("label")).alias("mixed")
        bucket_stats = members.groupBy("key").agg(
            spans_components, F.min("n_shingles").alias("smallest")
        )
        members = stage(
            skew_join(members, bucket_stats.filter("mixed").drop("mixed"), ["key"])
        )
        doc_shingles = shingle_sets.join(
            members.select("doc_id", "label").distinct(), "doc_id"
        )
        doc_shingles = doc_shingles.select(
            "doc_id", "label", explode("shingles").alias("shingle")
        )
        doc_shingles = skew_join(
            doc_shingles,
            doc_shingles.groupBy("shingle").agg(spans_components).filter("mixed"),
            ["shingle"],
        )
        members = members.join(doc_shingles.groupBy("doc_id").count(), "doc_id")
        size_sum = col("n_shingles") + greatest("smallest", "count")
        can_match = _meets_jaccard_threshold(self.percent, col("count"), size_sum)
        return members.filter(can_match).drop("smallest", "count")


def _meets_jaccard_threshold[T: (Column, np.ndarray)](
    percent: int, intersection_size: T, size_sum: T
) -> T:
    """Return whether the intersection is at least ``percent`` percent of the union."""
    return (100 + percent) * intersection_size >= percent * size_sum


def _add_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = members.drop("label").join(labels, "doc_id", "left")
    return labelled.withColumn("label", coalesce("label", "doc_id"))


def _merge_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    edges = labels.union(new_edges).toDF("song_id", "similar_id")
    return connected_components(edges).toDF("doc_id", "label")


def _compute_group_sizes(members: DataFrame, row_weight: Column) -> DataFrame:
    """Return each key's largest component and the total row weight inside and outside it."""
    component_sizes = members.groupBy("key", "label").agg(
        F.sum(row_weight).alias("room")
    )
    return component_sizes.groupBy("key").agg(
        max_by("label", "room").alias("main_label"),
        F.max("room").alias("inside"),
        (F.sum("room") - F.max("room")).alias("outside"),
    )


def _assign_tiles(
    members: DataFrame, row_weight: Column, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the members with a ``tile`` column, and an upper bound on rows added by replication.

    A key that fits in two blocks is a single tile. Larger keys are ``split`` into blocks, and each
    pair of blocks forms a tile unless both belong to the key's largest component.
    """
    key_sizes = members.groupBy("key").agg(F.sum(row_weight).alias("room"))
    large_keys = key_sizes.filter(col("room") > 2 * block_rows).select("key")
    if not (n_large := large_keys.count()):
        return members.withColumns({"tile": lit(0), "split": lit(False)}), 0
    sizes = _compute_group_sizes(
        skew_join(members, broadcast_if_small(large_keys, n_large), ["key"]), row_weight
    )
    n_outer, n_inner = (ceil(col(side) / block_rows) for side in ("outside", "inside"))
    sizes = stage(sizes)
    replicas_per_key = col("outside") * (n_outer + n_inner) + col("inside") * n_outer
    n_replicas = sizes.agg(F.sum(replicas_per_key)).first()[0]

    is_split = col("main_label").isNotNull()
    in_main_component = col("label") == col("main_label")
    block = when(in_main_component, n_outer + assign_block("doc_id", n_inner))
    block = block.when(is_split, assign_block("doc_id", n_outer)).otherwise(0)
    n_paired_blocks = (
        when(in_main_component, n_outer).when(is_split, n_outer + n_inner).otherwise(1)
    )
    tiled = skew_join(members, broadcast_if_small(sizes, n_large), ["key"], "left")
    tiled = tiled.filter(n_paired_blocks > 0)
    tiled = tiled.withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
    low = least(block, "other")
    high = greatest(block, "other")
    tile = (shiftright(high * (high + 1), 1) + low).alias("tile")
    return tiled.select(*members.columns, tile, is_split.alias("split")), n_replicas
