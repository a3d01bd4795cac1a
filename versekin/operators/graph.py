"""Graph algorithms over a table of links (song_id, similar_id).

A song links to few others, but any number may link to it. Work at the receiving end is therefore
always a partial aggregate or a skew-tolerant join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
)

from versekin.kernels.arrays import rebatch
from versekin.kernels.pairs import label_connected_components
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.sources.workspace import checkpoint, checkpoint_and_count, stage

_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_COLLAPSE = 2**21


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct source and destination ids as ``song_id``."""
    return edges.select(
        explode(array("song_id", "similar_id")).alias("song_id")
    ).distinct()


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (the group's lowest song_id) and ``<prefix>_size``."""
    groups = members.groupBy("label").agg(
        F.min("song_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_join(members, groups, ["label"]).drop("label")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each song with the lowest id in its connected component as ``label``.

    Edges point from the higher id to the lower and are rewired until every component is a star.
    Each iteration contracts partition-local components, then connects every node's higher
    neighbours to its lowest one (Kiveris et al. 2014), so even a long chain converges in a
    logarithmic number of iterations.
    """
    id_cols = ["song_id", "similar_id"]
    edges = input_edges.select(
        greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
    )
    while True:
        edges = stage(
            _contract_local_components(
                _contract_local_components(edges)
                .repartition("high")
                .sortWithinPartitions("high")
            )
        )
        parents = edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, parent)"
        ).groupBy("node")
        parents = parents.agg(
            F.min("parent").alias("lowest"), F.max("parent").alias("highest")
        )
        parents = checkpoint(parents)
        if parents.filter("lowest != highest").isEmpty():
            return parents.selectExpr("node AS song_id", "lowest AS label")
        rewired = skew_join(edges, parents.withColumnRenamed("node", "low"), ["low"])
        edges = rewired.selectExpr("high", "lowest AS low")


def propagate_labels(edges: DataFrame, n_steps: int = 10) -> DataFrame:
    """Assign each song a community ``label`` using synchronous label propagation.

    At every step, each song takes the most frequent label among itself and its neighbours. Ties go
    to the lowest label, so the result is deterministic.
    """
    endpoints = explode(array("song_id", "similar_id"))
    voters = edges.withColumn("voter", endpoints).select(
        endpoints.alias("song_id"), "voter"
    )
    voters = checkpoint(voters.distinct())
    votes = voters.withColumn("label", col("voter"))
    for step in range(1, n_steps + 1):
        label_counts = votes.groupBy("song_id", "label").count()
        top_label = min_by("label", struct(-col("count"), "label")).alias("label")
        labels = label_counts.groupBy("song_id").agg(top_label)
        if step % 2 == 0 or step == n_steps:
            labels = checkpoint(labels)
        votes = skew_join(
            voters, labels.withColumnRenamed("song_id", "voter"), ["voter"]
        )
    return labels


def find_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return (song_id, hops, next_id) for every song that can reach a target.

    Runs a breadth-first search backwards from the targets until the frontier is empty.
    """
    edges = edges.select("song_id", col("similar_id").alias("next_id"))
    level = targets.selectExpr(
        "song_id", "0 AS hops", "CAST(NULL AS bigint) AS next_id"
    )
    level, level_size = checkpoint_and_count(level)
    visited, n_visited, hops = level, level_size, 0
    while level_size:
        hops += 1
        frontier = broadcast_if_small(
            level.selectExpr("song_id AS next_id"), level_size
        )
        visited_ids = broadcast_if_small(visited.select("song_id"), n_visited)
        unvisited = skew_join(edges, frontier, ["next_id"]).join(
            visited_ids, "song_id", "left_anti"
        )
        level = unvisited.groupBy("song_id").agg(F.min("next_id").alias("next_id"))
        level, level_size = checkpoint_and_count(level.withColumn("hops", lit(hops)))
        visited = visited.unionByName(level)
        n_visited = n_visited + level_size
        if hops % (4 * _STEPS_PER_CHECKPOINT) == 0:
            visited = checkpoint(visited.hint("rebalance"))
    return visited


def greedy_walks(neighbours: DataFrame, max_length: int) -> DataFrame:
    """Walk from every song that has neighbours, always moving to the top-ranked unvisited one.

    Returns (start_id, path). A walk ends early if it has no unvisited neighbour.
    """
    ranked_ids = sort_array(collect_list(struct("rank", "similar_id"))).getField(
        "similar_id"
    )
    adjacency = checkpoint(
        neighbours.groupBy("song_id").agg(ranked_ids.alias("options"))
    )
    walks = adjacency.selectExpr(
        "song_id AS start_id", "song_id", "array(song_id) AS path"
    )
    adjacency = broadcast_if_small(adjacency, neighbours.count())
    for step in range(1, max_length):
        next_hops = skew_join(walks, adjacency, ["song_id"], "left").selectExpr(
            "start_id",
            "song_id",
            "path",
            "get(array_except(options, path), 0) AS next_id",
        )
        walks = next_hops.selectExpr(
            "start_id",
            "coalesce(next_id, song_id) AS song_id",
            "if(next_id IS NULL, path, concat(path, array(next_id))) AS path",
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            walks = checkpoint(walks)
    return walks.select("start_id", "path")


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each component within a bounded batch of edges to a star rooted at its lowest id."""

    def contract_to_stars(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _EDGES_PER_COLLAPSE):
            endpoints = np.array([column.to_numpy() for column in batch.columns])
            ids, endpoints = np.unique(endpoints, return_inverse=True)
            roots = label_connected_components(endpoints.reshape(2, -1), len(ids))
            is_leaf = roots != np.arange(len(ids))
            yield pa.record_batch({"high": ids[is_leaf], "low": ids[roots[is_leaf]]})

    return edges.mapInArrow(contract_to_stars, "high bigint, low bigint")
