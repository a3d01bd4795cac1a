"""PageRank over a table of links (song_id, similar_id)."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr

from versekin.functions.vectors import constant_array, dot
from versekin.operators.graph import get_nodes
from versekin.sources.workspace import checkpoint

_STEPS_PER_CYCLE = 6
# After this many cycles, fall back to plain power iteration, which always converges.
_EXTRAPOLATED_CYCLES = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each song's ``pagerank``, with mean 1 and within ``tolerance`` of convergence.

    Redistributing the rank of dangling nodes uniformly only scales the solution, so that rank is
    dropped and the result rescaled. Every few steps, the iterates are combined to minimise the
    residual (reduced-rank extrapolation), which saves about two thirds of the shuffles.

    Every song receives a base rank of 1 - damping. Once no rank changes by more than a fraction of
    that, the relative error is bounded by the same fraction, or twice that after rescaling.
    """
    adjacency = edges.groupBy("song_id").agg(
        collect_list("similar_id").alias("targets")
    )
    graph = checkpoint(get_nodes(edges).join(adjacency, "song_id", "left")).hint(
        "merge"
    )
    ranks = graph.selectExpr("song_id", "1D AS r0")
    for cycle in count():
        iterates = ranks.select("song_id", "r0")
        for _ in range(_STEPS_PER_CYCLE):
            iterates = _add_next_iterate(iterates, graph, damping)
        ranks = _combine_iterates(
            checkpoint(iterates), extrapolate=cycle < _EXTRAPOLATED_CYCLES
        )
        max_delta, mean = ranks.selectExpr(
            "coalesce(max(abs(change)), 0)", "avg(r0)"
        ).first()
        if max_delta <= (1 - damping) * tolerance / 2:
            return ranks.select("song_id", (col("r0") / mean).alias("pagerank"))


def _add_next_iterate(
    iterates: DataFrame, graph: DataFrame, damping: float
) -> DataFrame:
    """Append the next iterate to the columns r0, r1, ...

    Each node sends itself a message to carry its previous iterates through the aggregation.
    """
    rank_cols = iterates.columns[1:]
    messages = graph.join(iterates, "song_id").selectExpr(
        *rank_cols,
        f"{rank_cols[-1]} / size(targets) AS share",
        "posexplode(concat(array(song_id), coalesce(targets, array()))) AS (place, song_id)",
    )
    next_rank = f"{1 - damping}D + {damping}D * sum(if(place = 0, 0D, share)) AS r{len(rank_cols)}"
    previous_ranks = [
        f"max(if(place = 0, {name}, NULL)) AS {name}" for name in rank_cols
    ]
    return messages.groupBy("song_id").agg(*map(expr, [*previous_ranks, next_rank]))


def _combine_iterates(iterates: DataFrame, extrapolate: bool) -> DataFrame:
    """Return a weighted mean of the iterates as ``r0``, and of their deltas as ``change``."""
    steps = range(1, _STEPS_PER_CYCLE + 1)
    deltas = [f"(r{i} - r{i - 1})" for i in steps]
    weights = np.eye(len(steps))[-1]
    if extrapolate:
        scale = f"greatest(r{steps[-1]} * r{steps[-1]}, 0.01)"
        sums = [
            f"coalesce(sum({a} * {b} / {scale}), 0)" for a in deltas for b in deltas
        ]
        gram_matrix = np.reshape(iterates.selectExpr(*sums).first(), (len(steps), -1))
        ridge = np.eye(len(steps)) * (1e-12 * gram_matrix.trace() + 1e-30)
        weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(steps)))
    weights = constant_array(weights / weights.sum(), "double")
    return iterates.select(
        "song_id",
        dot(array(*(f"r{i}" for i in steps)), weights).alias("r0"),
        dot(array(*map(expr, deltas)), weights).alias("change"),
    )
