"""Re-ranking by maximal marginal relevance (Carbonell and Goldstein 1998)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode_outer,
    sort_array,
    struct,
)

from versekin.functions.scores import COSINE_SCALE
from versekin.kernels.arrays import chunks, to_list_array, to_matrix


def diversify(candidates: DataFrame, k: int, relevance_weight: float) -> DataFrame:
    """Select and rank ``k`` rows from each song's small pool (song_id, similar_id, cosine, vector).

    The most similar candidate ranks first. Each later selection maximises
    ``relevance_weight * cosine - (1 - relevance_weight) * redundancy``, where redundancy is its
    highest cosine to an already selected candidate. Ties go to the lower id.
    """

    @arrow_udf("array<int>")
    def select_indices(cosines: pa.Array, vectors: pa.Array) -> pa.Array:
        slices = chunks(len(cosines), 64)
        return pa.concat_arrays(
            [
                _select_by_mmr(cosines[s], vectors[s], k, relevance_weight)
                for s in slices
            ]
        )

    sorted_pool = sort_array(collect_list(struct("similar_id", "cosine", "vector")))
    pools = candidates.groupBy("song_id").agg(sorted_pool.alias("pool"))
    selected = pools.select(
        "song_id",
        col("pool.similar_id").alias("ids"),
        col("pool.cosine").alias("cosines"),
        posexplode_outer(select_indices("pool.cosine", "pool.vector")).alias(
            "turn", "place"
        ),
    )
    return selected.selectExpr(
        "song_id",
        "turn + 1 AS rank",
        "ids[place] AS similar_id",
        "cosines[place] AS cosine",
    )


def _select_by_mmr(
    cosines: pa.ListArray, vectors: pa.ListArray, k: int, relevance_weight: float
) -> pa.ListArray:
    """Return the indices MMR selects from each pool, padding pools to equal length internally."""
    sizes = pc.list_value_length(cosines).to_numpy()
    available = np.arange(sizes.max()) < sizes[:, None]
    points = to_matrix(vectors.flatten())
    similarities = np.zeros(available.shape)
    padded_vectors = np.zeros((*available.shape, points.shape[1]))
    similarities[available], padded_vectors[available] = (
        cosines.flatten().to_numpy(),
        points,
    )

    pool_indices = np.arange(len(sizes))
    selected = np.zeros((len(sizes), k), dtype=np.int32)
    scores = similarities
    redundancy = np.full(available.shape, -np.inf)
    for step in range(k):
        selected[:, step] = np.where(
            available, np.rint(scores * COSINE_SCALE), -np.inf
        ).argmax(axis=1)
        available[pool_indices, selected[:, step]] = False
        selected_vectors = padded_vectors[pool_indices, selected[:, step]]
        redundancy = np.maximum(
            redundancy, (padded_vectors @ selected_vectors[:, :, None])[:, :, 0]
        )
        scores = relevance_weight * similarities - (1 - relevance_weight) * redundancy
    return to_list_array(selected, np.arange(k) < sizes[:, None])
