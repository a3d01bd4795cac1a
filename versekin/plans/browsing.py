"""Dense-vector jobs: clustering, 2D projection, product quantization and nearest neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    count,
    lower,
    lpad,
    transform,
)

from versekin.defaults import NUM_NEIGHBOURS, TARGET_RECALL
from versekin.functions.scores import round_score
from versekin.functions.vectors import is_nonzero
from versekin.kernels.arrays import to_matrix, normalize_rows
from versekin.kernels.layout import compute_tsne_layout, interpolate_positions
from versekin.operators.codebooks import Codebooks, fit_kmeans
from versekin.operators.dense_search import approximate_neighbours
from versekin.operators.recommender import tag_by_name
from versekin.operators.shuffles import spread
from versekin.sources.releases import new_release
from versekin.sources.tables import read_vectors, write_table
from versekin.sources.workspace import (
    checkpoint,
    checkpoint_and_count,
    new_scratch_path,
)

N_CLUSTERS = 50
KMEANS_TOLERANCE = 0.02
N_LANDMARKS = 400
CODE_BYTES = 20
CODEBOOK_PASSES = 2

CODEBOOKS = "codebooks"
CODES = "song_codes"


def approx_vector_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    index_kind: str = "cells",
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute approximate nearest neighbours for the entire catalog from the dense vectors."""
    points = _read_points(spark, data_dir).filter(is_nonzero("vector"))
    neighbours = approximate_neighbours(points, k, recall, index_kind)
    neighbours = neighbours.withColumnRenamed("id", "song_id").withColumn(
        "cosine", round_score("cosine")
    )
    return write_table(
        neighbours, output_dir or new_scratch_path(spark, "lists"), "vector_neighbours"
    )


def song_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = N_CLUSTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster songs by their lyrics with k-means for browsing, and save each cluster's mean."""
    points, n_rows = checkpoint_and_count(
        _read_points(spark, data_dir).filter(is_nonzero("vector"))
    )
    centres, means = fit_kmeans(points, n_rows, n_clusters, KMEANS_TOLERANCE)
    assignments = points.select("id", centres.quantise(decoder=means).alias("place"))
    assignments = checkpoint(
        assignments.selectExpr("id", "place.codes[0] AS code", "place.squared_error")
    )
    clusters = assignments.groupBy("code").agg(
        F.min("id").alias("cluster_id"), count("*").alias("n_songs")
    )
    clusters = clusters.join(
        means.to_frame(spark).selectExpr("code", "centre AS mean"), "code"
    )
    clusters = write_table(
        clusters, output_dir or new_scratch_path(spark, "clusters"), "cluster_means"
    )
    return assignments.join(broadcast(clusters), "code").select(
        col("id").alias("song_id"),
        "cluster_id",
        round_score("squared_error").alias("squared_distance"),
    )


def quantised_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    n_bytes: int = CODE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compress each vector to ``n_bytes`` bytes with product quantization to reduce catalog size."""
    points = checkpoint(spread(tag_by_name(read_vectors(spark, data_dir)), "id"))
    codebooks = Codebooks.start(points, n_centres=256, n_slices=n_bytes)
    for _ in range(CODEBOOK_PASSES):
        codebooks, _ = codebooks.improve(points)

    hex_codes = transform("coded.codes", lambda code: lpad(F.hex(code), 2, "0"))
    encoded = points.withColumn("coded", codebooks.quantise()).select(
        col("id").alias("song_id"),
        "tag",
        lower(array_join(hex_codes, "")).alias("code"),
        "coded.decoded",
        round_score("coded.squared_error").alias("squared_error"),
    )
    encoded = checkpoint(encoded)
    with new_release(spark, output_dir or new_scratch_path(spark, "codes")) as release:
        write_table(codebooks.to_frame(spark).coalesce(1), release, CODEBOOKS)
        write_table(encoded.select("song_id", "tag", "code"), release, CODES)
    return encoded.drop("tag")


def catalog_map(
    spark: SparkSession, data_dir: str, *, n_landmarks: int = N_LANDMARKS
) -> DataFrame:
    """Project the catalog to 2D coordinates in [-1, 1], keeping similar songs close together.

    K-means over all songs yields a fixed number of landmarks. Only these are embedded with t-SNE,
    and each song's position is interpolated from similar landmarks; ``region`` is the nearest one.
    Zero vectors match no landmark, so they map to the origin with a null region.
    """
    points = checkpoint(_read_points(spark, data_dir).filter(is_nonzero("vector")))
    codebooks, _ = Codebooks.start(points, n_landmarks).improve(points)
    landmarks = normalize_rows(codebooks.centres[0])
    positions = compute_tsne_layout(landmarks)

    @arrow_udf("x double, y double, region int")
    def project(vector: pa.Array) -> pa.Array:
        matrix = to_matrix(vector)
        nonzero = matrix.any(axis=1)
        regions = np.zeros(len(matrix), dtype=np.int32)
        coords = np.zeros((len(matrix), 2))
        if nonzero.any():
            regions[nonzero], coords[nonzero] = interpolate_positions(
                matrix[nonzero], landmarks, positions
            )
        fields = [*coords.T.round(6), pa.array(regions, mask=~nonzero)]
        return pa.StructArray.from_arrays(fields, ["x", "y", "region"])

    songs = spread(read_vectors(spark, data_dir), "song_id").withColumn(
        "spot", project("vector")
    )
    return songs.select("song_id", "artist", "song", "spot.*")


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_vectors(spark, data_dir).selectExpr("song_id AS id", "vector"), "id"
    )
