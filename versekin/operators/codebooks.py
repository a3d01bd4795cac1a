"""K-means over (id, vector) rows, fitted on whole vectors or on several subvectors at once.

Unlike Spark ML's k-means, the result does not depend on how the table is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from versekin.defaults import SEED
from versekin.kernels import kmeans
from versekin.kernels.arrays import group_indices_by_value, to_list_array, to_matrix
from versekin.operators.sampling import draw_sample
from versekin.operators.totals import sum_over_rows

_SAMPLE_PER_CENTRE = 16
_MIN_SAMPLE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each equal-width subvector. With one subvector this is plain k-means."""

    centres: list[np.ndarray]

    @classmethod
    def start(
        cls, vectors: DataFrame, n_centres: int, n_slices: int = 1, seed: int = SEED
    ) -> Codebooks:
        """Initialise centroids from a sample whose size depends only on ``n_centres``."""
        sample_size = max(_MIN_SAMPLE, _SAMPLE_PER_CENTRE * n_centres)
        sample = draw_sample(
            vectors.select("id", "vector"), "id", sample_size, seed
        ).toArrow()
        if not len(sample):
            return cls([np.zeros((1, 1))] * n_slices)
        slices = np.array_split(
            to_matrix(sample.sort_by("id")["vector"]), n_slices, axis=1
        )
        return cls(
            [
                kmeans.init_centroids(subvectors.copy(), n_centres, seed)
                for subvectors in slices
            ]
        )

    def improve(
        self, vectors: DataFrame, before: Codebooks | None = None
    ) -> tuple[Codebooks, int]:
        """Run one k-means iteration, moving each centroid to the mean of its assigned rows.

        Also returns the number of rows whose assignments differ from those under ``before``.
        """
        offsets = np.cumsum(
            [codebook.size + len(codebook) for codebook in self.centres]
        )

        def accumulate_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
            points = to_matrix(batch["vector"])
            codes = self.encode(points)
            subspaces = zip(
                np.split(totals, offsets), self._slices(points), codes.T, self.centres
            )
            for stats, subvectors, labels, codebook in subspaces:
                stats[:] += kmeans.tally(subvectors, labels, len(codebook)).ravel()
            if before is not None:
                totals[-1] += (before.encode(points) != codes).any(axis=1).sum()

        totals = sum_over_rows(
            vectors.select("vector"), accumulate_batch, int(offsets[-1]) + 1
        )
        # Round to remove floating-point differences caused by summation order.
        updated_centroids = [
            kmeans.update_centroids(stats.reshape(len(codebook), -1), codebook).round(
                10
            )
            for stats, codebook in zip(np.split(totals, offsets), self.centres)
        ]
        return Codebooks(updated_centroids), int(totals[-1])

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each subvector of each point."""
        return np.column_stack(
            list(map(kmeans.nearest_centre, self._slices(points), self.centres))
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct points from their codes."""
        return np.hstack(
            [codebook[labels] for codebook, labels in zip(self.centres, codes.T)]
        )

    def quantise(self, decoder: Codebooks | None = None) -> Column:
        """Quantise ``vector`` to (codes, decoded, squared_error), using ``decoder`` if given."""

        @arrow_udf("codes array<int>, decoded array<float>, squared_error double")
        def quantised(vector: pa.Array) -> pa.Array:
            points = to_matrix(vector)
            codes = self.encode(points).astype(np.int32)
            decoded = (decoder or self).decode(codes)
            errors = ((points - decoded) ** 2).sum(axis=1)
            fields = [
                to_list_array(codes),
                to_list_array(decoded.astype(np.float32)),
                errors,
            ]
            return pa.StructArray.from_arrays(
                fields, ["codes", "decoded", "squared_error"]
            )

        return quantised("vector")

    def decoded(self, code: Column) -> Column:
        """Reconstruct vectors from a binary code column with one byte per subvector."""

        @arrow_udf("array<float>")
        def decode(codes: pa.Array) -> pa.Array:
            labels = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), -1
            )
            return to_list_array(self.decode(labels).astype(np.float32))

        return decode(code)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Codebooks:
        """Load codebooks from a DataFrame produced by ``to_frame``."""
        rows = df.toArrow().sort_by("code")
        blocks = group_indices_by_value(rows["block"].to_numpy()).values()
        return cls([to_matrix(rows["centre"].take(indices)) for indices in blocks])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one (block, code, centre) row per centroid."""
        tables = [
            pa.table(
                {
                    "block": np.full(len(codebook), block_index, dtype=np.int32),
                    "code": np.arange(len(codebook), dtype=np.int32),
                    "centre": to_list_array(codebook),
                }
            )
            for block_index, codebook in enumerate(self.centres)
        ]
        return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())

    def _slices(self, points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(points, len(self.centres), axis=1)


def fit_kmeans(
    vectors: DataFrame,
    n_rows: int,
    n_centres: int,
    tolerance: float,
    max_passes: int = 100,
) -> tuple[Codebooks, Codebooks]:
    """Run k-means until the fraction of rows that would change cluster is at most ``tolerance``.

    Returns the centroids used to assign the rows and the means of the resulting clusters. Raises
    ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    centroids = Codebooks.start(vectors, n_centres)
    means, _ = centroids.improve(vectors)
    for _ in range(max_passes):
        next_means, n_reassigned = means.improve(vectors, before=centroids)
        if n_reassigned <= tolerance * n_rows:
            return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(
        f"{n_centres} clusters have not settled after {max_passes} passes"
    )
