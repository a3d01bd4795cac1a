"""K-means initialization, assignment and update steps for one block of points."""

from __future__ import annotations

import numpy as np

from versekin.kernels.arrays import chunks


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_sq_norms = np.einsum("cd,cd->c", centres, centres) / 2
    augmented = np.column_stack([centres, -half_sq_norms]).T.copy()
    points = np.column_stack([points, np.ones(len(points))])
    batches = chunks(len(points), max(64, 2**16 // len(centres)))
    return np.concatenate(
        [(points[batch] @ augmented).argmax(axis=1) for batch in batches]
    )


def tally(points: np.ndarray, labels: np.ndarray, n_centres: int) -> np.ndarray:
    """Return one row per cluster: its point count, followed by the sum of its points."""
    columns = [np.ones(len(points)), *points.T]
    return np.column_stack(
        [np.bincount(labels, column, n_centres) for column in columns]
    )


def update_centroids(cluster_stats: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Recompute each centroid as its cluster mean. Empty clusters keep their centroid."""
    counts = cluster_stats[:, :1]
    return np.divide(cluster_stats[:, 1:], counts, out=centres.copy(), where=counts > 0)


def init_centroids(
    sample: np.ndarray, k: int, seed: int, n_iter: int = 8
) -> np.ndarray:
    """Pick up to ``k`` distinct centroids and run ``n_iter`` k-means iterations on the sample.

    Seeding follows k-means++, but in growing batches, so thousands of centroids need few rounds.
    """
    rng = np.random.default_rng(seed)
    points = np.unique(sample, axis=0)
    centres = drawn = points[rng.integers(len(points), size=1)]
    sq_dists = np.full(len(points), np.inf)
    while len(centres) < min(k, len(points)):
        sq_dists = np.minimum(
            sq_dists, ((points - drawn[nearest_centre(points, drawn)]) ** 2).sum(axis=1)
        )
        batch_size = min(1 + len(centres) // 8, min(k, len(points)) - len(centres))
        drawn = rng.choice(
            points, batch_size, replace=False, p=sq_dists / sq_dists.sum()
        )
        centres = np.vstack([centres, drawn])
    for _ in range(n_iter):
        centres = update_centroids(
            tally(sample, nearest_centre(sample, centres), len(centres)), centres
        )
    return centres
