"""2D embedding of a small set of landmark vectors, with interpolation for other vectors."""

from __future__ import annotations

import numpy as np

_NUM_NEAREST_LANDMARKS = 8
_TSNE_ITERATIONS = 300


def compute_tsne_layout(landmarks: np.ndarray) -> np.ndarray:
    """Embed the landmarks in 2D using t-SNE with PCA initialization, scaled to [-1, 1]."""
    if len(landmarks) < 3:
        return np.eye(2)[: len(landmarks)]
    sq_dists = _pairwise_squared_distances(landmarks, landmarks)
    np.fill_diagonal(sq_dists, np.inf)
    affinities = _compute_affinities(
        sq_dists, min(_NUM_NEAREST_LANDMARKS, len(landmarks) - 2)
    )
    affinities = ((affinities + affinities.T) / (2 * len(affinities))).astype(
        np.float32
    )

    components = np.linalg.svd(
        landmarks - landmarks.mean(axis=0), full_matrices=False
    ).U
    points = (components[:, :2] / 100).astype(np.float32)
    velocity = np.zeros_like(points)
    for step in range(_TSNE_ITERATIONS):
        t_kernel = 1 / (1 + _pairwise_squared_distances(points, points))
        np.fill_diagonal(t_kernel, 0)
        exaggeration = 4 if step < _TSNE_ITERATIONS / 3 else 1
        attraction = (exaggeration * affinities - t_kernel / t_kernel.sum()) * t_kernel
        force = attraction @ points - attraction.sum(axis=1, keepdims=True) * points
        velocity = 0.8 * velocity + len(points) / 4 * force
        points += velocity
    points -= points.mean(axis=0)
    return (points / np.abs(points).max()).astype(np.float64)


def interpolate_positions(
    points: np.ndarray, landmarks: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest landmark and a position interpolated from similar landmarks.

    Landmarks far from the nearest one in the layout are down-weighted. Otherwise, a point similar
    to two distant regions would be placed in an unrelated region between them.
    """
    sq_dists = _pairwise_squared_distances(points, landmarks)
    nearest = sq_dists.argmin(axis=1)
    proximity = (
        1
        / (
            1
            + _pairwise_squared_distances(positions, positions)
            * len(positions)
            / _NUM_NEAREST_LANDMARKS
        )
        ** 2
    )
    weights = (
        _compute_affinities(sq_dists, min(_NUM_NEAREST_LANDMARKS, len(landmarks) - 1))
        * proximity[nearest]
    )
    return nearest, weights @ positions / weights.sum(axis=1, keepdims=True)


def _compute_affinities(sq_dists: np.ndarray, k: int) -> np.ndarray:
    """Return row-normalized Gaussian weights, with bandwidth set by the ``k`` nearest columns."""
    shifted = sq_dists - sq_dists.min(axis=1, keepdims=True)
    bandwidth = np.partition(shifted, k, axis=1)[:, k, None] / 3 + 1e-9
    weights = np.exp(-shifted / bandwidth)
    return weights / weights.sum(axis=1, keepdims=True)


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - (2 * left) @ right.T
    )
