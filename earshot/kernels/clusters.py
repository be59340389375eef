"""K-means on a sample that fits in memory."""

from __future__ import annotations

import numpy as np


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, num_iterations: int = 10) -> np.ndarray:
    """Fit up to `k` centroids to pre-shuffled points with Lloyd's algorithm. Return the origin for empty input."""
    centroids = points[:k].copy() if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(num_iterations):
        labels = assign_clusters(points, centroids)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids
