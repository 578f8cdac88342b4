"""Spherical k-means for bounded samples of vectors."""

from __future__ import annotations

import numpy as np


def spherical_kmeans(rows: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of ``rows``; the first starts are the rows farthest from those chosen before."""
    chosen = [rows.mean(axis=0)]
    nearest = rows @ (chosen[0] / max(np.linalg.norm(chosen[0]), 1e-12))
    starts = []
    for _ in range(min(clusters, len(rows))):
        starts.append(rows[int(np.argmin(nearest))])
        nearest = np.maximum(nearest, rows @ starts[-1])
    centroids = np.array(starts)
    for _ in range(steps):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.array([rows[own == c].sum(axis=0) for c in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids
